"""Vectorised word splitting and hashing over the raw UTF-8 bytes of text batches."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    from_binary,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Process texts in slices of about this size to bound task memory and improve CPU cache locality.
SLICE_BYTES = 1 << 19
# Masks that keep the first zero to eight bytes of a little-endian integer.
PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(re.fullmatch(pattern, chr(byte)) is not None for byte in range(256))


WORD_BYTES = byte_class(WORD_PATTERN)
# All non-ASCII characters are treated as letters.
LETTERS_AND_DIGITS = byte_class(r"[A-Za-z0-9\x80-\xFF]")
CONTINUATION_BYTES = byte_class(r"[\x80-\xBF]")


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """A batch of texts in one buffer. Each is newline-terminated so that no word or line crosses a text boundary."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"), np.uint8
        )
        self.raw = data.tobytes()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mark(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in the given byte class."""
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes of the given class in each text, including its trailing newline."""
        return np.diff(np.searchsorted(np.flatnonzero(self.mark(table)), self.offsets))

    def runs(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes in the given class, which must exclude the newline."""
        edges = np.flatnonzero(np.diff(self.mark(table), prepend=False))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def eight_bytes(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian integer."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        u64_view = self.eight_bytes()
        lengths = spans.ends - spans.starts
        hashes = mix64(
            (u64_view[spans.starts] & PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_spans] - 1) // 8
        chunk_indices = concat_ranges(1, extra_chunks)
        starts = np.repeat(spans.starts[long_spans], extra_chunks) + 8 * chunk_indices
        chunks = (
            u64_view[starts]
            & PREFIX_MASKS[
                np.minimum(np.repeat(spans.ends[long_spans], extra_chunks) - starts, 8)
            ]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_indices)), counts_to_offsets(extra_chunks)[:-1]
        )
        return hashes


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive hash of each sequence of word hashes defined by ``starts`` and ``lengths``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(np.max(lengths, initial=0)):
        combined = np.where(
            offset < lengths,
            mix64(combined ^ hashes.take(starts + offset, mode="clip")),
            combined,
        )
    return combined


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into slices of about ``slice_bytes``, keeping each value intact."""
    _, offsets = from_binary(values, np.uint8)
    slice_starts = np.flatnonzero(
        is_run_start((offsets[:-1] + 64 * np.arange(len(values))) // slice_bytes)
    )
    return (values[start:end] for start, end in pairwise([*slice_starts, len(values)]))


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters, as all operators expect."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of complete texts cleaned by :func:`sanitize_text`."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(map_slices, result_type)(sanitize_text(text))
