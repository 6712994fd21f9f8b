"""BIO (begin, inside, outside) tagging of secrets with a conditional random field.

A token is an alphanumeric run or any other single non-whitespace character, so a key with dashes spans several
tokens. Features cover the token's shape, the surrounding words and shapes, and the type of document.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    reduce_lists,
)
from tillhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tillhouse.llm.secret_examples import TrainingExample
from tillhouse.llm.text import (
    CONTINUATION_BYTES,
    PREFIX_MASKS,
    LETTERS_AND_DIGITS,
    WORD_BYTES,
    TextBuffer,
    byte_class,
)

FEATURE_BITS = 16
# Context windows for the word and shape features, as offsets from the current token.
WORD_CONTEXT = (-4, -3, -2, -1, 0, 1)
SHAPE_CONTEXT = (-2, -1, 0, 1, 2)
# Keywords that mark a text or identifier as credential-related.
_CREDENTIAL_WORD = re.compile(b"pass|pwd|secret|token|credential|auth|key")
# A keyword at least this many tokens or chunks back is treated as absent.
_FAR_TOKENS, _FAR_CHUNKS = 8, 3

# One bit per byte class: lowercase, uppercase, digit, non-ASCII, punctuation and non-hex letter.
_BYTE_CLASSES = (
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    r"[\x80-\xFF]",
    r"[!-/:-@\[-`{-~]",
    "[g-zG-Z]",
)
_BYTE_CLASS_BITS = bytes(
    sum(flag << bit for bit, flag in enumerate(flags))
    for flags in zip(*map(byte_class, _BYTE_CLASSES))
)
_CASE_OR_DIGIT, _SIGN = 0b110, 0b10000
# Lengths and counts are bucketed at these boundaries.
_BUCKET_BY_COUNT = np.searchsorted(
    [1, 2, 3, 5, 8, 12, 16, 20, 28, 40], np.arange(41), side="right"
).astype(np.uint64)
_HEX_PREFIX = int.from_bytes(b"0x", "little")
_BATCH_SIZE = 500


class Tokens:
    """Token spans and CRF features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._lowered = pc.ascii_lower(texts)
        self.texts = TextBuffer(texts)
        is_non_space = self.texts.mark(WORD_BYTES)
        is_alnum = self.texts.mark(LETTERS_AND_DIGITS)
        continues_token = is_alnum[:-1] & is_alnum[1:]
        starts = np.flatnonzero(is_non_space & ~np.append(False, continues_token))
        self.spans = self.texts.spans(
            starts, np.flatnonzero(is_non_space[:-1] & ~continues_token) + 1
        )
        self.owners = offsets_to_parent_indices(self.spans.offsets)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of hashed feature indices per feature template."""
        for template_id, values in enumerate(self._templates()):
            yield (
                (values + template_id) * (mix64(np.array([template_id])) | 1)
                >> (64 - FEATURE_BITS)
            ).view(np.int64)

    def _templates(self) -> Iterator[np.ndarray]:
        starts, ends, _ = self.spans
        class_bits = np.frombuffer(self.texts.raw.translate(_BYTE_CLASS_BITS), np.uint8)
        # Case and digit transitions are frequent in random strings but rare in natural words.
        transitions = np.flatnonzero(
            (class_bits[1:] ^ class_bits[:-1]) & _CASE_OR_DIGIT
        )
        transitions = np.bincount(
            np.searchsorted(ends, transitions, side="right"), minlength=len(starts) + 1
        )[:-1]
        class_bits = np.bitwise_or.reduceat(class_bits, starts)
        follows_space = starts != np.append(-1, ends[:-1])
        shapes = (
            _encode_shapes(class_bits, ends - starts, transitions) * 2 + follows_space
        )

        # A chunk is a whitespace-delimited run of tokens. Every token gets its chunk's shape as a feature.
        chunk_starts = np.flatnonzero(follows_space)
        chunk_ids = np.cumsum(follows_space) - 1
        chunk_totals = (
            np.add.reduceat(values, chunk_starts)
            for values in (ends - starts, transitions)
        )
        chunk_shapes = _encode_shapes(
            np.bitwise_or.reduceat(class_bits, chunk_starts), *chunk_totals
        )[chunk_ids]

        is_punct = (class_bits == _SIGN).astype(np.int64)
        is_code = 5 * reduce_lists(np.add, is_punct, self.spans.offsets) > np.diff(
            self.spans.offsets
        )
        lowered = TextBuffer(self._lowered)
        keyword_indices = np.searchsorted(
            ends, [match.end() for match in _CREDENTIAL_WORD.finditer(lowered.raw)]
        )
        has_keyword = (
            np.bincount(self.owners[keyword_indices], minlength=len(lowered)) > 0
        )
        doc_types = (2 * is_code + has_keyword).astype(np.uint64)[self.owners]

        word_hashes = lowered.hashes(self.spans) + follows_space * is_punct.view(
            np.uint64
        )
        yield from (
            self._neighbours(word_hashes, distance) for distance in WORD_CONTEXT
        )
        yield from (self._neighbours(shapes, distance) for distance in SHAPE_CONTEXT)
        yield from (
            chunk_shapes,
            chunk_shapes >> 8,
            chunk_shapes & 0xFF,
            shapes >> 9,
            shapes & 0x1F,
            (chunk_shapes >> 8) * 4 + doc_types,
        )
        yield word_hashes * GOLDEN_GAMMA + (self._neighbours(shapes, 1) & 1)
        # The last word before a chunk is often its key name, regardless of how many tokens the chunk has.
        last_word = np.maximum.accumulate(
            np.where(is_punct, self.spans.offsets[self.owners], np.arange(len(starts)))
        )
        yield self._neighbours(word_hashes[last_word], -1)[chunk_starts][chunk_ids]
        yield (self._neighbours(shapes, -1) >> 9) * GOLDEN_GAMMA + (
            chunk_shapes & 0xF
        ) * 2 + follows_space
        yield ((lowered.eight_bytes()[starts] & PREFIX_MASKS[2]) == _HEX_PREFIX).astype(
            np.uint64
        )
        # The last line of a PEM key may be short, but it sits between a random-looking line and the dashed footer.
        prev_transitions = self._neighbours(chunk_shapes, -1)[chunk_starts] & 0xF
        next_class_bits = (
            self._neighbours(chunk_shapes, 1)[np.roll(follows_space, -1)] >> 8
        )
        yield (prev_transitions * GOLDEN_GAMMA + next_class_bits)[chunk_ids]
        # A short random string is a password after an identifier such as "dbPassword", but harmless elsewhere.
        yield self._distance_from(
            keyword_indices, np.arange(len(starts)), _FAR_TOKENS
        ) * GOLDEN_GAMMA + (shapes >> 9)
        yield self._distance_from(
            keyword_indices, chunk_ids, _FAR_CHUNKS
        ) * GOLDEN_GAMMA + (chunk_shapes & 0xFF)

    def _distance_from(
        self, anchor_indices: np.ndarray, positions: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Return each token's distance in ``positions`` from the latest anchor in its text, capped at ``max_distance``."""
        last_anchor = np.full(len(positions), -1)
        last_anchor[anchor_indices] = anchor_indices
        np.maximum.accumulate(last_anchor, out=last_anchor)
        distances = np.where(
            last_anchor >= self.spans.offsets[self.owners],
            positions - positions[last_anchor],
            max_distance,
        )
        return np.minimum(distances, max_distance).view(np.uint64)

    def _neighbours(self, values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value ``distance`` tokens away from each token, padding with 1 at text boundaries."""
        offsets = self.spans.offsets
        pad_counts = np.minimum(np.diff(offsets), abs(distance))
        shifted = np.roll(values, -distance)
        shifted[
            concat_ranges(
                offsets[:-1] if distance < 0 else offsets[1:] - pad_counts, pad_counts
            )
        ] = 1
        return shifted


def train_tagger(
    examples: Sequence[TrainingExample],
    epochs: int = 4,
    lr: float = 0.15,
    penalty: float = 0.02,
) -> Crf:
    """Train the tagger on texts with labelled secret spans."""
    non_blank = (example for example in examples if example.text.strip())
    batches = [_encode_examples(batch) for batch in batched(non_blank, _BATCH_SIZE)]
    return fit_crf(batches, 1 << FEATURE_BITS, epochs, lr, penalty)


def predict_spans(tagger: Crf, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
    """Return ``(text_index, start, end)`` for each predicted secret, in code points with ``end`` exclusive."""
    tokens = Tokens(texts)
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.spans.offsets)
    secret_idx = np.flatnonzero(tags != OUTSIDE)
    is_start = (
        (tags[secret_idx] == BEGIN)
        | (np.diff(secret_idx, prepend=-2) > 1)
        | np.isin(secret_idx, tokens.spans.offsets)
    )
    first_idx = secret_idx[is_start]
    last_idx = secret_idx[np.roll(is_start, -1)]
    text_idx = tokens.owners[first_idx]
    byte_offsets = np.array(
        [
            tokens.texts.offsets[text_idx],
            tokens.spans.starts[first_idx],
            tokens.spans.ends[last_idx],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(tokens.texts.mark(CONTINUATION_BYTES)), byte_offsets
    )
    return zip(
        text_idx.tolist(),
        (starts - text_starts).tolist(),
        (ends - text_starts).tolist(),
        strict=True,
    )


def _encode_shapes(
    class_bits: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pack the byte classes (bits 8 and up), length bucket (bits 4-7) and transition count bucket (bits 0-3)."""
    length_buckets, transition_buckets = (
        _BUCKET_BY_COUNT.take(counts, mode="clip") for counts in (lengths, transitions)
    )
    return class_bits.astype(np.uint64) << 8 | length_buckets << 4 | transition_buckets


def _encode_examples(
    examples: Sequence[TrainingExample],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = Tokens(pa.array([example.text for example in examples]))
    tags = np.zeros(len(tokens.owners), np.intp)
    for text_start, (text, secrets) in zip(tokens.texts.offsets, examples):
        for start, end in sorted(secrets, reverse=True):
            first_idx = np.searchsorted(
                tokens.spans.ends, text_start + len(text[:start].encode()), side="right"
            )
            tags[
                first_idx : np.searchsorted(
                    tokens.spans.starts, text_start + len(text[:end].encode())
                )
            ] = INSIDE
            tags[first_idx] = BEGIN
    return np.array(list(tokens.features()), np.uint16), tags, tokens.spans.offsets
