"""Shingling, MinHash LSH bands, and odd sketches for estimating high Jaccard similarities.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Samples
that two texts share cancel in the XOR of their bitmaps, so its population count measures only where they differ.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    is_run_start,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_lists,
    to_binary,
    to_lists,
    to_struct,
)
from tillhouse.llm.text import (
    WORD_BYTES,
    TextBuffer,
    map_texts,
    hash_sequences,
    iter_slices,
)

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    With the defaults, the LSH false negative rate is 3 in 100,000 at exactly 80% similarity and negligible at 85%.
    A candidate pair's sketches may differ by ``margin`` standard deviations more than those of a pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 512
    bands: int = 44
    band_samples: int = 7
    sketch_bits: int = 1024
    margin: float = 4.5

    def __post_init__(self) -> None:
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit into the samples, and sketch_bits must be a multiple of 64"
            )

    def signature(self, text: Column | str) -> Column:
        """Return the size, 128-bit ``fingerprint``, band keys and odd sketch of the text's shingle set."""
        return map_texts(self.signatures, text, _SIGNATURE_SCHEMA)

    def are_similar(self, left: Column | str, right: Column | str) -> Column:
        """Check whether the full shingle sets meet the similarity threshold. Both texts must contain words."""

        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(self._sets(left_texts), self._sets(right_texts), strict=True)
            sizes = [
                (len(np.intersect1d(*sets, assume_unique=True)), *map(len, sets))
                for sets in pairs
            ]
            return pa.array(self.reach_similarity(*np.array(sizes).T))

        return F.arrow_udf(verify_pairs, "boolean")(left, right)

    def reach_similarity(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def may_be_similar[T: (Column, np.ndarray)](
        self, hamming_distance: T, left_size: T, right_size: T
    ) -> T:
        """Check whether a pair could meet the similarity threshold, given its sketch distance and set sizes."""
        sizes_compatible = (100 * left_size >= self.percent * right_size) & (
            100 * right_size >= self.percent * left_size
        )
        return sizes_compatible & (hamming_distance <= self.most_differing_bits)

    def expected_differing_bits(self, similarity: float) -> float:
        """Return the expected sketch Hamming distance for a Jaccard similarity. Lower means more similar."""
        return (
            -self.sketch_bits
            / 2
            * math.expm1(-4 * self.samples * (1 - similarity) / self.sketch_bits)
        )

    @property
    def most_differing_bits(self) -> int:
        """The maximum Hamming distance whose estimated similarity is within the margin of the threshold."""
        similarity = self.percent / 100
        load = 8 * self.samples * (1 - similarity) / self.sketch_bits
        sampling_variance = similarity * (1 - similarity) / self.samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        min_similarity = similarity - self.margin * math.sqrt(
            sampling_variance + sketch_variance
        )
        return (
            math.ceil(self.expected_differing_bits(min_similarity))
            if min_similarity > 0
            else self.sketch_bits
        )

    def shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets.

        ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        texts = TextBuffer(pc.ascii_lower(column))
        words = texts.runs(WORD_BYTES)
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        lengths = np.repeat(np.minimum(word_counts, self.shingle_words), shingle_counts)
        hashes = hash_sequences(
            texts.hashes(words),
            concat_ranges(words.offsets[:-1], shingle_counts),
            lengths,
        )
        offsets = counts_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first_occurrence = is_run_start(hashes)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return (
            hashes[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )

    def signatures(self, column: pa.Array) -> pa.Array:
        hashes, offsets = self.shingles(column)
        samples = self._samples(hashes, offsets)
        banded = samples[:, : self.bands * self.band_samples].reshape(
            len(column), self.bands, -1
        )
        bit_indices = (samples % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(len(column))[:, None]
        parity = (
            np.bincount(
                bit_indices.ravel(), minlength=len(column) * self.sketch_bits
            ).astype(np.uint8)
            & 1
        )
        sums = np.column_stack(
            [
                reduce_lists(np.add, values, offsets)
                for values in (hashes, mix64(hashes))
            ]
        )
        return to_struct(
            n_shingles=np.diff(offsets),
            fingerprint=to_binary(sums.ravel(), 2 * np.arange(len(column) + 1)),
            bands=to_lists(banded.sum(axis=2)),
            sketch=to_lists(
                np.packbits(parity).view(np.uint64).reshape(len(column), -1)
            ),
        )

    def _samples(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and permutation, hash the permutation index with the minimum permuted shingle hash.

        The shingle hashes are already random, so multiplying by an odd number is a sufficient permutation.
        """
        salts = mix64(np.arange(self.samples))
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles = hashes.astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(offsets) - 1, self.samples), np.uint64)
        min_hashes[non_empty] = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in salts.astype(np.uint32) | 1
            ]
        ).T
        return mix64(min_hashes ^ salts)

    def _sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(column):
            encoded = chunk.dictionary_encode()
            hashes, offsets = self.shingles(encoded.dictionary)
            yield from (
                hashes[offsets[index] : offsets[index + 1]]
                for index in encoded.indices.to_pylist()
            )
