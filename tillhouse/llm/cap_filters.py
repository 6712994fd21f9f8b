"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold. Each direction
concatenates one codeword from each of a few small random codebooks. A vector's inner product with any direction
is a sum of precomputed per-block products, so its matching filters can be enumerated without scanning the rest.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges

NUM_BLOCKS = 3
# Scale the filter count with the number of vectors, so unrelated vectors rarely collide at any table size.
FILTERS_PER_VECTOR = 256
_MIN_CODEWORDS = 16
_MIN_DENSE_CODEWORDS = 256
# Low-dimensional vectors are embedded in this many dimensions per block, so codewords are nearly orthogonal.
_MIN_BLOCK_WIDTH = 16


@dataclass(frozen=True)
class ProductCode:
    """A random product code defining ``words ** NUM_BLOCKS`` filters for vectors of any fixed dimension.

    The caps are sized so that a random vector falls in one cap on average. That would leave many vectors in
    none, or only near the boundary of one. A vector's threshold is therefore lowered, where necessary, to ``slack``
    below its best inner product, measured in standard deviations of the inner product with a random direction.
    """

    words: int
    slack: float
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, reach: float, seed: int
    ) -> "ProductCode":
        """Create a code sized for ``num_vectors``, with slack of ``reach`` times the Euclidean distance at ``min_cosine``.

        A large code has many directions close to a vector's best one, and needs less slack for the same recall.
        """
        num_codewords = max(
            _MIN_CODEWORDS,
            math.ceil((FILTERS_PER_VECTOR * num_vectors) ** (1 / NUM_BLOCKS)),
        )
        density = math.sqrt(max(1, math.log(num_codewords, _MIN_DENSE_CODEWORDS)))
        return cls(num_codewords, reach * math.sqrt(2 - 2 * min_cosine) / density, seed)

    def code_words(self, dimensions: int) -> np.ndarray:
        """Generate codebooks of shape (block, codeword, dimension). A random rotation gives each block its own subspace."""
        rng = np.random.default_rng([self.seed, dimensions])
        width = _block_width(dimensions)
        codebooks = rng.normal(size=(NUM_BLOCKS, self.words, width))
        codebooks /= np.linalg.norm(codebooks, axis=2, keepdims=True) * math.sqrt(
            NUM_BLOCKS
        )
        rotation, _ = np.linalg.qr(rng.normal(size=(NUM_BLOCKS * width, dimensions)))
        return codebooks @ rotation.reshape(NUM_BLOCKS, width, dimensions)

    def thresholds(self, best_scores: np.ndarray, dimensions: int) -> np.ndarray:
        """Return each vector's inner product threshold, given its inner product with its best filter."""
        std_dev = (NUM_BLOCKS * _block_width(dimensions)) ** -0.5
        base_threshold = -NormalDist(0, std_dev).inv_cdf(self.words**-NUM_BLOCKS)
        return np.minimum(base_threshold, best_scores - self.slack * std_dev - 1e-9)

    def decode(
        self, unit_vectors: np.ndarray, codebooks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of all filters that each unit vector passes, with per-vector offsets.

        A codeword prefix is pruned once even the best codewords of the remaining blocks cannot reach
        the threshold, so the cost scales with the output size.
        """
        scores = unit_vectors @ codebooks.mT
        order = np.argsort(-scores, axis=2)
        sorted_scores = np.take_along_axis(scores, order, axis=2)
        best_scores = sorted_scores[:, :, 0].sum(axis=0)
        vector_ids = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        margins = best_scores - self.thresholds(best_scores, unit_vectors.shape[1])
        for codeword_ids, score_gaps in zip(
            order, sorted_scores[:, :, :1] - sorted_scores, strict=True
        ):
            max_candidates = np.count_nonzero(score_gaps.min(axis=0) <= margins.max())
            counts = np.count_nonzero(
                score_gaps[vector_ids, :max_candidates] <= margins[:, None], axis=1
            )
            vector_ids = np.repeat(vector_ids, counts)
            ranks = concat_ranges(0, counts)
            filter_ids = (
                np.repeat(filter_ids, counts) * self.words
                + codeword_ids[vector_ids, ranks]
            )
            margins = np.repeat(margins, counts) - score_gaps[vector_ids, ranks]
        return filter_ids, counts_to_offsets(
            np.bincount(vector_ids, minlength=len(unit_vectors))
        )


def _block_width(dimensions: int) -> int:
    return max(_MIN_BLOCK_WIDTH, math.ceil(dimensions / NUM_BLOCKS))
