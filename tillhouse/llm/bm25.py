"""A per-shard BM25 inverted index and the corpus-wide statistics that all shards use for scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    is_run_start,
    from_binary,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary,
)

# Document frequencies are counted in 2**SLOT_BITS hash slots, so memory use does not grow with the corpus.
SLOT_BITS = 20
# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75

# A posting is a term hash with its low bits replaced by the document index.
_DOCUMENT_BITS = 20
# A term is common if it occurs in at least 1/N of documents, so its dense row is at most N times its postings list.
_COMMON_TERM_DIVISOR = 16
_NUM_COUNTER_SLICES = 64
_NUM_COUNTERS = (1 << SLOT_BITS) + _NUM_COUNTER_SLICES

# Flattened term hashes and per-document offsets for a batch of documents.
Terms = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CorpusStatistics:
    """Inverse document frequency per hash slot (``rarity``) and mean document length in terms."""

    rarity: np.ndarray
    mean_length: float


def compute_corpus_statistics(
    docs: DataFrame, extract_terms: Callable[[pa.RecordBatch], Iterator[Terms]]
) -> CorpusStatistics:
    """Compute IDF and mean document length. Per-task counters are summed by slice; only the sums reach the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in batches:
            for hashes, offsets in extract_terms(batch):
                postings, _ = _build_postings(hashes, offsets)
                np.add.at(counters, _slots(postings), 1)
                counters[-2:] += len(offsets) - 1, len(hashes)
        yield _encode_nonempty_slices(counters)

    schema = "slice bigint, counters binary"
    slice_sums = (
        docs.mapInArrow(count_partition, schema)
        .repartition("slice")
        .mapInArrow(_sum_slices, schema)
    )
    counters = _sum_counters(slice_sums.toArrow().to_batches())
    doc_freqs, (num_docs, num_terms) = (
        counters[: 1 << SLOT_BITS],
        counters[-2:].tolist(),
    )
    idf = np.log((num_docs + 1) / (np.minimum(doc_freqs, num_docs) + 0.5))
    return CorpusStatistics(
        idf.astype(np.float16), max(num_terms, 1) / max(num_docs, 1)
    )


class Bm25Index:
    """Inverted index for one shard, queried with all the terms of one of its documents.

    The long postings lists of common terms are also stored as dense rows, as summing rows is much faster than scatter-add.
    """

    def __init__(self, terms: Terms, statistics: CorpusStatistics):
        hashes, offsets = terms
        postings, term_freqs = _build_postings(hashes, offsets)
        # Drop terms that occur in only one document, since they cannot match any other.
        is_term_start = is_run_start(postings >> _DOCUMENT_BITS)
        is_shared = ~(is_term_start & np.roll(is_term_start, -1))
        postings = postings[is_shared]
        term_freqs = term_freqs[is_shared]
        is_term_start = is_term_start[is_shared]

        self._size = len(offsets) - 1
        self._documents = (postings & ((1 << _DOCUMENT_BITS) - 1)).astype(
            np.min_scalar_type(self._size)
        )
        length_norm = K1 * (1 - B + B * np.diff(offsets) / statistics.mean_length)
        self._weights = (
            statistics.rarity[_slots(postings)]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._documents])
        )
        self._starts = np.flatnonzero(is_term_start)
        self._holders = np.diff(self._starts, append=len(postings))
        term_ids = np.cumsum(is_term_start) - 1
        self._terms_by_document = term_ids[np.argsort(self._documents, kind="stable")]
        self._document_offsets = counts_to_offsets(
            np.bincount(self._documents, minlength=self._size)
        )

        self._is_common = self._holders * _COMMON_TERM_DIVISOR >= self._size
        self._dense_row = np.cumsum(self._is_common) - 1
        self._dense = np.zeros((self._is_common.sum(), self._size), np.float32)
        is_common = self._is_common[term_ids]
        self._dense[
            self._dense_row[term_ids[is_common]], self._documents[is_common]
        ] = self._weights[is_common]

    def scores(self, doc_index: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard, using document ``doc_index`` as the query."""
        query_terms = self._terms_by_document[
            self._document_offsets[doc_index] : self._document_offsets[doc_index + 1]
        ]
        is_common = self._is_common[query_terms]
        common_terms = query_terms[is_common]
        rare_terms = query_terms[~is_common]
        posting_indices = concat_ranges(
            self._starts[rare_terms], self._holders[rare_terms]
        )
        sparse_scores = np.bincount(
            self._documents[posting_indices], self._weights[posting_indices], self._size
        )
        return sparse_scores + self._dense[self._dense_row[common_terms]].sum(axis=0)


def _build_postings(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct postings, sorted by term and then document, and their term frequencies."""
    pairs = np.sort(
        hashes >> _DOCUMENT_BITS << _DOCUMENT_BITS
        | offsets_to_parent_indices(offsets).view(np.uint64)
    )
    run_starts = np.flatnonzero(is_run_start(pairs))
    return pairs[run_starts], np.diff(run_starts, append=len(pairs))


def _slots(postings: np.ndarray) -> np.ndarray:
    return (postings >> (64 - SLOT_BITS)).view(np.int64)


def _encode_nonempty_slices(counters: np.ndarray) -> pa.RecordBatch:
    slices = counters.reshape(_NUM_COUNTER_SLICES, -1)
    nonempty_ids = np.flatnonzero(slices.any(axis=1))
    offsets = np.arange(len(nonempty_ids) + 1) * slices.shape[1]
    return pa.record_batch(
        {
            "slice": nonempty_ids,
            "counters": to_binary(slices[nonempty_ids].ravel(), offsets),
        }
    )


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    slice_sums = np.zeros(_NUM_COUNTERS, np.int64).reshape(_NUM_COUNTER_SLICES, -1)
    for batch in batches:
        counters = from_binary(batch["counters"], np.int64)[0].reshape(
            -1, slice_sums.shape[1]
        )
        for slice_id, row in zip(batch["slice"].to_pylist(), counters, strict=True):
            slice_sums[slice_id] += row
    return slice_sums.ravel()


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _encode_nonempty_slices(_sum_counters(batches))
