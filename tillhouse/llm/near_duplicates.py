"""Cluster near-duplicate texts using MinHash LSH, odd sketch filtering and verification on full shingle sets.

Buckets are never expanded into all their pairs:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each member of an LSH bucket is compared only with the bucket's pivot. This connects nearly all of a cluster
   of any size in linear time.
3. A bucket is complete if its non-pivot members now belong to one cluster. Otherwise, members outside its
   largest cluster are compared with all members in bounded tiles: first by sketch and then, for those that
   pass, by full shingle set. Each tile returns only the edges that merge clusters.

The resulting clusters match those from an all-pairs comparison within every bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    is_run_start,
    from_lists,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.clusters import clusters, find_component_roots
from tillhouse.llm.odd_sketch import MinHash
from tillhouse.llm.selection import filter_by_ids
from tillhouse.llm.text import sanitize_text
from tillhouse.llm.tiles import Tile, assign_tiles, map_tiles
from tillhouse.operators.joins import HotKeys, lookup
from tillhouse.storage.scratch import ScratchSpace, materialize, scratch_space

BLOCK_ROWS = 256


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum id) and ``kept`` for each row.

    Null texts and texts without words never match. Neither do rows with a null id, which are kept with a null
    component. Duplicate rows all get the same result. A shingle set is identified by its minimum id, so different
    sets with the same minimum id end up in one cluster. Shingles are compared by 64-bit hash. Only the ``doc_id``
    and ``text`` columns are read.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    with scratch_space(docs.sparkSession) as scratch:
        signatures = texts.select(
            "doc_id", minhash.signature("text").alias("signature")
        )
        flat_signatures = scratch.materialize(
            signatures.select("doc_id", "signature.*")
        )
        can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        signature_aggs = (
            F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        )
        by_fingerprint = flat_signatures.filter(can_match).groupBy("fingerprint")
        sets = scratch.materialize(
            by_fingerprint.agg(F.min("doc_id").alias("id"), *signature_aggs)
        )

        labels = _LinkSearch(texts, sets, minhash, scratch).clusters(block_rows)
        set_labels = sets.join(labels, "id", "left").select(
            "fingerprint", F.coalesce("component_id", "id").alias("least")
        )
        component = F.when(can_match, F.col("least")).otherwise(F.col("doc_id"))
        labelled = lookup(
            flat_signatures.select("doc_id", "n_shingles", "fingerprint"),
            set_labels,
            "fingerprint",
        )
        is_canonical = component.eqNullSafe(F.col("doc_id"))
        return materialize(
            labelled.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the minimum id in each cluster, with all columns. Rows sharing an id are deduplicated."""
    labelled = find_near_duplicates(docs, minhash).filter(F.col("doc_id").isNotNull())
    id_counts = labelled.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
    repeated_canonical_ids = duplicate_ids.filter("kept")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    versions = filter_by_ids(docs, repeated_canonical_ids, "left_semi").groupBy(
        "doc_id"
    )
    return unique_docs.union(
        versions.agg(F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")).select(
            "row.*"
        )
    )


class _LinkSearch:
    """Finds near-duplicate edges between distinct shingle ``sets``, each identified by a document ``id``."""

    def __init__(
        self, texts: DataFrame, sets: DataFrame, minhash: MinHash, scratch: ScratchSpace
    ):
        self._minhash, self._scratch = minhash, scratch
        buckets = sets.select("id", F.explode("bands").alias("bucket"))
        pivots = buckets.groupBy("bucket").agg(
            F.min("id").alias("pivot"), F.count("*").alias("size")
        )
        collisions = lookup(
            buckets, pivots.filter("size > 1").drop("size"), "bucket", "inner"
        )
        self._followers = scratch.materialize(collisions.filter("id != pivot"))

        # The remaining steps only need documents that share a bucket.
        ids = scratch.materialize(
            self._followers.select(
                F.explode(F.array("id", "pivot")).alias("doc_id")
            ).distinct()
        )
        self._texts = scratch.materialize(
            filter_by_ids(texts, ids, "left_semi").distinct()
        )
        signatures = sets.select(
            F.col("id").alias("doc_id"), "n_shingles", "sketch", "bands"
        )
        self._signatures = scratch.materialize(
            filter_by_ids(signatures, ids, "left_semi")
        )

    def clusters(self, block_rows: int) -> DataFrame:
        labels = clusters(self._pivot_links(), self._scratch)
        extra_edges = self._stray_links(labels, block_rows)
        return (
            labels
            if extra_edges.isEmpty()
            else clusters(labels.union(extra_edges), self._scratch)
        )

    def _pivot_links(self) -> DataFrame:
        pairs = self._scratch.materialize(
            self._followers.select("id", "pivot").distinct().toDF("left", "right")
        )
        sketches = _join_pair_details(pairs, self._signatures.drop("bands"))
        popcounts = F.zip_with(
            "left_sketch",
            "right_sketch",
            lambda left, right: F.bit_count(left.bitwiseXOR(right)),
        )
        hamming_distance = F.aggregate(
            popcounts, F.lit(0), lambda acc, count: acc + count
        )
        is_candidate = self._minhash.may_be_similar(
            hamming_distance, F.col("left_n_shingles"), F.col("right_n_shingles")
        )
        texts = _join_pair_details(
            self._scratch.materialize(
                sketches.filter(is_candidate).select("left", "right")
            ),
            self._texts,
        )
        # Materialize before filtering so the optimizer cannot push the Python UDF predicate into the join.
        is_similar = self._minhash.are_similar("left_text", "right_text").alias(
            "similar"
        )
        return (
            self._scratch.materialize(texts.select("left", "right", is_similar))
            .filter("similar")
            .drop("similar")
        )

    def _stray_links(self, labels: DataFrame, block_rows: int) -> DataFrame:
        cluster = F.coalesce("component_id", "id").alias("cluster")
        labelled = self._scratch.materialize(
            self._followers.join(labels, "id", "left").select("bucket", "id", cluster)
        )
        cluster_sizes = labelled.groupBy("bucket", "cluster").count()
        buckets = cluster_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "cluster"))["cluster"].alias("largest"),
            F.max("count").alias("n_passive"),
            (F.sum("count") - F.max("count")).alias("n_active"),
        )
        members = (
            lookup(labelled, buckets.filter("n_active > 0"), "bucket", "inner")
            .withColumn("is_active", F.col("cluster") != F.col("largest"))
            .drop("largest")
            .join(self._signatures.withColumnRenamed("doc_id", "id"), "id")
        )
        tiles = assign_tiles(members, block_rows)
        candidates = map_tiles(
            tiles,
            ["bucket"],
            partial(_find_candidate_members, self._minhash),
            tiles.schema.toDDL(),
        )
        with_texts = lookup(
            self._scratch.materialize(candidates),
            self._texts.toDF("id", "text"),
            "id",
            "inner",
        )
        edges = map_tiles(
            with_texts,
            ["bucket"],
            partial(_verify_candidates, self._minhash),
            "left bigint, right bigint",
        )
        return self._scratch.materialize(edges)


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both sides of the materialized pairs. Either join key may be heavily skewed."""
    joined = pairs
    for side in ("left", "right"):
        prefixed = details.toDF(
            side, *(f"{side}_{name}" for name in details.columns[1:])
        )
        joined = HotKeys(pairs, side).join(joined, prefixed, "inner")
    return joined


def _find_candidate_members(
    minhash: MinHash, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield members with a candidate match in their tile, so only their texts are fetched, once per tile."""
    is_candidate = np.zeros(len(batch), bool)
    for _, left, right in _generate_candidate_pairs(minhash, batch, tiles):
        is_candidate[left] = is_candidate[right] = True
    yield batch.filter(is_candidate)


def _verify_candidates(
    minhash: MinHash, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates on their full shingle sets and yield the minimal edges needed to merge matching clusters."""
    labels = batch["cluster"].to_numpy()
    for tile, left, right in _generate_candidate_pairs(minhash, batch, tiles):
        hashes, offsets = minhash.shingles(batch["text"][tile])
        left = left - tile.start
        right = right - tile.start
        sizes = np.diff(offsets)
        is_similar = minhash.reach_similarity(
            _count_shared_shingles(hashes, offsets, left, right),
            sizes[left],
            sizes[right],
        )
        cluster_ids, indices = np.unique(labels[tile], return_inverse=True)
        root_ids = cluster_ids[
            find_component_roots(
                len(cluster_ids), indices[left[is_similar]], indices[right[is_similar]]
            )
        ]
        yield pa.record_batch(
            {
                "left": cluster_ids[cluster_ids != root_ids],
                "right": root_ids[cluster_ids != root_ids],
            }
        )


def _generate_candidate_pairs(
    minhash: MinHash, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's cross-cluster pairs that pass the sketch filter, each only for its first shared band."""
    buckets, labels, sizes = (
        batch[name].to_numpy() for name in ("bucket", "cluster", "n_shingles")
    )
    sketches, bands = (
        from_lists(batch[name])[0].reshape(len(batch), -1)
        for name in ("sketch", "bands")
    )
    words = np.ascontiguousarray(sketches.T).view(np.uint64)
    for rows, columns in tiles:
        hamming_distances = np.bitwise_count(
            words[:, rows, None] ^ words[:, None, columns]
        ).sum(axis=0, dtype=np.int32)
        is_candidate = minhash.may_be_similar(
            hamming_distances, sizes[rows, None], sizes[columns]
        )
        is_candidate &= labels[rows, None] != labels[columns]
        left, right = np.nonzero(
            np.triu(is_candidate) if rows == columns else is_candidate
        )
        left = left + rows.start
        right = right + columns.start
        is_first_band = (
            bands[left, (bands[left] == bands[right]).argmax(axis=1)]
            == buckets[rows.start]
        )
        if is_first_band.any():
            yield slice(rows.start, columns.stop), left[is_first_band], right[
                is_first_band
            ]


def _count_shared_shingles(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size. Pairs are sorted by ``left``, so each left set's mask is built once."""
    distinct, shingles = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    run_starts = np.flatnonzero(is_run_start(left))
    intersection_sizes = []
    for left_index, right_indices in zip(
        left[run_starts], np.split(right, run_starts[1:]), strict=True
    ):
        in_left_set = np.zeros(len(distinct), bool)
        in_left_set[shingles[offsets[left_index] : offsets[left_index + 1]]] = True
        matches = in_left_set[
            shingles[concat_ranges(offsets[right_indices], sizes[right_indices])]
        ]
        intersection_sizes.append(
            np.add.reduceat(
                matches, counts_to_offsets(sizes[right_indices])[:-1], dtype=np.int64
            )
        )
    return np.concatenate(intersection_sizes)
