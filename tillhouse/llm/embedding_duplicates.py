"""Cluster near-duplicate embeddings: assign spherical-cap filters, join on them, and verify candidate pairs.

Only hashes are shuffled to find shared filters, and only the distinct vectors in those filters are fetched.
Similar vectors share many filters, so a filter is skipped if all its vectors already co-occur in one larger
filter. The rest are compared in bounded tiles. Each tile emits a link count and a spanning edge per vector
instead of every pair. Counting all links in a dense cluster is quadratic, but the work is spread across tasks.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import from_lists, concat_ranges
from tillhouse.llm.cap_filters import ProductCode
from tillhouse.llm.clusters import clusters, find_component_roots
from tillhouse.llm.tiles import Tile, assign_tiles, map_tiles
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import ScratchSpace, materialize, scratch_space

BLOCK_ROWS = 512
_DOT_PRODUCT_BATCH_SIZE = 1 << 17


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    reach: float = 1.25,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the cluster's minimum id) and ``kept`` for every row.

    Two rows are linked if they have the same ``label`` and their ``embedding`` vectors have the same length and a
    double-precision cosine similarity of at least ``min_cosine``. There are no false positives. With the default
    ``reach``, recall is over 99% at the threshold and higher for closer pairs. The filter lists grow quickly
    with ``reach`` and with the angle, so this method is intended for thresholds of about 0.9 and above.

    Rows are never linked if the id or label is null, or if the vector is null, empty, zero or contains a null or
    non-finite value. A row with a null id is kept and has a null component. Duplicate rows count as one vector.
    Vectors are identified by their minimum id, so distinct vectors with the same minimum id have their links
    combined. Other columns are not read.
    """
    input_df = embeddings.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    hashed_df = input_df.withColumn(
        "content", F.when(_is_valid_embedding(), _content_hash())
    )
    with scratch_space(embeddings.sparkSession) as scratch:
        content_keys = scratch.materialize(hashed_df.select("vec_id", "content"))
        content_groups = content_keys.dropna().distinct().groupBy("content")
        copy_counts = scratch.materialize(
            content_groups.agg(
                F.min("vec_id").alias("id"), F.count("*").alias("copies")
            )
        )
        valid_df = hashed_df.filter(_is_valid_embedding()).withColumn(
            "handle", F.col("content.high")
        )
        code = ProductCode.sized_for(content_keys.count(), min_cosine, reach, seed)
        candidate_filters = scratch.materialize(
            _meetings(_find_shared_filters(valid_df, code, scratch))
        )

        candidate_handles = scratch.materialize(
            candidate_filters.select("handle").distinct()
        )
        candidate_vectors = lookup(
            valid_df.select("handle", "content", "embedding"),
            candidate_handles,
            "handle",
            "left_semi",
        )
        candidates = (
            candidate_vectors.dropDuplicates(["content"])
            .join(copy_counts, "content")
            .join(candidate_filters, "handle")
        )
        total_links = F.sum("links").alias("links")
        edges = scratch.materialize(
            _find_links_by_tile(candidates, min_cosine, block_rows)
            .groupBy("id", "root")
            .agg(total_links)
        )
        link_counts = edges.groupBy("id").agg(total_links)
        components_by_content = (
            copy_counts.join(link_counts, "id", "left")
            .join(clusters(edges.select("id", "root"), scratch), "id", "left")
            .select(
                "content",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"),
            )
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            lookup(content_keys, components_by_content, "content").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def _find_shared_filters(
    vectors: DataFrame, code: ProductCode, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``filters`` that each ``handle`` shares with other rows, sorted by descending filter size."""
    scoped_df = vectors.select(
        "handle", F.xxhash64("label", F.size("embedding")).alias("scope"), "embedding"
    )
    decoded_df = scratch.materialize(
        scoped_df.mapInArrow(
            partial(_decode_filters, code), "handle bigint, filters array<bigint>"
        )
    )
    postings = decoded_df.select("handle", F.explode("filters").alias("filter"))
    filter_sizes = scratch.materialize(
        postings.groupBy("filter").count().filter(F.col("count") > 1)
    )
    sorted_filters = F.sort_array(
        F.collect_set(F.struct("count", "filter")), asc=False
    )["filter"].alias("filters")
    return scratch.materialize(
        lookup(postings, filter_sizes, "filter", "inner")
        .groupBy("handle")
        .agg(sorted_filters)
    )


def _meetings(shared_filters: DataFrame) -> DataFrame:
    """Return the (``handle``, ``filter``) rows that may yield new candidate pairs, with their ``earlier`` filters.

    A vector's primary filter is its largest one. Vectors with the same primary filter are compared there and
    need no other filter.
    """
    postings = shared_filters.select(
        "handle", "filters", F.posexplode("filters").alias("rank", "filter")
    )
    primary_filter = F.col("filters")[0]
    is_needed = (F.min(primary_filter) != F.max(primary_filter)) | (F.min("rank") == 0)
    filter_stats = postings.groupBy("filter").agg(
        F.count("*").alias("n_active"), is_needed.alias("is_needed")
    )
    needed_filters = filter_stats.filter("is_needed AND n_active > 1").drop("is_needed")
    earlier_filters = F.slice("filters", 1, F.col("rank")).alias("earlier")
    return lookup(
        postings.select("handle", "filter", earlier_filters),
        needed_filters,
        "filter",
        "inner",
    )


def _decode_filters(
    code: ProductCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's filter keys, XORed with its scope so they only match within a label and dimension."""
    get_code_words = lru_cache(4)(code.code_words)
    chunk_size = max(1, _DOT_PRODUCT_BATCH_SIZE // code.words)
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            dim_batch = batch.filter(dims == dim)
            for chunk in (
                dim_batch.slice(start, chunk_size)
                for start in range(0, len(dim_batch), chunk_size)
            ):
                vectors = _rescale_vectors(
                    from_lists(chunk["embedding"])[0].reshape(len(chunk), dim)
                )
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                filters, offsets = code.decode(unit_vectors, get_code_words(dim))
                filter_keys = filters ^ np.repeat(
                    chunk["scope"].to_numpy(), np.diff(offsets)
                )
                yield pa.record_batch(
                    {
                        "handle": chunk["handle"],
                        "filters": pa.ListArray.from_arrays(offsets, filter_keys),
                    }
                )


def _find_links_by_tile(
    candidates: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    bucket_columns = ["filter", "dimensions"]
    candidates = candidates.drop("handle", "content").withColumns(
        {
            "dimensions": F.size("embedding"),
            "is_active": F.lit(True),
            "n_passive": F.lit(0),
        }
    )
    verify = partial(_verify_candidates, min_cosine)
    return map_tiles(
        assign_tiles(candidates, block_rows),
        bucket_columns,
        verify,
        "id bigint, root bigint, links bigint",
    )


def _verify_candidates(
    min_cosine: float, batch: pa.RecordBatch, tiles: list[Tile]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each tile and yield each linked vector's link count and local component root."""
    ids, copy_counts = (batch[name].to_numpy() for name in ("id", "copies"))
    values, offsets = from_lists(batch["embedding"])
    earlier_filters = from_lists(batch["earlier"])
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for rows, columns in tiles:
        tile = slice(rows.start, columns.stop)
        tile_size = tile.stop - tile.start
        column_offset = columns.start - tile.start
        vectors = _rescale_vectors(
            values[offsets[tile.start] : offsets[tile.stop]].reshape(tile_size, -1)
        )
        is_match = (
            _cosine_similarities(
                vectors[: rows.stop - tile.start], vectors[column_offset:]
            )
            >= min_cosine
        )
        left, right = np.nonzero(np.triu(is_match, 1) if rows == columns else is_match)
        if len(left):
            right += column_offset
            is_new_pair = ~_shares_earlier_filter(
                *earlier_filters, left + tile.start, right + tile.start
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
            np.add.at(
                link_counts[tile],
                np.concatenate([left, right]),
                copy_counts[tile][np.concatenate([right, left])],
            )
            roots[tile] = tile.start + find_component_roots(tile_size, left, right)
    has_links = link_counts > 0
    yield pa.record_batch(
        {
            "id": ids[has_links],
            "root": ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale exactly by powers of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )


def _shares_earlier_filter(
    earlier_filters: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Flag pairs that share an earlier filter, so each pair is counted only once, in its first shared filter."""
    members, member_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    filter_counts = offsets[members + 1] - offsets[members]
    filters, filter_indices = np.unique(
        earlier_filters[concat_ranges(offsets[members], filter_counts)],
        return_inverse=True,
    )
    membership = np.zeros((len(members), len(filters)), np.float32)
    membership[np.repeat(np.arange(len(members)), filter_counts), filter_indices] = 1
    return (membership @ membership.T)[
        member_indices[: len(left)], member_indices[len(left) :]
    ] > 0
