"""Cluster duplicate pairs into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import ScratchSpace

# Target number of edges that each task contracts in memory.
EDGES_PER_BLOCK = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def clusters(
    edges: DataFrame, scratch: ScratchSpace, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``id`` in a materialized two-column edge list to its cluster's minimum id, ``component_id``.

    The minimum id itself gets no row. Each bounded block of edges is first contracted to star graphs, which
    removes most edges in dense clusters. Stars from multiple blocks are then merged with distributed joins.
    """
    n_blocks = max(1, math.ceil(edges.count() / edges_per_block))
    star_edges = edges.repartition(n_blocks).mapInArrow(
        _contract_edges, "id bigint, component_id bigint"
    )
    return (
        scratch.materialize(star_edges)
        if n_blocks == 1
        else connected_components(star_edges).toDF(*star_edges.columns)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if edge_arrays:
        ids, node_indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        root_ids = ids[
            find_component_roots(len(ids), node_indices[::2], node_indices[1::2])
        ]
        yield pa.record_batch(
            {"id": ids[ids != root_ids], "component_id": root_ids[ids != root_ids]}
        )
