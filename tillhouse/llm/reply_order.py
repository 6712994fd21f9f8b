"""Compute the reading order of reply trees: a preorder traversal that visits replies from earliest to latest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tiles import iter_complete_groups
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_running_totals
from tillhouse.storage.scratch import ScratchSpace

# Conversations with up to this many messages are ordered in a single task, using only message IDs.
MAX_TASK_MESSAGES = 100_000


def compute_reading_order(
    replies: DataFrame, scratch: ScratchSpace, task_messages: int = MAX_TASK_MESSAGES
) -> DataFrame:
    """Return the zero-based ``position`` and ``depth`` of each ``message`` within its conversation.

    ``replies`` must be materialized. Its ``message`` IDs increase over time, ``parent`` is an earlier ID or null,
    and ``conversation`` is the ID of the root message, the only one without a parent. Conversations longer than
    ``task_messages`` are ordered with pointer-doubling joins, so they never have to fit in a single task.
    """
    exceeds_limit = F.col("message") - F.col("conversation") == task_messages
    oversized_keys = scratch.materialize(
        replies.filter(exceeds_limit).select("conversation")
    )
    if oversized_keys.isEmpty():
        return _order_within_partitions(replies)
    oversized_order = _order_by_pointer_doubling(
        scratch.materialize(
            lookup(replies, oversized_keys, "conversation", "left_semi")
        ),
        scratch,
    )
    return _order_within_partitions(
        lookup(replies, oversized_keys, "conversation", "left_anti")
    ).unionByName(oversized_order)


def compute_tree_positions(
    n_nodes: int, children: np.ndarray, parents: np.ndarray
) -> dict[str, list[int]]:
    """Return each node's preorder ``position`` and ``depth``. Child indices must ascend and exceed their parent's."""
    edges = list(zip(children.tolist(), parents.tolist(), strict=True))
    subtree_sizes, next_offsets, positions, depths = (
        [initial] * n_nodes for initial in (1, 1, 0, 0)
    )
    for child, parent in reversed(edges):
        subtree_sizes[parent] += subtree_sizes[child]
    for child, parent in edges:
        positions[child], depths[child] = (
            positions[parent] + next_offsets[parent],
            depths[parent] + 1,
        )
        next_offsets[parent] += subtree_sizes[child]
    return {"position": positions, "depth": depths}


def _order_within_partitions(replies: DataFrame) -> DataFrame:
    partitioned = replies.select("conversation", "message", "parent").repartition(
        "conversation"
    )
    return partitioned.sortWithinPartitions("message").mapInArrow(
        _traverse_reply_trees, "message bigint, position bigint, depth bigint"
    )


def _traverse_reply_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, _ in iter_complete_groups(batches, ["conversation"]):
        children = np.flatnonzero(batch["parent"].is_valid())
        parents = np.searchsorted(
            batch["message"].to_numpy(), batch["parent"].drop_null().to_numpy()
        )
        yield pa.record_batch(
            {
                "message": batch["message"],
                **compute_tree_positions(len(batch), children, parents),
            }
        )


def _order_by_pointer_doubling(replies: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each reply's depth and position: parent position + 1 + the subtree sizes of its earlier siblings."""
    with_sizes = replies.join(_compute_subtree_sizes(replies, scratch), "message")
    with_totals = add_running_totals(
        with_sizes, ["parent", "message"], {"sizes": F.col("size")}
    )
    offsets = scratch.materialize(
        with_totals.select(
            "message", "parent", (F.col("sizes") - F.col("size")).alias("ahead")
        )
    )
    first_child_offsets = offsets.groupBy("parent").agg(
        F.min("ahead").alias("ahead_of_eldest")
    )
    pointers = lookup(offsets, first_child_offsets, "parent").select(
        "message",
        F.col("parent").alias("ancestor"),
        F.coalesce(1 + F.col("ahead") - F.col("ahead_of_eldest"), F.lit(0)).alias(
            "position"
        ),
        F.col("parent").isNotNull().cast("bigint").alias("depth"),
    )
    while (
        not (pointers := scratch.materialize(pointers))
        .filter(F.col("ancestor").isNotNull())
        .isEmpty()
    ):
        ancestors = pointers.toDF(
            "ancestor", "further", "position_above", "depth_above"
        )
        sums = (
            (F.col(name) + F.zeroifnull(f"{name}_above")).alias(name)
            for name in ("position", "depth")
        )
        pointers = lookup(pointers, ancestors, "ancestor").select(
            "message", F.col("further").alias("ancestor"), *sums
        )
    return pointers.drop("ancestor")


def _compute_subtree_sizes(replies: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute subtree sizes by pointer doubling.

    After k iterations, ``ancestor`` is 2**k levels up and ``size`` counts the nodes fewer than 2**k levels down.
    """
    pointers = replies.select(
        "message",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("size"),
    )
    while not pointers.filter(F.col("ancestor").isNotNull()).isEmpty():
        descendant_sizes = pointers.groupBy(F.col("ancestor").alias("message")).agg(
            F.sum("size").alias("below")
        )
        doubled = lookup(
            pointers,
            pointers.select("message", "ancestor").toDF("ancestor", "further"),
            "ancestor",
        )
        size = F.col("size") + F.zeroifnull("below")
        updated = doubled.join(descendant_sizes, "message", "left").select(
            "message", "further", size
        )
        pointers = scratch.materialize(updated.toDF(*pointers.columns))
    return pointers.drop("ancestor")
