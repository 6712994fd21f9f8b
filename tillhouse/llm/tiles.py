"""Pairwise comparison within buckets, using bounded-size tiles to spread skewed buckets across many tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import is_run_start

# Row ranges of a tile's two blocks within a batch. They are equal when a block is compared with itself.
Tile = tuple[slice, slice]


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate members into tiles so that each active member is paired exactly once with every other in its bucket.

    ``members`` needs ``id``, ``is_active`` and the per-bucket counts ``n_active`` and ``n_passive``. Active and
    passive members are hash-partitioned by id into separate blocks of about ``block_rows`` rows, and a tile is a
    pair of blocks. Passive members are never paired with each other.
    """
    active_blocks = F.ceil(F.col("n_active") / block_rows)
    passive_blocks = F.ceil(F.col("n_passive") / block_rows)
    is_active = F.col("is_active")
    id_hash = F.xxhash64("id")
    block = F.when(is_active, F.pmod(id_hash, active_blocks)).otherwise(
        active_blocks + F.pmod(id_hash, passive_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0), active_blocks + F.when(is_active, passive_blocks).otherwise(0) - 1
    )
    return (
        members.withColumns({"block": block, "partner": F.explode(partner_blocks)})
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner", "is_active", "n_active", "n_passive")
    )


def map_tiles(
    tiled_df: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch, list[Tile]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles. ``bucket_cols`` must be integer columns."""
    tile_keys = [*bucket_cols, "low_block", "high_block"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_complete_groups(batches, tile_keys):
            yield from compare(batch, list(_iter_tiles(batch, offsets)))

    return (
        tiled_df.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "block")
        .mapInArrow(compare_partition, schema)
    )


def iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group spans two batches, and yield each batch with its group offsets."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            np.any([is_run_start(batch[key].to_numpy()) for key in keys], axis=0)
        )
        pending = [batch.slice(starts[-1])]
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _iter_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Tile]:
    block, low, high = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    for start, end in pairwise(offsets.tolist()):
        if low[start] == high[start]:
            yield slice(start, end), slice(start, end)
        elif block[start] != block[end - 1]:
            split = start + int(np.searchsorted(block[start:end], high[start]))
            yield slice(start, split), slice(split, end)
