"""Globally ordered operations that avoid sending an entire table or key to a single task.

A window function over all rows, or over a hot key, runs in a single task. These operators instead
range-partition the rows into slices of roughly equal size. Each slice is processed independently, with the
state from preceding slices broadcast as one row per slice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import create_literal_df
from tillhouse.storage.scratch import materialize

_SLICE = "_slice"
_SALT = "_spread"


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort with a salt as tiebreaker, so that tied rows, even exact duplicates, can be split across partitions."""
    return (
        df.withColumn(_SALT, F.spark_partition_id())
        .orderBy(*order_by, _SALT)
        .drop(_SALT)
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the running total and grand total of each amount, as ``<name>`` and ``<name>_overall``.

    Running totals include the current row. ``order_by`` should leave no ties, and amounts must not be null.
    """
    sliced = _slice(df, order_by)
    sums = sliced.groupBy(_SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    slice_totals = sorted(sums.collect())
    prefix_sums = {
        name: list(accumulate((row[name] for row in slice_totals), initial=0))
        for name in amounts
    }
    offsets = [
        (row[_SLICE], *(prefix_sums[name][i] for name in amounts))
        for i, row in enumerate(slice_totals)
    ]

    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col(name) + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    grand_totals = {
        f"{name}_overall": F.lit(prefix_sums[name][-1]).cast(sums.schema[name].dataType)
        for name in amounts
    }
    offsets_df = F.broadcast(create_literal_df(df.sparkSession, offsets, sums.schema))
    return (
        sliced.join(offsets_df, _SLICE)
        .withColumns(running_totals | grand_totals)
        .drop(_SLICE)
    )


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest history entry for each row's key at or before the row's ``time_col``.

    ``history`` must have one entry per key and time; entries with a null key, time or value are ignored.
    Unmatched rows get null. Both inputs are unioned and sorted to avoid comparing each row with every entry.
    """
    entries = history.select(key, time_col, value_col).filter(
        F.col(key).isNotNull()
        & F.col(time_col).isNotNull()
        & F.col(value_col).isNotNull()
    )
    timeline = entries.unionByName(df, allowMissingColumns=True).withColumns(
        {"_is_row": F.col(value_col).isNull(), _SALT: F.spark_partition_id()}
    )
    sliced = _slice(timeline, [key, time_col, "_is_row", _SALT])

    last_entry = F.max(F.when(~F.col("_is_row"), F.struct(key, time_col, value_col)))
    last_entries = sliced.groupBy(_SLICE).agg(
        last_entry[key].alias(key), last_entry[value_col].alias("_inherited")
    )
    carry_forward, latest_entry = [], None
    for slice_id, *entry in sorted(last_entries.collect()):
        if latest_entry:
            carry_forward.append((slice_id, *latest_entry))
        if entry[0] is not None:
            latest_entry = entry

    window = Window.partitionBy(_SLICE, key).orderBy(time_col, "_is_row")
    forward_filled = F.last(value_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry_forward_df = F.broadcast(
        create_literal_df(df.sparkSession, carry_forward, last_entries.schema)
    )
    return (
        sliced.withColumn(value_col, forward_filled)
        .filter("_is_row")
        .join(carry_forward_df, [_SLICE, key], "left")
        .select(*df.columns, F.coalesce(value_col, "_inherited").alias(value_col))
    )


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Number consecutive ranges of the order; there are at most ``spark.sql.shuffle.partitions`` of them.

    Range bounds differ from one evaluation to the next, so the numbering is written down before it is used twice.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(_SLICE, F.spark_partition_id())
    )
