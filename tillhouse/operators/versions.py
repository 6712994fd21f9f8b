"""Deduplication of record versions delivered by successive runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_precedence() -> Column:
    """Return the sort key for record versions: source update time (nulls lowest), then arrival order."""
    return F.struct("updated_at", "record_no")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], precedence: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` per key, plus any ``extra_aggs`` over all rows for that key.

    Partial aggregation reduces each task's rows before the shuffle, so keys with many versions do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), precedence).alias("_winner"), *extra_aggs
    )
    return grouped_df.select(*keys, "_winner.*", *grouped_df.columns[len(keys) + 1 :])


def get_latest_records(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest record for each non-null id. A late-arriving older version does not override a newer one."""
    return deduplicate_by_key(
        df.filter(F.col("id").isNotNull()), ["id"], version_precedence(), *extra_aggs
    )
