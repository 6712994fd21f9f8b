"""Compare incoming and stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_by_key(
    incoming: DataFrame, stored: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare rows on ``columns`` with null-safe equality, returning one row per key found on either side.

    The result has ``incoming_rows`` and ``stored_rows``; ``same_set``, true if both sides have the same distinct
    rows; and ``same_counts``, true if their duplicate counts also match. Rows are first aggregated on all
    compared columns, so a hot key's rows are never sent to a single task.
    """
    group_cols = list(dict.fromkeys([key, *columns]))
    combined = incoming.select(*group_cols, F.lit(True).alias("_incoming")).unionByName(
        stored.select(*group_cols, F.lit(False).alias("_incoming"))
    )
    incoming_count = F.col("_incoming_rows")
    stored_count = F.col("_stored_rows")
    return (
        combined.groupBy(*group_cols)
        .agg(
            F.count_if("_incoming").alias("_incoming_rows"),
            F.count_if(~F.col("_incoming")).alias("_stored_rows"),
        )
        .groupBy(key)
        .agg(
            F.sum(incoming_count).alias("incoming_rows"),
            F.sum(stored_count).alias("stored_rows"),
            F.every((incoming_count > 0) & (stored_count > 0)).alias("same_set"),
            F.every(incoming_count == stored_count).alias("same_counts"),
        )
    )
