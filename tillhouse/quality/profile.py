"""Column profiling. Each column is scanned once, and only its distinct values are shuffled."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from tillhouse.functions.times import epoch_seconds
from tillhouse.session import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, min and max, even for an empty table.

    Min and max are computed on values for numbers, lengths for strings, and whole epoch seconds for timestamps.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    profiles_df = reduce(
        DataFrame.unionByName,
        (
            _profile_columns_of_type(df, dtype, columns)
            for dtype, columns in columns_by_type.items()
        ),
    )
    columns_df = create_literal_df(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return columns_df.join(profiles_df, "column_name", "left").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def _profile_columns_of_type(
    df: DataFrame, dtype: DataType, columns: list[str]
) -> DataFrame:
    """Unpivot columns of the same type and derive all statistics from their value counts."""
    counts_df = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    measure = F.length("value") if isinstance(dtype, StringType) else F.col("value")
    min_value = F.min(measure)
    max_value = F.max(measure)
    if isinstance(dtype, TimestampNTZType):
        min_value = F.floor(epoch_seconds(min_value))
        max_value = F.floor(epoch_seconds(max_value))
    return counts_df.groupBy(F.lit(columns)[F.col("place")].alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        min_value.cast("double").alias("min_value"),
        max_value.cast("double").alias("max_value"),
    )
