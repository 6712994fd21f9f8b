"""Distribution drift between a staged batch and the stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.operators.ordering import add_running_totals
from tillhouse.session import create_literal_df
from tillhouse.storage.scratch import materialize

_SIDES = ("stored", "staged")


def compute_distribution_drift(
    stored_df: DataFrame, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute, per ``column_name``, each side's null rate and the exact ``distance`` between non-null distributions.

    Numeric columns use the Kolmogorov-Smirnov distance and all others use the total variation distance. Both range
    from 0 to 1. The null rate is null for an empty table, and the distance is null if either side has no values.
    Each table is scanned once and aggregated to value counts, so skewed values add no extra cost.
    """
    counts_df = materialize(_count_values(stored_df, staged_df, columns))
    is_null = F.col("value").isNull()
    null_rates = (
        F.try_divide(F.sum(F.col(side) * is_null.cast("int")), F.sum(side))
        for side in _SIDES
    )
    null_rates_df = (
        counts_df.groupBy("column_name")
        .agg(*null_rates)
        .toDF("column_name", *(f"{side}_null_share" for side in _SIDES))
    )
    numeric_columns = [
        name
        for name in columns
        if isinstance(stored_df.schema[name].dataType, NumericType)
    ]
    columns_df = create_literal_df(
        stored_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    distances_df = _compute_distances(counts_df.filter(~is_null), numeric_columns)
    return columns_df.join(null_rates_df, "column_name", "left").join(
        distances_df, "column_name", "left"
    )


def _count_values(
    stored_df: DataFrame, staged_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each column's values on both sides.

    ``value`` is a struct with only the source column's field set, which preserves its type and sort order.
    """

    def to_name_value_struct(name: str) -> Column:
        value = F.struct(
            *(
                F.when(F.lit(other == name), F.col(other)).alias(other)
                for other in columns
            )
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col(name).isNotNull(), value).alias("value"),
        )

    def unpivot(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.inline(F.array(*map(to_name_value_struct, columns))),
            F.lit(side).alias("side"),
        )

    unpivoted_df = unpivot(stored_df, "stored").union(unpivot(staged_df, "staged"))
    return unpivoted_df.groupBy("column_name", "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )


def _compute_distances(counts_df: DataFrame, numeric_columns: list[str]) -> DataFrame:
    """Compute each column's distribution distance using one running total shared by all columns.

    The unpartitioned window and the broadcast hold only one row per column.
    """
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_all") for side in _SIDES)
    )
    end_offsets = {
        f"{side}_end": F.sum(f"{side}_all").over(Window.orderBy("column_name"))
        for side in _SIDES
    }
    cumulative_df = add_running_totals(
        counts_df,
        ["column_name", "value"],
        {f"{side}_so_far": F.col(side) for side in _SIDES},
    )

    def abs_proportion_diff(stored_count: Column, staged_count: Column) -> Column:
        return F.abs(
            F.try_divide(stored_count, "stored_all")
            - F.try_divide(staged_count, "staged_all")
        )

    tail_diff = abs_proportion_diff(
        *(F.col(f"{side}_end") - F.col(f"{side}_so_far") for side in _SIDES)
    )
    total_variation = F.round(F.sum(abs_proportion_diff(*map(F.col, _SIDES))) / 2, 12)
    distance = F.when(
        F.col("column_name").isin(numeric_columns), F.max(tail_diff)
    ).otherwise(total_variation)
    joined_df = cumulative_df.join(
        F.broadcast(totals_df.withColumns(end_offsets)), "column_name"
    )
    return joined_df.groupBy("column_name").agg(distance.alias("distance"))
