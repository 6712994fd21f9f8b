"""Forecast demand with a linear trend and per-weekday intercepts, fitted for all categories at once.

The least-squares fit has a closed form: the slope comes from regressing items on days after centring both by
weekday, and each weekday's line passes through its means. Fitting therefore needs only aggregations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.categories import aggregate_daily_sales
from tillhouse.operators.calendars import get_date_span

DAYS_PER_WEEK = 7
# Separating trend from weekday effects reliably requires at least two observations per weekday.
MIN_HISTORY_DAYS = 2 * DAYS_PER_WEEK


def forecast_items(
    lines: DataFrame, products: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Forecast unrounded item counts per category and date after the latest line; empty if history is too short."""
    span = get_date_span(lines, "load_timestamp")
    day_offset = F.datediff("load_date", span.last_day)
    weekday_stats = (
        aggregate_daily_sales(lines, products, span)
        .filter(F.lit(span.days >= MIN_HISTORY_DAYS))
        .groupBy("category", F.pmod(day_offset, F.lit(DAYS_PER_WEEK)).alias("weekday"))
        .agg(
            F.avg(day_offset).alias("mean_day"),
            F.avg("items").alias("mean_items"),
            F.regr_sxy(F.col("items"), day_offset).alias("co_spread"),
            F.regr_sxx(F.col("items"), day_offset).alias("day_spread"),
        )
    )
    category_window = Window.partitionBy("category")
    slope = F.sum("co_spread").over(category_window) / F.sum("day_spread").over(
        category_window
    )
    future_offsets = F.filter(
        F.sequence(F.lit(1), F.lit(horizon_days)),
        lambda x: x % DAYS_PER_WEEK == F.col("weekday"),
    )
    return (
        weekday_stats.withColumn("slope", slope)
        .withColumn("ahead", F.explode(future_offsets))
        .select(
            "category",
            F.date_add(span.last_day, F.col("ahead")).alias("forecast_date"),
            (
                F.col("mean_items")
                + F.col("slope") * (F.col("ahead") - F.col("mean_day"))
            ).alias("forecast_items"),
        )
    )
