"""Denormalized table of cart lines with user and product attributes, refreshed by monthly partition."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_revenue
from tillhouse.functions.times import month_start, timestamp_ntz_lit
from tillhouse.operators.joins import HotKeys
from tillhouse.session import bounded_tasks
from tillhouse.storage.files import SharedPath


def enrich_lines(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join user and product attributes, returning exactly one row per line. Unmatched attributes are null."""
    user_attrs = users.select("user_id", "gender", "age", "city").distinct()
    product_attrs = products.select(
        "product_id", "category", "brand", F.col("price").alias("list_price")
    ).distinct()
    lines_with_users = HotKeys(lines, "user_id").join(lines, user_attrs, "left")
    enriched = HotKeys(lines, "product_id").join(
        lines_with_users, product_attrs, "left"
    )
    return enriched.select(
        "cart_id",
        "user_id",
        "product_id",
        "quantity",
        "price",
        line_revenue().alias("line_revenue"),
        month_start("load_timestamp").alias("load_month"),
        *user_attrs.columns[1:],
        *product_attrs.columns[1:],
    )


def publish_enriched_lines(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    output_path: str | SharedPath,
    month: date | None = None,
) -> DataFrame:
    """Write the enriched lines partitioned by load_month, then read back and return the full table.

    If ``month`` is given, only that month's lines are read and only its partition is overwritten.
    """
    if month is not None:
        start = timestamp_ntz_lit(datetime(month.year, month.month, 1))
        load_ts = F.col("load_timestamp")
        lines = lines.filter(
            (load_ts >= start) & (load_ts < start + F.make_ym_interval(months=F.lit(1)))
        )
    # Each task sorts its lines once per join, and again by month for the partitioned write.
    with bounded_tasks(
        lines.sparkSession, lines.count() + users.count() + products.count()
    ):
        enriched = enrich_lines(lines, users, products)
        writer = enriched.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("load_month").parquet(str(output_path))
    return (
        lines.sparkSession.read.schema(enriched.schema)
        .parquet(str(output_path))
        .select(*enriched.columns)
    )
