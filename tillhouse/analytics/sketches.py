"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every distinct value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.categories import join_product_attributes
from tillhouse.entities import PRODUCTS, USERS
from tillhouse.functions.times import format_month, month_start
from tillhouse.warehouse.table import Table

ALL_MONTHS = "all"
# A theta sketch with 2^14 entries is exact up to that many buyers and has a standard error of 0.8% above that.
# The estimate depends only on the set of buyers, so row order and duplicates do not affect it.
BUYER_SKETCH_LG_ENTRIES = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# With this many counters, the error in a key's count is at most 0.035% of all lines.
MAX_TRACKED_KEYS = 10_000


def upsert_buyer_sketches(table: Table, lines: DataFrame, products: DataFrame) -> None:
    """Merge newly loaded lines into the stored buyer sketch for each category and month, without rereading old lines."""
    sketches = (
        join_product_attributes(lines, products, "category")
        .groupBy("category", month_start("load_timestamp").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.theta_sketch_agg("user_id", BUYER_SKETCH_LG_ENTRIES).alias("buyers"),
        )
    )
    if table.exists:
        sketches = (
            sketches.unionByName(table.read())
            .groupBy("category", "month")
            .agg(*_sketch_merge_exprs())
        )
    table.replace(sketches)


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Compute exact line counts and estimated distinct buyers per category from sketches, by month and overall."""
    return (
        sketches.withColumn(
            "load_month", F.explode(F.array(format_month("month"), F.lit(ALL_MONTHS)))
        )
        .groupBy("category", "load_month")
        .agg(*_sketch_merge_exprs())
        .withColumn("buyers", F.theta_sketch_estimate("buyers"))
    )


def estimate_cart_value_quantiles(lines: DataFrame) -> DataFrame:
    """Compute exact cart counts and approximate cart value quantiles, by month and overall."""
    carts = lines.select("cart_id", "total_cart_value", "load_timestamp").distinct()
    estimates = F.percentile_approx(
        "total_cart_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    agg_exprs = [
        F.count("*").alias("carts"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    ]
    monthly = carts.groupBy(month_start("load_timestamp").alias("load_month")).agg(
        *agg_exprs
    )
    overall = carts.agg(*agg_exprs).withColumn("load_month", F.lit(ALL_MONTHS))
    return monthly.withColumn("load_month", format_month("load_month")).unionByName(
        overall
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and products on at least ``min_share`` of the lines, in a single scan that shuffles only sketches.

    Counts can be slightly underestimated, so the cutoff is lowered to 90% of ``min_share``.
    """
    share_cutoff = 0.9 * min_share
    top_k = math.ceil(1 / share_cutoff)
    max_tracked = max(MAX_TRACKED_KEYS, 40 * top_k)
    top_k_exprs = [
        F.struct(
            F.lit(entity.name).alias("data_type"),
            F.call_function(
                "approx_top_k", entity.key, F.lit(top_k), F.lit(max_tracked)
            ).alias("keys"),
        )
        for entity in (USERS, PRODUCTS)
    ]
    return (
        lines.agg(
            F.count("*").alias("total_lines"), F.array(*top_k_exprs).alias("entities")
        )
        .select("total_lines", F.inline("entities"))
        .select(
            "data_type", F.inline("keys").alias("id", "line_estimate"), "total_lines"
        )
        .filter(F.col("line_estimate") >= share_cutoff * F.col("total_lines"))
    )


def _sketch_merge_exprs() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        F.theta_union_agg("buyers", BUYER_SKETCH_LG_ENTRIES).alias("buyers"),
    ]
