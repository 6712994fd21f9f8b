"""Consistency and referential integrity checks for the stored tables."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.money import (
    to_money_decimal,
    line_revenue,
    money_sum,
    round_to_cents,
)
from tillhouse.operators.joins import HotKeys, without_keys_in
from tillhouse.session import create_literal_df


def reconcile_reports(
    lines_df: DataFrame, users_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate cart lines by whether their user and product exist in the warehouse. Always returns four rows.

    The user report includes lines with a known user and the category report includes lines with a known product,
    so the two rows where the flags differ explain the discrepancy between the reports.
    """
    flagged_df = lines_df
    for flag, join_key, dimension_df in (
        ("user_known", "user_id", users_df),
        ("product_known", "product_id", products_df),
    ):
        known_keys_df = (
            dimension_df.select(join_key).distinct().withColumn(flag, F.lit(True))
        )
        flagged_df = (
            HotKeys(lines_df, join_key)
            .join(flagged_df, known_keys_df, "left")
            .fillna(False, [flag])
        )

    flags = ["user_known", "product_known"]
    totals_df = flagged_df.groupBy(*flags).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("items"),
        money_sum("total_cart_value").cast("double").alias("reported_value"),
        money_sum(line_revenue()).cast("double").alias("line_revenue"),
    )
    flag_combinations = list(product([True, False], repeat=2))
    combinations_df = create_literal_df(
        lines_df.sparkSession,
        flag_combinations,
        "user_known boolean, product_known boolean",
    )
    return combinations_df.join(totals_df, flags, "left").fillna(0)


def find_mismatched_totals(lines_df: DataFrame) -> DataFrame:
    """Return the carts whose reported total differs from the sum of their lines, rounded to cents."""
    carts_df = lines_df.groupBy("cart_id", "user_id", "total_cart_value").agg(
        F.count("*").alias("line_count"),
        round_to_cents(money_sum(line_revenue())).alias("computed_total"),
    )
    diff_df = carts_df.withColumn(
        "difference",
        round_to_cents(to_money_decimal("total_cart_value") - F.col("computed_total")),
    )
    amounts = {
        name: F.col(name).cast("double") for name in ("computed_total", "difference")
    }
    return diff_df.filter(F.col("difference") != 0).withColumns(amounts)


def find_orphan_keys(
    lines_df: DataFrame, stored_df: DataFrame, landed_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return user or product ids in cart lines that are missing from the warehouse, flagging any that have landed."""
    orphans_df = (
        without_keys_in(
            lines_df.select(entity.key, "cart_id", "load_timestamp"),
            stored_df,
            entity.key,
        )
        .groupBy(F.col(entity.key).alias("id"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("cart_id").alias("carts"),
            F.min("load_timestamp").alias("first_seen"),
        )
    )
    landed_ids_df = landed_df.select("id").distinct().withColumn("landed", F.lit(True))
    return orphans_df.join(landed_ids_df, "id", "left").fillna(False, ["landed"])


def find_duplicate_rows(stored_df: DataFrame, entity: Entity) -> DataFrame:
    """Return ids with duplicate rows. ``wholly_repeated`` distinguishes a double load from a repeated cart line."""
    return (
        stored_df.groupBy(*stored_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(entity.key).alias("id"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            (F.min("copies") > 1).alias("wholly_repeated"),
        )
        .filter(F.col("row_count") > F.col("distinct_rows"))
    )
