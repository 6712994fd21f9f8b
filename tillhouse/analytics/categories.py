"""Sales analytics by category, brand and product. Revenue is quantity times the price on the cart line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    line_revenue,
    money_sum,
    safe_divide,
    to_report_amount,
    round_to_cents,
)
from tillhouse.functions.text import label
from tillhouse.functions.times import to_utc_date, month_start
from tillhouse.operators.calendars import DateSpan, get_date_span, fill_missing_dates
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_running_totals
from tillhouse.storage.scratch import materialize


def join_product_attributes(
    lines: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join cart lines to the given product attributes, deduplicating the products first."""
    return lookup(
        lines,
        products.select("product_id", *attributes).distinct(),
        "product_id",
        "inner",
    )


def rank_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, items, carts and revenue rank per category. Ties share a rank."""
    totals = materialize(
        join_product_attributes(lines, products, "category")
        .groupBy("category")
        .agg(
            round_to_cents(money_sum(line_revenue())).alias("total_sales"),
            F.sum("quantity").alias("total_items_sold"),
            F.count_distinct("cart_id").alias("carts"),
        )
    )
    cumulative_counts = add_running_totals(
        totals.groupBy("total_sales").count(),
        [F.desc("total_sales")],
        {"through": F.col("count")},
    )
    return totals.join(cumulative_counts, "total_sales").select(
        "category",
        F.col("total_sales").cast("double"),
        "total_items_sold",
        "carts",
        (F.col("through") - F.col("count") + 1).alias("sales_rank"),
    )


def get_top_products(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's top products by revenue. Tasks keep only their local top N before the ranking shuffle."""
    totals = lines.groupBy("product_id").agg(
        round_to_cents(money_sum(line_revenue())).alias("revenue"),
        F.sum("quantity").alias("items"),
        F.count_distinct("user_id").alias("buyers"),
    )
    position = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    )
    return (
        totals.join(
            products.select("product_id", "category", "name").distinct(), "product_id"
        )
        .withColumn("position", position)
        .filter(F.col("position") <= top_n)
        .select(
            "category",
            "position",
            "product_id",
            "name",
            F.col("revenue").cast("double"),
            "items",
            "buyers",
        )
    )


def compute_brand_shares(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's monthly share of category revenue, and its share in the previous calendar month."""
    normalized_products = products.withColumns(
        {"category": label("category"), "brand": label("brand")}
    )
    brand_totals = materialize(
        join_product_attributes(lines, normalized_products, "category", "brand")
        .groupBy("category", "brand", month_start("load_timestamp").alias("load_month"))
        .agg(round_to_cents(money_sum(line_revenue())).alias("revenue"))
    )
    category_totals = brand_totals.groupBy("category", "load_month").agg(
        F.sum("revenue").alias("market")
    )
    shares = lookup(
        brand_totals, category_totals, ["category", "load_month"]
    ).withColumn("share", safe_divide(F.col("revenue"), F.col("market")))
    month_window = Window.partitionBy("category", "brand").orderBy("load_month")
    is_consecutive_month = F.add_months(
        F.lag("load_month").over(month_window), 1
    ) == F.col("load_month")
    return shares.select(
        "category",
        "brand",
        "load_month",
        F.col("revenue").cast("double"),
        "share",
        F.when(is_consecutive_month, F.lag("share").over(month_window)).alias(
            "previous_share"
        ),
    )


def aggregate_daily_sales(
    lines: DataFrame, products: DataFrame, span: DateSpan
) -> DataFrame:
    """Aggregate exact revenue and items for each category with sales, with a row for every load_date in ``span``."""
    daily = (
        join_product_attributes(lines, products, "category")
        .groupBy("category", to_utc_date("load_timestamp").alias("load_date"))
        .agg(
            money_sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("items")
        )
    )
    return fill_missing_dates(daily, ["category"], "load_date", span)


def compute_daily_trend(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each category's daily revenue with its 7-day rolling sum and running total."""
    date_window = Window.partitionBy("category").orderBy("load_date")
    return aggregate_daily_sales(
        lines, products, get_date_span(lines, "load_timestamp")
    ).select(
        "category",
        "load_date",
        to_report_amount("revenue").alias("revenue"),
        "items",
        to_report_amount(
            F.sum("revenue").over(date_window.rowsBetween(-6, Window.currentRow))
        ).alias("revenue_7d"),
        to_report_amount(F.sum("revenue").over(date_window)).alias("revenue_to_date"),
    )
