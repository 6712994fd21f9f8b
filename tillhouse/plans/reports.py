"""Build the three business reporting tables from the stored users, products and cart lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.functions.money import line_revenue, money_sum
from tillhouse.functions.times import timestamp_ntz_lit, utc_now
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import sort_with_salt
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import partition_by_size, partition_by_key_range


class RevenueBasis(StrEnum):
    """How revenue is attributed to a cart line in the summaries.

    ``CART`` is the established rule: every line contributes the full cart total, so a two-line cart is
    double-counted. ``LINE`` uses quantity times price, so its totals match actual sales.
    """

    CART = "cart"
    LINE = "line"

    def of_line(self) -> Column:
        return (
            F.col("total_cart_value") if self is RevenueBasis.CART else line_revenue()
        )


@dataclass(frozen=True)
class Report:
    """A report table's name, amount and quantity columns, and sort keys (descending keys take precedence)."""

    name: str
    value: str
    items: str
    descending: Sequence[str]
    ascending: Sequence[str]

    def in_order(self, rows: DataFrame) -> DataFrame:
        return sort_with_salt(rows, *map(F.desc, self.descending), *self.ascending)

    def replace(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Overwrite the entire report with ``rows``. Sorting is deferred until read time."""
        warehouse.table(self.name).replace(rows)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read and sort the stored report, since a multi-file scan does not preserve row order."""
        return self.in_order(warehouse.table(self.name).read())


USER_SUMMARY = Report(
    "user_summary", "total_spent", "total_items", ["total_spent"], ["user_id"]
)
CATEGORY_SUMMARY = Report(
    "category_summary", "total_sales", "total_items_sold", ["total_sales"], ["category"]
)
CART_DETAILS = Report(
    "cart_details", "total_cart_value", "quantity", [], ["cart_id", "product_id"]
)
REPORTS = (USER_SUMMARY, CATEGORY_SUMMARY, CART_DETAILS)


def line_totals(
    lines: DataFrame, key: str, revenue: RevenueBasis = RevenueBasis.CART
) -> DataFrame:
    """Aggregate cart lines by user_id or product_id into ``line_count``, an exact ``amount`` and ``items``.

    The summaries pre-aggregate the lines before joining. This avoids shuffling the largest table's raw rows
    and limits skew, since each task emits only one row for a hot key.
    """
    return lines.groupBy(key).agg(
        F.count("*").alias("line_count"),
        money_sum(revenue.of_line()).alias("amount"),
        F.sum("quantity").alias("items"),
    )


def summarize_users(users: DataFrame, user_totals: DataFrame) -> DataFrame:
    """Return spending and items per user row, or 0 if it has no cart lines. Totals with no matching user are excluded."""
    return lookup(users, user_totals, "user_id").select(
        "user_id",
        "first_name",
        F.zeroifnull("amount").cast("double").alias("total_spent"),
        F.zeroifnull("items").alias("total_items"),
        "age",
        "city",
        F.col("load_timestamp").alias("last_updated"),
    )


def join_product_totals(products: DataFrame, product_totals: DataFrame) -> DataFrame:
    """Inner join each product's id and category with its cart line totals. Duplicate product rows are preserved."""
    return lookup(
        products.select("product_id", "category"), product_totals, "product_id", "inner"
    )


def summarize_categories(
    products: DataFrame, product_totals: DataFrame, refreshed_at: datetime
) -> DataFrame:
    """Aggregate sales and items by category. Lines with no stored product (mostly due to the price floor) are excluded."""
    return (
        join_product_totals(products, product_totals)
        .groupBy("category")
        .agg(
            F.sum("amount").cast("double").alias("total_sales"),
            F.sum("items").alias("total_items_sold"),
        )
        .withColumn("last_updated", timestamp_ntz_lit(refreshed_at))
    )


def to_cart_details(lines: DataFrame) -> DataFrame:
    """Project cart lines to the cart report schema."""
    return lines.drop("load_timestamp")


def refresh_user_summary(
    warehouse: Warehouse, revenue: RevenueBasis = RevenueBasis.CART
) -> None:
    """Rebuild the report of spending per user."""
    write_user_summary(
        warehouse, line_totals(warehouse.target(CARTS).read(), "user_id", revenue)
    )


def write_user_summary(warehouse: Warehouse, user_totals: DataFrame) -> None:
    """Rebuild the user report from ``user_totals``, range-partitioned by user id so updates rewrite few partitions."""
    users = warehouse.target(USERS)
    USER_SUMMARY.replace(
        warehouse,
        partition_by_key_range(
            summarize_users(users.read(), user_totals), USERS.key, users.size()
        ),
    )


def refresh_category_summary(
    warehouse: Warehouse,
    revenue: RevenueBasis = RevenueBasis.CART,
    refreshed_at: datetime | None = None,
) -> None:
    """Rebuild the report of sales per category, timestamped with ``refreshed_at`` (the current time by default)."""
    totals = line_totals(warehouse.target(CARTS).read(), "product_id", revenue)
    rows = summarize_categories(
        warehouse.target(PRODUCTS).read(), totals, refreshed_at or utc_now()
    )
    CATEGORY_SUMMARY.replace(warehouse, rows)


def refresh_cart_details(warehouse: Warehouse) -> None:
    """Rebuild the report of all cart lines."""
    carts = warehouse.target(CARTS)
    CART_DETAILS.replace(
        warehouse, partition_by_size(to_cart_details(carts.read()), carts.size())
    )


def refresh_all(
    warehouse: Warehouse,
    revenue: RevenueBasis = RevenueBasis.CART,
    refreshed_at: datetime | None = None,
) -> None:
    """Rebuild the three reports sequentially. Stop at the first error, leaving the remaining reports unchanged."""
    refresh_user_summary(warehouse, revenue)
    refresh_category_summary(warehouse, revenue, refreshed_at)
    refresh_cart_details(warehouse)


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each stored report's row count, total value and total items, for reconciling against the previous refresh."""

    def compute_report_totals(report: Report) -> DataFrame:
        return (
            warehouse.table(report.name)
            .read()
            .select(
                F.lit(report.name).alias("report"),
                F.count("*").alias("row_count"),
                F.zeroifnull(money_sum(report.value))
                .cast("double")
                .alias("total_value"),
                F.zeroifnull(F.sum(report.items)).alias("total_items"),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_report_totals, REPORTS))
