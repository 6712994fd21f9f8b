"""Full and incremental refreshes of the three reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS
from tillhouse.functions.money import to_money_decimal, to_report_amount
from tillhouse.functions.times import utc_now
from tillhouse.operators.joins import lookup
from tillhouse.plans import incremental_reports, reports
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.database import trial_warehouse


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the report of spending and items per user, highest spending first."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), USERS, CARTS)
    reports.refresh_user_summary(warehouse)
    return reports.USER_SUMMARY.read(warehouse)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the report of sales and items per category, highest sales first."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), PRODUCTS, CARTS)
    reports.refresh_category_summary(warehouse)
    return reports.CATEGORY_SUMMARY.read(warehouse)


def cart_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the report of all cart lines, sorted by cart and product."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), CARTS)
    reports.refresh_cart_details(warehouse)
    return reports.CART_DETAILS.read(warehouse)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all three reports, and return control totals computed from the written tables."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *ENTITIES)
    reports.refresh_all(warehouse)
    return reports.compute_control_totals(warehouse)


def refresh_reports_after_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports, append staged carts above the id watermark, refresh incrementally, and return control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    incremental_reports.refresh_after_appends(warehouse)
    warehouse.target(CARTS).append(
        dataset.staged(CARTS).filter(F.col(CARTS.key) > warehouse.watermark(CARTS))
    )
    incremental_reports.refresh_after_appends(warehouse)
    return reports.compute_control_totals(warehouse)


def user_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user report, update it with the staged carts, and return the totals with affected users flagged."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, USERS, CARTS)
    incremental_reports.catch_up_user_summary(warehouse)
    affected_users = incremental_reports.apply_to_user_summary(
        warehouse, dataset.staged(CARTS)
    )
    report = warehouse.table(reports.USER_SUMMARY.name).read()
    return lookup(
        report, affected_users.withColumn("touched", F.lit(True)), "user_id"
    ).select(
        "user_id",
        to_report_amount(to_money_decimal("total_spent")).alias("total_spent"),
        "total_items",
        F.col("touched").isNotNull().alias("touched"),
    )


def category_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category report, update it with the staged products and carts, and return previous and current sales."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, PRODUCTS, CARTS)
    report = warehouse.table(reports.CATEGORY_SUMMARY.name)
    sales = to_report_amount(to_money_decimal("total_sales"))

    incremental_reports.catch_up_category_summary(warehouse, utc_now())
    previous_sales = report.read().select(
        F.col("category").alias("previous_category"), sales.alias("previous_sales")
    )
    incremental_reports.apply_to_category_summary(
        warehouse, dataset.staged(PRODUCTS), dataset.staged(CARTS), utc_now()
    )
    comparison = report.read().join(
        previous_sales, F.col("category").eqNullSafe(F.col("previous_category")), "left"
    )
    return comparison.select(
        "category",
        sales.alias("total_sales"),
        "total_items_sold",
        F.zeroifnull("previous_sales").alias("previous_sales"),
    )


def cart_details_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cart report, apply the staged carts incrementally, and return it sorted by cart and product."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, CARTS)
    incremental_reports.catch_up_cart_details(warehouse)
    incremental_reports.apply_to_cart_details(warehouse, dataset.staged(CARTS))
    return reports.CART_DETAILS.read(warehouse)
