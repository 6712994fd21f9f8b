"""Analytics query entry points. Each function takes ``(spark, data_dir)`` and runs against that dataset."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    accounts,
    affinity,
    categories,
    customers,
    sketches,
    transactions,
)
from tillhouse.analytics.baskets import Baskets
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.warehouse.database import trial_warehouse


def user_summary_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize carts, items and spend per user, without double-counting cart totals across lines."""
    dataset = Dataset(spark, data_dir)
    return customers.summarize_purchases(dataset.users, dataset.lines)


def sort_users_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by spend, with the cumulative share of total spend."""
    dataset = Dataset(spark, data_dir)
    return customers.rank_users_by_spending(dataset.users, dataset.lines)


def spend_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers and spend by city, gender and age band, including all subtotals."""
    dataset = Dataset(spark, data_dir)
    return customers.build_demographic_cube(dataset.users, dataset.lines)


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by month for each monthly cohort of new buyers."""
    return customers.build_monthly_cohorts(Dataset(spark, data_dir).lines)


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts linked by person or address, with the group's spend."""
    dataset = Dataset(spark, data_dir)
    return accounts.group_linked_accounts(dataset.users, dataset.lines)


def category_summary_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by line revenue."""
    dataset = Dataset(spark, data_dir)
    return categories.rank_categories(dataset.lines, dataset.products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    dataset = Dataset(spark, data_dir)
    return categories.get_top_products(dataset.lines, dataset.products)


def brand_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's monthly share of category revenue, alongside the previous month's share."""
    dataset = Dataset(spark, data_dir)
    return categories.compute_brand_shares(dataset.lines, dataset.products)


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with a seven-day rolling sum and a running total."""
    dataset = Dataset(spark, data_dir)
    return categories.compute_daily_trend(dataset.lines, dataset.products)


def cart_details_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cart lines enriched with user and product attributes, partitioned by month."""
    dataset = Dataset(spark, data_dir)
    output_path = new_scratch_path(spark, "cart_details_enriched")
    return transactions.publish_enriched_lines(
        dataset.lines, dataset.users, dataset.products, output_path
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that appear in at least three carts."""
    return affinity.compute_pair_affinity(Baskets(Dataset(spark, data_dir).lines))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return affinity.find_frequent_itemsets(Baskets(Dataset(spark, data_dir).lines))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank and degree in the co-purchase graph."""
    return affinity.compute_copurchase_pagerank(Baskets(Dataset(spark, data_dir).lines))


def approx_buyers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per category and month, then estimate monthly and overall distinct buyers."""
    dataset = Dataset(spark, data_dir)
    table = trial_warehouse(dataset).table("buyer_sketches")
    sketches.upsert_buyer_sketches(table, dataset.lines, dataset.products)
    return sketches.estimate_buyers(table.read())


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of cart value, by month and overall."""
    return sketches.estimate_cart_value_quantiles(Dataset(spark, data_dir).lines)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that appear on at least 0.5% of cart lines, with estimated line counts."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).lines)
