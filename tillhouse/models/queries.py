"""Entry points for running the models on a dataset directory. Each function takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CARTS
from tillhouse.models.anomalies import CartBaseline
from tillhouse.models.categorizer import impute_categories
from tillhouse.models.demand import forecast_items
from tillhouse.models.holdout import hold_out_latest
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_buyers
from tillhouse.sources.dataset import Dataset


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, cart count and revenue."""
    return segment_buyers(Dataset(spark, data_dir).lines)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the held-out last 30 days."""
    return predict_repeat_purchases(hold_out_latest(Dataset(spark, data_dir).lines))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, excluding the last 30 days from training."""
    return recommend_products(hold_out_latest(Dataset(spark, data_dir).lines).history)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily items sold per category for the next 14 days."""
    dataset = Dataset(spark, data_dir)
    return forecast_items(dataset.lines, dataset.products)


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category from its name and brand, to impute missing categories."""
    return impute_categories(Dataset(spark, data_dir).products)


def unusual_cart_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score staged carts for anomalies against stored carts, with reasons, for review before the merge."""
    dataset = Dataset(spark, data_dir)
    return CartBaseline.fit(dataset.lines).score(dataset.staged(CARTS))
