"""Selecting and cleaning landed records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS, Entity, union_entities
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.operators import cleaning
from tillhouse.plans import extract, history, lookback, transform
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import create_temp_landing_zone
from tillhouse.warehouse.database import trial_warehouse
from tillhouse.warehouse.run_log import get_last_success_times


def transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run, transform each snapshot into a clean batch of new rows, and return a per-snapshot summary."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    landing = create_temp_landing_zone(spark)
    extractions = extract.extract(dataset.responses, landing, warehouse.run_log)
    return transform.summary(
        spark, transform.transform(extractions, landing, warehouse)
    ).drop("error_message")


def users_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed users above the id watermark, with addresses flattened to match the target schema."""
    return _get_new_rows(Dataset(spark, data_dir), USERS)


def products_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed products above the id watermark that cost more than 50, mapped to the target schema."""
    return _get_new_rows(Dataset(spark, data_dir), PRODUCTS)


def cart_lines_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed carts above the id watermark into one line per product, each with its cart's user and total."""
    return _get_new_rows(Dataset(spark, data_dir), CARTS)


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's landed records updated within its lookback window, along with the cutoff used."""
    dataset = Dataset(spark, data_dir)
    last_success_times = get_last_success_times(dataset.run_log)

    def get_recent_records(entity: Entity) -> DataFrame:
        cutoff = lookback.cutoff(entity, last_success_times[entity])
        records = cleaning.filter_updated_since(dataset.landed(entity), cutoff)
        return records.select(
            "record_no", "id", "updated_at", timestamp_ntz_lit(cutoff).alias("cutoff")
        )

    return union_entities(get_recent_records)


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added or updated in each run, with the changed fields and the old and new price."""
    return history.detect_product_changes(Dataset(spark, data_dir).landed(PRODUCTS))


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's address history as validity periods (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return history.refresh_address_history(
        trial_warehouse(dataset, USERS), dataset.landed(USERS)
    ).read()


def cart_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed cart line's price alongside the catalog price as of the cart's last update."""
    dataset = Dataset(spark, data_dir)
    return history.join_prices_as_of(dataset.landed(CARTS), dataset.landed(PRODUCTS))


def _get_new_rows(dataset: Dataset, entity: Entity) -> DataFrame:
    return cleaning.get_new_rows(
        dataset.landed(entity),
        entity,
        cleaning.get_id_watermark(dataset.stored(entity), entity),
    )
