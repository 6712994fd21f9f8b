"""Entry points that run the streaming jobs on a dataset folder. Each function takes ``(spark, data_dir)``.

Each job streams the folder's landed data into a new warehouse and returns the result once all input is processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS, Entity, union_entities
from tillhouse.functions.money import to_report_amount
from tillhouse.plans.extract import extract
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import create_temp_landing_zone
from tillhouse.streaming import ingest, late_users, totals, volumes
from tillhouse.warehouse.database import Warehouse, trial_warehouse


def incremental_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed users, products and carts into the target tables, and return the row count per added id."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)

    def ingest_entity(entity: Entity) -> None:
        ingest.ingest_new_records(dataset.stream(entity.raw_table), warehouse, entity)

    run_concurrently(spark, ingest_entity, ENTITIES)
    return union_entities(lambda entity: _count_rows_per_added_id(warehouse, entity))


def stream_ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid runs, stream the JSON snapshots into the target tables, and return the row count per added id."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    landing_zone = create_temp_landing_zone(spark)
    extract(dataset.responses, landing_zone, warehouse.run_log)
    run_concurrently(
        spark,
        lambda entity: ingest.ingest_snapshots(landing_zone, warehouse, entity),
        ENTITIES,
    )
    return union_entities(lambda entity: _count_rows_per_added_id(warehouse, entity))


def stream_ingest_cart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw cart pages into an empty table of cart lines, using the latest page for each cart."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    ingest.ingest_cart_pages(dataset.stream("api_responses"), warehouse)
    return warehouse.target(CARTS).read()


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of landed users into the target table, keeping only the latest version of each user."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, USERS)
    ingest.upsert_users(dataset.stream(USERS.raw_table), warehouse)
    return warehouse.target(USERS).read()


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running cart, item and spending totals per user. An updated cart replaces its earlier version."""
    dataset = Dataset(spark, data_dir)
    table = totals.maintain_user_totals(
        dataset.stream(CARTS.raw_table), trial_warehouse(dataset)
    )
    return table.read().withColumn("total_spent", to_report_amount("total_spent"))


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running cart, item and revenue totals per category and six-hour window, counting each cart once."""
    dataset = Dataset(spark, data_dir)
    table = totals.maintain_category_windows(
        dataset.stream(CARTS.raw_table), trial_warehouse(dataset, PRODUCTS)
    )
    return table.read().withColumn("revenue", to_report_amount("revenue"))


def stream_match_late_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed carts whose user is not in the warehouse, with the delay until the user record arrived."""
    dataset = Dataset(spark, data_dir)
    carts_df = dataset.stream(CARTS.raw_table)
    users_df = dataset.stream(USERS.raw_table)
    return late_users.match_late_users(
        carts_df, users_df, trial_warehouse(dataset, USERS)
    )


def stream_landing_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and incomplete landed records per entity and six-hour window."""
    dataset = Dataset(spark, data_dir)
    streams = {entity: dataset.stream(entity.raw_table) for entity in ENTITIES}
    return volumes.maintain_landing_volumes(streams, trial_warehouse(dataset)).read()


def _count_rows_per_added_id(warehouse: Warehouse, entity: Entity) -> DataFrame:
    added_df = (
        warehouse.target(entity)
        .read()
        .filter(F.col(entity.key) > ingest.get_starting_watermark(warehouse, entity))
    )
    return added_df.groupBy(F.col(entity.key).alias("id"), "load_timestamp").agg(
        F.count("*").alias("row_count")
    )
