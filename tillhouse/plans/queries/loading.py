"""Setting up the warehouse, and loading and merging batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS, Entity, union_entities
from tillhouse.errors import AmbiguousMerge
from tillhouse.functions.times import utc_now
from tillhouse.plans import backlog, load, lookback, repair
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.database import trial_warehouse
from tillhouse.warehouse.run_log import get_last_success_times

# These columns are declared required, but the source omits them so often that null checks would reject every batch.
OPTED_OUT_COLUMNS = {PRODUCTS: ("name", "category", "brand")}


def create_tables_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a warehouse with the stored tables, run table creation twice to simulate successive runs, and describe it."""
    warehouse = trial_warehouse(Dataset(spark, data_dir), *ENTITIES)
    warehouse.create_tables()
    warehouse.create_tables()
    return warehouse.describe()


def max_id_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's maximum id and whether it is empty, which determine what the next run loads and how."""
    return trial_warehouse(Dataset(spark, data_dir), *ENTITIES).watermarks()


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches into an empty warehouse and return statistics read from each target table."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    load.load(warehouse, _get_staged_batches(dataset), utc_now())

    def summarize_target(entity: Entity) -> DataFrame:
        return (
            warehouse.target(entity)
            .read()
            .agg(
                F.count("*").alias("records_loaded"),
                F.count_distinct(entity.key).alias("distinct_ids"),
                F.zeroifnull(F.max(entity.key)).alias("max_id"),
            )
        )

    return union_entities(summarize_target)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches into the stored tables and return a per-entity summary with a total row."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    return load.with_total_row(
        load.summary(
            warehouse, load.load(warehouse, _get_staged_batches(dataset), utc_now())
        )
    )


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the staged batches with no nulls in required columns. A failed entity does not block the others."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    required_columns = {
        entity: load.get_required_columns(entity, OPTED_OUT_COLUMNS.get(entity, ()))
        for entity in ENTITIES
    }
    results = load.load(
        warehouse, _get_staged_batches(dataset), utc_now(), required_columns
    )
    return load.summary(warehouse, results).select(
        "data_type", "batch_rows", "bad_rows", "status", "rows_after"
    )


def merge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged users and return the target table, unchanged if multiple staged rows match a stored user."""
    return _merge_staged(Dataset(spark, data_dir), USERS)


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged products and return the target table, unchanged if multiple staged rows match a stored product."""
    return _merge_staged(Dataset(spark, data_dir), PRODUCTS)


def merge_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all stored lines of each staged cart and return the target table."""
    return _merge_staged(Dataset(spark, data_dir), CARTS)


def merge_rows_affected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge the three batches, and return how many rows each merge inserted, updated and deleted."""
    dataset = Dataset(spark, data_dir)
    return load.merge_batches(
        trial_warehouse(dataset, *ENTITIES), _get_staged_batches(dataset)
    )


def lookback_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each recently updated user and return the target table."""
    return _load_recent_changes(Dataset(spark, data_dir), USERS)


def lookback_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recently updated products, including those now priced above 50, and return the target table."""
    return _load_recent_changes(Dataset(spark, data_dir), PRODUCTS)


def lookback_replace_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the lines of each recently updated cart and return the target table. Incomplete carts are quarantined."""
    return _load_recent_changes(Dataset(spark, data_dir), CARTS)


def backlog_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed runs as if loaded sequentially, and return each run's watermark and counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES)
    run_histories = run_concurrently(
        spark,
        lambda entity: backlog.replay(warehouse, entity, dataset.landed(entity)),
        ENTITIES,
    )
    return union_entities(dict(zip(ENTITIES, run_histories, strict=True)).get)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate loads, backfill missing users and products, rebuild the reports, and return the changes."""
    dataset = Dataset(spark, data_dir)
    landed = {entity: dataset.landed(entity) for entity in (USERS, PRODUCTS)}
    return repair.repair(trial_warehouse(dataset, *ENTITIES), landed)


def _get_staged_batches(dataset: Dataset) -> dict[Entity, DataFrame]:
    return {entity: dataset.staged(entity) for entity in ENTITIES}


def _merge_staged(dataset: Dataset, entity: Entity) -> DataFrame:
    warehouse = trial_warehouse(dataset, entity)
    try:
        load.merge_into(warehouse.target(entity), entity, dataset.staged(entity))
    except AmbiguousMerge as error:
        load.log_rejected_merge(warehouse, entity, error)
    return warehouse.target(entity).read()


def _load_recent_changes(dataset: Dataset, entity: Entity) -> DataFrame:
    warehouse = trial_warehouse(dataset, entity)
    lookback.load_changes(
        warehouse,
        entity,
        dataset.landed(entity),
        get_last_success_times(dataset.run_log)[entity],
    )
    return warehouse.target(entity).read()
