"""Entry points for running data quality checks on a dataset directory. Each takes ``(spark, data_dir)``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS, union_entities
from tillhouse.quality import changes, consistency, monitoring, required_fields
from tillhouse.quality.drift import compute_distribution_drift
from tillhouse.quality.profile import profile_columns
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.scratch import new_scratch_path

# Columns whose distributions are expected to be stable across batches.
MONITORED_COLUMNS = {
    USERS: ("gender", "age", "city"),
    PRODUCTS: ("category", "brand", "price"),
    CARTS: ("quantity", "price", "total_cart_value"),
}


def required_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed records missing each required field, per entity and run, and flag complete batches."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: required_fields.count_missing_fields(
            dataset.landed(entity), entity
        )
    )


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed records into accepted and quarantined, and return the latter with their missing fields."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "screened")
    return union_entities(
        lambda entity: required_fields.split_by_completeness(
            dataset.landed(entity), entity, output_dir
        ).select("record_no", "run_timestamp", "id", "missing_fields")
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the three merges and return the action for each staged id."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: changes.preview_merge(
            dataset.staged(entity), dataset.stored(entity), entity
        )
    )


def staged_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution and null-rate drift between staged batches and stored tables, as a pre-merge check."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: compute_distribution_drift(
            dataset.stored(entity), dataset.staged(entity), MONITORED_COLUMNS[entity]
        )
    )


def watermark_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving and updated records that an incremental load by id watermark will never pick up."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: changes.find_missed_changes(
            dataset.landed(entity), dataset.stored(entity), entity
        )
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays in days and whether each entity's lookback window covers them."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: changes.compute_arrival_delays(dataset.landed(entity), entity)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user and category reports by grouping cart lines by which reports include them."""
    dataset = Dataset(spark, data_dir)
    return consistency.reconcile_reports(dataset.lines, dataset.users, dataset.products)


def cart_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored carts whose reported total differs from the sum of their lines."""
    return consistency.find_mismatched_totals(Dataset(spark, data_dir).lines)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and product ids in cart lines that are missing from the warehouse, flagging any that have landed."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: consistency.find_orphan_keys(
            dataset.lines, dataset.stored(entity), dataset.landed(entity), entity
        ),
        (USERS, PRODUCTS),
    )


def duplicate_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids with duplicate rows in the stored tables. Loads never remove these, and they inflate the reports."""
    dataset = Dataset(spark, data_dir)
    return union_entities(
        lambda entity: consistency.find_duplicate_rows(dataset.stored(entity), entity)
    )


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three stored tables: null count, distinct count, min and max."""
    dataset = Dataset(spark, data_dir)
    profile_dfs = (
        profile_columns(dataset.stored(entity)).select(
            F.lit(entity.table).alias("table_name"), "*"
        )
        for entity in ENTITIES
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in each run's records, flagging those seen for the first time."""
    return monitoring.detect_schema_drift(Dataset(spark, data_dir).responses)


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run log by entity and day, including missed six-hourly runs."""
    return monitoring.summarize_daily_run_health(Dataset(spark, data_dir).run_log)
