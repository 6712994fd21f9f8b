"""Extracting, landing and reading JSON."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, USERS
from tillhouse.plans import archive, extract
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import create_temp_landing_zone
from tillhouse.storage.scratch import materialize, new_scratch_path
from tillhouse.warehouse.database import trial_warehouse
from tillhouse.warehouse.run_log import summarize_successful_runs

logger = logging.getLogger(__name__)


def extract_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every run's responses, land the valid ones, log each outcome, and return the manifest."""
    dataset = Dataset(spark, data_dir)
    run_log = trial_warehouse(dataset, with_run_log=True).run_log
    return extract.build_manifest(
        spark,
        extract.extract(dataset.responses, create_temp_landing_zone(spark), run_log),
    )


def last_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's last successful load time, its success count, and whether its next run is its first."""
    return summarize_successful_runs(
        trial_warehouse(Dataset(spark, data_dir), with_run_log=True).run_log.read()
    )


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the user pages as JSON files and read them back as flat records. Unreadable pages are quarantined."""
    folder = new_scratch_path(spark, "pages")
    page_archive = archive.PageArchive(folder / USERS.raw_table, USERS)
    page_archive.add(Dataset(spark, data_dir).responses)
    if unreadable_count := materialize(
        page_archive.unreadable_pages(), folder / "unreadable"
    ).count():
        logger.warning(
            "%d user page(s) do not fit; they are listed in %s",
            unreadable_count,
            folder / "unreadable",
        )
    fields = [
        F.col(field).alias(column)
        for column, field in USERS.mapping.items()
        if column != USERS.key
    ]
    return page_archive.records().select("response_id", "position", "id", *fields)


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed carts as one JSON snapshot per run, read them back, and summarize each cart."""
    landing = create_temp_landing_zone(spark)
    snapshots = archive.archive_records(
        landing, CARTS, Dataset(spark, data_dir).landed(CARTS)
    )
    quantities = F.array_compact("products.quantity")
    total_quantity = F.aggregate(
        quantities, F.lit(0).cast("bigint"), lambda total, quantity: total + quantity
    )
    return archive.read_records(landing, CARTS, snapshots).select(
        "snapshot_path",
        F.col("id").alias("cart_id"),
        F.col("userid").alias("user_id"),
        "total",
        F.array_size("products").cast("bigint").alias("line_count"),
        F.when(F.array_size(quantities) > 0, total_quantity).alias("items"),
    )


def compact_cart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the overlapping cart snapshots into a new baseline with one current record per cart."""
    current_carts = archive.compact_records(
        create_temp_landing_zone(spark), CARTS, Dataset(spark, data_dir).landed(CARTS)
    )
    return current_carts.select(
        F.col("id").alias("cart_id"),
        "record_no",
        F.col("userid").alias("user_id"),
        "total",
        "updated_at",
        F.array_size("products").cast("bigint").alias("line_count"),
        "first_seen",
        "last_seen",
        "runs",
    )
