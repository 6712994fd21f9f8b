"""Individual pipeline steps, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import PRODUCTS, USERS, Entity, union_entities
from tillhouse.operators import cleaning
from tillhouse.plans import extract, load, reports
from tillhouse.sources import envelopes
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import create_temp_landing_zone
from tillhouse.warehouse.database import trial_warehouse


def raw_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every valid run, read the snapshots back, and return the page and byte counts of each."""
    dataset = Dataset(spark, data_dir)
    landing = create_temp_landing_zone(spark)
    extractions = extract.extract(
        dataset.responses, landing, trial_warehouse(dataset, with_run_log=True).run_log
    )
    pages = landing.read_pages(
        [extraction.snapshot for extraction in extractions if extraction.snapshot]
    )
    return pages.groupBy("snapshot_path").agg(
        F.count("*").alias("pages"), F.sum(F.octet_length("body")).alias("bytes")
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each run's response validation result, and summarize the full run log by entity and status."""
    dataset = Dataset(spark, data_dir)
    run_log = trial_warehouse(dataset, with_run_log=True).run_log
    run_log.append(extract.check_responses(dataset.responses))
    grouped_entries = run_log.read().groupBy("data_type", "status")
    return grouped_entries.agg(
        F.count("*").alias("entries"),
        F.sum("records_processed").alias("records_processed"),
        F.max("run_timestamp").alias("latest"),
    )


def envelope_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each answered page holds before any filter; null if it is not one whole JSON object."""
    pages = Dataset(spark, data_dir).responses.filter(
        envelopes.fetch_error_reason().isNull()
    )
    return pages.select(
        "response_id", "data_type", envelopes.record_count().alias("record_count")
    )


def envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's source page and position, for tracing an id back to its payload."""
    successful_responses = Dataset(spark, data_dir).responses.filter(
        envelopes.fetch_error_reason().isNull()
    )

    def get_record_positions(entity: Entity) -> DataFrame:
        pages = successful_responses.filter(
            F.col("data_type") == entity.name
        ).transform(envelopes.make_page_parser(entity))
        return envelopes.unnest_records(pages, "response_id").select(
            "response_id", "position", "id"
        )

    return union_entities(get_record_positions)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed users with the nested address flattened into top-level columns."""
    return cleaning.flatten(Dataset(spark, data_dir).landed(USERS), separator="_")


def id_watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's landed records with an id above its watermark (the maximum stored id)."""
    dataset = Dataset(spark, data_dir)

    def get_new_records(entity: Entity) -> DataFrame:
        watermark = cleaning.get_id_watermark(dataset.stored(entity), entity)
        return (
            dataset.landed(entity)
            .filter(cleaning.is_new(watermark))
            .select("record_no", "run_timestamp", "id")
        )

    return union_entities(get_new_records)


def price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed products priced above 50, regardless of the id watermark."""
    return (
        Dataset(spark, data_dir)
        .landed(PRODUCTS)
        .filter(cleaning.is_priced_above(PRODUCTS.price_floor))
    )


def staging_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each pending batch, overwrite it with the newly landed rows if there are any, and return staging row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)

    def overwrite_and_count(entity: Entity) -> DataFrame:
        load.stage_batch(warehouse, entity, dataset.staged(entity))
        batch = cleaning.get_new_rows(
            dataset.landed(entity),
            entity,
            cleaning.get_id_watermark(dataset.stored(entity), entity),
        )
        load.stage_batch(warehouse, entity, batch)
        return warehouse.staging(entity).read().agg(F.count("*").alias("staged_rows"))

    return union_entities(overwrite_and_count)


def user_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user cart line totals that feed the user report, including users missing from the users table."""
    totals = reports.line_totals(Dataset(spark, data_dir).lines, "user_id")
    return totals.withColumn("amount", F.col("amount").cast("double"))


def products_inner_join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the stored product rows with their cart line totals to produce the category report's input."""
    dataset = Dataset(spark, data_dir)
    product_sales = reports.join_product_totals(
        dataset.products, reports.line_totals(dataset.lines, "product_id")
    )
    return product_sales.withColumn("amount", F.col("amount").cast("double"))
