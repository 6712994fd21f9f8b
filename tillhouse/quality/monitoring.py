"""Monitoring for source schema drift and for failed or missed runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.strict_json import is_json_object, json_type
from tillhouse.functions.times import RUNS_PER_DAY, to_utc_date, slot_start
from tillhouse.operators.calendars import get_date_span, fill_missing_dates
from tillhouse.session import session_setting
from tillhouse.sources import envelopes
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.run_log import Status


def detect_schema_drift(responses_df: DataFrame) -> DataFrame:
    """Count records by entity, run, field and JSON type.

    ``is_new`` flags a field and type not seen in any of the entity's earlier runs. No schema is applied, so
    pages that a load would reject are included. If an object has duplicate keys, the last value is used.
    """
    pages_df = responses_df.filter(
        envelopes.fetch_error_reason().isNull() & is_json_object(F.col("body"))
    )
    records_df = pages_df.withColumn(
        "record", F.explode(envelopes.parse_untyped_records("variant"))
    )
    field_map = F.try_variant_get("record", "$", "map<string, variant>")
    fields_df = records_df.select(
        "data_type", "run_timestamp", F.explode(field_map).alias("field", "value")
    )
    by_field_type = fields_df.groupBy(
        "data_type",
        "run_timestamp",
        "field",
        json_type(F.col("value")).alias("json_type"),
    )
    with session_setting(
        responses_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        counts_df = materialize(by_field_type.agg(F.count("*").alias("records")))
    # Safe to broadcast: one row per entity, so at most three rows.
    first_runs_df = F.broadcast(
        counts_df.groupBy("data_type").agg(F.min("run_timestamp").alias("first_run"))
    )
    run_timestamp = F.col("run_timestamp")
    first_seen = F.min(run_timestamp).over(
        Window.partitionBy("data_type", "field", "json_type")
    )
    is_new = (run_timestamp == first_seen) & (run_timestamp > F.col("first_run"))
    return (
        counts_df.join(first_runs_df, "data_type")
        .withColumn("is_new", is_new)
        .drop("first_run")
    )


def summarize_daily_run_health(run_log_df: DataFrame) -> DataFrame:
    """Summarize the run log by entity and date: status counts, records extracted and six-hour slots with no entry."""
    is_extracted, is_success, is_failed = (
        F.col("status") == status.value
        for status in (Status.EXTRACTED, Status.SUCCESS, Status.FAILED)
    )
    daily_df = (
        run_log_df.distinct()
        .groupBy("data_type", to_utc_date("run_timestamp").alias("run_date"))
        .agg(
            F.count_if(is_extracted).alias("extracted"),
            F.count_if(is_success).alias("succeeded"),
            F.count_if(is_failed).alias("failed"),
            F.sum(F.when(is_extracted, F.col("records_processed"))).alias(
                "records_extracted"
            ),
            F.count_distinct(slot_start("run_timestamp")).alias("slots"),
        )
    )
    gap_filled_df = fill_missing_dates(
        daily_df, ["data_type"], "run_date", get_date_span(run_log_df, "run_timestamp")
    )
    return gap_filled_df.withColumn("missed_runs", RUNS_PER_DAY - F.col("slots")).drop(
        "slots"
    )
