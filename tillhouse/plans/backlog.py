"""Backfill many landed runs in one batch, with the same result as loading them sequentially.

Each run loads its records above the watermark, which then advances to the maximum id loaded so far.
Skipped records are at or below the watermark and could not have advanced it. The watermark before each run
is therefore the running maximum of the ids that produce rows, so the whole backlog takes two scans and
one append per entity, regardless of the number of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.cleaning import is_new, get_new_rows, rows_per_record
from tillhouse.session import create_literal_df
from tillhouse.warehouse.database import Warehouse


def with_run_watermarks(
    records_df: DataFrame, entity: Entity, initial_watermark: int
) -> DataFrame:
    """Add a ``watermark`` column with the watermark in effect when each record's run is loaded.

    The collect and broadcast are safe: there is one row per run, or four a day regardless of data volume.
    """
    loadable_id = F.when(rows_per_record(entity) > 0, F.col("id"))
    watermarks, watermark = [], initial_watermark
    for run_time, max_id in sorted(
        records_df.groupBy("run_timestamp").agg(F.max(loadable_id)).collect()
    ):
        watermarks.append((run_time, watermark))
        if max_id is not None:
            watermark = max(watermark, max_id)
    watermarks_df = create_literal_df(
        records_df.sparkSession,
        watermarks,
        "run_timestamp timestamp_ntz, watermark bigint",
    )
    return records_df.join(F.broadcast(watermarks_df), "run_timestamp")


def replay(warehouse: Warehouse, entity: Entity, records_df: DataFrame) -> DataFrame:
    """Append each landed run's new rows to the target, with that run's timestamp. The load is idempotent.

    Returns the load history: the watermark and the counts of records, skipped records and loaded rows per run.
    """
    target = warehouse.target(entity)
    target.create_if_absent(entity.table_schema)
    watermarked_df = with_run_watermarks(
        records_df, entity, warehouse.watermark(entity)
    )
    watermark = F.col("watermark")
    target.append(get_new_rows(watermarked_df, entity, watermark))
    return watermarked_df.groupBy("run_timestamp", "watermark").agg(
        F.count("*").alias("records"),
        F.count_if(~is_new(watermark)).alias("skipped_records"),
        F.sum(F.when(is_new(watermark), rows_per_record(entity)).otherwise(0)).alias(
            "rows_loaded"
        ),
    )
