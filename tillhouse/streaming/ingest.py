"""Streaming ingestion into the target tables. Results are independent of arrival order and batch size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, USERS, Entity
from tillhouse.operators.cleaning import is_new, rows_per_record, to_target_rows
from tillhouse.operators.completeness import incomplete_records, is_complete
from tillhouse.operators.merge import replace_groups
from tillhouse.operators.versions import version_precedence
from tillhouse.sources import envelopes
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.micro_batches import MicroBatch, process_available
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.ledger import (
    LEDGER_COLUMNS,
    Ledger,
    earliest_arrival_precedence,
)

DEAD_LETTER_TABLE = "dead_cart_pages"
_STARTING_WATERMARK_KEY = "watermark_at_stream_start"
_DEDUPLICATED_AT_START_KEY = "copies_reduced_at_stream_start"


def get_quarantine_table_name(entity: Entity) -> str:
    """Return the name of the quarantine table for the entity's incomplete streamed records."""
    return f"stream_quarantine_{entity.name}"


def rejected_pages_table_name(entity: Entity) -> str:
    """Return the name of the table for the entity's snapshot pages that the stream could not parse."""
    return f"stream_unfit_pages_{entity.name}"


def get_starting_watermark(warehouse: Warehouse, entity: Entity) -> int:
    """Return the maximum id stored when ingestion first started, saving it on first use. Higher ids are new.

    The watermark is fixed, because advancing it would drop ids that arrive out of order.
    """
    target = warehouse.target(entity)
    target.create_if_absent(entity.table_schema)
    if _STARTING_WATERMARK_KEY not in target.notes:
        target.publish(notes={_STARTING_WATERMARK_KEY: warehouse.watermark(entity)})
    return target.notes[_STARTING_WATERMARK_KEY]


def ingest_new_records(
    records_df: DataFrame, warehouse: Warehouse, entity: Entity
) -> None:
    """Load each new id once, from its earliest record that produces rows. Incomplete carts are quarantined."""
    watermark = get_starting_watermark(warehouse, entity)

    def process_batch(batch: MicroBatch) -> None:
        _store_new_records(
            batch,
            warehouse,
            entity,
            batch.rows,
            watermark,
            earliest_arrival_precedence(),
        )

    process_available(records_df, warehouse, f"new_{entity.name}", process_batch)


def ingest_snapshots(
    landing_zone: LandingZone, warehouse: Warehouse, entity: Entity
) -> None:
    """Like :func:`ingest_new_records`, but read from JSON snapshots. Unparseable pages are rejected individually."""
    watermark = get_starting_watermark(warehouse, entity)

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = envelopes.parse_snapshot(batch.rows, entity)
        pages_df = batch.scratch.materialize(
            parsed_df.withColumn("body", F.when(~F.col("fits"), F.col("body")))
        )
        rejected_df = pages_df.filter(~F.col("fits")).select("run_timestamp", "body")
        batch.append_once(
            warehouse.table(rejected_pages_table_name(entity)), rejected_df
        )
        earliest_precedence = F.transform("record_no", lambda x: F.bitwise_not(x))
        _store_new_records(
            batch,
            warehouse,
            entity,
            envelopes.to_landed_records(pages_df, entity),
            watermark,
            earliest_precedence,
        )

    process_available(
        landing_zone.stream_pages(entity),
        warehouse,
        f"snapshots_of_{entity.name}",
        process_batch,
    )


def upsert_users(records_df: DataFrame, warehouse: Warehouse) -> None:
    """Keep one row per user, upserting the latest landed version, if any. Older versions never overwrite it."""
    target = warehouse.target(USERS)
    target.create_if_absent(USERS.table_schema)
    if _DEDUPLICATED_AT_START_KEY not in target.notes:
        target.rewrite(target.read().distinct(), {_DEDUPLICATED_AT_START_KEY: True})
    process_available(
        records_df,
        warehouse,
        "current_users",
        lambda batch: _upsert_records(
            batch, warehouse, USERS, batch.rows, version_precedence()
        ),
    )


def ingest_cart_pages(responses_df: DataFrame, warehouse: Warehouse) -> None:
    """Parse raw cart pages into cart lines. The latest complete record of a cart replaces all its lines.

    Pages with fetch or parse errors, and carts with missing fields, go to the dead-letter table with the reason.
    """

    def process_batch(batch: MicroBatch) -> None:
        error_reason = F.coalesce(
            envelopes.fetch_error_reason(),
            F.when(~F.col("fits"), envelopes.parse_error_reason()),
        )
        parsed_df = batch.rows.transform(envelopes.make_page_parser(CARTS)).withColumn(
            "reason", error_reason
        )
        is_rejected = F.col("reason").isNotNull()
        pages_df = batch.scratch.materialize(
            parsed_df.select(
                "run_timestamp",
                "response_id",
                "reason",
                F.when(is_rejected, F.col("body")).alias("content"),
                "records",
            )
        )
        carts_df = envelopes.unnest_records(
            pages_df.filter(~is_rejected), "run_timestamp", "response_id"
        )
        incomplete_df = incomplete_records(carts_df, CARTS).select(
            "run_timestamp",
            "response_id",
            "position",
            F.concat(F.lit("the cart lacks "), "missing_fields").alias("reason"),
            envelopes.to_envelope(CARTS).alias("content"),
        )
        dead_letters_df = incomplete_df.unionByName(
            pages_df.filter(is_rejected).drop("records"), allowMissingColumns=True
        )
        batch.append_once(warehouse.table(DEAD_LETTER_TABLE), dead_letters_df)
        latest_page_precedence = F.struct("run_timestamp", "response_id", "position")
        _upsert_records(
            batch,
            warehouse,
            CARTS,
            carts_df.filter(is_complete(CARTS)),
            latest_page_precedence,
        )

    warehouse.target(CARTS).create_if_absent(CARTS.table_schema)
    process_available(
        responses_df.filter(F.col("data_type") == CARTS.name),
        warehouse,
        "cart_pages",
        process_batch,
    )


def _store_new_records(
    batch: MicroBatch,
    warehouse: Warehouse,
    entity: Entity,
    records_df: DataFrame,
    watermark: int,
    precedence: Column,
) -> None:
    candidates_df = records_df.filter(F.col("id").isNull() | is_new(watermark))
    if entity.must_be_complete:
        batch.append_once(
            warehouse.table(get_quarantine_table_name(entity)),
            incomplete_records(candidates_df, entity),
        )
        candidates_df = candidates_df.filter(is_complete(entity))
    _upsert_records(
        batch,
        warehouse,
        entity,
        candidates_df.filter(rows_per_record(entity) > 0),
        precedence,
    )


def _upsert_records(
    batch: MicroBatch,
    warehouse: Warehouse,
    entity: Entity,
    records_df: DataFrame,
    precedence: Column,
) -> None:
    """Upsert the records that win by precedence, replacing all existing rows for their ids."""
    ledger = Ledger(warehouse, batch.stream, batch.scratch)
    updates_df = ledger.winners(records_df, precedence)
    keys_df = updates_df.select(F.col("id").alias(entity.key))
    new_rows_df = to_target_rows(updates_df, entity)
    warehouse.target(entity).merge(
        keys_df,
        lambda existing_df: replace_groups(
            existing_df, new_rows_df, entity.key, keys_df
        ),
    )
    ledger.record(updates_df.select(*LEDGER_COLUMNS))
