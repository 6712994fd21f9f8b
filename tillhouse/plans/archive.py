"""JSON archival of source data: raw pages, snapshots of landed records, and snapshot compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.operators.versions import get_latest_records
from tillhouse.sources import envelopes
from tillhouse.sources.landing import LandingZone, Snapshot
from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import materialize


class PageArchive:
    """Archive of an entity's raw API pages, stored one per line so a corrupt page affects only its own records.

    A corrupt body is not valid JSON, so each body is stored as a JSON string.
    """

    def __init__(self, folder: SharedPath, entity: Entity):
        self._folder = folder
        self._entity = entity

    def add(self, responses: DataFrame) -> None:
        """Append the entity's response bodies, skipping responses with an HTTP error status."""
        is_success = (F.col("data_type") == self._entity.name) & (
            F.col("http_status") < envelopes.MIN_HTTP_ERROR_STATUS
        )
        responses.filter(is_success).select("response_id", "body").write.json(
            str(self._folder), mode="append"
        )

    def records(self) -> DataFrame:
        """Return the records from pages that match the envelope schema, with their response_id and position."""
        return envelopes.unnest_records(self._parsed(), "response_id")

    def unreadable_pages(self) -> DataFrame:
        """Return the response_id, body and reason for each page that does not match the envelope schema."""
        invalid_df = self._parsed().filter(~F.col("fits"))
        return invalid_df.select(
            "response_id", "body", envelopes.parse_error_reason().alias("reason")
        )

    def _parsed(self) -> DataFrame:
        reader = self._folder.spark.read.schema(
            "response_id bigint, body string"
        ).option("mode", "FAILFAST")
        return reader.json(str(self._folder)).transform(
            envelopes.make_page_parser(self._entity)
        )


def archive_records(
    landing: LandingZone, entity: Entity, records_df: DataFrame
) -> list[Snapshot]:
    """Write landed records back as envelopes, one snapshot per run. The earliest run is the baseline."""
    with landing.receive(_to_pages(records_df, entity)) as uncommitted:
        return [
            landing.publish(snapshot, is_baseline=index == 0)
            for index, snapshot in enumerate(uncommitted)
        ]


def read_records(
    landing: LandingZone, entity: Entity, snapshots: list[Snapshot]
) -> DataFrame:
    """Read snapshot records with their snapshot_path and run_timestamp. A schema mismatch fails the read."""
    pages_df = landing.read_pages(snapshots).transform(
        envelopes.make_page_parser(entity)
    )
    error = F.concat("snapshot_path", F.lit(f": {envelopes.SCHEMA_MISMATCH_ERROR}"))
    valid_df = pages_df.withColumn(
        "records",
        F.when(F.col("fits"), F.col("records")).otherwise(F.raise_error(error)),
    )
    return envelopes.unnest_records(valid_df, "snapshot_path", "run_timestamp").drop(
        "position"
    )


def compact_records(
    landing: LandingZone, entity: Entity, records_df: DataFrame
) -> DataFrame:
    """Write the latest record for each id as a new baseline snapshot, using the latest run's timestamp.

    Returns those records, with the first run, last run and number of runs in which each id appeared.
    """
    latest_df = materialize(
        get_latest_records(
            records_df,
            F.min("run_timestamp").alias("first_seen"),
            F.max("run_timestamp").alias("last_seen"),
            F.count_distinct("run_timestamp").alias("runs"),
        )
    )
    latest_run_time = latest_df.agg(F.max("last_seen")).first()[0]
    archive_records(
        landing,
        entity,
        latest_df.withColumn("run_timestamp", timestamp_ntz_lit(latest_run_time)),
    )
    return latest_df


def _to_pages(records_df: DataFrame, entity: Entity) -> DataFrame:
    body = envelopes.to_envelope(entity, "updated_at")
    return records_df.select(
        F.lit(entity.name).alias("data_type"), "run_timestamp", body.alias("body")
    )
