"""Transform stage: read landed snapshots, validate them and convert new records to warehouse rows."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.errors import describe
from tillhouse.operators.cleaning import is_new, rows_per_record, to_target_rows
from tillhouse.operators.completeness import is_complete
from tillhouse.plans.extract import Extraction
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.envelopes import make_page_parser, unnest_records
from tillhouse.sources.landing import LandingZone, Snapshot
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import Parts

SUMMARY_SCHEMA = (
    "data_type string, run_timestamp timestamp_ntz, watermark bigint, status string, rows_out bigint, max_id bigint,"
    " error_message string"
)
_SCHEMA_MISMATCH_MESSAGE = "page(s) do not fit the envelope schema"


class TransformStatus(StrEnum):
    """Transform outcome: SKIPPED if the run never landed, FAILED if its snapshot is unusable."""

    TRANSFORMED = "TRANSFORMED"
    FAILED = "FAILED"
    SKIPPED = "SKIPPED"


@dataclass(frozen=True)
class CleanBatch:
    """Transform result for one entity's run. On success, ``parts`` holds the rows, ready to commit to a table."""

    entity: Entity
    run_time: datetime
    watermark: int
    verdict: TransformStatus
    rows_out: int | None = None
    max_id: int | None = None
    parts: Parts = field(default_factory=dict)
    error: str | None = None


class SnapshotTransformer:
    """Transforms one entity's snapshots into clean batches with the target schema and the run timestamp.

    Every page must match the envelope schema, and no new row may have a null in the ``required`` columns.
    If the entity requires complete records, every record must also have an id, and every new record all its fields.
    """

    def __init__(
        self,
        entity: Entity,
        landing: LandingZone,
        warehouse: Warehouse,
        required: Sequence[str] = (),
    ):
        self._entity = entity
        self._landing = landing
        self._required = required
        self._target = warehouse.target(entity)
        self._parse = make_page_parser(entity)
        self._is_complete = is_complete(entity)

    def transform(
        self, snapshot: Snapshot, watermark: int, parsed_df: DataFrame | None = None
    ) -> CleanBatch:
        """Validate the snapshot and write its new rows in a single pass, so the JSON is parsed only once.

        Pass the snapshot's ``to_auditable_records`` output as ``parsed_df`` if it is already available.
        """
        records_df = self._read(snapshot) if parsed_df is None else parsed_df
        is_new_record = is_new(watermark)
        rows_out = F.when(is_new_record, rows_per_record(self._entity)).otherwise(0)
        checks = self._faults(is_new_record, rows_out)

        # Collect metrics before filtering, which would hide invalid records.
        observation = Observation()
        observed_df = records_df.observe(
            observation,
            F.sum(rows_out).alias("rows_out"),
            F.max(F.when(rows_out > 0, F.col("id"))).alias("max_id"),
            *(
                F.count_if(condition).alias(message)
                for message, condition in checks.items()
            ),
        )
        parts = self._target.prepare(
            to_target_rows(observed_df.filter(is_new_record), self._entity)
        )

        metrics = observation.get
        if parsed_df is not None and metrics[_SCHEMA_MISMATCH_MESSAGE]:
            # Reparse without updated_at: it may be the only mismatch, and that should not reject the snapshot.
            return self.transform(snapshot, watermark)
        run_args = (self._entity, snapshot.run_time, watermark)
        if errors := [
            f"{metrics[message]} {message}" for message in checks if metrics[message]
        ]:
            return CleanBatch(
                *run_args,
                TransformStatus.FAILED,
                error=f"{snapshot.path}: {'; '.join(errors)}",
            )
        return CleanBatch(
            *run_args,
            TransformStatus.TRANSFORMED,
            metrics["rows_out"],
            metrics["max_id"],
            parts,
        )

    def _read(self, snapshot: Snapshot) -> DataFrame:
        pages_df = self._parse(self._landing.read_pages([snapshot]))
        return unnest_records(pages_df, "run_timestamp", "fits", every_page=True)

    def _faults(self, is_new_record: Column, rows_out: Column) -> dict[str, Column]:
        """Map each validation error message to its failure condition, evaluated per record or empty page."""
        checks = {_SCHEMA_MISMATCH_MESSAGE: ~F.col("fits")}
        if self._entity.must_be_complete:
            is_record = F.col("position").isNotNull()
            checks["record(s) lack a required field"] = is_record & (
                F.col("id").isNull() | (is_new_record & ~self._is_complete)
            )
        for column in self._required:
            checks[f"new record(s) have no {column}"] = (rows_out > 0) & F.col(
                self._entity.mapping[column]
            ).isNull()
        return checks


def transform(
    extractions: Sequence[Extraction], landing: LandingZone, warehouse: Warehouse
) -> list[CleanBatch]:
    """Transform all extractions concurrently, using watermarks read once up front. Nothing is loaded.

    Failed extractions are skipped, and a read or write error in one snapshot does not stop the others.
    """
    for entity in ENTITIES:
        warehouse.target(entity).create_if_absent(entity.table_schema)
    watermarks = dict(
        zip(
            ENTITIES,
            run_concurrently(landing.spark, warehouse.watermark, ENTITIES),
            strict=True,
        )
    )
    transformers = {
        entity: SnapshotTransformer(entity, landing, warehouse) for entity in ENTITIES
    }

    def transform_extraction(extraction: Extraction) -> CleanBatch:
        entity = extraction.outcome.entity
        run_args = (entity, extraction.outcome.run_time, watermarks[entity])
        if extraction.snapshot is None:
            return CleanBatch(
                *run_args, TransformStatus.SKIPPED, error=extraction.outcome.error
            )
        try:
            return transformers[entity].transform(
                extraction.snapshot, watermarks[entity]
            )
        except Exception as error:
            return CleanBatch(*run_args, TransformStatus.FAILED, error=describe(error))

    return run_concurrently(landing.spark, transform_extraction, extractions)


def summary(spark: SparkSession, batches: Sequence[CleanBatch]) -> DataFrame:
    """Return a DataFrame with the status and metrics of each batch."""
    rows = [
        (
            batch.entity.name,
            batch.run_time,
            batch.watermark,
            batch.verdict.value,
            batch.rows_out,
            batch.max_id,
            batch.error,
        )
        for batch in batches
    ]
    return create_literal_df(spark, rows, SUMMARY_SCHEMA)
