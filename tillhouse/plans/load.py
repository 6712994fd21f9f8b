"""Load: write cleaned batches to target tables. The initial load inserts directly; later loads stage and merge."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.entities import Entity, union_entities
from tillhouse.errors import AmbiguousMerge, BatchRefused, describe
from tillhouse.functions.times import utc_now
from tillhouse.operators.merge import (
    min_ambiguous_key,
    count_rows_by_key,
    raise_if_ambiguous,
    replace_groups,
    upsert,
)
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.storage.scratch import job_scratch
from tillhouse.warehouse.catalog import PARTITION_COLUMN
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.run_log import Outcome, Status
from tillhouse.warehouse.table import Table

logger = logging.getLogger(__name__)

RESULT_SCHEMA = "data_type string, load_mode string, status string, records_loaded bigint, batch_rows bigint, bad_rows bigint"
ROWS_AFFECTED_SCHEMA = (
    "data_type string, status string, staged_rows bigint,"
    " rows_inserted bigint, rows_updated bigint, rows_deleted bigint, rows_affected bigint"
)


class RowsAffected(NamedTuple):
    """Counts of target rows affected by a load. A row overwritten with identical values counts as updated."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class LoadMode(StrEnum):
    """How a batch is loaded: skipped if empty, inserted directly into an empty target, or staged and merged."""

    NONE = "none"
    INSERT = "insert"
    MERGE = "merge"


@dataclass(frozen=True)
class BatchProfile:
    """Batch statistics: total rows, rows with a null in a required column, and null counts per column."""

    rows: int
    bad_rows: int
    nulls: Mapping[str, int]


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one entity. Mode and profile are None if the load failed before they were determined."""

    entity: Entity
    profile: BatchProfile | None = None
    mode: LoadMode | None = None
    affected: RowsAffected = RowsAffected()
    error: str | None = None

    @property
    def status(self) -> Status:
        return Status.FAILED if self.error else Status.SUCCESS

    @property
    def records_loaded(self) -> int:
        """Number of batch rows loaded, including those that left the target unchanged."""
        return 0 if self.error else self.profile.rows


def get_required_columns(entity: Entity, opt_out: Collection[str] = ()) -> list[str]:
    """Return the non-nullable columns in the entity's table schema, excluding those in ``opt_out``."""
    return [
        field.name
        for field in entity.table_schema
        if not field.nullable and field.name not in opt_out
    ]


def profile_batch(
    batch: DataFrame, required_columns: Sequence[str] = ()
) -> BatchProfile:
    """Count a batch's rows and the nulls in its required columns in one pass."""
    null_checks = [F.col(name).isNull() for name in required_columns]
    any_null = F.array_contains(F.array(F.lit(False), *null_checks), True)
    row_count, invalid_count, *null_counts = batch.agg(
        F.count("*"), F.count_if(any_null), *map(F.count_if, null_checks)
    ).first()
    return BatchProfile(
        row_count,
        invalid_count,
        {
            name: count
            for name, count in zip(required_columns, null_counts, strict=True)
            if count
        },
    )


def stage_batch(warehouse: Warehouse, entity: Entity, batch: DataFrame) -> int:
    """Overwrite the entity's staging table and return the row count. An empty batch leaves the table unchanged."""
    staging = warehouse.staging(entity)
    staging.create_if_absent(entity.table_schema)
    observation = Observation()
    if not (
        partitions := staging.prepare(
            batch.observe(observation, F.count("*").alias("rows"))
        )
    ):
        return 0
    staging.publish(partitions, retired=staging.parts)
    return observation.get["rows"]


def merge_into(target: Table, entity: Entity, staged_df: DataFrame) -> RowsAffected:
    """Merge staged rows atomically: users and products are upserted, and carts are replaced in full.

    A single scan of the target's keys finds the affected partitions, conflicts and row counts.

    Raises:
        AmbiguousMerge: multiple staged rows match an existing user or product.
    """
    key = entity.key
    is_replace = bool(entity.line_list)
    with job_scratch(target.spark) as scratch:
        keys_df = staged_df.select(key)
        partitions_agg = F.collect_set(PARTITION_COLUMN).alias("parts")
        counts_df = scratch.materialize(
            count_rows_by_key(
                target.locate(keys_df, counted=True),
                staged_df,
                key,
                partitions_agg,
                weight="count",
            )
        )
        affected_partitions, ambiguous_key, matched, inserted = counts_df.agg(
            F.array_distinct(F.flatten(F.collect_set("parts"))),
            min_ambiguous_key(key),
            F.zeroifnull(F.sum("target_rows")),
            F.zeroifnull(
                F.sum(
                    F.when(
                        F.col("target_rows").isNull() | F.lit(is_replace),
                        F.col("source_rows"),
                    )
                )
            ),
        ).first()
        if not is_replace:
            raise_if_ambiguous(key, ambiguous_key)
        merge_fn = replace_groups if is_replace else upsert
        target.merge_in_ranges(
            affected_partitions,
            keys_df,
            lambda target_df, ranges: merge_fn(
                target_df, staged_df, key, counts_df, ranges
            ),
        )
    affected = (
        RowsAffected(inserted, deleted=matched)
        if is_replace
        else RowsAffected(inserted, updated=matched)
    )
    logger.info(
        "merged into %s: %d rows inserted, %d updated, %d deleted",
        target.name,
        *affected,
    )
    return affected


def stage_and_merge(
    warehouse: Warehouse, entity: Entity, batch: DataFrame
) -> RowsAffected:
    """Stage and merge a batch. An empty batch skips the merge, so previously staged rows are not merged again."""
    if not stage_batch(warehouse, entity, batch):
        return RowsAffected()
    return merge_into(
        warehouse.target(entity), entity, warehouse.staging(entity).read()
    )


def load_batch(
    warehouse: Warehouse,
    entity: Entity,
    batch: DataFrame,
    required_columns: Sequence[str] = (),
) -> LoadResult:
    """Load one batch. On failure, the error is returned instead of raised and the target is unchanged."""
    target = warehouse.target(entity)
    result = LoadResult(entity)
    try:
        result = replace(result, profile=profile_batch(batch, required_columns))
        if not result.profile.rows:
            return replace(result, mode=LoadMode.NONE)
        result = replace(
            result, mode=LoadMode.INSERT if target.is_empty() else LoadMode.MERGE
        )
        if result.profile.nulls:
            null_summary = ", ".join(
                f"{name} ({count})" for name, count in result.profile.nulls.items()
            )
            raise BatchRefused(f"nulls in required columns: {null_summary}")
        if result.mode is LoadMode.INSERT:
            target.append(batch)
            return replace(result, affected=RowsAffected(result.profile.rows))
        return replace(result, affected=stage_and_merge(warehouse, entity, batch))
    except Exception as error:
        return replace(result, error=describe(error))


def load(
    warehouse: Warehouse,
    batches: Mapping[Entity, DataFrame],
    run_time: datetime,
    required_columns: Mapping[Entity, Sequence[str]] | None = None,
) -> list[LoadResult]:
    """Load the batches concurrently and log each outcome. A batch with nulls in ``required_columns`` is rejected."""
    warehouse.create_tables()

    def load_entity(entity: Entity) -> LoadResult:
        return load_batch(
            warehouse, entity, batches[entity], (required_columns or {}).get(entity, ())
        )

    results = run_concurrently(warehouse.spark, load_entity, batches)
    warehouse.run_log.append(
        [
            Outcome(
                result.entity,
                run_time,
                result.status,
                result.records_loaded,
                result.error,
            )
            for result in results
        ]
    )
    return results


def merge_batches(
    warehouse: Warehouse, batches: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Stage and merge the batches concurrently and return merge metrics. A rejected merge does not block the others."""
    warehouse.create_tables()

    def merge_entity(entity: Entity) -> tuple:
        status = Status.SUCCESS
        staged_count = stage_batch(warehouse, entity, batches[entity])
        affected = RowsAffected()
        try:
            if staged_count:
                affected = merge_into(
                    warehouse.target(entity), entity, warehouse.staging(entity).read()
                )
        except AmbiguousMerge as error:
            log_rejected_merge(warehouse, entity, error)
            status = Status.FAILED
        return entity.name, status.value, staged_count, *affected, sum(affected)

    return create_literal_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, merge_entity, batches),
        ROWS_AFFECTED_SCHEMA,
    )


def log_rejected_merge(
    warehouse: Warehouse, entity: Entity, error: AmbiguousMerge
) -> None:
    """Record a rejected merge in both the application log and the run log."""
    logger.error("%s is unchanged: %s", entity.table, error)
    warehouse.run_log.append(
        [Outcome(entity, utc_now(), Status.FAILED, error=describe(error))]
    )


def summary(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Return the load results as a DataFrame, with each target's current row count in ``rows_after``."""
    rows = [
        (
            result.entity.name,
            result.mode and result.mode.value,
            result.status.value,
            result.records_loaded,
            result.profile and result.profile.rows,
            result.profile and result.profile.bad_rows,
        )
        for result in results
    ]
    row_counts_df = union_entities(
        lambda entity: warehouse.target(entity)
        .read()
        .agg(F.count("*").alias("rows_after")),
        [result.entity for result in results],
    )
    return create_literal_df(warehouse.spark, rows, RESULT_SCHEMA).join(
        row_counts_df, "data_type"
    )


def with_total_row(summary_df: DataFrame) -> DataFrame:
    """Add a ``total`` row to a :func:`summary`, summing ``records_loaded`` and ``rows_after``."""
    is_entity_row = F.grouping("data_type") == 0
    rollup_df = summary_df.rollup("data_type").agg(
        F.when(is_entity_row, F.first("load_mode")).alias("load_mode"),
        F.when(is_entity_row, F.first("status")).alias("status"),
        F.sum("records_loaded").alias("records_loaded"),
        F.sum("rows_after").alias("rows_after"),
    )
    return rollup_df.fillna("total", ["data_type"])
