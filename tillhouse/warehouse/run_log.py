"""Append-only log of each entity's outcome in each run."""

import logging
from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, ENTITY_BY_NAME, Entity
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.schemas import RUN_LOG_ROW
from tillhouse.session import create_literal_df
from tillhouse.warehouse.table import Table

logger = logging.getLogger(__name__)

# Every append adds a tiny partition. Above this threshold, reading them costs more than compacting them.
MOST_PARTS = 64


class Status(StrEnum):
    """EXTRACTED once a snapshot has landed, SUCCESS once a batch has loaded, and FAILED if any step fails."""

    EXTRACTED = "EXTRACTED"
    SUCCESS = "SUCCESS"
    FAILED = "FAILED"


class Outcome(NamedTuple):
    """The result of one step of a run for one entity."""

    entity: Entity
    run_time: datetime
    status: Status
    records: int = 0
    error: str | None = None


def summarize_successful_runs(log_df: DataFrame) -> DataFrame:
    """Return last_timestamp, total_runs and is_first_run for every entity, including those absent from the log."""
    entity_names = [entity.name for entity in ENTITIES]
    successful_runs_df = log_df.filter(
        (F.col("status") == Status.SUCCESS.value)
        & F.col("data_type").isin(entity_names)
    )
    entities_df = create_literal_df(
        log_df.sparkSession, [(name,) for name in entity_names], "data_type string"
    )
    return (
        entities_df.unionByName(successful_runs_df, allowMissingColumns=True)
        .groupBy("data_type")
        .agg(
            F.max("last_run_timestamp").alias("last_timestamp"),
            F.count("status").alias("total_runs"),
        )
        .withColumn("is_first_run", F.col("total_runs") == 0)
    )


def get_last_success_times(log_df: DataFrame) -> dict[Entity, datetime | None]:
    """Return the time of each entity's last successful load, or None if it has never loaded."""
    return {
        ENTITY_BY_NAME[row.data_type]: row.last_timestamp
        for row in summarize_successful_runs(log_df).collect()
    }


class RunLog:
    """The warehouse's run log. Its table is created on first use."""

    def __init__(self, table: Table):
        self._table = table

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the log does not exist yet."""
        return (
            self._table.read()
            if self._table.exists
            else create_literal_df(self._table.spark, [], RUN_LOG_ROW)
        )

    def holds(self, outcome: Outcome) -> bool:
        """Return whether the log has an entry with the outcome's entity, run time and status."""
        is_same_run = (F.col("data_type") == outcome.entity.name) & (
            F.col("run_timestamp") == timestamp_ntz_lit(outcome.run_time)
        )
        return (
            not self.read()
            .filter(is_same_run & (F.col("status") == outcome.status.value))
            .isEmpty()
        )

    def tidy(self) -> None:
        """Compact the log if it has too many partitions. Must not run concurrently with an append."""
        if len(self._table.parts) > MOST_PARTS:
            self._table.compact("run_timestamp")

    def append(self, outcomes: Sequence[Outcome]) -> None:
        """Append entries. A write failure is logged, not raised, since it must not undo the work being recorded."""
        rows = [
            (
                outcome.entity.name,
                outcome.run_time,
                outcome.run_time,
                outcome.status.value,
                outcome.records,
                outcome.error,
            )
            for outcome in outcomes
        ]
        if not rows:
            return
        try:
            self._table.create_if_absent(RUN_LOG_ROW)
            self._table.append(
                create_literal_df(self._table.spark, rows, RUN_LOG_ROW).coalesce(1)
            )
        except Exception:
            logger.exception("could not add to the run log: %s", outcomes)
