"""End-to-end ELT job, from API pages to reports, run as one Spark application scheduled every six hours.

The job itself is stateless. Each target commits a checkpoint atomically with its data, recording the last
*finalized* run: one that was loaded, was empty, or was rejected as invalid. It also records which runs have
updates pending a merge, and the landing zone tracks what has landed. After an interruption at any point,
a restart therefore loads exactly the unfinished work.
"""

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.errors import describe
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.plans import extract, lookback, reports
from tillhouse.plans.incremental_reports import refresh_after_appends
from tillhouse.plans.transform import SnapshotTransformer
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import (
    AUDIT_COLUMNS,
    to_auditable_records,
    parse_snapshot,
)
from tillhouse.sources.landing import LandingZone, Snapshot
from tillhouse.sources.rest import Source
from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import job_scratch, materialize
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.run_log import Outcome, Status, get_last_success_times
from tillhouse.warehouse.table import Notes

logger = logging.getLogger(__name__)

# Merging updates may rewrite the whole target, so batch up to a week of backlogged runs into one merge.
RUNS_PER_MERGE = 28
_FINALIZED_RUN_KEY = "settled_run"
_PENDING_CHANGES_KEY = "owed_changes"


@dataclass(frozen=True)
class EltOptions:
    """Per-deployment configuration for the ELT job.

    Attributes:
        revenue: how line revenue is calculated in the summaries.
        with_changes: merge records updated within the lookback window, as well as loading ids above the watermark.
        incremental_reports: update the reports from new lines where possible, instead of rebuilding them.
        required: required table columns per entity. A run is rejected if a new row has a null in any of them.
        after_staging: hook called between staging and merging a batch. A custom audit can raise to abort the merge.
    """

    revenue: reports.RevenueBasis = reports.RevenueBasis.CART
    with_changes: bool = False
    incremental_reports: bool = False
    required: Mapping[Entity, Sequence[str]] = field(default_factory=dict)
    after_staging: Callable[[Snapshot], None] | None = None


DEFAULT_OPTIONS = EltOptions()


def run_elt(
    source: Source,
    landing_folder: str | SharedPath,
    warehouse: Warehouse,
    run_time: datetime,
    options: EltOptions = DEFAULT_OPTIONS,
) -> list[Outcome]:
    """Extract, transform and load every pending run up to ``run_time``, oldest first, then refresh the reports.

    The source may be live endpoints, whose pages are timestamped with ``run_time``, or a recording of any number
    of runs. Missing tables are created. Entities are processed concurrently, and a failure in one does not
    block the others. Returns the outcomes appended to the run log.
    """
    warehouse.create_tables()
    warehouse.run_log.tidy()
    landing = LandingZone(warehouse.spark, landing_folder)
    last_success_times = get_last_success_times(warehouse.run_log.read())
    jobs = [
        _EntityJob(entity, landing, warehouse, last_success_times[entity], options)
        for entity in ENTITIES
    ]

    refresh_reports = (
        refresh_after_appends if options.incremental_reports else reports.refresh_all
    )
    with job_scratch(warehouse.spark):
        pending_df = source.responses(run_time).filter(
            reduce(operator.or_, (job.is_unsettled() for job in jobs))
        )
        with extract.receive(pending_df, landing) as check_results:
            run_concurrently(
                warehouse.spark,
                lambda job: job.load_runs(check_results, run_time),
                jobs,
            )
        refresh_reports(warehouse, options.revenue)
    return [outcome for job in jobs for outcome in job.logged]


@dataclass
class _PendingRun:
    """An unfinalized run. Holds a check result before landing, a snapshot after, or neither if extraction failed."""

    received: extract.ResponseCheckResult | None = None
    snapshot: Snapshot | None = None


@dataclass(frozen=True)
class _PendingChanges:
    """A finalized snapshot with unmerged updates, and the previous success time that anchors its lookback window."""

    snapshot: Snapshot
    last_success: datetime | None

    def as_note(self) -> Notes:
        return {
            "run_time": self.snapshot.run_time.isoformat(),
            "is_baseline": self.snapshot.is_baseline,
            "last_success": self.last_success and self.last_success.isoformat(),
        }

    @classmethod
    def from_note(cls, entity: Entity, metadata: Notes) -> Self:
        snapshot = Snapshot(
            entity,
            datetime.fromisoformat(metadata["run_time"]),
            metadata["is_baseline"],
        )
        return cls(
            snapshot,
            metadata["last_success"]
            and datetime.fromisoformat(metadata["last_success"]),
        )


class _EntityJob:
    """Loads one entity's runs. They must be loaded in order, because each advances the watermark for the next."""

    def __init__(
        self,
        entity: Entity,
        landing: LandingZone,
        warehouse: Warehouse,
        last_success: datetime | None,
        options: EltOptions,
    ):
        self.logged: list[Outcome] = []
        self._entity = entity
        self._landing = landing
        self._warehouse = warehouse
        self._with_changes = options.with_changes
        self._after_staging = options.after_staging
        self._target = warehouse.target(entity)
        self._transformer = SnapshotTransformer(
            entity, landing, warehouse, options.required.get(entity, ())
        )
        self._settled_at_start = _deserialize_outcome(entity, self._target.notes)
        self._success_at_start = last_success
        self._watermark: int | None = None
        self._parsed: dict[Snapshot, DataFrame] = {}
        self._appended_above: dict[Snapshot, int] = {}

    def is_unsettled(self) -> Column:
        """Return a predicate matching responses from this entity's unfinalized runs."""
        return (F.col("data_type") == self._entity.name) & (
            F.col("run_timestamp") > timestamp_ntz_lit(self._settled_through)
        )

    def load_runs(
        self, check_results: Sequence[extract.ResponseCheckResult], until: datetime
    ) -> None:
        """Land and finalize pending runs, first completing any interrupted work from the last finalized run."""
        if self._settled_at_start and not self._warehouse.run_log.holds(
            self._settled_at_start
        ):
            self._log([self._settled_at_start])

        runs = self._pending_runs(check_results, until)
        can_load = self._merge_owed_changes()
        for index, run in enumerate(runs):
            # Until the first success, this run's outcome determines whether the next snapshot is a baseline.
            self._land(runs[index:] if self._last_success or not can_load else [run])
            if can_load and run.snapshot:
                can_load = self._attempt(self._settle, run.snapshot)
                if not can_load or len(self._owed_changes) >= RUNS_PER_MERGE:
                    can_load = self._merge_owed_changes() and can_load
        if can_load:
            self._merge_owed_changes()

    def _merge_owed_changes(self) -> bool:
        """Merge pending updates and return True if none remain. A failure is logged for the latest of their runs."""
        pending = self._owed_changes
        return not pending or self._attempt(
            lambda _: self._load_changes(pending), pending[-1].snapshot
        )

    def _attempt(self, step: Callable[[Snapshot], None], snapshot: Snapshot) -> bool:
        """Run a step and return whether it succeeded. Failures are not data errors, so the next job retries them.

        After a failure, later runs must stay in the landing zone or the watermark would skip this run's records.
        """
        try:
            step(snapshot)
        except Exception as error:
            logger.exception("could not load %s", snapshot.path)
            self._log(
                [
                    Outcome(
                        self._entity,
                        snapshot.run_time,
                        Status.FAILED,
                        error=describe(error),
                    )
                ]
            )
            return False
        return True

    def _load_changes(self, pending: Sequence[_PendingChanges]) -> None:
        lookback.load_newer_changes(
            self._warehouse,
            self._entity,
            [self._landed_run(changes) for changes in pending],
        )
        self._target.publish(notes={_PENDING_CHANGES_KEY: None})
        self._parsed.clear()

    def _landed_run(self, changes: _PendingChanges) -> lookback.LandedRun:
        records_df = self._records_of(changes.snapshot).drop(*AUDIT_COLUMNS)
        return lookback.LandedRun(
            records_df,
            changes.last_success,
            self._appended_above.pop(changes.snapshot, None),
        )

    def _records_of(self, snapshot: Snapshot) -> DataFrame:
        """Return a snapshot's records, materialized so the JSON is parsed once for both inserts and updates."""
        if snapshot not in self._parsed:
            pages_df = parse_snapshot(
                self._landing.read_pages([snapshot]), self._entity
            )
            self._parsed[snapshot] = materialize(
                to_auditable_records(pages_df, self._entity)
            )
        return self._parsed[snapshot]

    @property
    def _owed_changes(self) -> list[_PendingChanges]:
        """Pending changes, oldest first. Tables written by older versions may store one entry instead of a list."""
        entries = self._target.notes.get(_PENDING_CHANGES_KEY) or []
        return [
            _PendingChanges.from_note(self._entity, entry)
            for entry in (entries if isinstance(entries, list) else [entries])
        ]

    @property
    def _settled_through(self) -> datetime:
        return (
            self._settled_at_start.run_time if self._settled_at_start else datetime.min
        )

    @property
    def _last_success(self) -> datetime | None:
        success_times = (
            outcome.run_time
            for outcome in self.logged
            if outcome.status is Status.SUCCESS
        )
        return max(success_times, default=self._success_at_start)

    def _pending_runs(
        self, check_results: Sequence[extract.ResponseCheckResult], until: datetime
    ) -> list[_PendingRun]:
        """List pending runs in order, reusing landed snapshots. Runs are keyed to the second, like snapshot names."""
        runs = {
            snapshot.run_time: _PendingRun(snapshot=snapshot)
            for snapshot in self._landing.snapshots(self._entity)
        }
        for result in check_results:
            if result.outcome.entity is self._entity:
                run = runs.setdefault(
                    result.outcome.run_time.replace(microsecond=0), _PendingRun(result)
                )
                if run.snapshot:
                    run.snapshot = replace(
                        run.snapshot, run_time=result.outcome.run_time
                    )
        return [
            runs[run_time]
            for run_time in sorted(runs)
            if self._settled_through < run_time <= until
        ]

    def _land(self, runs: Sequence[_PendingRun]) -> None:
        outcomes = []
        for run in runs:
            if run.received:
                extraction = extract.land(
                    run.received, self._landing, self._last_success
                )
                run.received, run.snapshot = None, extraction.snapshot
                outcomes.append(extraction.outcome)
        self._log(outcomes)

    def _settle(self, snapshot: Snapshot) -> None:
        """Finalize a snapshot by loading its new rows or recording it as empty or rejected."""
        if self._watermark is None:
            self._watermark = self._warehouse.watermark(self._entity)
        parsed_df = self._records_of(snapshot) if self._with_changes else None
        batch = self._transformer.transform(snapshot, self._watermark, parsed_df)
        status = Status.FAILED if batch.error else Status.SUCCESS
        outcome = Outcome(
            self._entity, snapshot.run_time, status, batch.rows_out or 0, batch.error
        )

        is_first_load = self._watermark == 0 and self._target.is_empty()
        if batch.parts and not is_first_load:
            staging = self._warehouse.staging(self._entity)
            staging.publish(batch.parts, retired=staging.parts)
            if self._after_staging:
                self._after_staging(snapshot)
        # All ids are above the watermark, so no existing row can match. The merge only has to add the batch's
        # partitions to the target, so its cost is independent of table size.
        metadata = dict(_serialize_outcome(outcome))
        if self._with_changes and status is Status.SUCCESS:
            pending = [
                *self._owed_changes,
                _PendingChanges(snapshot, self._last_success),
            ]
            metadata[_PENDING_CHANGES_KEY] = [changes.as_note() for changes in pending]
            self._appended_above[snapshot] = batch.watermark
        self._target.publish(batch.parts, notes=metadata)

        if batch.parts:
            self._watermark = batch.max_id
        self._log([outcome])

    def _log(self, outcomes: Sequence[Outcome]) -> None:
        self._warehouse.run_log.append(outcomes)
        self.logged += outcomes


def _serialize_outcome(outcome: Outcome) -> Notes:
    fields = {
        "status": outcome.status.value,
        "records": outcome.records,
        "error": outcome.error,
    }
    return {_FINALIZED_RUN_KEY: {"run_time": outcome.run_time.isoformat(), **fields}}


def _deserialize_outcome(entity: Entity, metadata: Notes) -> Outcome | None:
    if _FINALIZED_RUN_KEY not in metadata:
        return None
    checkpoint = metadata[_FINALIZED_RUN_KEY]
    run_time = datetime.fromisoformat(checkpoint["run_time"])
    return Outcome(
        entity,
        run_time,
        Status(checkpoint["status"]),
        checkpoint["records"],
        checkpoint["error"],
    )
