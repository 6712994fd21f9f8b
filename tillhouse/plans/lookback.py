"""Incremental loading by update time, to capture updates and late-arriving records that the id watermark misses."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.cleaning import (
    is_new,
    rows_per_record,
    to_target_rows,
    filter_updated_since,
)
from tillhouse.operators.completeness import incomplete_records, is_complete
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import get_latest_records, version_precedence
from tillhouse.plans.load import stage_and_merge
from tillhouse.storage.scratch import job_scratch, materialize
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.ledger import LEDGER_COLUMNS, Ledger

_RUN = "run_no"
_APPENDED = "is_appended"


class LandedRun(NamedTuple):
    """One run's records and the time of the previous successful run, which anchors its lookback window.

    ``appended_above`` is the watermark above which the run's rows were appended, if nothing has changed them since.
    """

    records: DataFrame
    last_success: datetime | None
    appended_above: int | None = None


def cutoff(entity: Entity, last_success: datetime | None) -> datetime | None:
    """Return the time after which updated records are reprocessed, or None before the first load."""
    return last_success and last_success - timedelta(days=entity.lookback_days)


def get_quarantine_table_name(entity: Entity) -> str:
    """Return the name of the table that holds the incomplete records from the latest lookback load."""
    return f"lookback_quarantine_{entity.name}"


def load_changes(
    warehouse: Warehouse,
    entity: Entity,
    records: DataFrame,
    last_success: datetime | None,
) -> None:
    """Stage and atomically merge the latest version of each record updated within the lookback window.

    Deduplication runs before the price filter, so a product that no longer exceeds the price floor keeps its stored
    row and is not overwritten by an older, higher-priced version. The load is idempotent and deletes no records.
    Incomplete carts are excluded before deduplication; the quarantine table holds those from the latest load.
    """
    warehouse.target(entity).create_if_absent(entity.table_schema)
    recent_records = _filter_recent_records(entity, records, last_success)
    _quarantine_incomplete(warehouse, entity, recent_records)
    stage_and_merge(
        warehouse,
        entity,
        to_target_rows(
            get_latest_records(_filter_loadable(entity, recent_records)), entity
        ),
    )


def load_newer_changes(
    warehouse: Warehouse, entity: Entity, runs: Sequence[LandedRun]
) -> None:
    """Like :func:`load_changes`, but use a ledger so stale versions never overwrite newer ones from earlier runs or calls.

    The result is equivalent to merging the runs sequentially, oldest first, but the target is rewritten only once.
    """
    with job_scratch(warehouse.spark) as scratch:
        ledger = Ledger(warehouse, f"changed_{entity.name}", scratch)
        runs = [_tag_run(entity, run, number) for number, run in enumerate(runs, 1)]
        recent_records = reduce(
            DataFrame.unionByName,
            (
                _filter_recent_records(entity, run.records, run.last_success)
                for run in runs
            ),
        )
        _quarantine_incomplete(
            warehouse,
            entity,
            recent_records.filter(F.col(_RUN) == len(runs)).drop(_RUN, _APPENDED),
        )
        # A version that yields no rows, such as a product that fails the price filter, leaves the previous version's rows in place.
        flag_conditions = {
            "is_newest": F.lit(True),
            "is_lasting": rows_per_record(entity) > 0,
        }
        accepted_versions = ledger.successive_winners(
            _filter_loadable(entity, recent_records),
            version_precedence(),
            _RUN,
            **flag_conditions,
        )
        if not accepted_versions.isEmpty():
            stage_and_merge(
                warehouse,
                entity,
                to_target_rows(
                    _exclude_already_appended(
                        accepted_versions.filter("is_lasting"), runs
                    ),
                    entity,
                ),
            )
            ledger.record(accepted_versions.filter("is_newest").select(*LEDGER_COLUMNS))


def _tag_run(entity: Entity, run: LandedRun, number: int) -> LandedRun:
    is_above_watermark = (
        F.lit(False) if run.appended_above is None else is_new(run.appended_above)
    )
    tag_columns = {
        _RUN: F.lit(number),
        _APPENDED: is_above_watermark & (rows_per_record(entity) > 0),
    }
    return run._replace(records=run.records.withColumns(tag_columns))


def _exclude_already_appended(
    versions: DataFrame, runs: Sequence[LandedRun]
) -> DataFrame:
    """Exclude versions already appended as the only record for their id, since merging them would be a no-op."""
    appended_ids = reduce(
        DataFrame.unionByName,
        (run.records.filter(_APPENDED).select("id") for run in runs),
    )
    duplicate_ids = materialize(
        appended_ids.groupBy("id").count().filter(F.col("count") > 1)
    )
    return lookup(versions, duplicate_ids, "id").filter(
        ~F.col(_APPENDED) | F.col("count").isNotNull()
    )


def _filter_recent_records(
    entity: Entity, records: DataFrame, last_success: datetime | None
) -> DataFrame:
    return filter_updated_since(records, cutoff(entity, last_success)).filter(
        F.col("id").isNotNull()
    )


def _quarantine_incomplete(
    warehouse: Warehouse, entity: Entity, records: DataFrame
) -> None:
    if entity.must_be_complete:
        warehouse.table(get_quarantine_table_name(entity)).replace(
            incomplete_records(records, entity)
        )


def _filter_loadable(entity: Entity, records: DataFrame) -> DataFrame:
    return records.filter(is_complete(entity)) if entity.must_be_complete else records
