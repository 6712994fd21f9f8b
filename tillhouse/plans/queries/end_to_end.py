"""End-to-end ELT jobs that run on a dataset's recorded API responses."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, ENTITIES
from tillhouse.functions.times import utc_now
from tillhouse.plans import reports
from tillhouse.plans.elt import EltOptions, run_elt
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.landing import Snapshot
from tillhouse.sources.rest import RecordedSource
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.warehouse.database import Warehouse, trial_warehouse


class JobStopped(BaseException):
    """Simulates a shutdown by bypassing the job's error handlers, so nothing is logged."""


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every recorded run into the stored tables, refresh the reports, and return the user report."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES, with_run_log=True)
    run_elt(
        RecordedSource(dataset.responses),
        new_scratch_path(spark, "landing"),
        warehouse,
        _get_latest_run_time(dataset),
    )
    return reports.USER_SUMMARY.read(warehouse)


def elt_with_recent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`elt_end_to_end`, but also load updates and late-arriving records within each entity's lookback window."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset, *ENTITIES, with_run_log=True)
    source = RecordedSource(dataset.responses)
    run_elt(
        source,
        new_scratch_path(spark, "landing"),
        warehouse,
        _get_latest_run_time(dataset),
        EltOptions(with_changes=True),
    )
    return reports.USER_SUMMARY.read(warehouse)


def elt_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs into an empty warehouse and return its category report."""
    dataset = Dataset(spark, data_dir)
    warehouse = trial_warehouse(dataset)
    run_elt(
        RecordedSource(dataset.responses),
        new_scratch_path(spark, "landing"),
        warehouse,
        _get_latest_run_time(dataset),
    )
    return reports.CATEGORY_SUMMARY.read(warehouse)


def elt_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a shutdown between staging and merging carts, restart the job, and return the cart report.

    The restart reopens the warehouse under a different database name, so recovery relies only on persisted state.
    """
    dataset = Dataset(spark, data_dir)
    source = RecordedSource(dataset.responses)
    run_time = _get_latest_run_time(dataset)
    landing_folder = new_scratch_path(spark, "landing")
    warehouse = trial_warehouse(dataset, *ENTITIES, with_run_log=True)
    with suppress(JobStopped):
        run_elt(
            source,
            landing_folder,
            warehouse,
            run_time,
            EltOptions(after_staging=_stop_at_carts),
        )

    reopened_warehouse = Warehouse(
        spark, warehouse.folder, f"{warehouse.database}_reopened"
    )
    run_elt(source, landing_folder, reopened_warehouse, run_time)
    return reports.CART_DETAILS.read(reopened_warehouse)


def _stop_at_carts(snapshot: Snapshot) -> None:
    if snapshot.entity is CARTS:
        raise JobStopped


def _get_latest_run_time(dataset: Dataset) -> datetime:
    return dataset.responses.agg(F.max("run_timestamp")).first()[0] or utc_now()
