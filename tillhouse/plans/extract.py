"""Extract: validate API responses, land the valid ones as snapshots and log the outcomes.

Extraction is all-or-nothing per entity and run. Loading a run with a missing page would advance the id
watermark past that page's records, and they would never be loaded.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITY_BY_NAME
from tillhouse.errors import describe
from tillhouse.session import create_literal_df
from tillhouse.sources import envelopes
from tillhouse.sources.landing import UncommittedSnapshot, LandingZone, Snapshot
from tillhouse.warehouse.run_log import Outcome, RunLog, Status, get_last_success_times

RUN_KEY = ["data_type", "run_timestamp"]
MANIFEST_SCHEMA = (
    "data_type string, run_timestamp timestamp_ntz, status string, record_count bigint,"
    " last_run_timestamp timestamp_ntz, is_first_run boolean, snapshot_path string, error_message string"
)


@dataclass(frozen=True)
class ResponseCheckResult:
    """Validation result for one entity's responses in one run, with the uncommitted snapshot if they passed."""

    outcome: Outcome
    delivery: UncommittedSnapshot | None


@dataclass(frozen=True)
class Extraction:
    """One manifest entry. A failed extraction has no snapshot."""

    outcome: Outcome
    last_success: datetime | None
    snapshot: Snapshot | None


def check_responses(responses: DataFrame) -> list[Outcome]:
    """Validate every entity and run in one pass, counting the records of runs whose pages are all valid."""
    counted_df = responses.withColumn("records", envelopes.record_count())
    page_error = F.coalesce(
        envelopes.fetch_error_reason(),
        F.when(F.col("records").isNull(), envelopes.INVALID_JSON_ERROR),
    )
    run_stats_df = (
        counted_df.select(*RUN_KEY, "url", "records", page_error.alias("problem"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.count("problem").alias("bad_pages"),
            F.sum("records").alias("record_count"),
            F.min(F.concat("url", F.lit(": "), "problem")).alias("example_problem"),
        )
    )
    outcomes = []
    for run in sorted(run_stats_df.collect()):
        entity = ENTITY_BY_NAME[run.data_type]
        if run.bad_pages:
            error = f"{run.bad_pages} of {run.pages} pages failed, such as {run.example_problem}"
            outcomes.append(
                Outcome(entity, run.run_timestamp, Status.FAILED, error=error)
            )
        else:
            outcomes.append(
                Outcome(entity, run.run_timestamp, Status.EXTRACTED, run.record_count)
            )
    return outcomes


@contextmanager
def receive(
    responses: DataFrame, landing: LandingZone
) -> Iterator[list[ResponseCheckResult]]:
    """Validate all runs and write the valid ones, in two passes total. Call :func:`land` inside the ``with`` block."""
    outcomes = check_responses(responses)
    valid_runs = [
        (outcome.entity.name, outcome.run_time)
        for outcome in outcomes
        if outcome.status is Status.EXTRACTED
    ]
    # Safe to broadcast: one row per entity and run, or twelve a day regardless of data volume.
    valid_runs_df = F.broadcast(
        create_literal_df(landing.spark, valid_runs, responses.select(*RUN_KEY).schema)
    )
    with landing.receive(
        responses.join(valid_runs_df, RUN_KEY, "left_semi")
    ) as uncommitted:
        snapshots_by_run = {
            (snapshot.entity, snapshot.run_time): snapshot for snapshot in uncommitted
        }
        yield [
            ResponseCheckResult(
                outcome, snapshots_by_run.get((outcome.entity, outcome.run_time))
            )
            for outcome in outcomes
        ]


def land(
    result: ResponseCheckResult, landing: LandingZone, last_success: datetime | None
) -> Extraction:
    """Publish a valid run as a snapshot: a baseline if the entity has never been loaded, otherwise incremental."""
    if result.delivery is None:
        return Extraction(result.outcome, last_success, None)
    try:
        return Extraction(
            result.outcome,
            last_success,
            landing.publish(result.delivery, last_success is None),
        )
    except OSError as error:
        failure = result.outcome._replace(
            status=Status.FAILED, records=0, error=describe(error)
        )
        return Extraction(failure, last_success, None)


def extract(
    responses: DataFrame, landing: LandingZone, run_log: RunLog
) -> list[Extraction]:
    """Extract every entity and run in the responses. A failure in one does not block the others."""
    last_success_times = get_last_success_times(run_log.read())
    with receive(responses, landing) as check_results:
        extractions = [
            land(result, landing, last_success_times[result.outcome.entity])
            for result in check_results
        ]
    run_log.append([extraction.outcome for extraction in extractions])
    return extractions


def build_manifest(spark: SparkSession, extractions: Sequence[Extraction]) -> DataFrame:
    """Return the extractions as a DataFrame for downstream steps and monitoring."""
    rows = [
        (
            extraction.outcome.entity.name,
            extraction.outcome.run_time,
            extraction.outcome.status.value,
            extraction.outcome.records,
            extraction.last_success,
            extraction.last_success is None,
            extraction.snapshot and extraction.snapshot.path,
            extraction.outcome.error,
        )
        for extraction in extractions
    ]
    return create_literal_df(spark, rows, MANIFEST_SCHEMA)
