"""Sources of shop API responses, either fetched in parallel on the cluster or replayed from a recording."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.times import timestamp_ntz_lit
from tillhouse.session import run_concurrently
from tillhouse.sources import envelopes, http_client
from tillhouse.storage.scratch import materialize

# Timeout per request, and the number of concurrent requests per task.
TIMEOUT_SECONDS = 30
CONNECTIONS_PER_TASK = 4

# Serialize the client with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)


class Source(Protocol):
    """Interface for sources of API responses."""

    def responses(self, run_time: datetime) -> DataFrame:
        """Return the pages available as of ``run_time``: data_type, run_timestamp, url, http_status and body."""


@dataclass(frozen=True)
class Endpoint:
    """An entity's API endpoint and pagination settings.

    If the URL contains ``{offset}``, the offset advances by ``page_size`` until a page is not full. ``pages`` only
    sets the size of the first request batch; each further batch doubles the total number of pages requested.
    """

    entity: Entity
    url: str
    pages: int = 1
    page_size: int = 100

    def __post_init__(self) -> None:
        if min(self.pages, self.page_size) < 1:
            raise ValueError(f"pages and page_size of {self.url} must be 1 or more")
        if self.pages > 1 and not self.is_paged:
            raise ValueError(
                f"{self.url} is read in {self.pages} pages, so it needs an {{offset}}"
            )

    @property
    def is_paged(self) -> bool:
        return "{offset}" in self.url

    def page_urls(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        """Return the data_type and url for each zero-based ``page`` in ``[start, end)``."""
        offset = (F.col("page") * self.page_size).cast("string")
        url = F.replace(F.lit(self.url), F.lit("{offset}"), offset)
        return (
            spark.range(start, end)
            .toDF("page")
            .withColumns({"data_type": F.lit(self.entity.name), "url": url})
        )


@dataclass(frozen=True)
class RestSource:
    """Fetches from live endpoints. Every run requests every page, since the API cannot filter by time."""

    spark: SparkSession
    endpoints: Sequence[Endpoint]
    timeout: float = TIMEOUT_SECONDS
    tasks: int | None = None

    def responses(self, run_time: datetime) -> DataFrame:
        pages_df = reduce(
            DataFrame.unionByName,
            run_concurrently(self.spark, self._all_pages, self.endpoints),
        )
        return pages_df.drop("page").withColumn(
            "run_timestamp", timestamp_ntz_lit(run_time)
        )

    def _all_pages(self, endpoint: Endpoint) -> DataFrame:
        """Fetch pages in batches until the last page is not full. Failures past the last page are ignored."""
        tasks_per_endpoint = self.tasks and max(1, self.tasks // len(self.endpoints))
        batch_dfs = []
        fetched_count = 0
        required_count = 1
        while fetched_count < required_count:
            urls_df = endpoint.page_urls(
                self.spark,
                fetched_count,
                fetched_count := max(endpoint.pages, 2 * fetched_count),
            )
            batch_dfs.append(fetch_pages(urls_df, self.timeout, tasks_per_endpoint))
            if endpoint.is_paged:
                required_count = max(
                    required_count, _get_min_page_count(batch_dfs[-1], endpoint)
                )
        return reduce(DataFrame.unionByName, batch_dfs).filter(
            F.col("page") < required_count
        )


@dataclass(frozen=True)
class RecordedSource:
    """Replays responses recorded in earlier runs, to backfill or rebuild a warehouse."""

    recording: DataFrame

    def responses(self, run_time: datetime) -> DataFrame:
        return self.recording.filter(
            F.col("run_timestamp") <= timestamp_ntz_lit(run_time)
        )


def fetch_pages(
    urls_df: DataFrame, timeout: float = TIMEOUT_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Request each row's ``url`` and add ``http_status``, ``body`` and ``error``. Failures are isolated per page.

    Responses are materialized immediately, so downstream steps never repeat a request. ``tasks`` limits the
    load on the API and defaults to the cluster's default parallelism.
    """
    repartitioned_df = urls_df.repartition(
        tasks or urls_df.sparkSession.sparkContext.defaultParallelism, "url"
    )
    fetch_partition = partial(
        http_client.get_all, timeout=timeout, connections=CONNECTIONS_PER_TASK
    )
    return materialize(
        repartitioned_df.mapInArrow(
            fetch_partition,
            f"{urls_df.schema.toDDL()}, http_status int, body string, error string",
        )
    )


def classify_pages(pages_df: DataFrame) -> DataFrame:
    """Classify fetched pages as ``ok``, ``bad_json`` or ``fetch_error``, and add their size and record count."""
    is_bad_json = F.col("record_count").isNull()
    outcome = (
        F.when(F.col("error").isNotNull(), "fetch_error")
        .when(is_bad_json, "bad_json")
        .otherwise("ok")
    )
    return pages_df.withColumn("record_count", envelopes.record_count()).withColumns(
        {
            "outcome": outcome,
            "body_bytes": F.octet_length("body").cast("bigint"),
            "error": F.coalesce(
                "error", F.when(is_bad_json, envelopes.INVALID_JSON_ERROR)
            ),
        }
    )


def _get_min_page_count(batch_df: DataFrame, endpoint: Endpoint) -> int:
    """Return a lower bound on the page count: all pages through the last non-empty one, plus one if it is full."""
    non_empty_df = batch_df.select(
        "page", "body", envelopes.record_count().alias("records")
    ).filter("records > 0")
    end_page = F.col("page") + 1 + (F.col("records") >= endpoint.page_size).cast("int")
    min_page_count, non_empty_count, distinct_count = non_empty_df.agg(
        F.max(end_page), F.count("*"), F.count_distinct(F.xxhash64("body"))
    ).first()
    if non_empty_count > distinct_count == 1:
        raise ValueError(
            f"{endpoint.url} gives the same page for every offset, so it would never end"
        )
    return min_page_count or 0
