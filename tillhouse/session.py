"""SparkSession setup and utilities."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These settings only tune speed and memory usage; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Per-task size targets for :func:`bounded_tasks`. Compressed rows expand 20x in a sort or hash table.
ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SETTINGS_LOCK = threading.RLock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting for jobs run inside the ``with`` block. A lock serializes concurrent overrides."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size partitions in the ``with`` block for the row count ``rows``, so more data means more tasks, not larger ones.

    Applies to every scan and shuffle executed in the block, but not to DataFrames evaluated after it exits.
    Settings that already produce smaller tasks are kept, and all settings are restored on exit.
    """
    with ExitStack() as stack:
        if rows > ROWS_PER_TASK:
            stack.enter_context(_SETTINGS_LOCK)
            num_partitions = max(
                shuffle_partitions(spark), math.ceil(rows / ROWS_PER_TASK)
            )
            stack.enter_context(
                session_setting(
                    spark, "spark.sql.shuffle.partitions", str(num_partitions)
                )
            )
            for name in _TASK_SIZE_SETTINGS:
                size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                    spark.conf.get(name)
                )
                if size_bytes > BYTES_PER_TASK:
                    stack.enter_context(
                        session_setting(spark, name, str(BYTES_PER_TASK))
                    )
        yield


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as log entries. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Submit independent Spark jobs concurrently, so that a small job does not leave the cluster idle.

    Results preserve the order of ``items``. All calls finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
