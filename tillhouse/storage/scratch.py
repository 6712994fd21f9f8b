"""Intermediate results, stored in the shared ``spark.checkpoint.dir`` folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_job_folder: ContextVar[SharedPath | None] = ContextVar("job_folder", default=None)


@cache
def _get_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tillhouse-')}"


def shared_folder(spark: SparkSession) -> SharedPath:
    """Return the session's shared folder, which must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return SharedPath(spark, checkpoint_dir or _get_local_temp_folder())


def new_scratch_path(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path in the shared folder, prefixed with ``purpose``."""
    return shared_folder(spark) / f"{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    location = str(
        folder or (_job_folder.get() or shared_folder(spark)) / f"step-{uuid4().hex}"
    )
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@dataclass(frozen=True)
class ScratchSpace:
    """Temporary storage for intermediate results."""

    folder: SharedPath

    def materialize(self, rows: DataFrame) -> DataFrame:
        return materialize(rows, self.folder / uuid4().hex)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a new scratch space that is deleted, along with its contents, when the ``with`` block exits."""
    with shared_folder(spark).temporary_child() as folder:
        yield ScratchSpace(folder)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space that :func:`materialize` uses by default. Only for jobs that return no lazy results."""
    with scratch_space(spark) as scratch:
        token = _job_folder.set(scratch.folder)
        try:
            yield scratch
        finally:
            _job_folder.reset(token)
