"""A warehouse table with atomic commits on plain Parquet.

Parquet tables have neither MERGE nor transactions, so this is the usual write-then-swap pattern. Every
write goes to new folders, which become partitions ("parts") of an external catalog table. Readers use a
view over the current partitions, and a change takes effect when that view is replaced. An append adds partitions,
and a merge rewrites only those that contain a changed key. Merge output is partitioned by key range, so a
table registered as a single partition is repartitioned by its first merge, and later merges stay small.

A manifest of the current partitions is saved alongside the data, so a new session can load the table without
a metastore. A table supports one writing job at a time. Nothing is ever overwritten or deleted.
"""

import json
import math
import operator
import threading
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tillhouse.operators.joins import count_matching_rows, semi_join
from tillhouse.operators.key_ranges import KeyRanges
from tillhouse.storage.files import SharedPath
from tillhouse.warehouse.catalog import ADOPTED, PARTITION_COLUMN, CatalogEntry, Parts

# Unless rows are partitioned by key, the output of this many consecutive tasks forms a partition of a few gigabytes.
TASKS_PER_PARTITION = 32
BYTES_PER_TASK = 128 << 20
# A table of n times this size has cbrt(n) key ranges: 40 at 1 GB, and under 2,000 at 100 TB.
RANGE_UNIT_BYTES = 16 << 10
# Maximum number of intervals in the range filter used to look up a batch's keys.
KEY_INTERVALS = 16
# Columns whose dictionary exceeds this size, such as ids, fall back to plain encoding: larger, but much faster.
DICTIONARY_BYTES = 64 << 10

type Notes = Mapping[str, Any]
type Combine = Callable[[DataFrame], DataFrame]
type CombineInRanges = Callable[[DataFrame, KeyRanges | None], DataFrame]


class Table:
    """A handle to a table that may not exist yet.

    Attributes:
        schema: the declared schema, which unlike the catalog's preserves nullability; None until the table is created.
        parts: the current partitions and their folders.
        notes: small JSON metadata values committed atomically with a change. Jobs use them to checkpoint what
            they have applied, which makes restarts safe.
    """

    def __init__(self, database: str, name: str, folder: SharedPath):
        self.spark = folder.spark
        self.name = name
        self.schema: StructType | None = None
        self.parts: Parts = {}
        self.notes: Notes = {}
        self._folder = folder
        self._catalog = CatalogEntry(database, name, folder)
        self._lock = threading.Lock()
        self._sizes: dict[str, int] = {}
        self._version = 0
        if latest_version := self._latest_version():
            self._show(json.loads(self._version_file(latest_version).read_text()))

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        self._require_parts(self.parts)
        return self.spark.table(self._catalog.view)

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read a subset of the current partitions."""
        self._require_parts(parts)
        return self._catalog.rows_of(parts).drop(PARTITION_COLUMN)

    def rows_with(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose single column is named after a table column."""
        return self.locate(keys_df).select(*self.schema.names)

    def locate(self, keys_df: DataFrame, counted: bool = False) -> DataFrame:
        """Return matching rows with their partition names. If ``counted``, return only a ``count`` by key and partition."""
        self._require_parts(self.parts)
        (key,) = keys_df.columns
        candidates_df = self._catalog.rows_of(self.parts).filter(
            _build_key_range_filter(keys_df, closely=self.size() > BYTES_PER_TASK)
        )
        return (
            count_matching_rows(candidates_df, keys_df, key, PARTITION_COLUMN)
            if counted
            else semi_join(candidates_df, keys_df, key)
        )

    def size(self, parts: Collection[str] | None = None) -> int:
        """Return the storage size in bytes of the given partitions, or of all current partitions by default."""
        parts = self.parts if parts is None else parts
        for part in set(parts) - self._sizes.keys():
            self._sizes[part] = SharedPath(self.spark, self.parts[part]).size()
        return sum(self._sizes[part] for part in parts)

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows. Raise if it is unreadable."""
        return not self.parts or self.read().isEmpty()

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.publish(schema=schema)

    def adopt(self, path: str, schema: StructType) -> None:
        """Create the table by registering existing Parquet data in place. The data is never copied or modified."""
        if self.exists:
            raise FileExistsError(f"the table {self.name} exists already")
        self.publish(
            {ADOPTED: str(_require_files(SharedPath(self.spark, path)))}, schema=schema
        )

    def append(self, rows: DataFrame, notes: Notes | None = None) -> None:
        """Append rows without reading the existing data."""
        self.publish(self.prepare(rows), notes=notes)

    def rewrite(self, rows: DataFrame, notes: Notes | None = None) -> None:
        """Replace all rows, keeping the schema."""
        self.publish(self.prepare(rows), retired=self.parts, notes=notes)

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``, which may come from :func:`partition_by_key_range`."""
        self.publish(
            self._write(rows),
            retired=self.parts,
            schema=rows.drop(PARTITION_COLUMN).schema.toNullable(),
        )

    def merge(
        self, keys_df: DataFrame, merge_fn: Combine, notes: Notes | None = None
    ) -> None:
        """Rewrite the partitions that contain any key in the single-column ``keys_df`` by applying ``merge_fn`` to their rows.

        If no partition matches, ``merge_fn`` receives an empty DataFrame and its result is appended.
        """
        affected_parts = (
            self.locate(keys_df).agg(F.collect_set(PARTITION_COLUMN)).first()[0]
            if self.parts
            else []
        )
        self.merge_parts(affected_parts, *keys_df.columns, merge_fn, notes)

    def merge_parts(
        self,
        parts: Collection[str],
        key: str,
        merge_fn: Combine,
        notes: Notes | None = None,
    ) -> None:
        """Like :meth:`merge`, for callers that have already identified the affected partitions."""
        merged_df = partition_by_key_range(
            merge_fn(self.read_parts(parts)), key, self.size(parts), self.size()
        )
        self.publish(self.prepare(merged_df), retired=parts, notes=notes)

    def merge_in_ranges(
        self, parts: Collection[str], keys_df: DataFrame, merge_fn: CombineInRanges
    ) -> None:
        """Like :meth:`merge_parts`, but shuffle the existing rows only once. ``keys_df`` holds the batch's integer keys.

        ``merge_fn`` joins within the same key ranges that are then written. It receives None for the ranges if the
        partitions are too small to split, or if a key is so skewed that its rows must be spread over several tasks.
        """
        (key,), existing_df = keys_df.columns, self.read_parts(parts)
        range_count = _compute_range_count(self.size(parts), self.size())
        if range_count > 1 and (
            key_ranges := KeyRanges.even(
                existing_df.select(key).union(keys_df), range_count
            )
        ):
            self.publish(
                self.prepare(
                    key_ranges.numbered(
                        merge_fn(existing_df, key_ranges), PARTITION_COLUMN
                    )
                ),
                retired=parts,
            )
        else:
            self.merge_parts(parts, key, lambda rows: merge_fn(rows, None))

    def compact(self, key: str) -> None:
        """Repartition the table by key range, combining small partitions so that later merges touch fewer of them."""
        self.merge_parts(self.parts, key, lambda rows: rows)

    def prepare(self, rows: DataFrame) -> Parts:
        """Stage rows in new partitions using the table's schema. They are invisible to readers until published."""
        schema = StructType(
            [
                *self.schema,
                *(field for field in rows.schema if field.name == PARTITION_COLUMN),
            ]
        )
        return self._write(rows.select(*schema.names).to(schema.toNullable()))

    def publish(
        self,
        added_parts: Parts | None = None,
        *,
        retired: Collection[str] = (),
        notes: Notes | None = None,
        schema: StructType | None = None,
    ) -> None:
        """Add and remove partitions and save notes in one atomic commit.

        Raises:
            FileExistsError: another writer has changed the table since this object read it.
        """
        retired = set(retired)
        with self._lock:
            retained_parts = {
                part: folder
                for part, folder in self.parts.items()
                if part not in retired
            }
            manifest = {
                "version": self._version + 1,
                "schema": (schema or self.schema).jsonValue(),
                "parts": {**retained_parts, **(added_parts or {})},
                "notes": {**self.notes, **(notes or {})},
            }
            self._version_file(manifest["version"]).create_with_text(
                json.dumps(manifest)
            )
            self._show(manifest)

    def written_folders(self) -> list[str]:
        """List the folder of every partition ever written for this table, whether published or not."""
        folders = []
        for write_folder in (
            self._folder / name for name in self._folder.child_names()
        ):
            part_folders = [
                f"{write_folder}/{name}"
                for name in write_folder.child_names()
                if name.startswith(PARTITION_COLUMN)
            ]
            folders += part_folders or [str(write_folder)]
        return folders

    def _write(self, rows: DataFrame) -> Parts:
        write_id = uuid4().hex
        folder = self._folder / write_id
        if PARTITION_COLUMN not in rows.columns:
            rows = rows.withColumn(
                PARTITION_COLUMN, F.floor(F.spark_partition_id() / TASKS_PER_PARTITION)
            )
        rows.write.option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(
            str(folder), partitionBy=PARTITION_COLUMN
        )
        return {
            f"{write_id}-{name.removeprefix(f'{PARTITION_COLUMN}=')}": f"{folder}/{name}"
            for name in folder.child_names()
        }

    def _require_parts(self, parts: Collection[str]) -> None:
        """Raise if a partition's files are missing. Spark would read it as empty, hiding the data loss."""
        for part in parts:
            _require_files(SharedPath(self.spark, self.parts[part]))

    def _version_file(self, version: int) -> SharedPath:
        return self._folder / f"_versions/{version:010}.json"

    def _latest_version(self) -> int:
        """Return the latest version, or 0 if there is none. Versions are consecutive from 1, allowing exponential search."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    def _show(self, manifest: Mapping[str, Any]) -> None:
        self._version, self.parts, self.notes = (
            manifest["version"],
            manifest["parts"],
            manifest["notes"],
        )
        self.schema = StructType.fromJson(manifest["schema"])
        self._catalog.show(self.schema, self.parts)


def partition_by_key_range(
    rows: DataFrame, key: str, size: int, table_size: int | None = None
) -> DataFrame:
    """Range-partition about ``size`` bytes of rows by key, so that each range is written as its own table partition.

    ``table_size`` is the size of the whole table when the rows are only a subset. A single range needs no shuffle.
    """
    range_count = _compute_range_count(size, table_size)
    if range_count <= 1:
        return rows
    tasks_per_range = math.ceil(size / range_count / BYTES_PER_TASK)
    # Salt with the input partition id so that the rows of a skewed key can spread over several tasks.
    repartitioned_df = rows.withColumn(
        PARTITION_COLUMN, F.spark_partition_id()
    ).repartitionByRange(range_count * tasks_per_range, key, PARTITION_COLUMN)
    return repartitioned_df.withColumn(
        PARTITION_COLUMN, F.floor(F.spark_partition_id() / tasks_per_range)
    )


def partition_by_size(rows: DataFrame, size: int) -> DataFrame:
    """Assign all rows to one table partition if ``size`` bytes fit, which avoids a per-task sort by partition."""
    return (
        rows.withColumn(PARTITION_COLUMN, F.lit(0))
        if size <= TASKS_PER_PARTITION * BYTES_PER_TASK
        else rows
    )


def _compute_range_count(size: int, table_size: int | None) -> int:
    table_size = table_size or max(size, 1)
    return round(math.cbrt(table_size / RANGE_UNIT_BYTES) * size / table_size)


def _build_key_range_filter(keys_df: DataFrame, closely: bool) -> Column:
    """Build a range predicate covering ``keys_df``, so that a scan can skip files using Parquet statistics.

    If ``closely``, a second pass splits integer keys into tighter intervals, so one late id does not widen the scan.
    """
    (field,) = keys_df.schema
    key_col = F.col(field.name)
    bound_exprs = [F.min(field.name).cast("string"), F.max(field.name).cast("string")]
    ((min_key, max_key),) = intervals = keys_df.agg(*bound_exprs).collect()
    if closely and isinstance(field.dataType, IntegralType) and min_key != max_key:
        interval = F.width_bucket(
            key_col, F.lit(float(min_key)), F.lit(float(max_key)), KEY_INTERVALS - 1
        )
        intervals = (
            keys_df.dropna()
            .groupBy(interval.alias("interval"))
            .agg(*bound_exprs)
            .drop("interval")
            .collect()
        )
    predicates = (
        key_col.between(*(F.lit(bound).cast(field.dataType) for bound in interval))
        for interval in intervals
    )
    return reduce(operator.or_, predicates)


def _require_files(path: SharedPath) -> SharedPath:
    if not path.child_names():
        raise FileNotFoundError(f"no data at {path}")
    return path
