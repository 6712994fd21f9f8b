"""Landing zone that stores the raw payloads of every run.

A snapshot holds one entity's pages from one run. It is a folder named ``raw_<entity>/baseline_<stamp>.json``
until the entity's first load, and ``raw_<entity>/incremental_<stamp>.json`` afterwards. Its files contain
one page per line, so tasks can write and read it in parallel. A snapshot is renamed to its final path only
once fully written, and is immutable from then on.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITY_BY_NAME, Entity
from tillhouse.functions.times import from_micros, epoch_micros
from tillhouse.session import create_literal_df
from tillhouse.sources.dataset import BYTES_PER_BATCH
from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import new_scratch_path

# Format of the run timestamp in a snapshot name, e.g. 20250131_180000.
STAMP_FORMAT = "%Y%m%d_%H%M%S"
_SNAPSHOT_NAME = re.compile(
    r"(?P<kind>baseline|incremental)_(?P<stamp>\d{8}_\d{6})\.json"
)


@dataclass(frozen=True)
class Snapshot:
    """One entity's landed pages from one run."""

    entity: Entity
    run_time: datetime
    is_baseline: bool

    @property
    def path(self) -> str:
        """The snapshot path, relative to the landing zone."""
        load_type = "baseline" if self.is_baseline else "incremental"
        return (
            f"{self.entity.raw_table}/{load_type}_{self.run_time:{STAMP_FORMAT}}.json"
        )


@dataclass(frozen=True)
class UncommittedSnapshot:
    """One entity's pages from one run, staged but not yet published."""

    entity: Entity
    run_time: datetime
    folder: SharedPath


class LandingZone:
    """Reads and writes the snapshots under a root folder."""

    def __init__(self, spark: SparkSession, folder: str | SharedPath):
        self.spark = spark
        self.folder = SharedPath(spark, folder)

    @contextmanager
    def receive(self, pages_df: DataFrame) -> Iterator[list[UncommittedSnapshot]]:
        """Stage pages in one pass and yield the uncommitted snapshots, sorted by entity and run time.

        ``pages_df`` has data_type, run_timestamp and a body holding one complete JSON object. Snapshots that
        are not published inside the ``with`` block are discarded.
        """
        # In valid JSON a raw line break can only be whitespace between tokens, so replacing it is lossless.
        single_line_body = F.replace(
            F.replace("body", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
        )
        lines_df = pages_df.select(
            "data_type",
            epoch_micros("run_timestamp").alias("run"),
            single_line_body.alias("body"),
        )
        with (self.folder / "_incoming").temporary_child() as staging_folder:
            lines_df.write.partitionBy("data_type", "run").mode("append").text(
                str(staging_folder)
            )
            staged_snapshots = [
                UncommittedSnapshot(
                    ENTITY_BY_NAME[_parse_partition_value(entity_partition)],
                    from_micros(int(_parse_partition_value(run_partition))),
                    staging_folder / f"{entity_partition}/{run_partition}",
                )
                for entity_partition in staging_folder.child_names()
                for run_partition in (staging_folder / entity_partition).child_names()
            ]
            yield sorted(
                staged_snapshots,
                key=lambda snapshot: (snapshot.entity.name, snapshot.run_time),
            )

    def publish(
        self, staged_snapshot: UncommittedSnapshot, is_baseline: bool
    ) -> Snapshot:
        """Commit a staged snapshot. Raises FileExistsError if the snapshot already exists."""
        snapshot = Snapshot(
            staged_snapshot.entity, staged_snapshot.run_time, is_baseline
        )
        staged_snapshot.folder.publish_as(self.folder / snapshot.path)
        return snapshot

    def snapshots(self, entity: Entity) -> list[Snapshot]:
        """List the entity's published snapshots, oldest first."""
        matches = filter(
            None,
            map(
                _SNAPSHOT_NAME.fullmatch, (self.folder / entity.raw_table).child_names()
            ),
        )
        snapshots = [
            Snapshot(
                entity,
                datetime.strptime(match["stamp"], STAMP_FORMAT),
                match["kind"] == "baseline",
            )
            for match in matches
        ]
        return sorted(snapshots, key=lambda snapshot: snapshot.run_time)

    def read_pages(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Read the given snapshots in one scan, returning snapshot_path, run_timestamp and body for each page."""
        if not snapshots:
            return create_literal_df(
                self.spark,
                [],
                "snapshot_path string, run_timestamp timestamp_ntz, body string",
            )
        paths = [snapshot.path for snapshot in snapshots]
        run_times = F.lit(
            [snapshot.run_time.isoformat() for snapshot in snapshots]
        ).cast("array<timestamp_ntz>")
        snapshot_path = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        return self.spark.read.text([f"{self.folder}/{path}" for path in paths]).select(
            snapshot_path.alias("snapshot_path"),
            F.map_from_arrays(F.lit(paths), run_times)[snapshot_path].alias(
                "run_timestamp"
            ),
            F.col("value").alias("body"),
        )

    def stream_pages(self, entity: Entity) -> DataFrame:
        """Read an entity's existing and future snapshots as a stream of run_timestamp and body."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        timestamp_str = F.regexp_extract(
            "_metadata.file_path", r"_(\d{8}_\d{6})\.json/[^/]+$", 1
        )
        return reader.text(f"{self.folder}/{entity.raw_table}/*.json").select(
            F.to_timestamp_ntz(timestamp_str, F.lit("yyyyMMdd_HHmmss")).alias(
                "run_timestamp"
            ),
            F.col("value").alias("body"),
        )


def create_temp_landing_zone(spark: SparkSession) -> LandingZone:
    """Create an empty landing zone in the shared folder."""
    return LandingZone(spark, new_scratch_path(spark, "landing"))


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.partition("=")[2]
