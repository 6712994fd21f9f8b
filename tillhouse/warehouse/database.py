"""The warehouse: a Spark database stored in a single folder."""

import hashlib
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.schemas import RUN_LOG_ROW
from tillhouse.session import create_literal_df, run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.warehouse.run_log import RunLog
from tillhouse.warehouse.table import Table

RUN_LOG = "run_log"
DECLARED_TABLES = {
    **{entity.table: entity.table_schema for entity in ENTITIES},
    **{entity.staging_table: entity.table_schema for entity in ENTITIES},
    RUN_LOG: RUN_LOG_ROW,
}


class Warehouse:
    """The tables under ``folder``, queryable in SQL as ``<database>.<table>``.

    If ``database`` is omitted, the name is derived from the folder so that warehouses in one session never collide.
    """

    def __init__(
        self, spark: SparkSession, folder: str | SharedPath, database: str | None = None
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.database = (
            database
            or f"shop_{hashlib.sha256(str(self.folder).encode()).hexdigest()[:16]}"
        )
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :folder",
            {"folder": str(self.folder)},
        )
        for name in self.folder.child_names():
            self.table(name)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        with self._lock:
            if name not in self._tables:
                self._tables[name] = Table(self.database, name, self.folder / name)
            return self._tables[name]

    def existing_tables(self) -> list[Table]:
        return [table for table in self._tables.values() if table.exists]

    def target(self, entity: Entity) -> Table:
        return self.table(entity.table)

    def staging(self, entity: Entity) -> Table:
        return self.table(entity.staging_table)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.table(RUN_LOG))

    def create_tables(self) -> None:
        """Create any missing target, staging and run log tables. Existing tables are left unchanged."""
        run_concurrently(
            self.spark,
            lambda name: self.table(name).create_if_absent(DECLARED_TABLES[name]),
            DECLARED_TABLES,
        )

    def watermark(self, entity: Entity) -> int:
        """Return the entity's maximum stored id, or 0 if its table is empty or missing. Raise if it is unreadable."""
        target = self.target(entity)
        max_id = (
            target.read().agg(F.max(entity.key)).first()[0] if target.parts else None
        )
        return 0 if max_id is None and target.is_empty() else max_id

    def watermarks(self) -> DataFrame:
        """Return the state that determines each entity's next load: data_type, max_id and is_empty."""

        def get_watermark_row(entity: Entity) -> tuple[str, int, bool]:
            watermark = self.watermark(entity)
            return (
                entity.name,
                watermark,
                watermark == 0 and self.target(entity).is_empty(),
            )

        rows = run_concurrently(self.spark, get_watermark_row, ENTITIES)
        return create_literal_df(
            self.spark, rows, "data_type string, max_id bigint, is_empty boolean"
        )

    def describe(self) -> DataFrame:
        """Return one row per column of every table, with its type, whether it is required, and the table's row count."""
        return reduce(
            DataFrame.unionByName, map(_describe_table, self.existing_tables())
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders that no table references. They can be deleted once no running job or reader needs them."""
        tables = self.existing_tables()
        active_folders = {folder for table in tables for folder in table.parts.values()}
        return [
            folder
            for table in tables
            for folder in table.written_folders()
            if folder not in active_folders
        ]


def trial_warehouse(
    dataset: Dataset, *entities: Entity, with_run_log: bool = False
) -> Warehouse:
    """Create a scratch warehouse in the shared folder, seeded with selected tables from a dataset.

    The tables are registered in place, not copied, and a job can modify the warehouse without affecting the dataset.
    """
    warehouse = Warehouse(dataset.spark, new_scratch_path(dataset.spark, "warehouse"))
    table_names = [entity.table for entity in entities] + (
        [RUN_LOG] if with_run_log else []
    )

    def register_table(name: str) -> None:
        warehouse.table(name).adopt(dataset.path(name), DECLARED_TABLES[name])

    run_concurrently(dataset.spark, register_table, table_names)
    return warehouse


def _describe_table(table: Table) -> DataFrame:
    df = table.read()
    column_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                "column_type"
            ),
            F.lit(not table.schema[field.name].nullable).alias("required"),
        )
        for field in df.schema
    ]
    row_count_df = df.agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        F.lit(table.name).alias("table_name"),
        F.inline(F.array(*column_structs)),
        "row_count",
    )
