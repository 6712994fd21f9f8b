"""Readers for a dataset directory holding a copy of the shop's tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS, Entity
from tillhouse.storage.files import SharedPath

TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSE,
    "run_log": schemas.RUN_LOG_ROW,
    **{entity.raw_table: schemas.landed(entity.record_schema) for entity in ENTITIES},
    **{entity.staging_table: entity.table_schema for entity in ENTITIES},
    **{entity.table: entity.table_schema for entity in ENTITIES},
}
# Cap the micro-batch size so that little progress is lost if the stream stops during a large backlog.
BYTES_PER_BATCH = 256 << 30


def stream_parquet(
    path: SharedPath, schema: StructType, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or single file as a streaming DataFrame."""
    reader = path.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path.parent}/{{{path.name}}}" if path.is_file() else str(path)
    )


class Dataset:
    """Read-only access to the tables in a dataset directory, always using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        return stream_parquet(
            SharedPath(self.spark, self.path(name)),
            TABLE_SCHEMAS[name],
            bytes_per_batch,
        )

    def landed(self, entity: Entity) -> DataFrame:
        """Read the entity's raw table, which holds parsed but uncleaned records."""
        return self.table(entity.raw_table)

    def staged(self, entity: Entity) -> DataFrame:
        """Read the entity's staging table, which holds one transformed batch that has not been merged yet."""
        return self.table(entity.staging_table)

    def stored(self, entity: Entity) -> DataFrame:
        """Read the entity's target table, which holds the rows loaded so far."""
        return self.table(entity.table)

    @property
    def users(self) -> DataFrame:
        return self.stored(USERS)

    @property
    def products(self) -> DataFrame:
        return self.stored(PRODUCTS)

    @property
    def lines(self) -> DataFrame:
        return self.stored(CARTS)

    @property
    def responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")
