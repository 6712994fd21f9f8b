"""Register a warehouse table in the Spark catalog as a view over selected partitions of an external table."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.storage.files import SharedPath

PARTITION_COLUMN = "table_part"
# Name of the part that references existing data in another location. It has its own external table.
ADOPTED = "adopted"

type Parts = Mapping[str, str]


class CatalogEntry:
    """Manages the view ``<name>`` and its backing tables ``<name>_parts`` and ``<name>_adopted``.

    Both tables are created on demand and are external, so the catalog owns no files.
    """

    def __init__(self, database: str, name: str, folder: SharedPath):
        self.view = f"`{database}`.`{name}`"
        self._parts_table = f"`{database}`.`{name}_parts`"
        self._adopted_table = f"`{database}`.`{name}_{ADOPTED}`"
        self._folder = folder
        self._sql = folder.spark.sql
        self._columns: dict[str, str] = {}
        self._registered: set[str] = set()
        self._shown: str | None = None

    def show(self, schema: StructType, parts: Parts) -> None:
        """Point the view at exactly these parts. Earlier parts stay registered for readers that still use them."""
        columns = {f"`{field.name}`": field.dataType.simpleString() for field in schema}
        if self._columns and list(self._columns.items()) != list(columns.items()):
            self._sql(f"DROP TABLE IF EXISTS {self._parts_table}")
            self._registered.clear()
        self._columns = columns
        self._register(
            {
                part: folder
                for part, folder in parts.items()
                if part not in self._registered
            }
        )

        query = f"SELECT {', '.join(columns)} FROM ({self._select(parts)})"
        if query != self._shown:
            self._sql(
                f"{'ALTER' if self._shown else 'CREATE OR REPLACE'} VIEW {self.view} AS {query}"
            )
            self._shown = query

    def rows_of(self, parts: Collection[str]) -> DataFrame:
        """Read the given parts, including the partition column that holds each row's part name."""
        return self._sql(self._select(parts))

    def _register(self, new_parts: Parts) -> None:
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._columns.items()
        )
        if ADOPTED in new_parts:
            self._sql(
                f"CREATE TABLE IF NOT EXISTS {self._adopted_table} ({columns_ddl})"
                f" USING parquet LOCATION {_quote_sql_string(new_parts[ADOPTED])}"
            )
        if written_parts := new_parts.keys() - {ADOPTED}:
            if self._registered <= {ADOPTED}:
                self._sql(
                    f"CREATE TABLE IF NOT EXISTS {self._parts_table} ({columns_ddl}, {PARTITION_COLUMN} string)"
                    f" USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote_sql_string(self._folder)}"
                )
            partition_specs = (
                f"PARTITION ({PARTITION_COLUMN} = {_quote_sql_string(part)}) LOCATION {_quote_sql_string(new_parts[part])}"
                for part in written_parts
            )
            self._sql(
                f"ALTER TABLE {self._parts_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        self._registered.update(new_parts)

    def _select(self, parts: Collection[str]) -> str:
        if not parts:
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self._columns.items()
            )
            return f"SELECT {null_columns}, '' AS {PARTITION_COLUMN} WHERE FALSE"
        partition_values = ", ".join(
            _quote_sql_string(part) for part in parts if part != ADOPTED
        )
        selects = (
            [
                f"SELECT * FROM {self._parts_table} WHERE {PARTITION_COLUMN} IN ({partition_values})"
            ]
            if partition_values
            else []
        )
        if ADOPTED in parts:
            selects.append(
                f"SELECT *, {_quote_sql_string(ADOPTED)} AS {PARTITION_COLUMN} FROM {self._adopted_table}"
            )
        return " UNION ALL ".join(selects)


def _quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
