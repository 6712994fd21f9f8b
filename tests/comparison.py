"""Helpers for comparing query results with reference SQL that DuckDB runs on the same files."""

import importlib
import inspect
import math
import pkgutil
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse import analytics, models, plans, quality, streaming
from tillhouse.sources.dataset import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public shop query functions that take ``(spark, data_dir)``, keyed by name."""
    packages = (analytics, models, plans, quality, streaming)
    all_modules = (
        info.name
        for pkg in packages
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    )
    query_modules = (name for name in all_modules if ".queries" in name)
    return {
        name: function
        for module in query_modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, ignore: tuple[str, ...] = ()
) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and values in ``ignore`` columns."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert result.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    compared_columns = [name for name in result.columns if name not in ignore]
    assert_same_rows(
        result.select(*compared_columns).collect(),
        expected.select(*compared_columns).fetchall(),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-11."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list[tuple]:
    doubles_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, value if value is not None else 0)
        for value in doubles_last
    ]


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
