"""Test data builders. All people, addresses and endpoints are fictitious."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.dataset import TABLE_SCHEMAS
from tillhouse.warehouse.database import Warehouse

type Record = dict[str, Any]


def run(run_no: float) -> datetime:
    """Return the timestamp of the given run on a six-hour schedule."""
    return datetime(2025, 3, 1) + timedelta(hours=6 * run_no)


def user(user_id: int, **changes: Any) -> Record:
    person = {
        "first_name": f"First{user_id}",
        "last_name": "Stone",
        "gender": "female",
        "age": 30,
    }
    address = {"street": f"{user_id} Elm St", "city": "Oakton", "postal_code": "00100"}
    return {"user_id": user_id, **person, **address, "load_timestamp": run(0)} | changes


def product(
    product_id: int, category: str | None = "kitchen", **changes: Any
) -> Record:
    row = {
        "product_id": product_id,
        "name": "Pan",
        "category": category,
        "brand": "Pott",
        "price": 100.0,
    }
    return row | {"load_timestamp": run(0)} | changes


def line(
    cart_id: int, user_id: int = 1, product_id: int = 10, **changes: Any
) -> Record:
    row = {
        "cart_id": cart_id,
        "user_id": user_id,
        "product_id": product_id,
        "quantity": 1,
        "price": 10.0,
    }
    return row | {"total_cart_value": 10.0, "load_timestamp": run(0)} | changes


def api_user(record_id: int | None, city: str = "Oakton", **changes: Any) -> Record:
    address = {"address": "1 Elm St", "city": city, "postalCode": "00100"}
    person = {"firstName": "Ada", "lastName": "Stone", "gender": "female", "age": 30}
    return {"id": record_id, **person, "address": address} | changes


def api_product(
    record_id: int | None, price: Any = 100, category: str = "kitchen", **changes: Any
) -> Record:
    return {
        "id": record_id,
        "title": "Pan",
        "category": category,
        "brand": "Pott",
        "price": price,
    } | changes


def api_cart(
    record_id: int | None,
    user_id: int | None,
    *lines: tuple[int, int, float],
    **changes: Any,
) -> Record:
    """Build an API cart record from (product ID, quantity, price) line items and compute its total."""
    products = [
        dict(zip(("id", "quantity", "price"), item, strict=True)) for item in lines
    ]
    total = sum(quantity * price for _, quantity, price in lines)
    return {
        "id": record_id,
        "userId": user_id,
        "total": total,
        "products": products,
    } | changes


def landed(
    record: Record, record_no: int, run_no: float = 1, updated: float | None = 1
) -> Record:
    """Convert an API record to a raw table row; ``updated`` is the run number of its last update."""
    updated_at = None if updated is None else run(updated)
    return {
        "record_no": record_no,
        "run_timestamp": run(run_no),
        **_lower_keys(record),
        "updated_at": updated_at,
    }


def page(
    data_type: str, run_no: float, body: list | str | None, status: int | None = 200
) -> Record:
    """Build an API response row from raw body text, or from a list of records wrapped in a JSON envelope."""
    text = json.dumps({data_type: body}) if isinstance(body, list) else body
    url = f"https://shop.invalid/{data_type}"
    return {
        "data_type": data_type,
        "run_timestamp": run(run_no),
        "url": url,
        "http_status": status,
        "body": text,
    }


def numbered(pages: Iterable[Record]) -> list[Record]:
    return [
        response | {"response_id": response_id}
        for response_id, response in enumerate(pages, 1)
    ]


def make_dataframe(
    spark: SparkSession, table: str, rows: Sequence[Record]
) -> DataFrame:
    """Create a DataFrame from rows using the named dataset table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), TABLE_SCHEMAS[table].toNullable()
    )


def write_parquet_file(table_dir: Path, table: str, rows: Sequence[Record]) -> None:
    """Write rows to a new Parquet file in ``table_dir``."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet")


def write_dataset(
    data_dir: Path, tables: Mapping[str, Sequence[Record]], files: int = 1
) -> str:
    """Write a Parquet dataset and return its path. Tables missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        for file_index in range(files):
            write_parquet_file(
                data_dir / f"{table}.parquet",
                table,
                tables.get(table, [])[file_index::files],
            )
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, nulls first. A single column yields scalars."""
    selected_df = rows.select(*columns) if columns else rows
    tuples = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in tuples] if len(selected_df.columns) == 1 else tuples


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse with no in-memory state or catalog entries, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder, f"reopened_{uuid4().hex}")


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    return rows._sc._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def _to_arrow_table(table: str, rows: Sequence[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table].toNullable())
    )


def _lower_keys(value: Any) -> Any:
    return (
        {key.lower(): _lower_keys(inner) for key, inner in value.items()}
        if isinstance(value, dict)
        else value
    )
