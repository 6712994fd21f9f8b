"""Completeness checks for landed records. Every field in an entity's record schema is required."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from tillhouse.entities import Entity
from tillhouse.schemas import lowercase_field_names


def build_missing_flags(entity: Entity) -> dict[str, Column]:
    """Map each field path, in schema order, to a boolean column that is true when the field is missing.

    Null and NaN count as missing; empty strings and arrays do not. All fields of a null struct are missing.
    An array element field is flagged if it is missing from any element; a null array flags only the array itself.
    """
    schema = lowercase_field_names(entity.record_schema)
    return {
        ".".join(path): _is_missing(F.col(path[0]), schema[path[0]].dataType, path[1:])
        for path in _get_required_paths(schema)
    }


def is_complete(entity: Entity) -> Column:
    """Check whether a record has every required field."""
    return ~reduce(operator.or_, build_missing_flags(entity).values())


def missing_fields(entity: Entity) -> Column:
    """Return a record's missing field paths as a comma-separated string, empty for a complete record."""
    return F.concat_ws(
        ",", *(F.when(flag, path) for path, flag in build_missing_flags(entity).items())
    )


def incomplete_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return incomplete records with all their columns, plus ``missing_fields``."""
    return records.filter(~is_complete(entity)).withColumn(
        "missing_fields", missing_fields(entity)
    )


def _get_required_paths(data_type: DataType) -> list[tuple[str, ...]]:
    if isinstance(data_type, StructType):
        return [
            (field.name, *subpath)
            for field in data_type
            for subpath in _get_required_paths(field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [(), *_get_required_paths(data_type.elementType)]
    return [()]


def _is_missing(value: Column, data_type: DataType, path: Sequence[str]) -> Column:
    if not path:
        return (
            (value.isNull() | F.isnan(value))
            if isinstance(data_type, DoubleType)
            else value.isNull()
        )
    if isinstance(data_type, ArrayType):
        return value.isNotNull() & F.exists(
            value, lambda element: _is_missing(element, data_type.elementType, path)
        )
    return _is_missing(value[path[0]], data_type[path[0]].dataType, path[1:])
