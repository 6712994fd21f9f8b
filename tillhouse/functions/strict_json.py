"""Strict JSON parsing that rejects invalid input Spark's parser would accept.

By default, ``from_json`` ignores content after the first value, returns partial results for corrupt
documents, and coerces numbers and objects to strings in string fields. A truncated or malformed page
must not be partially loaded, so these functions add the missing validation without leaving the JVM.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from tillhouse.schemas import TEXT, nullable_struct

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into a struct matching ``schema``, or return null if it is invalid.

    Valid input is exactly one JSON object in which every schema field is absent, null or of its
    declared type. Integers are accepted as doubles, and keys outside the schema may hold any value.
    """
    field_types = {
        field.name: _replace_strings_with_variants(field.dataType) for field in schema
    }
    wrapper_schema = nullable_struct(
        items=ArrayType(nullable_struct(**field_types, frame_marker=TEXT)), damage=TEXT
    )
    # Wrap the text in an array between two sentinels. They contain the text's own hash, so the text cannot forge them.
    # The sentinels enclose exactly one element only if the text is a single value with no leading or trailing content.
    text_hash = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"frame_marker":"'), text_hash, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["items"], index) for index in range(3))
        has_sentinels = (first["frame_marker"] == text_hash) & (
            last["frame_marker"] == first["frame_marker"]
        )
        is_well_formed = (
            parsed["damage"].isNull()
            & (F.array_size(parsed["items"]) == 3)
            & has_sentinels
            & value.isNotNull()
        )
        fields = [
            value[field.name].cast(field.dataType).alias(field.name) for field in schema
        ]
        return F.when(
            is_well_formed & _has_valid_string_fields(value, schema), F.struct(*fields)
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often ``unwrap`` references it.
    return F.transform(
        F.array(F.from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS)), unwrap
    )[0]


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object. Returns false for null."""
    return parse_object(text, StructType()).isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    type_map = F.map_from_arrays(
        F.lit(list(json_types)), F.lit(list(json_types.values()))
    )
    return F.coalesce(type_map[sql_type], F.lit("number"))


def _replace_strings_with_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve whether a JSON value was quoted."""
    if isinstance(data_type, StructType):
        return nullable_struct(
            **{
                field.name: _replace_strings_with_variants(field.dataType)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_valid_string_fields(value: Column, data_type: DataType) -> Column:
    """Check whether every field declared as a string, at any depth, is a JSON string, null or absent."""
    if _replace_strings_with_variants(data_type) == data_type:
        return F.lit(True)
    if isinstance(data_type, StructType):
        return reduce(
            operator.and_,
            (
                _has_valid_string_fields(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | F.forall(
            value,
            lambda element: _has_valid_string_fields(element, data_type.elementType),
        )
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
