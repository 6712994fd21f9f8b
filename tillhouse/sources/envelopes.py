"""Parse and serialize API page envelopes: JSON objects with an array of records keyed by the entity name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from tillhouse.entities import ENTITIES, ENTITY_BY_NAME, Entity
from tillhouse.functions.strict_json import is_json_object, parse_object
from tillhouse.functions.times import epoch_seconds, parse_utc
from tillhouse.schemas import landed, lowercase_field_names, nullable_struct

MIN_HTTP_ERROR_STATUS = 400
INVALID_JSON_ERROR = "the body is not one whole JSON object"
SCHEMA_MISMATCH_ERROR = "the body does not fit the envelope schema"
AUDIT_COLUMNS = ("fits", "position")


def fetch_error_reason() -> Column:
    """Return the reason a response has no usable body, or null if the fetch succeeded."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no answer")
        .when(status >= MIN_HTTP_ERROR_STATUS, F.concat(F.lit("HTTP status "), status))
        .when(F.col("body").isNull(), "no body")
    )


def parse_error_reason() -> Column:
    """Return the error message for a body already known not to match its envelope schema."""
    return F.when(is_json_object(F.col("body")), SCHEMA_MISMATCH_ERROR).otherwise(
        INVALID_JSON_ERROR
    )


def parse_untyped_records(element_type: str) -> Column:
    """Parse the array under the key named by ``data_type`` without a record schema; null if there is no such array."""
    return _dispatch_by_entity(
        lambda entity: F.from_json("body", f"{entity.name} array<{element_type}>")[
            entity.name
        ]
    )


def record_count() -> Column:
    """The number of records in a body: 0 without the entity's array, and null unless it is one whole JSON object."""
    body = F.col("body")
    # A shallow parse that skips record contents handles nearly every page. Only irregular pages are parsed again.
    shallow_envelope = parse_object(
        body, nullable_struct(**dict.fromkeys(ENTITY_BY_NAME, ArrayType(StructType())))
    )
    fast_count = F.transform(
        F.array(shallow_envelope),
        lambda page: _dispatch_by_entity(
            lambda entity: F.array_size(page[entity.name])
        ),
    )[0]
    fallback_count = F.when(
        is_json_object(body),
        F.zeroifnull(F.array_size(parse_untyped_records("string"))),
    )
    return F.coalesce(fast_count, fallback_count).cast("bigint")


def make_page_parser(
    entity: Entity, *untyped_fields: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that parses each ``body`` with the entity's envelope schema, adding ``fits`` and ``records``.

    A page that does not match the schema yields no records, even if it is partially parseable. ``untyped_fields``
    are additional record fields to keep as variants, so they accept any type.
    """
    records_type = ArrayType(
        StructType(
            [
                *entity.record_schema,
                *nullable_struct(**dict.fromkeys(untyped_fields, VariantType())),
            ]
        )
    )
    # Wrap the parse in a generator so it runs once. As a projection, it would be inlined into every downstream filter.
    parse_expr = F.explode(
        F.array(
            parse_object(F.col("body"), nullable_struct(**{entity.name: records_type}))
        )
    )
    envelope = F.col("_envelope")
    output_columns = {
        "fits": envelope.isNotNull(),
        "records": envelope[entity.name].cast(lowercase_field_names(records_type)),
    }
    return (
        lambda pages_df: pages_df.withColumn("_envelope", parse_expr)
        .withColumns(output_columns)
        .drop("_envelope")
    )


def unnest_records(
    parsed_df: DataFrame, *page_columns: str, every_page: bool = False
) -> DataFrame:
    """Explode parsed pages into one row per record: ``page_columns``, a 1-based ``position`` and the record's fields.

    With ``every_page``, a page without records produces one row with a null position.
    """
    explode = F.posexplode_outer if every_page else F.posexplode
    records_df = parsed_df.select(
        *page_columns, explode("records").alias("_index", "_record")
    )
    return records_df.select(
        *page_columns, (F.col("_index") + 1).alias("position"), "_record.*"
    )


def parse_snapshot(pages_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse a snapshot's pages, including ``updated_at``, and set ``page`` to a hash of the body.

    Pages are fetched concurrently and have no inherent order; the hash provides a deterministic one.
    """
    page_hash = F.conv(F.md5("body").substr(1, 15), 16, 10).cast("bigint")
    return pages_df.transform(make_page_parser(entity, "updated_at")).withColumn(
        "page", page_hash
    )


def to_landed_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert :func:`parse_snapshot` output to records with the raw table's columns. Invalid pages produce no rows.

    Here ``record_no`` is an array that sorts by run, then by page, and then by position in the page.
    """
    return _unnest_with_metadata(parsed_df, every_page=False).select(
        *landed(entity.record_schema).names
    )


def to_auditable_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Like :func:`to_landed_records`, but add ``AUDIT_COLUMNS`` and a null-id row for each page without records."""
    return _unnest_with_metadata(parsed_df, "fits", every_page=True).select(
        *landed(entity.record_schema).names, *AUDIT_COLUMNS
    )


def to_envelope(entity: Entity, *extra_fields: str) -> Column:
    """Serialize a landed record as a JSON page with the source's field names. One record per page avoids a shuffle."""
    fields = [
        F.col(field.name.lower()).cast(field.dataType).alias(field.name)
        for field in entity.record_schema
    ]
    envelope = F.struct(F.array(F.struct(*fields, *extra_fields)).alias(entity.name))
    return F.to_json(
        envelope, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    )


def _unnest_with_metadata(
    parsed_df: DataFrame, *page_columns: str, every_page: bool
) -> DataFrame:
    pages_df = parsed_df.withColumn(
        "run_second", epoch_seconds(F.col("run_timestamp")).cast("bigint")
    )
    records_df = unnest_records(
        pages_df,
        "run_timestamp",
        "run_second",
        "page",
        *page_columns,
        every_page=every_page,
    )
    return records_df.withColumns(
        {
            "record_no": F.array("run_second", "page", "position"),
            "updated_at": parse_utc(F.col("updated_at").cast("string")),
        }
    )


def _dispatch_by_entity(build_expr: Callable[[Entity], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("data_type") == entity.name, build_expr(entity))
            for entity in ENTITIES
        )
    )
