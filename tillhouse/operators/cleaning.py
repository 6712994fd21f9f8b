"""Transform landed records into warehouse rows using only filters, projections and explodes, with no shuffles."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import Entity
from tillhouse.functions.times import timestamp_ntz_lit


def get_id_watermark(stored: DataFrame, entity: Entity) -> int:
    """Return the maximum stored id, or 0 if the table is empty, as a scalar to allow predicate pushdown."""
    return stored.agg(F.zeroifnull(F.max(entity.key))).first()[0]


def is_new(watermark: int | Column) -> Column:
    """Check whether a record's id is strictly above the watermark. A record with a null id is never new."""
    return F.col("id").isNotNull() & (F.col("id") > watermark)


def is_priced_above(price_floor: float) -> Column:
    """Check whether the price exceeds ``price_floor``, excluding NaN, which Spark orders above every number."""
    return (F.col("price") > price_floor) & ~F.isnan("price")


def filter_updated_since(records: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return records updated strictly after the cutoff, or all records if it is None."""
    return (
        records
        if cutoff is None
        else records.filter(F.col("updated_at") > timestamp_ntz_lit(cutoff))
    )


def rows_per_record(entity: Entity) -> Column:
    """Return the number of rows that :func:`to_target_rows` produces for a record."""
    count = (
        F.zeroifnull(F.array_size(entity.line_list)) if entity.line_list else F.lit(1)
    )
    if entity.price_floor is None:
        return count
    return F.when(is_priced_above(entity.price_floor), count).otherwise(0)


def to_target_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Map records to the entity's target schema, using their run timestamp as load_timestamp.

    Values and duplicates are preserved. Products not priced above the floor and carts without lines are dropped.
    """
    if entity.price_floor is not None:
        records = records.filter(is_priced_above(entity.price_floor))
    if entity.line_list:
        records = records.withColumn(entity.line_list, F.explode(entity.line_list))
    columns = [F.col(field).alias(column) for column, field in entity.mapping.items()]
    return records.select(*columns, F.col("run_timestamp").alias("load_timestamp"))


def get_new_rows(
    records: DataFrame, entity: Entity, watermark: int | Column
) -> DataFrame:
    """Return warehouse rows for the records above the id watermark."""
    return to_target_rows(records.filter(is_new(watermark)), entity)


def flatten(records: DataFrame, separator: str = ".") -> DataFrame:
    """Turn nested objects into top-level columns named by their path, such as ``address.city``. Lists stay whole."""

    def iter_leaf_columns(
        value: Column, schema: StructType, path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    value[field.name], field.dataType, (*path, field.name)
                )
            else:
                yield value[field.name].alias(separator.join((*path, field.name)))

    return records.select(*iter_leaf_columns(F.struct("*"), records.schema, ()))
