"""Explicit schemas for source records and all tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
# Timestamps are timezone-naive and represent UTC, so results do not depend on the session time zone.
TIME = TimestampNTZType()


def nullable_struct(**columns: DataType) -> StructType:
    """Build a struct with all fields nullable."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def required(**columns: DataType) -> StructType:
    """Build a struct with all fields non-nullable. Parquet does not enforce this, but loads can."""
    return StructType(
        [StructField(name, dtype, nullable=False) for name, dtype in columns.items()]
    )


def lowercase_field_names(dtype: DataType) -> DataType:
    """Recursively lowercase all field names in a data type."""
    if isinstance(dtype, StructType):
        return nullable_struct(
            **{
                field.name.lower(): lowercase_field_names(field.dataType)
                for field in dtype
            }
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(lowercase_field_names(dtype.elementType))
    return dtype


def landed(record_schema: StructType) -> StructType:
    """Build the landed record schema: arrival sequence number, run timestamp, source fields and update timestamp."""
    fields = {
        field.name: field.dataType for field in lowercase_field_names(record_schema)
    }
    return nullable_struct(
        record_no=LONG, run_timestamp=TIME, **fields, updated_at=TIME
    )


# Source record schemas, using the shop API's field names. Extra fields from the API are ignored.
USER_RECORD = nullable_struct(
    id=LONG,
    firstName=TEXT,
    lastName=TEXT,
    gender=TEXT,
    age=LONG,
    address=nullable_struct(address=TEXT, city=TEXT, postalCode=TEXT),
)
PRODUCT_RECORD = nullable_struct(
    id=LONG, title=TEXT, category=TEXT, brand=TEXT, price=DOUBLE
)
CART_RECORD = nullable_struct(
    id=LONG,
    userId=LONG,
    total=DOUBLE,
    products=ArrayType(nullable_struct(id=LONG, quantity=LONG, price=DOUBLE)),
)

# Warehouse table schemas. Each staging table shares its target table's schema.
USER_ROW = required(
    user_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    age=LONG,
    street=TEXT,
    city=TEXT,
    postal_code=TEXT,
    load_timestamp=TIME,
)
PRODUCT_ROW = required(
    product_id=LONG,
    name=TEXT,
    category=TEXT,
    brand=TEXT,
    price=DOUBLE,
    load_timestamp=TIME,
)
CART_LINE = required(
    cart_id=LONG,
    user_id=LONG,
    product_id=LONG,
    quantity=LONG,
    price=DOUBLE,
    total_cart_value=DOUBLE,
    load_timestamp=TIME,
)
RUN_LOG_ROW = required(
    data_type=TEXT,
    run_timestamp=TIME,
    last_run_timestamp=TIME,
    status=TEXT,
    records_processed=LONG,
).add("error_message", TEXT)

# One page request and its response. Status and body are null if no response was received.
API_RESPONSE = nullable_struct(
    response_id=LONG,
    data_type=TEXT,
    run_timestamp=TIME,
    url=TEXT,
    http_status=IntegerType(),
    body=TEXT,
)
