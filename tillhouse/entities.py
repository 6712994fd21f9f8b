"""Metadata for the three entities served by the shop's API, defined once so jobs can process them generically."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas


@dataclass(frozen=True, eq=False)
class Entity:
    """Source-to-target mapping and load rules for one record type.

    Attributes:
        name: the envelope key that holds the records, and the ``data_type`` in logs and summaries.
        record_schema: schema of a record returned by the API.
        table_schema: schema of the target and staging tables.
        key: the table column that holds the record's id.
        mapping: table column -> source field path in the landed record.
        lookback_days: number of days before the last successful run in which an update still counts as recent.
        price_floor: if set, only records priced strictly above this value are loaded.
        line_list: if set, the array field to explode into one row per element. These rows have no unique
            key, so a merge replaces all rows for an id together.
        must_be_complete: whether to reject records with missing fields. Otherwise missing fields are stored as null.
    """

    name: str
    record_schema: StructType
    table_schema: StructType
    key: str
    mapping: Mapping[str, str]
    lookback_days: int
    price_floor: float | None = None
    line_list: str | None = None
    must_be_complete: bool = False

    def __repr__(self) -> str:
        return self.name

    @property
    def table(self) -> str:
        return f"{self.name}_table"

    @property
    def staging_table(self) -> str:
        return f"staging_{self.name}"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"


# The shop's load rules: each entity's key, column mapping and lookback window, and the price floor for products.
USERS = Entity(
    name="users",
    record_schema=schemas.USER_RECORD,
    table_schema=schemas.USER_ROW,
    key="user_id",
    mapping={
        "user_id": "id",
        "first_name": "firstname",
        "last_name": "lastname",
        "gender": "gender",
        "age": "age",
        "street": "address.address",
        "city": "address.city",
        "postal_code": "address.postalcode",
    },
    lookback_days=30,
)
PRODUCTS = Entity(
    name="products",
    record_schema=schemas.PRODUCT_RECORD,
    table_schema=schemas.PRODUCT_ROW,
    key="product_id",
    mapping={
        "product_id": "id",
        "name": "title",
        "category": "category",
        "brand": "brand",
        "price": "price",
    },
    lookback_days=30,
    price_floor=50,
)
CARTS = Entity(
    name="carts",
    record_schema=schemas.CART_RECORD,
    table_schema=schemas.CART_LINE,
    key="cart_id",
    mapping={
        "cart_id": "id",
        "user_id": "userid",
        "product_id": "products.id",
        "quantity": "products.quantity",
        "price": "products.price",
        "total_cart_value": "total",
    },
    lookback_days=7,
    line_list="products",
    must_be_complete=True,
)

ENTITIES = (USERS, PRODUCTS, CARTS)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}


def union_entities(
    build_df: Callable[[Entity], DataFrame], entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Union one DataFrame per entity, with the entity's name in a leading ``data_type`` column."""
    entity_dfs = (
        build_df(entity).select(F.lit(entity.name).alias("data_type"), "*")
        for entity in entities
    )
    return reduce(DataFrame.unionByName, entity_dfs)
