"""Reconstruct the change history that is lost when merges overwrite target rows.

Each job first deduplicates its input to one row per id and run. Subsequent window partitions therefore hold
at most one row per run, no matter how many times a record was sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import USERS
from tillhouse.operators.ordering import as_of_join
from tillhouse.operators.versions import get_latest_records, deduplicate_by_key
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import Table

ADDRESS_HISTORY = "user_address_history"
ADDRESS_COLUMNS = ("street", "city", "postal_code")
TRACKED_PRODUCT_FIELDS = ("brand", "category", "price", "title")


def detect_product_changes(landed_products_df: DataFrame) -> DataFrame:
    """Build a change feed with one row per product insert or update in each run, listing the changed fields."""
    records_df = landed_products_df.filter(F.col("id").isNotNull()).withColumn(
        "price", F.nanvl("price", F.lit(None))
    )
    deduped_df = deduplicate_by_key(
        records_df.drop("updated_at"), ["id", "run_timestamp"], F.col("record_no")
    )
    window = Window.partitionBy("id").orderBy("run_timestamp")
    previous = F.col("earlier")
    changed_fields = [
        F.when(~previous[name].eqNullSafe(F.col(name)), name)
        for name in TRACKED_PRODUCT_FIELDS
    ]
    changes_df = deduped_df.withColumn(
        "earlier", F.lag(F.struct(*TRACKED_PRODUCT_FIELDS)).over(window)
    ).select(
        F.col("id").alias("product_id"),
        "run_timestamp",
        F.when(previous.isNull(), "insert").otherwise("update").alias("change_type"),
        F.when(previous.isNotNull(), F.concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        previous["price"].alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return changes_df.filter(~F.col("changed_fields").eqNullSafe(""))


def build_address_history(users_df: DataFrame, landed_users_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user addresses. On a timestamp tie, the landed record overrides the stored row."""
    stored_df = users_df.select(
        "user_id", F.col("load_timestamp").alias("valid_from"), *ADDRESS_COLUMNS
    )
    landed_df = landed_users_df.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"),
        F.col("run_timestamp").alias("valid_from"),
        *(F.col(USERS.mapping[name]).alias(name) for name in ADDRESS_COLUMNS),
        "record_no",
    )
    # Stored rows have a null record_no, which sorts lowest when wrapped in a struct.
    deduped_df = deduplicate_by_key(
        landed_df.unionByName(stored_df, allowMissingColumns=True),
        ["user_id", "valid_from"],
        F.struct("record_no"),
    )
    window = Window.partitionBy("user_id").orderBy("valid_from")
    address = F.struct(*ADDRESS_COLUMNS)
    changes_df = deduped_df.withColumn(
        "moved", ~address.eqNullSafe(F.lag(address).over(window))
    ).filter("moved")
    history_df = changes_df.select(
        "user_id",
        F.row_number().over(window).alias("version"),
        *ADDRESS_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )
    return history_df.withColumn("is_current", F.col("valid_to").isNull())


def refresh_address_history(warehouse: Warehouse, landed_users_df: DataFrame) -> Table:
    """Rebuild and return the warehouse's address history table."""
    history = warehouse.table(ADDRESS_HISTORY)
    history.replace(
        build_address_history(warehouse.target(USERS).read(), landed_users_df)
    )
    return history


def join_prices_as_of(
    landed_carts_df: DataFrame, landed_products_df: DataFrame
) -> DataFrame:
    """Join the lines of each cart's latest version to the catalog price as of the cart's last update."""
    exploded_df = get_latest_records(
        landed_carts_df.select("id", "updated_at", "record_no", "products")
    ).select("id", "updated_at", F.posexplode("products").alias("index", "line"))
    lines_df = exploded_df.select(
        F.col("id").alias("cart_id"),
        (F.col("index") + 1).alias("line_no"),
        F.col("line.id").alias("product_id"),
        "line.price",
        "updated_at",
    )
    prices_df = landed_products_df.filter(
        F.col("price").isNotNull() & ~F.isnan("price")
    ).select(
        F.col("id").alias("product_id"),
        "updated_at",
        F.col("price").alias("catalog_price"),
        "record_no",
    )
    catalog_df = deduplicate_by_key(
        prices_df, ["product_id", "updated_at"], F.col("record_no")
    )
    joined_df = as_of_join(
        lines_df, catalog_df, "product_id", "updated_at", "catalog_price"
    ).drop("updated_at")
    return joined_df.withColumn(
        "price_differs", F.col("price") != F.col("catalog_price")
    )
