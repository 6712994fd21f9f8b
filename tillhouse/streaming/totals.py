"""Incremental aggregates over the cart stream, counting exactly one version of each cart.

The ledger stores each cart's contribution. When another version takes precedence, the old contribution is
retracted and the new one added, so the cost of a batch is proportional to the carts it contains. Amounts are
exact decimals, so retractions introduce no rounding error.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, PRODUCTS
from tillhouse.functions.money import (
    MONEY_DECIMAL_TYPE,
    to_money_decimal,
    line_revenue,
    money_sum,
)
from tillhouse.functions.times import slot_start
from tillhouse.operators.completeness import is_complete
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import apply_deltas, negate_amounts
from tillhouse.operators.versions import version_precedence
from tillhouse.session import create_literal_df
from tillhouse.streaming.micro_batches import MicroBatch, process_available
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.ledger import (
    LEDGER_COLUMNS,
    Ledger,
    earliest_arrival_precedence,
)
from tillhouse.warehouse.table import Table

USER_TOTALS = "live_user_totals"
CATEGORY_WINDOWS = "live_category_windows"


def maintain_user_totals(carts_df: DataFrame, warehouse: Warehouse) -> Table:
    """Maintain carts, total_items and total_spent per user, using each cart's latest complete version.

    As in the user report, a cart's total is counted once per line.
    """

    def compute_contributions(updates_df: DataFrame) -> DataFrame:
        line_count = F.size("products")
        total_items = F.aggregate(
            "products.quantity",
            F.lit(0).cast("bigint"),
            lambda total, quantity: total + quantity,
        )
        return updates_df.select(
            *LEDGER_COLUMNS,
            F.col("userid").alias("user_id"),
            (line_count > 0).cast("bigint").alias("carts"),
            total_items.alias("total_items"),
            (to_money_decimal("total") * line_count)
            .cast(MONEY_DECIMAL_TYPE)
            .alias("total_spent"),
        )

    complete_df = carts_df.filter(is_complete(CARTS))
    return maintain_totals(
        complete_df,
        warehouse,
        USER_TOTALS,
        ["user_id"],
        version_precedence(),
        compute_contributions,
    )


def maintain_category_windows(carts_df: DataFrame, warehouse: Warehouse) -> Table:
    """Maintain carts, items and revenue per category and six-hour updated_at window, using each cart's first record.

    Only lines with a known product, a quantity and a price are counted. Windows stay open to late data indefinitely.
    """

    def compute_contributions(updates_df: DataFrame) -> DataFrame:
        lines_df = updates_df.select(
            *LEDGER_COLUMNS,
            slot_start("updated_at").alias("window_start"),
            F.inline_outer("products").alias("product_id", "quantity", "price"),
        )
        products_df = warehouse.target(PRODUCTS).rows_with(
            lines_df.select("product_id")
        )
        category_lookup_df = products_df.select(
            "product_id", "category", F.lit(True).alias("is_stored")
        )
        is_valid_line = F.col("is_stored").isNotNull() & line_revenue().isNotNull()
        return (
            lookup(lines_df, category_lookup_df.distinct(), "product_id")
            .groupBy(*LEDGER_COLUMNS, "window_start", "category")
            .agg(
                F.max(is_valid_line).cast("bigint").alias("carts"),
                F.sum(F.when(is_valid_line, F.col("quantity")).otherwise(0)).alias(
                    "items"
                ),
                money_sum(F.when(is_valid_line, line_revenue()).otherwise(0)).alias(
                    "revenue"
                ),
            )
        )

    timestamped_df = carts_df.filter(F.col("updated_at").isNotNull())
    group_keys = ["window_start", "category"]
    return maintain_totals(
        timestamped_df,
        warehouse,
        CATEGORY_WINDOWS,
        group_keys,
        earliest_arrival_precedence(),
        compute_contributions,
    )


def maintain_totals(
    records_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    group_keys: list[str],
    precedence: Column,
    compute_contributions: Callable[[DataFrame], DataFrame],
    count: str = "carts",
    stream: str | None = None,
) -> Table:
    """Incrementally update the totals table from the stream and return it.

    ``compute_contributions`` must return at least one row per input record, with ``count`` set to 0 if the record
    contributes nothing, so that the ledger still tracks it. The first of the ``group_keys`` must not be null.
    Multiple streams may write to one table sequentially, each under its own ``stream`` name.
    """
    totals_table = warehouse.table(table_name)
    empty_df = create_literal_df(
        warehouse.spark, [], records_df.withColumn("precedence", precedence).schema
    )
    totals_table.create_if_absent(
        compute_contributions(empty_df).drop(*LEDGER_COLUMNS).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        ledger = Ledger(warehouse, batch.stream, batch.scratch)
        entries_df = batch.scratch.materialize(
            compute_contributions(ledger.winners(batch.rows, precedence))
        )
        if not batch.is_applied_to(totals_table):
            retractions_df = negate_amounts(
                ledger.entries_of(entries_df).drop(*LEDGER_COLUMNS), group_keys
            )
            deltas_df = entries_df.drop(*LEDGER_COLUMNS).unionByName(retractions_df)
            totals_table.merge(
                deltas_df.select(group_keys[0]),
                lambda existing_df: apply_deltas(
                    existing_df, deltas_df, group_keys, count
                ),
                batch.receipt,
            )
        ledger.record(entries_df)

    process_available(records_df, warehouse, stream or table_name, process_batch)
    return totals_table
