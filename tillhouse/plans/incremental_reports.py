"""Incremental report maintenance that avoids rescanning every cart line.

Two kinds of change are supported. After append-only loads, :func:`refresh_after_appends` reads only the
new lines. A batch that also replaces carts goes through one of the ``apply_to_*`` functions, which merge it
and apply the delta between its lines and those they replace. These are idempotent, because a batch that
has already been merged only replaces itself.

Each derived table records which source partitions it was built from. If it cannot be updated incrementally
from that state, after an interruption or a write by another job, it is fully rebuilt to stay consistent.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CARTS, PRODUCTS, USERS, Entity
from tillhouse.errors import AmbiguousMerge
from tillhouse.functions.money import to_money_decimal
from tillhouse.functions.times import utc_now
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import apply_deltas, negate_amounts, replace_groups
from tillhouse.plans import reports
from tillhouse.plans.load import merge_into, log_rejected_merge
from tillhouse.plans.reports import (
    CART_DETAILS,
    CATEGORY_SUMMARY,
    USER_SUMMARY,
    RevenueBasis,
)
from tillhouse.storage.scratch import materialize
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.table import Table, partition_by_key_range

_SYNC_STATE_KEY = "reflects"


def refresh_after_appends(
    warehouse: Warehouse,
    revenue: RevenueBasis = RevenueBasis.CART,
    refreshed_at: datetime | None = None,
) -> None:
    """Update all three reports, reading only lines appended since the last call. The result matches a full refresh."""
    reports.write_user_summary(
        warehouse, _refresh_totals(warehouse, USERS, revenue).read()
    )
    catch_up_category_summary(warehouse, refreshed_at or utc_now(), revenue)

    details = warehouse.table(CART_DETAILS.name)
    _sync_derived_table(
        details,
        warehouse.target(CARTS),
        rebuild=lambda: reports.refresh_cart_details(warehouse),
        extend=details.append,
    )


def catch_up_user_summary(warehouse: Warehouse) -> None:
    """Rebuild the user report unless it is already in sync with the users and carts tables."""
    report = warehouse.table(USER_SUMMARY.name)
    sources = (warehouse.target(USERS), warehouse.target(CARTS))
    if report.notes.get(_SYNC_STATE_KEY) != _get_table_state(report, *sources):
        reports.refresh_user_summary(warehouse)
        _mark_synced(report, *sources)


def apply_to_user_summary(
    warehouse: Warehouse, staged_lines_df: DataFrame
) -> DataFrame:
    """Merge staged cart lines, update the affected users' report rows and return their ids.

    Reassigning a cart affects both its old and new user.
    """
    catch_up_user_summary(warehouse)
    report = warehouse.table(USER_SUMMARY.name)
    carts = warehouse.target(CARTS)
    deltas_df = _merge_carts(carts, staged_lines_df, USERS.key)

    def apply_user_deltas(df: DataFrame) -> DataFrame:
        new_total_spent = (to_money_decimal("total_spent") + F.col("amount")).cast(
            "double"
        )
        return lookup(df, deltas_df, USERS.key).withColumns(
            {
                "total_spent": F.when(F.col("amount") != 0, new_total_spent).otherwise(
                    F.col("total_spent")
                ),
                "total_items": F.col("total_items") + F.zeroifnull("items"),
            }
        )

    affected_users_df = deltas_df.select(USERS.key)
    report.merge(affected_users_df, apply_user_deltas)
    _mark_synced(report, warehouse.target(USERS), carts)
    return affected_users_df


def catch_up_category_summary(
    warehouse: Warehouse,
    refreshed_at: datetime,
    revenue: RevenueBasis = RevenueBasis.CART,
) -> None:
    """Rebuild the category report from per-product totals, which also cover products missing from the products table.

    A new or recategorized product therefore picks up its historical sales without rescanning the cart lines.
    """
    products_df = warehouse.target(PRODUCTS).read()
    totals_df = _refresh_totals(warehouse, PRODUCTS, revenue).read()
    CATEGORY_SUMMARY.replace(
        warehouse, reports.summarize_categories(products_df, totals_df, refreshed_at)
    )


def apply_to_category_summary(
    warehouse: Warehouse,
    staged_products_df: DataFrame,
    staged_lines_df: DataFrame,
    refreshed_at: datetime,
) -> None:
    """Merge staged products and cart lines, and update the category report from the deltas.

    If an existing product is staged more than once, the product merge is rejected and logged; the lines still merge.
    """
    carts = warehouse.target(CARTS)
    try:
        merge_into(warehouse.target(PRODUCTS), PRODUCTS, staged_products_df)
    except AmbiguousMerge as error:
        log_rejected_merge(warehouse, PRODUCTS, error)

    totals = _refresh_totals(warehouse, PRODUCTS, RevenueBasis.CART)
    _merge_deltas(
        totals, _merge_carts(carts, staged_lines_df, PRODUCTS.key), PRODUCTS.key
    )
    _mark_synced(totals, carts)
    catch_up_category_summary(warehouse, refreshed_at)


def catch_up_cart_details(warehouse: Warehouse) -> None:
    """Sync the cart report with the carts table. A rebuild range-partitions the report by cart id."""
    report = warehouse.table(CART_DETAILS.name)
    carts = warehouse.target(CARTS)

    def rebuild() -> None:
        report.replace(
            partition_by_key_range(
                reports.to_cart_details(carts.read()), CARTS.key, carts.size()
            )
        )

    _sync_derived_table(report, carts, rebuild, extend=report.append)


def apply_to_cart_details(warehouse: Warehouse, staged_lines_df: DataFrame) -> None:
    """Merge staged cart lines and rewrite only the cart report partitions that contain an affected cart."""
    catch_up_cart_details(warehouse)
    if staged_lines_df.isEmpty():
        return
    report = warehouse.table(CART_DETAILS.name)
    carts = warehouse.target(CARTS)
    merge_into(carts, CARTS, staged_lines_df)
    staged_details_df = reports.to_cart_details(staged_lines_df)
    report.merge(
        staged_details_df.select(CARTS.key),
        lambda df: replace_groups(df, staged_details_df, CARTS.key),
    )
    _mark_synced(report, carts)


def _refresh_totals(
    warehouse: Warehouse, entity: Entity, revenue: RevenueBasis
) -> Table:
    """Refresh and return the table of line totals per user or per product."""
    totals = warehouse.table(f"{revenue}_totals_of_{entity.name}")
    carts = warehouse.target(CARTS)
    aggregate = partial(reports.line_totals, key=entity.key, revenue=revenue)
    _sync_derived_table(
        totals,
        carts,
        rebuild=lambda: totals.replace(
            partition_by_key_range(
                aggregate(carts.read()), entity.key, warehouse.target(entity).size()
            )
        ),
        extend=lambda appended_df: _merge_deltas(
            totals, materialize(aggregate(appended_df)), entity.key
        ),
    )
    return totals


def _merge_deltas(totals: Table, deltas_df: DataFrame, key: str) -> None:
    totals.merge(
        deltas_df.select(key),
        lambda df: apply_deltas(df, deltas_df, [key], "line_count"),
    )


def _merge_carts(carts: Table, staged_lines_df: DataFrame, key: str) -> DataFrame:
    """Merge staged cart lines and return the net change in totals per user or product."""
    replaced_df = carts.rows_with(staged_lines_df.select(CARTS.key))
    signed_df = reports.line_totals(staged_lines_df, key).unionByName(
        negate_amounts(reports.line_totals(replaced_df, key), [key])
    )
    deltas_df = materialize(
        signed_df.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in signed_df.columns[1:])
        )
    )
    merge_into(carts, CARTS, staged_lines_df)
    return deltas_df


def _sync_derived_table(
    derived: Table,
    source: Table,
    rebuild: Callable[[], None],
    extend: Callable[[DataFrame], None],
) -> None:
    """Apply appended source rows to a derived table, or rebuild it if either table has changed in any other way."""
    sync_state = derived.notes.get(_SYNC_STATE_KEY, {})
    if sync_state == _get_table_state(derived, source):
        return
    if sync_state.get(derived.name) == sorted(
        derived.parts
    ) and source.parts.keys() >= set(sync_state[source.name]):
        extend(source.read_parts(source.parts.keys() - sync_state[source.name]))
    else:
        rebuild()
    _mark_synced(derived, source)


def _get_table_state(*tables: Table) -> dict[str, list[str]]:
    return {table.name: sorted(table.parts) for table in tables}


def _mark_synced(derived: Table, *sources: Table) -> None:
    derived.publish(notes={_SYNC_STATE_KEY: _get_table_state(derived, *sources)})
