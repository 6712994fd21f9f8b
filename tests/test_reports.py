from unittest.mock import Mock

import pytest

from tests.builders import make_dataframe, line, plan_of, product, run, user, values
from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.plans import incremental_reports, load, reports
from tillhouse.plans.queries import reporting
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.database import trial_warehouse
from tillhouse.warehouse.table import Table

STORED_ROWS = {
    USERS: [user(1), user(2), user(2), user(3), user(4)],
    PRODUCTS: [product(10), product(10), product(11, None), product(13, "toys")],
    CARTS: [
        line(1, 1, 10, quantity=2, total_cart_value=70.0),
        line(1, 1, 12, quantity=5, total_cart_value=70.0),
        line(2, 2, 11),
        line(3, 4, 13),
    ],
}


@pytest.fixture
def stocked(spark, warehouse):
    load.load(
        warehouse,
        {
            entity: make_dataframe(spark, entity.table, rows)
            for entity, rows in STORED_ROWS.items()
        },
        run(0),
    )
    return warehouse


def stored(warehouse, report):
    return values(warehouse.table(report.name).read())


@pytest.mark.parametrize(
    ("revenue", "spent", "kitchen"),
    [(reports.RevenueBasis.CART, 140, 140), (reports.RevenueBasis.LINE, 70, 40)],
)
def test_report_totals_follow_revenue_basis(stocked, revenue, spent, kitchen):
    reports.refresh_all(stocked, revenue, refreshed_at=run(7))
    spending = values(reports.USER_SUMMARY.read(stocked), "user_id", "total_spent")
    assert spending == [(1, spent), (2, 10), (2, 10), (3, 0), (4, 10)]
    assert stored(stocked, reports.CATEGORY_SUMMARY) == [
        (None, 10, 1, run(7)),
        ("kitchen", kitchen, 4, run(7)),
        ("toys", 10, 1, run(7)),
    ]


def test_refresh_stops_at_first_error(stocked, monkeypatch):
    monkeypatch.setattr(
        stocked.target(PRODUCTS), "read", Mock(side_effect=OSError("no access"))
    )
    with pytest.raises(OSError, match="no access"):
        reports.refresh_all(stocked)
    assert [stocked.table(report.name).exists for report in reports.REPORTS] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (reporting.user_summary, lambda row: (-row.total_spent, row.user_id)),
        (reporting.category_summary, lambda row: -row.total_sales),
        (reporting.cart_details, lambda row: (row.cart_id, row.product_id)),
    ],
)
def test_reports_have_expected_sort_order(spark_at_scale, shop_data, query, order):
    sort_keys = list(map(order, query(spark_at_scale, shop_data).collect()))
    assert sort_keys == sorted(sort_keys)


def test_refresh_is_incremental_after_appends_and_full_after_cart_replacement(
    spark, stocked, monkeypatch
):
    def refresh_and_collect(refresh):
        refresh(stocked, reports.RevenueBasis.LINE, run(1))
        return [stored(stocked, report) for report in reports.REPORTS]

    carts = stocked.target(CARTS)
    refresh_and_collect(incremental_reports.refresh_after_appends)
    carts.append(make_dataframe(spark, CARTS.table, [line(8, 3, 12), line(9, 1, 10)]))
    stocked.target(PRODUCTS).append(
        make_dataframe(spark, PRODUCTS.table, [product(12, "garden")])
    )
    with monkeypatch.context() as patch:
        patch.setattr(carts, "read", Mock(side_effect=AssertionError("read all lines")))
        incremental_results = refresh_and_collect(
            incremental_reports.refresh_after_appends
        )
    assert incremental_results == refresh_and_collect(reports.refresh_all)

    load.merge_into(carts, CARTS, make_dataframe(spark, CARTS.table, [line(1, 2)]))
    assert refresh_and_collect(
        incremental_reports.refresh_after_appends
    ) == refresh_and_collect(reports.refresh_all)


def test_incremental_user_summary_matches_full_refresh_and_is_idempotent(
    spark, stocked, monkeypatch
):
    staged_df = make_dataframe(
        spark,
        CARTS.table,
        [line(1, 3, total_cart_value=0.1), line(9, 2), line(9, 2), line(8, 99)],
    )
    incremental_reports.catch_up_user_summary(stocked)
    with monkeypatch.context() as patch:
        patch.setattr(
            reports,
            "refresh_user_summary",
            Mock(side_effect=AssertionError("rebuilt in full")),
        )
        assert values(
            incremental_reports.apply_to_user_summary(stocked, staged_df)
        ) == [1, 2, 3, 99]
        first_result = stored(stocked, reports.USER_SUMMARY)
        incremental_reports.apply_to_user_summary(stocked, staged_df)
        second_result = stored(stocked, reports.USER_SUMMARY)
    reports.refresh_user_summary(stocked)
    assert first_result == second_result == stored(stocked, reports.USER_SUMMARY)


def test_stale_report_is_rebuilt_before_incremental_update(spark, stocked):
    incremental_reports.catch_up_user_summary(stocked)
    staged_df = make_dataframe(spark, CARTS.table, [line(9, 3)])
    load.merge_into(stocked.target(CARTS), CARTS, staged_df)
    incremental_reports.apply_to_user_summary(stocked, staged_df)
    assert (3, 10.0) in values(
        reports.USER_SUMMARY.read(stocked), "user_id", "total_spent"
    )


def test_incremental_category_summary_matches_full_refresh_and_is_idempotent(
    spark, stocked
):
    products_df = make_dataframe(
        spark,
        PRODUCTS.table,
        [product(10, "garden"), product(12, None), product(12, None)],
    )
    lines_df = make_dataframe(spark, CARTS.table, [line(3, 4, 11)])
    expected = [(None, 160.0, 12, run(2)), ("garden", 140.0, 4, run(2))]
    incremental_reports.catch_up_category_summary(stocked, run(1))
    for _ in range(2):
        incremental_reports.apply_to_category_summary(
            stocked, products_df, lines_df, run(2)
        )
        assert stored(stocked, reports.CATEGORY_SUMMARY) == expected
    reports.refresh_category_summary(stocked, refreshed_at=run(2))
    assert stored(stocked, reports.CATEGORY_SUMMARY) == expected


def test_duplicate_staged_product_is_rejected_without_blocking_cart_merge(
    spark, stocked
):
    products_df = make_dataframe(
        spark,
        PRODUCTS.table,
        [product(13, "garden"), product(13, "garden"), product(12)],
    )
    lines_df = make_dataframe(spark, CARTS.table, [line(9, 4, 13)])
    incremental_reports.apply_to_category_summary(
        stocked, products_df, lines_df, run(2)
    )
    sales = values(reports.CATEGORY_SUMMARY.read(stocked), "category", "total_sales")
    assert sales == [(None, 10), ("kitchen", 140), ("toys", 20)]
    assert values(stocked.run_log.read().filter("status = 'FAILED'"), "data_type") == [
        "products"
    ]


def test_cart_update_rewrites_only_affected_key_range(spark, shop_data):
    dataset = Dataset(spark, shop_data)
    warehouse = trial_warehouse(dataset, USERS, CARTS)
    tables = warehouse.target(CARTS), warehouse.table(reports.USER_SUMMARY.name)
    tables[0].compact(CARTS.key)
    incremental_reports.catch_up_user_summary(warehouse)
    parts_before = [set(table.parts) for table in tables]
    line_to_update = dataset.lines.filter("user_id = 1").orderBy("cart_id").first()
    incremental_reports.apply_to_user_summary(
        warehouse, make_dataframe(spark, CARTS.table, [line(line_to_update.cart_id, 1)])
    )
    for table, parts in zip(tables, parts_before, strict=True):
        assert len(parts) > 1 and len(parts - table.parts.keys()) == 1


def test_cart_report_is_sorted_once(spark, shop_data, monkeypatch):
    plans, original_replace = [], Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: (plans.append(plan_of(df)), original_replace(table, df)),
    )
    plans.append(plan_of(reporting.cart_details(spark, shop_data)))
    assert [plan.count("rangepartitioning") for plan in plans] == [0, 1]
