from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import (
    api_cart,
    api_product,
    make_dataframe,
    landed,
    line,
    product,
    run,
    user,
    values,
)
from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.plans import backlog, load, lookback
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.warehouse.database import Warehouse
from tillhouse.warehouse.run_log import Status


@pytest.fixture
def load_rows(spark, warehouse):
    def load_batches(batches, required_columns=None):
        batch_dfs = {
            entity: make_dataframe(spark, entity.table, rows)
            for entity, rows in batches.items()
        }
        return load.load(warehouse, batch_dfs, run(0), required_columns)

    return load_batches


def test_initial_load_inserts_later_loads_merge_and_empty_batch_is_noop(
    warehouse, load_rows
):
    target = warehouse.target(USERS)
    staging = warehouse.staging(USERS)
    (initial_result,) = load_rows({USERS: [user(1), user(1)]})
    assert (initial_result.mode, initial_result.records_loaded, staging.is_empty()) == (
        "insert",
        2,
        True,
    )

    load_rows({USERS: [user(9)]})
    (merge_result,) = load_rows({USERS: [user(1, city="Bayford"), user(2)]})
    assert (
        merge_result.mode,
        merge_result.records_loaded,
        values(staging.read(), "user_id"),
    ) == ("merge", 2, [1, 2])
    assert values(target.read(), "user_id", "city") == [
        (1, "Bayford"),
        (1, "Bayford"),
        (2, "Oakton"),
        (9, "Oakton"),
    ]

    parts_before = (target.parts, staging.parts)
    (empty_result,) = load_rows({USERS: []})
    assert (empty_result.mode, empty_result.status, (target.parts, staging.parts)) == (
        "none",
        Status.SUCCESS,
        parts_before,
    )


def test_rejected_batches_are_logged_and_leave_targets_unchanged(warehouse, load_rows):
    load_rows({USERS: [user(1)], PRODUCTS: [product(10)]})
    batches = {
        USERS: [user(1), user(1), user(2)],
        PRODUCTS: [product(11, name=None, brand=None)],
        CARTS: [line(1)],
    }
    results = load_rows(
        batches, {PRODUCTS: load.get_required_columns(PRODUCTS, opt_out=["brand"])}
    )
    assert values(load.with_total_row(load.summary(warehouse, results))) == [
        ("carts", "insert", "SUCCESS", 1, 1),
        ("products", "merge", "FAILED", 0, 1),
        ("total", None, None, 1, 3),
        ("users", "merge", "FAILED", 0, 1),
    ]
    error_messages = dict(
        values(
            warehouse.run_log.read().filter("status = 'FAILED'"),
            "data_type",
            "error_message",
        )
    )
    assert (
        error_messages["products"]
        == "BatchRefused: nulls in required columns: name (1)"
    )
    assert error_messages["users"].startswith("AmbiguousMerge")


def test_unreadable_target_fails_load(warehouse, load_rows, monkeypatch):
    monkeypatch.setattr(
        warehouse.target(USERS), "is_empty", Mock(side_effect=OSError("no access"))
    )
    (result,) = load_rows({USERS: [user(1)]})
    assert (result.status, result.error, warehouse.target(USERS).parts) == (
        Status.FAILED,
        "OSError: no access",
        {},
    )


product_update_strategy = st.tuples(
    st.integers(1, 5),
    st.none() | st.integers(-2, 12),
    st.sampled_from([20.0, 50.0, 60.0, 70.0, None]),
)


@given(st.lists(product_update_strategy, min_size=8, max_size=30))
def test_backlog_replay_matches_sequential_loads(spark, updates):
    expected = []
    for run_no in sorted({run_no for run_no, _, _ in updates}):
        watermark = max((product_id for product_id, _ in expected), default=0)
        eligible_ids = [
            product_id
            for update_run, product_id, price in updates
            if update_run == run_no and product_id is not None and (price or 0) > 50
        ]
        expected += [
            (product_id, run(run_no))
            for product_id in eligible_ids
            if product_id > watermark
        ]

    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    raw_df = make_dataframe(
        spark,
        "raw_products",
        [
            landed(api_product(product_id, price), 1, update_run)
            for update_run, product_id, price in updates
        ],
    )
    assert sum(
        values(backlog.replay(warehouse, PRODUCTS, raw_df), "rows_loaded")
    ) == len(expected)
    assert sum(values(backlog.replay(warehouse, PRODUCTS, raw_df), "rows_loaded")) == 0
    assert values(
        warehouse.target(PRODUCTS).read(), "product_id", "load_timestamp"
    ) == sorted(expected)


def test_lookback_replaces_recent_carts_and_quarantines_incomplete_ones(
    spark, warehouse, load_rows
):
    load_rows({CARTS: [line(cart_id) for cart_id in (1, 1, 2, 3)]})
    records = [
        landed(api_cart(1, 1, (20, 1, 5.0)), 1, updated=1),
        landed(api_cart(1, None, (21, 1, 5.0)), 2, updated=2),
        landed(api_cart(2, 1, (22, 1, 5.0)), 3, updated=0),
        landed(api_cart(3, 1), 4, updated=5),
    ]
    for _ in range(2):
        lookback.load_changes(
            warehouse,
            CARTS,
            make_dataframe(spark, "raw_carts", records),
            last_success=run(28),
        )
        assert values(warehouse.target(CARTS).read(), "cart_id", "product_id") == [
            (1, 20),
            (2, 10),
            (3, 10),
        ]
        quarantined_df = warehouse.table(
            lookback.get_quarantine_table_name(CARTS)
        ).read()
        assert values(quarantined_df, "record_no", "missing_fields") == [(2, "userid")]


def test_stage_and_merge_is_noop_for_empty_batch(spark, warehouse):
    warehouse.create_tables()
    assert (
        load.stage_batch(
            warehouse, USERS, make_dataframe(spark, USERS.table, [user(1), user(2)])
        )
        == 2
    )
    assert load.stage_and_merge(
        warehouse, USERS, make_dataframe(spark, USERS.table, [])
    ) == (0, 0, 0)
    assert (
        values(warehouse.staging(USERS).read(), "user_id") == [1, 2]
        and warehouse.target(USERS).is_empty()
    )


def test_merge_looks_up_target_keys_once_and_logs_affected_row_counts(
    warehouse, load_rows, caplog, monkeypatch
):
    load_rows({USERS: [user(1), user(1), user(2)], CARTS: [line(1), line(1), line(2)]})
    monkeypatch.setattr(
        warehouse.target(USERS), "locate", Mock(wraps=warehouse.target(USERS).locate)
    )
    with caplog.at_level("INFO", load.logger.name):
        results = load_rows(
            {USERS: [user(1), user(3), user(3), user(4)], CARTS: [line(1)]}
        )
    assert [result.affected for result in results] == [(3, 2, 0), (1, 0, 2)]
    assert (
        "merged into users_table: 3 rows inserted, 2 updated, 0 deleted"
        in caplog.messages
    )
    warehouse.target(USERS).locate.assert_called_once()
