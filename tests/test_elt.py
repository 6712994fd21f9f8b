"""End-to-end ELT tests over two small runs with hand-calculated expected results."""

import json
import random
from datetime import timedelta
from unittest.mock import Mock

import pytest

from tests.builders import (
    api_cart,
    api_product,
    api_user,
    make_dataframe,
    numbered,
    page,
    reopen_warehouse,
    run,
    values,
    write_dataset,
)
from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS
from tillhouse.plans import extract, lookback, reports, transform
from tillhouse.plans.elt import EltOptions, run_elt
from tillhouse.plans.queries.end_to_end import JobStopped, elt_with_recent_changes
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.rest import Endpoint, RecordedSource, RestSource
from tillhouse.storage import scratch
from tillhouse.storage.files import SharedPath
from tillhouse.warehouse.database import RUN_LOG
from tillhouse.warehouse.run_log import RunLog, Status

FIRST_RUN = [
    page("users", 1, [api_user(0), api_user(1), api_user(2, "Elmby"), api_user(3)]),
    page(
        "products",
        1,
        [api_product(10, 100, "furniture"), api_product(11, 20), api_product(12, 50)],
    ),
    page("products", 1, [api_product(13, 300), api_product(14, 5)]),
    page(
        "carts",
        1,
        [
            api_cart(1, 1, (10, 2, 100), (11, 3, 20)),
            api_cart(2, 2, (13, 1, 300), (10, 1, 100)),
        ],
    ),
    page("carts", 1, [api_cart(3, 99, (13, 1, 300)), api_cart(4, 1)]),
]
SECOND_RUN = [
    page("users", 2, [api_user(2, "Bayford"), api_user(4)]),
    page("products", 2, [api_product(11, 80), api_product(14, 60)]),
    page("carts", 2, [api_cart(2, 2, (10, 1, 100)), api_cart(5, 3, (14, 2, 60))]),
]
EXPECTED_CART_LINES = [(1, 10), (1, 11), (2, 10), (2, 13), (3, 13), (5, 14)]
EXPECTED_SUCCESS_LOGS = [
    ("carts", run(1), 5),
    ("carts", run(2), 1),
    ("products", run(1), 2),
    ("products", run(2), 1),
    ("users", run(1), 3),
    ("users", run(2), 1),
]


@pytest.fixture
def start(spark, landing):
    def start_job(warehouse, pages, until=9, **options):
        source = RecordedSource(make_dataframe(spark, "api_responses", pages))
        return run_elt(
            source, landing.folder, warehouse, run(until), EltOptions(**options)
        )

    return start_job


def in_order(report, warehouse, *columns):
    return [tuple(row) for row in report.read(warehouse).select(*columns).collect()]


def logged(warehouse, status):
    log_df = warehouse.run_log.read().filter(f"status = '{status}'")
    return values(log_df, "data_type", "run_timestamp", "records_processed")


def test_two_runs_load_incrementally_and_replay_is_idempotent(
    warehouse, landing, start
):
    start(warehouse, FIRST_RUN + SECOND_RUN, until=1)
    assert logged(warehouse, Status.EXTRACTED) == [
        ("carts", run(1), 4),
        ("products", run(1), 5),
        ("users", run(1), 4),
    ]
    assert [warehouse.watermark(entity) for entity in ENTITIES] == [3, 13, 3]
    assert all(warehouse.staging(entity).is_empty() for entity in ENTITIES)
    spending_columns = ("user_id", "total_spent", "total_items")
    sales_columns = ("category", "total_sales", "total_items_sold")
    assert in_order(reports.USER_SUMMARY, warehouse, *spending_columns) == [
        (2, 800, 2),
        (1, 520, 5),
        (3, 0, 0),
    ]
    assert in_order(reports.CATEGORY_SUMMARY, warehouse, *sales_columns) == [
        ("kitchen", 700, 2),
        ("furniture", 660, 3),
    ]

    start(warehouse, FIRST_RUN + SECOND_RUN)
    assert start(warehouse, SECOND_RUN) == []
    assert logged(warehouse, Status.SUCCESS) == EXPECTED_SUCCESS_LOGS
    assert [snapshot.path for snapshot in landing.snapshots(CARTS)] == [
        "raw_carts/baseline_20250301_060000.json",
        "raw_carts/incremental_20250301_120000.json",
    ]
    assert values(warehouse.staging(CARTS).read(), "cart_id") == [5]
    # Product 11 now exceeds the price threshold and user 2 has moved, but both IDs are below the watermark.
    assert values(warehouse.target(PRODUCTS).read(), "product_id") == [10, 13, 14]
    assert values(
        warehouse.target(USERS).read().filter("user_id = 2"), "city", "load_timestamp"
    ) == [("Elmby", run(1))]
    assert in_order(reports.USER_SUMMARY, warehouse, *spending_columns) == [
        (2, 800, 2),
        (1, 520, 5),
        (3, 120, 2),
        (4, 0, 0),
    ]
    assert in_order(reports.CATEGORY_SUMMARY, warehouse, *sales_columns) == [
        ("kitchen", 820, 4),
        ("furniture", 660, 3),
    ]
    assert (
        in_order(reports.CART_DETAILS, warehouse, "cart_id", "product_id")
        == EXPECTED_CART_LINES
    )


def test_with_changes_loads_recent_updates_and_late_arriving_records(warehouse, start):
    start(
        warehouse, [page("users", 0, [api_user(user_id) for user_id in (1, 2, 3, 5)])]
    )
    updates = [
        api_user(1, "Newest", updated_at="2025-03-01T02:00:00Z"),
        api_user(1, "Older", updated_at="2025-03-01T03:00:00+02:00"),
        api_user(2, "At the cutoff", updated_at="2025-01-30T00:00:00Z"),
        api_user(3, "Undated", updated_at={"not": "a time"}),
        api_user(4, "Late", updated_at="2025-01-30T00:00:01"),
    ]
    start(warehouse, [page("users", 1, updates)], with_changes=True)
    cities = values(warehouse.target(USERS).read(), "user_id", "city")
    assert cities == [
        (1, "Newest"),
        (2, "Oakton"),
        (3, "Oakton"),
        (4, "Late"),
        (5, "Oakton"),
    ]


RUNS_WITH_UPDATES = [
    page("users", 0, [api_user(1), api_user(2)]),
    page("users", 1, [api_user(1, "New", updated_at="2025-03-01T05:00:00Z")]),
    page(
        "users",
        2,
        [
            api_user(user_id, "Old", updated_at="2025-03-01T01:00:00Z")
            for user_id in (1, 2)
        ],
    ),
]


@pytest.mark.parametrize("calls", [[2], [1, 2]], ids=["all at once", "run by run"])
def test_late_arriving_stale_version_does_not_overwrite_newer_version(
    warehouse, start, calls
):
    for until in calls:
        start(reopen_warehouse(warehouse), RUNS_WITH_UPDATES, until, with_changes=True)
    assert values(
        reopen_warehouse(warehouse).target(USERS).read(), "user_id", "city"
    ) == [(1, "New"), (2, "Old")]


def test_update_backlog_merges_once_and_matches_sequential_merges(
    warehouse, start, monkeypatch
):
    def make_version(product_id, price, hour):
        return api_product(product_id, price, updated_at=f"2025-03-01T0{hour}:00:00Z")

    pages = [
        page(
            "products",
            0,
            [make_version(product_id, 100, 0) for product_id in (1, 2, 3)],
        ),
        page(
            "products",
            1,
            [make_version(1, 110, 1), make_version(2, 20, 5), make_version(3, 130, 1)],
        ),
        page(
            "products",
            2,
            [make_version(1, 10, 5), make_version(2, 120, 1), make_version(3, 140, 2)],
        ),
        page("products", 3, [make_version(1, 150, 3), make_version(3, 160, 3)]),
    ]
    monkeypatch.setattr(
        lookback, "stage_and_merge", merge_spy := Mock(wraps=lookback.stage_and_merge)
    )
    start(warehouse, pages, until=2, with_changes=True)
    assert values(warehouse.target(PRODUCTS).read(), "product_id", "price") == [
        (1, 110),
        (2, 100),
        (3, 140),
    ]
    start(warehouse, pages, until=3, with_changes=True)
    assert values(warehouse.target(PRODUCTS).read(), "product_id", "price") == [
        (1, 110),
        (2, 100),
        (3, 160),
    ]
    assert merge_spy.call_count == 2


def test_each_snapshot_is_read_once_for_inserts_and_updates(
    warehouse, landing, start, monkeypatch
):
    monkeypatch.setattr(
        LandingZone, "read_pages", read_pages_spy := Mock(wraps=landing.read_pages)
    )
    start(warehouse, RUNS_WITH_UPDATES, with_changes=True)
    assert values(warehouse.target(USERS).read(), "user_id", "city") == [
        (1, "New"),
        (2, "Old"),
    ]
    assert read_pages_spy.call_count == len(RUNS_WITH_UPDATES)


def test_appended_records_are_remerged_only_if_updated_or_duplicated(warehouse, start):
    def make_version(user_id, city, day="03-01"):
        return api_user(user_id, city, updated_at=f"2025-{day}T00:00:00Z")

    start(warehouse, [page("users", 0, [api_user(1)])])
    new_users = [
        make_version(2, "Once"),
        make_version(3, "Twice"),
        make_version(3, "Stale", "01-01"),
        make_version(4, "First"),
    ]
    start(
        warehouse,
        [page("users", 1, new_users), page("users", 2, [make_version(4, "Edited")])],
        with_changes=True,
    )
    cities = values(warehouse.target(USERS).read(), "user_id", "city")
    assert cities == [
        (1, "Oakton"),
        (2, "Once"),
        (3, "Twice"),
        (3, "Twice"),
        (4, "Edited"),
    ]
    assert values(warehouse.staging(USERS).read(), "user_id") == [3, 4]

    start(
        warehouse,
        [page("users", 3, [make_version(2, "Older", "02-27")])],
        with_changes=True,
    )
    assert values(warehouse.target(USERS).read(), "user_id", "city") == cities


def test_unparseable_updated_at_does_not_reject_snapshot(warehouse, start):
    # The updated_at value with a duplicate key is synthetic test data.
    start(
        warehouse,
        [page("users", 1, '{"users": [{"id": 1, "updated_at": {"a": 1, "a": 2}}]}')],
        with_changes=True,
    )
    assert values(warehouse.target(USERS).read(), "user_id") == [1]


def test_restart_after_crash_before_merge_applies_pending_updates(
    warehouse, start, monkeypatch
):
    start(warehouse, RUNS_WITH_UPDATES, until=0)
    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(lookback, "load_newer_changes", Mock(side_effect=JobStopped))
        start(warehouse, RUNS_WITH_UPDATES, until=1, with_changes=True)
    start(reopen_warehouse(warehouse), [], with_changes=True)
    assert values(reopen_warehouse(warehouse).target(USERS).read(), "city") == [
        "New",
        "Oakton",
    ]


def test_completed_run_cleans_up_scratch_directories(
    spark, warehouse, landing, tmp_path, monkeypatch
):
    (tmp_path / "users.json").write_text(json.dumps({"users": [api_user(1)]}))
    source = RestSource(
        spark, [Endpoint(USERS, f"{tmp_path.as_uri()}/users.json")], tasks=1
    )
    monkeypatch.setattr(
        scratch,
        "shared_folder",
        lambda session: SharedPath(session, tmp_path / "shared"),
    )
    run_elt(
        source,
        landing.folder,
        warehouse,
        run(1),
        EltOptions(with_changes=True, incremental_reports=True),
    )
    assert (warehouse.watermark(USERS), list((tmp_path / "shared").iterdir())) == (
        1,
        [],
    )


def test_with_changes_keeps_latest_version_of_each_record(spark, tmp_path):
    rng = random.Random(5)
    pages = []
    latest_users = {}
    latest_carts = {}
    for minute in range(40):
        updated_at = (run(0) + timedelta(minutes=minute)).isoformat()
        user_id, cart_id = rng.randint(-1, 6), rng.randint(-1, 12)
        lines = [(10, rng.randint(0, 3), 2.5)] * rng.randint(1, 3)
        latest_users[user_id] = api_user(
            user_id, rng.choice(["Oakton", "Elmby", None]), updated_at=updated_at
        )
        latest_carts[cart_id] = api_cart(
            cart_id, rng.randint(-1, 8), *lines, updated_at=updated_at
        )
        pages.append(page("users", rng.randint(1, 3), [latest_users[user_id]]))
        pages.append(page("carts", rng.randint(1, 3), [latest_carts[cart_id]] * 2))

    def get_total_spent(user_id):
        return sum(
            cart["total"] * len(cart["products"])
            for cart in latest_carts.values()
            if cart["userId"] == user_id
        )

    report_df = elt_with_recent_changes(
        spark, write_dataset(tmp_path, {"api_responses": numbered(pages)})
    )
    expected = [
        (uid, latest_users[uid]["address"]["city"], get_total_spent(uid))
        for uid in sorted(latest_users)
    ]
    assert (
        values(report_df.select("user_id", "city", "total_spent").distinct())
        == expected
    )


def test_entity_failure_is_isolated_and_next_snapshot_is_baseline(
    warehouse, landing, start
):
    # The truncated page and the incomplete cart are synthetic test data.
    invalid_pages = [
        page("users", 1, '{"users": [{"id": 7'),
        page("carts", 1, [api_cart(9, 1, products=None)]),
    ]
    outcomes = start(warehouse, FIRST_RUN + invalid_pages + SECOND_RUN)
    errors = {
        outcome.entity: outcome.error
        for outcome in outcomes
        if outcome.status is Status.FAILED
    }
    assert errors.keys() == {USERS, CARTS}
    assert (
        "not one whole JSON object" in errors[USERS]
        and "lack a required field" in errors[CARTS]
    )
    assert values(warehouse.target(USERS).read(), "user_id") == [2, 4]
    assert values(warehouse.target(PRODUCTS).read(), "product_id") == [10, 13, 14]
    assert values(warehouse.target(CARTS).read(), "cart_id") == [2, 5]
    baseline_flags = {
        entity: [snapshot.is_baseline for snapshot in landing.snapshots(entity)]
        for entity in ENTITIES
    }
    assert baseline_flags == {
        USERS: [True],
        PRODUCTS: [True, False],
        CARTS: [True, True],
    }


def test_required_columns_are_enforced_only_on_rows_eligible_for_load(warehouse, start):
    pages = [
        page(
            "products",
            1,
            [api_product(1, category=None), api_product(2, price=5, brand=None)],
        ),
        page(
            "products",
            2,
            [api_product(1, brand=None), api_product(3, brand=None), api_product(4)],
        ),
    ]
    outcomes = start(warehouse, pages, required={PRODUCTS: ["name", "brand"]})
    assert outcomes[-1].error.endswith(": 1 new record(s) have no brand")
    assert values(warehouse.target(PRODUCTS).read(), "product_id") == [1]


def test_failed_fetch_can_be_retried_with_same_run_timestamp(warehouse, start):
    start(warehouse, [page("users", 1, None, status=None)])
    start(warehouse, [page("users", 1, [api_user(1)])])
    assert values(warehouse.run_log.read(), "status") == [
        "EXTRACTED",
        "FAILED",
        "SUCCESS",
    ]


def test_restart_after_crash_between_staging_and_merge_recovers_without_source(
    warehouse, start
):
    with pytest.raises(JobStopped):
        start(
            warehouse,
            FIRST_RUN + SECOND_RUN,
            after_staging=Mock(side_effect=JobStopped),
        )
    reopened_warehouse = reopen_warehouse(warehouse)
    assert values(reopened_warehouse.staging(CARTS).read(), "cart_id") == [5]
    assert (
        values(reopened_warehouse.target(CARTS).read(), "cart_id", "product_id")
        == EXPECTED_CART_LINES[:-1]
    )

    start(reopened_warehouse, [])
    assert (
        in_order(reports.CART_DETAILS, reopened_warehouse, "cart_id", "product_id")
        == EXPECTED_CART_LINES
    )
    assert logged(reopened_warehouse, Status.SUCCESS) == EXPECTED_SUCCESS_LOGS


def test_restart_after_crash_between_merge_and_logging_completes_run_log(
    warehouse, start, monkeypatch
):
    original_append = RunLog.append

    def raise_on_success(run_log, outcomes):
        if any(outcome.status is Status.SUCCESS for outcome in outcomes):
            raise JobStopped
        original_append(run_log, outcomes)

    with monkeypatch.context() as patch, pytest.raises(JobStopped):
        patch.setattr(RunLog, "append", raise_on_success)
        start(warehouse, FIRST_RUN + SECOND_RUN)
    reopened_warehouse = reopen_warehouse(warehouse)
    start(reopened_warehouse, FIRST_RUN + SECOND_RUN)
    assert (
        in_order(reports.CART_DETAILS, reopened_warehouse, "cart_id", "product_id")
        == EXPECTED_CART_LINES
    )
    assert logged(reopened_warehouse, Status.SUCCESS) == EXPECTED_SUCCESS_LOGS


def test_failed_load_blocks_later_runs_until_retried(warehouse, start):
    pages = [page("users", run_no, [api_user(run_no)]) for run_no in (1, 2, 3)]
    outcomes = start(
        warehouse, pages, after_staging=Mock(side_effect=OSError("disk full"))
    )
    assert [outcome.error for outcome in outcomes if outcome.error] == [
        "OSError: disk full"
    ]
    assert values(warehouse.target(USERS).read(), "user_id") == [1]
    start(warehouse, [])
    assert values(warehouse.target(USERS).read(), "user_id") == [1, 2, 3]


def test_run_log_write_error_does_not_fail_extraction(
    spark, warehouse, landing, monkeypatch, caplog
):
    monkeypatch.setattr(
        warehouse.table(RUN_LOG), "append", Mock(side_effect=OSError("disk full"))
    )
    extractions = extract.extract(
        make_dataframe(spark, "api_responses", FIRST_RUN), landing, warehouse.run_log
    )
    assert [extraction.outcome.status for extraction in extractions] == [
        Status.EXTRACTED
    ] * 3
    assert "could not add to the run log" in caplog.text


def test_transform_writes_batches_without_loading_target(spark, warehouse, landing):
    pages = [
        page("users", 1, "", status=500),
        page("products", 1, [api_product(1, "dear")]),
        SECOND_RUN[2],
    ]
    extractions = extract.extract(
        make_dataframe(spark, "api_responses", pages), landing, warehouse.run_log
    )
    carts, products, users = transform.transform(extractions, landing, warehouse)
    assert [batch.verdict for batch in (carts, products, users)] == [
        "TRANSFORMED",
        "FAILED",
        "SKIPPED",
    ]
    assert values(spark.read.parquet(*carts.parts.values())) == [
        (2, 2, 10, 1, 100.0, 100.0, run(2)),
        (5, 3, 14, 2, 60.0, 120.0, run(2)),
    ]
    assert warehouse.target(CARTS).is_empty()
