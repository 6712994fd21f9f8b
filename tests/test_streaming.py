"""Check that streaming results match batch SQL over the full dataset, regardless of arrival order or interruptions."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.builders import (
    api_cart,
    api_user,
    make_dataframe,
    landed,
    numbered,
    page,
    reopen_warehouse,
    run,
    values,
    write_dataset,
    write_parquet_file,
)
from tests.comparison import assert_matches_sql
from tillhouse.definitions import load_sql_definition
from tillhouse.entities import CARTS, USERS
from tillhouse.plans.extract import extract
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming import ingest, late_users, queries, volumes
from tillhouse.warehouse.database import trial_warehouse
from tillhouse.warehouse.table import Table

STREAMING_TABLES = ("raw_users", "raw_products", "raw_carts", "api_responses")
# The last table each job writes in a micro-batch. Failing just before that write leaves the batch partially committed.
LAST_WRITTEN_TABLE_BY_QUERY = {
    "incremental_stream_ingest": "new_carts_ledger",
    "stream_ingest_cart_pages": "cart_pages_ledger",
    "stream_upsert_users": "current_users_ledger",
    "stream_user_totals": "live_user_totals_ledger",
    "stream_category_windows": "live_category_windows_ledger",
    "stream_landing_volumes": "volumes_of_products_ledger",
    "stream_match_late_users": late_users.USER_TIMELINES,
}


def run_with_injected_failure(monkeypatch, table_name, job):
    original_prepare = Table.prepare

    def fail_on_target_table(table, df):
        if table.name == table_name:
            raise OSError("stopped by the test")
        return original_prepare(table, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Table, "prepare", fail_on_target_table)
        job()


@pytest.fixture
def dataset(spark, tmp_path):
    return Dataset(spark, write_dataset(tmp_path / "data", {}))


def append_source_file(dataset, table, rows):
    write_parquet_file(Path(dataset.path(table)), table, rows)


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLE_BY_QUERY)
def test_stream_matches_sql_after_out_of_order_input_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_dataset(
        tmp_path,
        {
            table: rows
            for table, rows in tables.items()
            if table not in STREAMING_TABLES
        },
    )
    warehouses = []

    def create_or_reopen_warehouse(*args):
        warehouses.append(
            reopen_warehouse(warehouses[0]) if warehouses else trial_warehouse(*args)
        )
        return warehouses[-1]

    def run_stream():
        return getattr(queries, name)(spark, data_dir)

    monkeypatch.setattr(queries, "trial_warehouse", create_or_reopen_warehouse)
    shuffled_tables = {
        table: random.Random(name).sample(tables[table], len(tables[table]))
        for table in STREAMING_TABLES
    }
    for batch_index in range(3):
        for table, rows in shuffled_tables.items():
            append_source_file(Dataset(spark, data_dir), table, rows[batch_index::3])
        if batch_index == 1:
            run_with_injected_failure(
                monkeypatch, LAST_WRITTEN_TABLE_BY_QUERY[name], run_stream
            )
        else:
            result_df = run_stream()
    assert_matches_sql(result_df, load_sql_definition(name), data_dir)


def test_restart_skips_processed_files_and_does_not_duplicate_quarantined_rows(
    dataset, warehouse, monkeypatch
):
    def run_stream():
        ingest.ingest_new_records(
            dataset.stream("raw_carts"), reopen_warehouse(warehouse), CARTS
        )

    append_source_file(
        dataset,
        "raw_carts",
        [landed(api_cart(7, 1, (10, 1, 5.0)), 5), landed(api_cart(8, None), 6)],
    )
    run_with_injected_failure(monkeypatch, CARTS.table, run_stream)
    run_stream()
    for processed_file in Path(dataset.path("raw_carts")).iterdir():
        processed_file.write_text(
            "deliberately corrupted, so that reading this file again would fail"
        )
    append_source_file(
        dataset,
        "raw_carts",
        [
            landed(api_cart(3, 1, (11, 1, 5.0)), 8),
            landed(api_cart(7, 1, (12, 1, 5.0)), 9),
        ],
    )
    run_stream()

    reopened_warehouse = reopen_warehouse(warehouse)
    assert values(reopened_warehouse.target(CARTS).read(), "cart_id", "product_id") == [
        (3, 11),
        (7, 10),
    ]
    assert values(
        reopened_warehouse.table(ingest.get_quarantine_table_name(CARTS)).read(),
        "id",
        "missing_fields",
    ) == [(8, "userid")]


def test_snapshot_ingest_rejects_only_pages_with_schema_mismatch(
    spark, warehouse, landing
):
    # The page with a string-valued age is synthetic test data.
    pages = [
        page("users", 1, [api_user(1)]),
        page("users", 1, [api_user(2), api_user(3, age="old")]),
    ]
    extract(make_dataframe(spark, "api_responses", pages), landing, warehouse.run_log)
    ingest.ingest_snapshots(landing, warehouse, USERS)
    assert values(warehouse.target(USERS).read(), "user_id", "load_timestamp") == [
        (1, run(1))
    ]
    assert values(warehouse.table(ingest.rejected_pages_table_name(USERS)).read()) == [
        (run(1), pages[1]["body"])
    ]


def test_emptied_cart_stays_empty_and_invalid_input_is_dead_lettered(
    dataset, warehouse
):
    # The failed, truncated and incomplete pages are synthetic test data.
    pages = numbered(
        [
            page(
                "carts", 1, [api_cart(1, 1, (10, 1, 5.0)), api_cart(2, 1, (10, 1, 5.0))]
            ),
            page("carts", 3, [api_cart(1, 1), api_cart(2, None, (11, 1, 5.0))]),
            page("carts", 2, [api_cart(1, 1, (12, 1, 5.0))]),
            page("carts", 4, [api_cart(3, 1, (10, 1, 5.0))], status=503),
            page("carts", 4, '{"carts": ['),
        ]
    )
    for batch in (pages[:1], pages[1:2], pages[2:]):
        append_source_file(dataset, "api_responses", batch)
    ingest.ingest_cart_pages(
        dataset.stream("api_responses", bytes_per_batch=1), warehouse
    )
    assert warehouse.table(ingest.DEAD_LETTER_TABLE).notes == {
        "last_batch_of_cart_pages": 3
    }
    assert values(warehouse.target(CARTS).read(), "cart_id", "product_id") == [(2, 10)]
    assert values(
        warehouse.table(ingest.DEAD_LETTER_TABLE).read(),
        "response_id",
        "position",
        "reason",
    ) == [
        (2, 2, "the cart lacks userid"),
        (4, None, "HTTP status 503"),
        (5, None, "the body is not one whole JSON object"),
    ]


def test_pending_cart_matches_late_user_after_restart_within_seven_days_inclusive(
    dataset, warehouse
):
    def run_stream():
        carts_df = dataset.stream("raw_carts")
        users_df = dataset.stream("raw_users")
        matches_df = late_users.match_late_users(
            carts_df, users_df, reopen_warehouse(warehouse)
        )
        return values(matches_df, "cart_id", "user_time", "wait_seconds")

    append_source_file(
        dataset,
        "raw_carts",
        [landed(api_cart(1, 5), 1, run_no=1), landed(api_cart(2, 5), 2, run_no=0)],
    )
    assert run_stream() == [(1, None, None), (2, None, None)]
    append_source_file(dataset, "raw_users", [landed(api_user(5), 1, run_no=29)])
    assert run_stream() == [(1, run(29), 7 * 24 * 3600), (2, None, None)]


def test_volumes_deduplicate_redeliveries_and_count_arbitrarily_late_files(
    dataset, warehouse
):
    def append_and_run_stream(*records):
        append_source_file(dataset, "raw_carts", records)
        table = volumes.maintain_landing_volumes(
            {CARTS: dataset.stream("raw_carts")}, reopen_warehouse(warehouse)
        )
        return values(table.read().drop("data_type"))

    first_record = landed(api_cart(1, 1), 1, run_no=0)
    incomplete_record = landed(api_cart(2, None), 2, run_no=0.5)
    assert append_and_run_stream(first_record) == [(run(0), 1, 0)]
    assert append_and_run_stream(
        first_record, incomplete_record, landed(api_cart(3, 1), 3, run_no=20)
    ) == [(run(0), 2, 1), (run(20), 1, 0)]
    assert append_and_run_stream(first_record, landed(api_cart(4, 1), 4, run_no=0)) == [
        (run(0), 3, 1),
        (run(20), 1, 0),
    ]


def test_snapshot_ingest_keeps_first_record_per_key_within_page(
    spark, warehouse, landing
):
    records = [
        api_user(user_id, city)
        for city in ("First", "Second")
        for user_id in range(1, 41)
    ]
    extract(
        make_dataframe(spark, "api_responses", [page("users", 1, records)]),
        landing,
        warehouse.run_log,
    )
    ingest.ingest_snapshots(landing, warehouse, USERS)
    assert values(warehouse.target(USERS).read(), "city") == ["First"] * 40
