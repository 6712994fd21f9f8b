import re
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    make_dataframe,
    line,
    plan_of,
    reopen_warehouse,
    run,
    user,
    values,
    write_parquet_file,
)
from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.plans.load import merge_into
from tillhouse.plans.reports import refresh_cart_details
from tillhouse.warehouse import run_log as run_log_module
from tillhouse.warehouse import table as table_module
from tillhouse.warehouse.database import DECLARED_TABLES, RUN_LOG, Warehouse
from tillhouse.warehouse.run_log import (
    Outcome,
    Status,
    get_last_success_times,
    summarize_successful_runs,
)


@pytest.fixture
def carts(spark, warehouse):
    """Return a carts table with carts 1 and 2 from one load and cart 3 from another."""
    table = warehouse.target(CARTS)
    table.create_if_absent(CARTS.table_schema)
    table.append(make_dataframe(spark, CARTS.table, [line(1), line(2)]))
    table.append(make_dataframe(spark, CARTS.table, [line(3), line(3)]), {"loads": 2})
    return table


def test_create_tables_adds_missing_tables_and_preserves_existing_ones(
    spark, warehouse, carts
):
    warehouse.create_tables()
    parts = [table.parts for table in warehouse.existing_tables()]
    warehouse.create_tables()
    assert [table.parts for table in warehouse.existing_tables()] == parts
    row_counts = {
        name: spark.table(f"{warehouse.database}.{name}").count()
        for name in DECLARED_TABLES
    }
    assert row_counts == dict.fromkeys(DECLARED_TABLES, 0) | {CARTS.table: 4}
    optional_columns_df = warehouse.describe().filter("NOT required")
    assert values(optional_columns_df, "table_name", "column_name") == [
        (RUN_LOG, "error_message")
    ]


def test_table_state_is_restored_from_storage(warehouse, carts):
    reopened_table = reopen_warehouse(warehouse).target(CARTS)
    assert values(reopened_table.read(), "cart_id") == [1, 2, 3, 3]
    assert (reopened_table.notes, reopened_table.schema) == (
        {"loads": 2},
        CARTS.table_schema,
    )


def test_merge_rewrites_only_affected_partitions(spark, warehouse, carts):
    unaffected_path, affected_path = carts.parts.values()
    pre_merge_df = carts.read()
    merge_into(
        carts, CARTS, make_dataframe(spark, CARTS.table, [line(3, quantity=9), line(4)])
    )
    assert values(carts.read(), "cart_id", "quantity") == [
        (1, 1),
        (2, 1),
        (3, 9),
        (4, 1),
    ]
    assert unaffected_path in carts.parts.values()
    assert warehouse.superseded_folders() == [affected_path]
    assert values(pre_merge_df, "cart_id") == [1, 2, 3, 3]


def test_large_write_is_split_into_partitions(spark, warehouse):
    table = warehouse.table("numbers")
    numbers_df = spark.range(1000, numPartitions=table_module.TASKS_PER_PARTITION + 1)
    table.create_if_absent(numbers_df.schema)
    table.append(numbers_df)
    assert (len(table.parts), table.read().count()) == (2, 1000)


def test_merge_partitions_by_key_range_so_next_merge_can_prune(
    spark_at_scale, tmp_path, monkeypatch
):
    carts = Warehouse(spark_at_scale, str(tmp_path)).target(CARTS)
    carts.replace(
        make_dataframe(
            spark_at_scale, CARTS.table, [line(cart_id) for cart_id in range(400)]
        )
    )
    monkeypatch.setattr(table_module, "RANGE_UNIT_BYTES", carts.size() / 4**3)
    updates_df = make_dataframe(
        spark_at_scale,
        CARTS.table,
        [line(cart_id, quantity=2) for cart_id in range(380, 400)],
    )
    merge_into(carts, CARTS, updates_df)
    parts = set(carts.parts)
    merge_into(carts, CARTS, updates_df)
    assert (len(parts), len(parts - carts.parts.keys())) == (4, 1)
    assert values(carts.read().groupBy("quantity").count()) == [(1, 380), (2, 20)]


@pytest.mark.parametrize(
    ("entity", "row", "shuffles"),
    [(CARTS, line, 3), (USERS, user, 4)],
    ids=["carts", "users"],
)
def test_large_merge_shuffles_each_input_once(
    spark_at_scale, tmp_path, monkeypatch, entity, row, shuffles
):
    table = Warehouse(spark_at_scale, str(tmp_path)).target(entity)
    table.replace(
        make_dataframe(
            spark_at_scale,
            entity.table,
            [row(key) for key in (None, 7, *range(-200, 200))],
        )
    )
    monkeypatch.setattr(table_module, "RANGE_UNIT_BYTES", table.size() / 3**3)
    monkeypatch.setattr(table, "prepare", prepare_spy := Mock(wraps=table.prepare))
    batch = [row(key, load_timestamp=run(1)) for key in (None, -200, 7, 199, 900, 900)]
    merge_into(table, entity, make_dataframe(spark_at_scale, entity.table, batch))

    is_new = F.hour("load_timestamp") == run(1).hour
    expected_for_duplicate_key = [7] if entity is CARTS else [7, 7]
    assert values(table.read().filter(is_new), entity.key) == [
        None,
        -200,
        *expected_for_duplicate_key,
        199,
        900,
        900,
    ]
    assert values(table.read().filter(~is_new), entity.key) == [
        None,
        *range(-199, 7),
        *range(8, 199),
    ]
    plan = plan_of(prepare_spy.call_args.args[0])
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert (len(re.findall(r"\(\d+\) Exchange", plan)), len(table.parts)) == (
        shuffles,
        3,
    )


def test_key_ranges_spanning_multiple_tasks_do_not_overlap(
    spark, warehouse, monkeypatch
):
    carts = warehouse.target(CARTS)
    carts.replace(
        make_dataframe(spark, CARTS.table, [line(cart_id) for cart_id in range(300)])
    )
    monkeypatch.setattr(table_module, "RANGE_UNIT_BYTES", carts.size() / 3**3)
    monkeypatch.setattr("tillhouse.operators.key_ranges.ROWS_PER_TASK", 50)
    merge_into(
        carts,
        CARTS,
        make_dataframe(
            spark, CARTS.table, [line(cart_id) for cart_id in range(0, 300, 2)]
        ),
    )
    first_range, second_range, third_range = sorted(
        values(carts.read_parts([part]), "cart_id") for part in carts.parts
    )
    assert first_range + second_range + third_range == list(range(300))


def test_merge_splits_skewed_key_across_partitions(spark, warehouse, monkeypatch):
    carts = warehouse.target(CARTS)
    carts.replace(
        make_dataframe(spark, CARTS.table, [line(1)] * 400 + [line(2)]).repartition(8)
    )
    monkeypatch.setattr(table_module, "RANGE_UNIT_BYTES", carts.size() / 4**3)
    merge_into(carts, CARTS, make_dataframe(spark, CARTS.table, [line(2, quantity=5)]))
    assert values(carts.read().groupBy("cart_id", "quantity").count()) == [
        (1, 1, 400),
        (2, 5, 1),
    ]
    assert max(carts.read_parts([part]).count() for part in carts.parts) < 400


def test_late_arriving_key_does_not_force_full_table_scan(spark, carts, monkeypatch):
    monkeypatch.setattr(table_module, "BYTES_PER_TASK", 1)
    matched_df = carts.rows_with(
        make_dataframe(
            spark, CARTS.table, [line(cart_id) for cart_id in (2, 3, 900, 901, 999)]
        ).select("cart_id")
    )
    assert values(matched_df, "cart_id") == [2, 3, 3]
    assert "<= 3)" in plan_of(matched_df) and ">= 900)" in plan_of(matched_df)


def test_missing_partition_raises_file_not_found(warehouse, carts, tmp_path):
    carts.publish({"lost": str(tmp_path / "lost")})
    (tmp_path / "lost").rmdir()
    for corrupted_warehouse in (warehouse, reopen_warehouse(warehouse)):
        with pytest.raises(FileNotFoundError):
            corrupted_warehouse.watermark(CARTS)
        with pytest.raises(FileNotFoundError):
            refresh_cart_details(corrupted_warehouse)


@pytest.mark.parametrize("change", ["append", "rewrite", "replace"])
def test_partial_write_failure_leaves_table_unchanged(spark, warehouse, change):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        getattr(table, change)(failing_df)
    assert (
        values(table.read())
        == values(reopen_warehouse(warehouse).table("numbers").read())
        == [0, 1]
    )


def test_replace_overwrites_data_and_schema(spark, warehouse):
    table = warehouse.table("report")
    table.replace(spark.range(5))
    table.replace(spark.sql("SELECT 'new' AS word"))
    assert [row.asDict() for row in table.read().collect()] == [{"word": "new"}]


def test_concurrent_write_is_rejected(spark, warehouse, carts):
    stale_table = reopen_warehouse(warehouse).target(CARTS)
    carts.append(make_dataframe(spark, CARTS.table, [line(4)]))
    with pytest.raises(FileExistsError):
        stale_table.append(make_dataframe(spark, CARTS.table, [line(5)]))
    assert values(reopen_warehouse(warehouse).target(CARTS).read(), "cart_id") == [
        1,
        2,
        3,
        3,
        4,
    ]


def test_compaction_preserves_rows_and_metadata(carts):
    carts.compact(CARTS.key)
    assert (values(carts.read(), "cart_id"), len(carts.parts), carts.notes) == (
        [1, 2, 3, 3],
        1,
        {"loads": 2},
    )


def test_merge_does_not_modify_external_files(spark, warehouse, tmp_path):
    write_parquet_file(tmp_path / "given", USERS.table, [user(1), user(2)])
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    }
    users = warehouse.target(USERS)
    users.adopt(str(tmp_path / "given"), USERS.table_schema)
    merge_into(users, USERS, make_dataframe(spark, USERS.table, [user(3)]))
    merge_into(users, USERS, make_dataframe(spark, USERS.table, [user(2, age=None)]))
    assert values(users.read(), "user_id", "age") == [(1, 30), (2, None), (3, 30)]
    assert {
        path: path.read_bytes() for path in (tmp_path / "given").iterdir()
    } == original_contents
    assert warehouse.superseded_folders() == []


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "the shop's data")).target(USERS)
    table.create_if_absent(USERS.table_schema)
    table.append(make_dataframe(spark, USERS.table, [user(1)]))
    assert values(table.read(), "user_id") == [1]


def test_watermarks_handle_missing_tables_empty_tables_and_negative_keys(
    spark, warehouse
):
    for entity in (USERS, PRODUCTS):
        warehouse.target(entity).create_if_absent(entity.table_schema)
    warehouse.target(USERS).append(
        make_dataframe(spark, USERS.table, [user(-4), user(-2)])
    )
    assert values(warehouse.watermarks()) == [
        ("carts", 0, True),
        ("products", 0, True),
        ("users", -2, False),
    ]


def test_watermark_raises_on_unreadable_table(warehouse, tmp_path):
    # This synthetic file is deliberately corrupt.
    (tmp_path / "corrupt.parquet").write_text("not Parquet at all")
    warehouse.target(USERS).adopt(str(tmp_path / "corrupt.parquet"), USERS.table_schema)
    with pytest.raises(Py4JJavaError):
        warehouse.watermark(USERS)

    warehouse.target(CARTS).publish(
        {"lost": str(tmp_path / "lost")}, schema=CARTS.table_schema
    )
    (tmp_path / "lost").rmdir()
    with pytest.raises(FileNotFoundError):
        warehouse.watermark(CARTS)
    with pytest.raises(FileNotFoundError):
        reopen_warehouse(warehouse).watermark(CARTS)


def test_only_successful_run_clears_first_run_flag(warehouse):
    assert get_last_success_times(warehouse.run_log.read()) == {
        USERS: None,
        PRODUCTS: None,
        CARTS: None,
    }
    warehouse.run_log.append(
        [
            Outcome(USERS, run(2), Status.SUCCESS),
            Outcome(CARTS, run(2), Status.EXTRACTED, 5),
        ]
    )
    warehouse.run_log.append(
        [
            Outcome(USERS, run(1), Status.SUCCESS),
            Outcome(USERS, run(3), Status.FAILED, error="x"),
        ]
    )
    assert values(summarize_successful_runs(warehouse.run_log.read())) == [
        ("carts", None, 0, True),
        ("products", None, 0, True),
        ("users", run(2), 2, False),
    ]


def test_fragmented_run_log_is_compacted(warehouse, monkeypatch):
    monkeypatch.setattr(run_log_module, "MOST_PARTS", 2)
    part_counts = []
    for run_no in range(3):
        warehouse.run_log.append([Outcome(USERS, run(run_no), Status.SUCCESS, run_no)])
        warehouse.run_log.tidy()
        part_counts.append(len(warehouse.table(RUN_LOG).parts))
    assert (part_counts, values(warehouse.run_log.read(), "records_processed")) == (
        [1, 2, 1],
        [0, 1, 2],
    )


def test_reopened_table_loads_latest_version(warehouse):
    table = warehouse.table("counter")
    for version in range(1, 11):
        table.publish(notes={"number": version}, schema=USERS.table_schema)
        assert reopen_warehouse(warehouse).table("counter").notes == {"number": version}
