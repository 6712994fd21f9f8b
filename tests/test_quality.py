"""Hand-written test cases for the data quality checks; the SQL definitions cover them on full datasets."""

from tests.builders import (
    api_user,
    make_dataframe,
    landed,
    line,
    page,
    run,
    user,
    values,
)
from tillhouse.entities import CARTS, USERS
from tillhouse.quality import changes, monitoring, required_fields
from tillhouse.storage.files import SharedPath


def test_every_record_is_accepted_or_quarantined_unmodified(spark, tmp_path):
    rows = [
        landed(api_user(1), 1),
        landed(api_user(1), 1),
        landed(api_user(2, None), 2),
    ]
    raw_df = make_dataframe(spark, USERS.raw_table, rows)
    quarantined_df = required_fields.split_by_completeness(
        raw_df, USERS, SharedPath(spark, tmp_path)
    )
    accepted_df = spark.read.parquet(str(tmp_path / "users" / "verdict=accepted"))
    assert values(quarantined_df, "id", "missing_fields") == [(2, "address.city")]
    assert values(accepted_df.unionByName(quarantined_df), *raw_df.columns) == values(
        raw_df
    )


def test_merge_preview_compares_cart_lines_and_ignores_load_timestamp(spark):
    target_rows = [line(1), line(1), line(2), line(2), line(9)]
    staged_rows = [
        line(1, load_timestamp=run(1)),
        line(1, load_timestamp=run(1)),
        line(2),
        line(3),
    ]
    preview_df = changes.preview_merge(
        make_dataframe(spark, CARTS.table, staged_rows),
        make_dataframe(spark, CARTS.table, target_rows),
        CARTS,
    )
    assert values(preview_df) == [
        (1, 2, 2, "unchanged"),
        (2, 1, 2, "update"),
        (3, 1, 0, "insert"),
    ]


def test_merge_preview_reports_conflicts_only_for_existing_users(spark):
    target_rows = [user(1, city=None), user(1, city=None), user(2), user(3)]
    staged_rows = [
        user(1, city=None),
        user(2),
        user(2),
        user(3, city=None),
        user(4),
        user(4),
    ]
    preview_df = changes.preview_merge(
        make_dataframe(spark, USERS.table, staged_rows),
        make_dataframe(spark, USERS.table, target_rows),
        USERS,
    )
    assert values(preview_df, "id", "action") == [
        (1, "unchanged"),
        (2, "conflict"),
        (3, "update"),
        (4, "insert"),
    ]


def test_schema_drift_distinguishes_key_case_and_value_types(spark):
    # The irregular payloads are synthetic test data.
    pages = [
        page("users", 0, '{"users": [{"cut": 1}]} trailing'),
        page("users", 1, [{"id": 1}, '{"id": 2}', None, [{"id": 3}]]),
        page(
            "users", 2, [{"id": 1.5, "ID": None}, {"id": "1", "address": {"city": "x"}}]
        ),
    ]
    assert values(
        monitoring.detect_schema_drift(
            make_dataframe(spark, "api_responses", pages)
        ).drop("data_type")
    ) == [
        (run(1), "id", "number", 1, False),
        (run(2), "ID", "null", 1, True),
        (run(2), "address", "object", 1, True),
        (run(2), "id", "number", 1, False),
        (run(2), "id", "string", 1, True),
    ]


def test_schema_drift_handles_duplicate_json_keys(spark):
    # The payload is synthetic test data.
    pages = [
        page(
            "users",
            1,
            '{"users": [{"id": "x", "id": 1}, {"id": 2, "address": {"a": 1, "a": 2}}]}',
        )
    ]
    drift_df = monitoring.detect_schema_drift(
        make_dataframe(spark, "api_responses", pages)
    )
    assert values(drift_df, "field", "json_type", "records") == [
        ("address", "object", 1),
        ("id", "number", 2),
    ]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
