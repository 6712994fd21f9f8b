import json
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from tests.builders import (
    api_cart,
    api_user,
    make_dataframe,
    landed,
    numbered,
    page,
    run,
    values,
)
from tillhouse.entities import CARTS, USERS
from tillhouse.plans import archive
from tillhouse.session import create_literal_df
from tillhouse.sources import envelopes, http_client, rest
from tillhouse.storage.files import SharedPath


def serve_users(directory, count):
    """Write `count` users to JSON files, two per page, and return the page URL template."""
    for offset in range(0, count + 1, 2):
        (directory / f"{offset}.json").write_text(
            json.dumps({"users": list(range(count))[offset : offset + 2]})
        )
    return f"{directory.as_uri()}/{{offset}}.json"


def test_each_endpoint_page_is_fetched_once(spark, tmp_path):
    endpoints = [
        rest.Endpoint(USERS, serve_users(tmp_path, 3), pages=2, page_size=2),
        rest.Endpoint(CARTS, f"{tmp_path.as_uri()}/nowhere.json"),
    ]
    responses_df = rest.RestSource(spark, endpoints, tasks=2).responses(run(1))
    (tmp_path / "0.json").write_text("changed after the fetch")
    assert values(
        responses_df, "data_type", "run_timestamp", "http_status", "body"
    ) == [
        ("carts", run(1), None, None),
        ("users", run(1), 200, '{"users": [0, 1]}'),
        ("users", run(1), 200, '{"users": [2]}'),
    ]


@pytest.mark.parametrize(("count", "pages"), [(6, 2), (9, 1), (3, 9), (0, 2)])
def test_pagination_reads_all_records_regardless_of_expected_page_count(
    spark, tmp_path, count, pages
):
    endpoint = rest.Endpoint(USERS, serve_users(tmp_path, count), pages, page_size=2)
    bodies = values(
        rest.RestSource(spark, [endpoint], tasks=2).responses(run(1)), "body"
    )
    assert sorted(
        user_id for body in bodies for user_id in json.loads(body)["users"]
    ) == list(range(count))


def test_failure_after_full_page_is_not_treated_as_end_of_data(spark, tmp_path):
    (tmp_path / "0.json").write_text('{"users": [0, 1]}')
    endpoint = rest.Endpoint(
        USERS, f"{tmp_path.as_uri()}/{{offset}}.json", pages=4, page_size=2
    )
    assert values(
        rest.RestSource(spark, [endpoint], tasks=2).responses(run(1)), "http_status"
    ) == [None, 200]


def test_pagination_raises_when_endpoint_ignores_offset(spark, tmp_path):
    (tmp_path / "all.json").write_text('{"users": [0, 1]}')
    endpoint = rest.Endpoint(
        USERS, f"{tmp_path.as_uri()}/all.json#{{offset}}", pages=2, page_size=2
    )
    with pytest.raises(ValueError, match="same page"):
        rest.RestSource(spark, [endpoint], tasks=2).responses(run(1))


def test_pages_are_classified_by_outcome(spark, tmp_path):
    # The malformed pages are synthetic test data.
    bodies = {
        "a": '{"users": [{}, 5, null], "note": "é"}'.encode(),
        "b": b'{"users": 1}',
        "c": b"",
        "d": b"\xff\xfe",
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    urls = [(name, "users", (tmp_path / name).as_uri()) for name in bodies] + [
        ("e", "users", "not a URL")
    ]
    fetched_df = rest.fetch_pages(
        create_literal_df(spark, urls, "name string, data_type string, url string"),
        tasks=2,
    )
    outcomes_df = rest.classify_pages(fetched_df).selectExpr(
        "name", "outcome", "body_bytes", "record_count", "error IS NULL"
    )
    assert values(outcomes_df) == [
        ("a", "ok", len(bodies["a"]), 3, True),
        ("b", "ok", 12, 0, True),
        ("c", "bad_json", 0, None, False),
        ("d", "fetch_error", None, None, False),
        ("e", "fetch_error", None, None, False),
    ]


@pytest.mark.parametrize(
    ("failure", "expected"),
    [
        (
            HTTPError("https://shop.invalid", 503, "Unavailable", None, None),
            (503, None, "HTTP Error 503: Unavailable"),
        ),
        (TimeoutError("timed out"), (None, None, "TimeoutError: timed out")),
    ],
)
def test_http_errors_and_timeouts_are_reported_as_failed_fetches(
    monkeypatch, failure, expected
):
    urlopen = Mock(side_effect=failure)
    monkeypatch.setattr(http_client.request, "urlopen", urlopen)
    assert http_client.get("https://shop.invalid", rest.TIMEOUT_SECONDS) == expected
    urlopen.assert_called_once_with("https://shop.invalid", timeout=30)


def test_paginated_endpoint_requires_offset_placeholder():
    with pytest.raises(ValueError, match="offset"):
        rest.Endpoint(USERS, "https://shop.invalid/users", pages=2)


def test_snapshot_preserves_full_payload_and_is_visible_only_after_publish(
    spark, landing
):
    payload = {
        "users": [api_user(1, nickname="two\nlines ☕ ")],
        "unknown": [1.5, None],
    }
    pages_df = make_dataframe(
        spark,
        "api_responses",
        [page("users", 3, json.dumps(payload, indent=2, ensure_ascii=False))],
    )
    with landing.receive(pages_df) as (delivery,):
        assert landing.snapshots(USERS) == []
        snapshot = landing.publish(delivery, is_baseline=True)
    assert landing.snapshots(USERS) == [snapshot]
    ((path, run_time, body),) = landing.read_pages([snapshot]).collect()
    assert (path, run_time, json.loads(body)) == (
        "raw_users/baseline_20250301_180000.json",
        run(3),
        payload,
    )

    with pytest.raises(FileExistsError), landing.receive(pages_df) as (redelivery,):
        landing.publish(redelivery, is_baseline=True)
    assert (landing.folder / "_incoming").child_names() == []


def test_archived_records_round_trip_exactly(spark, landing):
    carts = [
        api_cart(
            2**63 - 1,
            -1,
            (1, 2, 0.1 + 0.2),
            (1, 2, 5e-324),
            total=1.7976931348623157e308,
        ),
        api_cart(None, None, total=None, products=None),
        api_cart(3, 1),
        api_cart(4, 1, products=[None, {"id": None, "quantity": None, "price": None}]),
    ]
    records_df = make_dataframe(
        spark,
        "raw_carts",
        [landed(cart, 1, run_no) for cart in carts for run_no in (1, 2, 2)],
    )
    snapshots = archive.archive_records(landing, CARTS, records_df)
    assert [snapshot.is_baseline for snapshot in snapshots] == [True, False]
    restored_df = archive.read_records(landing, CARTS, snapshots).drop("snapshot_path")
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, records_df.select(*restored_df.columns).collect())
    )


def test_read_records_raises_on_schema_mismatch(spark, landing):
    with landing.receive(
        make_dataframe(
            spark, "api_responses", [page("users", 1, [api_user(1, age="old")])]
        )
    ) as (delivery,):
        snapshot = landing.publish(delivery, is_baseline=True)
    with pytest.raises(PySparkException, match=envelopes.SCHEMA_MISMATCH_ERROR):
        archive.read_records(landing, USERS, [snapshot]).collect()


def test_page_archive_quarantines_malformed_pages(spark, tmp_path):
    valid_body = json.dumps({"users": [api_user(1), api_user(2)]})
    # The truncated and type-mismatched pages are synthetic test data.
    responses = [
        page("users", 1, valid_body),
        page("users", 1, valid_body[:-20]),
        page("users", 1, [api_user(3), api_user(4, lastName=4)]),
        page("users", 1, valid_body, status=500),
        page("carts", 1, valid_body),
    ]
    page_archive = archive.PageArchive(SharedPath(spark, tmp_path / "pages"), USERS)
    page_archive.add(make_dataframe(spark, "api_responses", numbered(responses)))
    assert values(page_archive.records(), "response_id", "position", "id") == [
        (1, 1, 1),
        (1, 2, 2),
    ]
    reasons = values(page_archive.unreadable_pages(), "response_id", "reason")
    assert reasons == [
        (2, envelopes.INVALID_JSON_ERROR),
        (3, envelopes.SCHEMA_MISMATCH_ERROR),
    ]
