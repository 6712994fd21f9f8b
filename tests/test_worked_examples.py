"""Queries on tiny tables, with expected rows computed by hand, independently of the SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from tests.builders import (
    api_cart,
    api_product,
    api_user,
    landed,
    line,
    product,
    run,
    user,
    write_dataset,
)
from tests.comparison import assert_same_rows, discover_queries

NAN = float("nan")
JANUARY = datetime(2025, 1, 31, 23)
FEBRUARY = datetime(2025, 2, 1)
APRIL = datetime(2025, 4, 30)


class Example(NamedTuple):
    tables: dict[str, list]
    columns: str
    rows: list[tuple]
    where: str = "true"


def logged(data_type, run_no, status, records=0):
    timestamps = {"run_timestamp": run(run_no), "last_run_timestamp": run(run_no)}
    return {
        "data_type": data_type,
        **timestamps,
        "status": status,
        "records_processed": records,
    }


EXAMPLES = {
    "product_change_feed": Example(
        {
            "raw_products": [
                landed(api_product(1, 10.0), 1, run_no=1),
                landed(api_product(1, 20.0), 2, run_no=1),
                landed(api_product(1, NAN, brand=None), 3, run_no=3),
                landed(api_product(1, None, brand=None), 4, run_no=4),
                landed(api_product(None), 5, run_no=4),
            ]
        },
        "run_timestamp change_type changed_fields old_price new_price",
        [
            (run(1), "insert", None, None, 20.0),
            (run(3), "update", "brand,price", 20.0, None),
        ],
    ),
    "user_address_history": Example(
        {
            "users_table": [user(1), user(1), user(2)],
            "raw_users": [
                landed(api_user(1), 1, run_no=1),
                landed(api_user(1, "Ignored"), 2, run_no=2),
                landed(api_user(1, "Elmby"), 3, run_no=2),
                landed(api_user(1), 4, run_no=3),
                landed(api_user(2, address=None), 5, run_no=0),
            ],
        },
        "user_id version city valid_from valid_to is_current",
        [
            (1, 1, "Oakton", run(0), run(2), False),
            (1, 2, "Elmby", run(2), run(3), False),
            (1, 3, "Oakton", run(3), None, True),
            (2, 1, None, run(0), None, True),
        ],
    ),
    "cart_price_as_of": Example(
        {
            "raw_carts": [
                landed(
                    api_cart(1, 1, (10, 1, 6.0), (10, 1, 7.0), (11, 1, 5.0)),
                    1,
                    updated=3,
                ),
                landed(api_cart(1, 1, (12, 1, 1.0)), 2, updated=2),
                landed(api_cart(2, 1, (10, 1, 6.0)), 3, updated=None),
            ],
            "raw_products": [
                landed(api_product(10, 5.0), 1, updated=2),
                landed(api_product(10, 6.0), 2, updated=2),
                landed(api_product(10, NAN), 3, updated=3),
                landed(api_product(10, 9.0), 4, updated=4),
                landed(api_product(11, 5.0), 5, run_no=9, updated=3),
            ],
        },
        "cart_id line_no catalog_price price_differs",
        [(1, 1, 6.0, False), (1, 2, 6.0, True), (1, 3, 5.0, False), (2, 1, None, None)],
    ),
    "compact_cart_snapshots": Example(
        {
            "raw_carts": [
                *[landed(api_cart(1, 7, products=[None, None]), 1, run_no=1, updated=5)]
                * 2,
                landed(api_cart(1, 8), 2, run_no=4, updated=None),
                landed(api_cart(2, 7), 3),
                landed(api_cart(2, None, products=None), 4),
                landed(api_cart(None, 7), 5),
            ]
        },
        "cart_id record_no user_id line_count first_seen last_seen runs",
        [(1, 1, 7, 2, run(1), run(4), 2), (2, 4, None, None, run(1), run(1), 1)],
    ),
    "watermark_missed_changes": Example(
        {
            "products_table": [
                product(2),
                product(3),
                product(4, None),
                product(4, None),
            ],
            "raw_products": [
                landed(api_product(0, 50.0), 0),
                landed(api_product(1), 1),
                landed(api_product(2, NAN), 2),
                landed(api_product(3, category="Kitchen"), 3),
                landed(api_product(4, category=None), 4),
                landed(api_product(5), 5),
            ],
        },
        "data_type id finding",
        [
            ("products", 1, "missing"),
            ("products", 2, "obsolete"),
            ("products", 3, "changed"),
        ],
    ),
    "lookback_coverage": Example(
        {
            "raw_carts": [
                landed(api_cart(1, 1), 1, run_no=27, updated=0),
                landed(api_cart(1, 1), 2, run_no=40, updated=0),
                landed(api_cart(2, 1), 3, run_no=28, updated=0),
                landed(api_cart(3, 1), 4, run_no=1, updated=9),
                landed(api_cart(3, 1), 5, run_no=1, updated=1),
            ]
        },
        "data_type delay_days versions within_lookback",
        [("carts", 0, 2, True), ("carts", 6, 1, True), ("carts", 7, 1, False)],
    ),
    "required_field_check": Example(
        {
            "raw_carts": [
                *[landed(api_cart(1, 1, products=None), 1)] * 2,
                landed(api_cart(2, 1, total=NAN, products=[None]), 2),
                landed(api_cart(3, 1), 3, run_no=2),
            ]
        },
        "field records bad_records batch_ok",
        [
            ("id", 3, 0, False),
            ("total", 3, 1, False),
            ("products", 3, 2, False),
            ("products.id", 3, 1, False),
            ("products.quantity", 3, 1, False),
            ("products.price", 3, 1, False),
            ("id", 1, 0, True),
        ],
        where="bad_records > 0 or field = 'id'",
    ),
    "report_reconciliation": Example(
        {
            "users_table": [user(1)] * 2,
            "products_table": [product(10)] * 2,
            "carts_table": [
                line(1, quantity=3),
                line(1, quantity=3),
                line(2, 9),
                line(3, 9, 99, quantity=0),
            ],
        },
        "user_known product_known line_count items reported_value line_revenue",
        [
            (True, True, 2, 6, 20.0, 60.0),
            (True, False, 0, 0, 0.0, 0.0),
            (False, True, 1, 1, 10.0, 10.0),
            (False, False, 1, 0, 10.0, 0.0),
        ],
    ),
    "cart_total_check": Example(
        {
            "carts_table": [
                line(1),
                line(1),
                line(2, 1),
                line(2, 2, price=10.005),
                line(3, price=10.004),
            ]
        },
        "cart_id user_id line_count computed_total difference",
        [(1, 1, 2, 20.0, -10.0), (2, 2, 1, 10.01, -0.01)],
    ),
    "orphan_references": Example(
        {
            "users_table": [user(1)],
            "products_table": [product(10)],
            "raw_products": [landed(api_product(9, 1.0), 1)] * 2,
            "carts_table": [
                line(1, 9),
                line(1, 9),
                line(2, 9, 9, load_timestamp=run(3)),
                line(3),
            ],
        },
        "data_type id line_count carts first_seen landed",
        [("users", 9, 3, 2, run(0), False), ("products", 9, 1, 1, run(3), True)],
    ),
    "duplicate_row_audit": Example(
        {
            "users_table": [user(1, city=None), user(1, city=None), user(2)],
            "carts_table": [
                line(1),
                line(1),
                line(1, 1, 11),
                *[line(2), line(2, 1, 11)] * 2,
                line(3),
                line(3, 2),
            ],
        },
        "data_type id row_count distinct_rows wholly_repeated",
        [("users", 1, 2, 1, True), ("carts", 1, 3, 2, False), ("carts", 2, 4, 2, True)],
    ),
    "warehouse_column_profile": Example(
        {
            "users_table": [
                user(-1, city="é😀"),
                user(2, city="É😀"),
                user(3, city=""),
                *[user(4, city=None)] * 2,
            ]
        },
        "column_name row_count null_count distinct_count min_value max_value",
        [
            ("user_id", 5, 0, 4, -1.0, 4.0),
            ("city", 5, 2, 3, 0.0, 2.0),
            ("load_timestamp", 5, 0, 1, 1740787200.0, 1740787200.0),
            ("brand", 0, 0, 0, None, None),
        ],
        where="column_name = 'brand' or row_count > 0 and column_name in ('user_id', 'city', 'load_timestamp')",
    ),
    "run_health": Example(
        {
            "run_log": [
                *[logged("users", 0, "EXTRACTED", 5)] * 2,
                logged("users", 0.99, "SUCCESS", 5),
                logged("users", 1, "EXTRACTED", 2),
                logged("users", 8, "FAILED"),
            ]
        },
        "run_date extracted succeeded failed records_extracted missed_runs",
        [
            (date(2025, 3, 1), 2, 1, 0, 7, 2),
            (date(2025, 3, 2), 0, 0, 0, 0, 4),
            (date(2025, 3, 3), 0, 0, 1, 0, 3),
        ],
    ),
    "user_summary_line_revenue": Example(
        {
            "users_table": [user(1), user(1), user(2)],
            "carts_table": [
                line(1),
                line(1),
                line(1, total_cart_value=7.0),
                line(2, quantity=3),
                line(3, 9),
            ],
        },
        "user_id carts total_items line_revenue cart_revenue",
        [(1, 2, 6, 60.0, 27.0), (2, 0, 0, 0.0, 0.0)],
    ),
    "sort_users_by_spend": Example(
        {
            "users_table": [user(user_id) for user_id in (1, 2, 3, 3, 4)],
            "carts_table": [
                line(1, 3),
                line(1, 3),
                line(2, 4, total_cart_value=10.004),
                line(3, 2),
                line(4, 9),
            ],
        },
        "user_id total_spent position running_share",
        [(3, 20.0, 1, 0.5), (2, 10.0, 2, 0.75), (4, 10.0, 3, 1.0), (1, 0.0, 4, 1.0)],
    ),
    "spend_by_demographics": Example(
        {
            "users_table": [
                *[user(1, city=" OAKTON ", age=119)] * 2,
                user(2, age=120),
                user(3, city="", age=0),
            ],
            "carts_table": [line(1, 1, quantity=2), line(2, 3), line(3, 9)],
        },
        "city age_band users buyers revenue",
        [
            ("oakton", "110-119", 1, 1, 20.0),
            ("oakton", "unknown", 1, 0, 0.0),
            ("unknown", "0-9", 1, 1, 10.0),
            ("oakton", None, 2, 1, 20.0),
            ("unknown", None, 1, 1, 10.0),
            (None, None, 3, 2, 30.0),
        ],
        where="gender is null and (city is not null or age_band is null)",
    ),
    "user_rfm_scores": Example(
        {
            "carts_table": [
                line(1, 1, load_timestamp=JANUARY),
                line(1, 1, load_timestamp=JANUARY),
                line(2, 2, load_timestamp=JANUARY),
                line(3, 2, load_timestamp=FEBRUARY),
                line(4, 3, load_timestamp=FEBRUARY),
            ]
        },
        "user_id recency_days frequency monetary r_score f_score m_score",
        [(1, 1, 1, 20.0, 1, 1, 2), (2, 0, 2, 20.0, 2, 4, 2), (3, 0, 1, 10.0, 2, 1, 1)],
    ),
    "cohort_retention": Example(
        {
            "carts_table": [
                *(line(user_id, user_id, load_timestamp=JANUARY) for user_id in (1, 2)),
                *(line(9, user_id, load_timestamp=APRIL) for user_id in (1, 1, 3)),
            ]
        },
        "cohort_month months_since cohort_users active_users retention revenue",
        [
            (date(2025, 1, 1), 0, 2, 2, 1.0, 20.0),
            (date(2025, 1, 1), 3, 2, 1, 0.5, 20.0),
            (date(2025, 4, 1), 0, 1, 1, 1.0, 10.0),
        ],
    ),
    "category_summary_line_revenue": Example(
        {
            "products_table": [
                product(10),
                product(10),
                product(11, None),
                product(12, "Kitchen"),
                product(13, "x"),
            ],
            "carts_table": [
                line(1),
                line(1),
                line(2, 1, 11),
                line(3, 1, 11),
                line(3, 1, 12),
                line(3, 1, 99),
            ],
        },
        "category total_sales total_items_sold carts sales_rank",
        [("kitchen", 20.0, 2, 1, 1), (None, 20.0, 2, 2, 1), ("Kitchen", 10.0, 1, 1, 3)],
    ),
    "top_products_per_category": Example(
        {
            "products_table": [
                product(product_id, None) for product_id in (*range(1, 13), 12)
            ],
            "carts_table": [
                line(1, 1, product_id) for product_id in (*range(1, 13), 12)
            ],
        },
        "position product_id revenue items buyers",
        [
            (1, 12, 20.0, 2, 1),
            *((product_id + 1, product_id, 10.0, 1, 1) for product_id in range(1, 10)),
        ],
    ),
    "brand_share_by_category": Example(
        {
            "products_table": [
                product(10),
                product(10),
                product(11, " Kitchen", brand=""),
            ],
            "carts_table": [
                *(
                    line(1, load_timestamp=month)
                    for month in (JANUARY, FEBRUARY, APRIL)
                ),
                line(2, 1, 11, quantity=3, load_timestamp=JANUARY),
            ],
        },
        "category brand load_month revenue share previous_share",
        [
            ("kitchen", "pott", date(2025, 1, 1), 10.0, 0.25, None),
            ("kitchen", "unknown", date(2025, 1, 1), 30.0, 0.75, None),
            ("kitchen", "pott", date(2025, 2, 1), 10.0, 1.0, 0.25),
            ("kitchen", "pott", date(2025, 4, 1), 10.0, 1.0, None),
        ],
    ),
    "category_daily_trend": Example(
        {
            "products_table": [product(10, None)] * 2,
            "carts_table": [
                line(1),
                line(2, quantity=2, load_timestamp=run(4)),
                line(3, 1, 9, load_timestamp=run(32)),
            ],
        },
        "load_date revenue revenue_7d revenue_to_date",
        [
            (date(2025, 3, 1), 10.0, 10.0, 10.0),
            (date(2025, 3, 2), 20.0, 30.0, 30.0),
            *((date(2025, 3, day), 0.0, 30.0, 30.0) for day in range(3, 8)),
            (date(2025, 3, 8), 0.0, 20.0, 30.0),
            (date(2025, 3, 9), 0.0, 0.0, 30.0),
        ],
    ),
    "stream_upsert_users": Example(
        {
            "users_table": [user(1), user(1), user(2), user(2)],
            "raw_users": [
                landed(api_user(1, address=None), 1, run_no=1, updated=-900),
                landed(api_user(1, "Undated"), 2, run_no=2, updated=None),
                landed(api_user(0, "Earlier"), 3, run_no=2),
                landed(api_user(0, "Later"), 4, run_no=3),
                landed(api_user(None), 5),
            ],
        },
        "user_id city load_timestamp",
        [(0, "Later", run(3)), (1, None, run(1)), (2, "Oakton", run(0))],
    ),
    "stream_user_totals": Example(
        {
            "raw_carts": [
                landed(api_cart(1, 7, (10, 1, 5.0)), 1, updated=1),
                *[landed(api_cart(1, 8, (10, 2, 5.0), (10, 2, 5.0)), 2, updated=2)] * 2,
                landed(api_cart(1, None, (10, 1, 5.0)), 3, updated=3),
                landed(api_cart(2, 9, (10, 1, 5.0)), 4),
                landed(api_cart(2, 9), 5),
            ]
        },
        "user_id carts total_items total_spent",
        [(8, 1, 4, 40.0)],
    ),
    "stream_category_windows": Example(
        {
            "products_table": [product(10, None)] * 2,
            "raw_carts": [
                landed(api_cart(1, 1, (10, 9, 5.0)), 1, updated=None),
                landed(
                    api_cart(1, 1, (10, 1, 5.0), (10, 1, 5.0), (99, 1, 5.0)),
                    2,
                    updated=0.99,
                ),
                landed(api_cart(1, 1, (10, 7, 5.0)), 3, updated=5),
                landed(api_cart(2, None, (10, 3, 5.0)), 4, updated=1),
            ],
        },
        "window_start category carts items revenue",
        [(run(0), None, 1, 2, 10.0), (run(1), None, 1, 3, 15.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a result future per example. The examples run concurrently, since each one leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("examples")
    queries = discover_queries()

    def run_example(name):
        tables, columns, _, where = EXAMPLES[name]
        return (
            queries[name](spark, write_dataset(data_dir / name, tables))
            .filter(where)
            .select(columns.split())
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
