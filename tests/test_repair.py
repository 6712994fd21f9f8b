from tests.builders import (
    api_product,
    api_user,
    landed,
    line,
    product,
    run,
    user,
    values,
    write_dataset,
)
from tillhouse.entities import CARTS, ENTITIES, PRODUCTS, USERS
from tillhouse.plans import repair, reports
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.database import trial_warehouse

CORRUPTED_TABLES = {
    "users_table": [user(1), user(1), user(1), user(2)],
    "products_table": [product(10), product(10)],
    "carts_table": [
        # Cart 1 was loaded twice, cart 2 has two legitimate identical lines, and cart 3 has three, loaded twice.
        *[line(1)] * 2,
        *[line(2, total_cart_value=20.0)] * 2,
        *[line(3, total_cart_value=30.0)] * 6,
        # The cart total implies two loads, but the line counts are not all divisible by two.
        *[line(4, total_cart_value=25.0)] * 2,
        *[line(4, product_id=11, total_cart_value=25.0)] * 3,
        # Totals at and just beyond the half-cent tolerance.
        *[line(5, user_id=3, total_cart_value=10.005)] * 2,
        *[line(6, user_id=4, product_id=12, total_cart_value=10.006)] * 2,
        # A zero-value cart is consistent with any number of loads.
        *[line(7, price=0.0, total_cart_value=0.0)] * 4,
    ],
    "raw_users": [
        landed(api_user(3, "New"), 1, run_no=2, updated=2),
        landed(api_user(3, "Old"), 2, run_no=3, updated=None),
        landed(api_user(9), 3),
    ],
    "raw_products": [
        landed(api_product(11), 4),
        landed(api_product(12), 5),
        landed(api_product(12, price=50), 6),
    ],
}


def test_repair_deduplicates_and_backfills_idempotently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "BLOCK_COPIES", 2)
    dataset = Dataset(spark, write_dataset(tmp_path, CORRUPTED_TABLES))
    warehouse = trial_warehouse(dataset, *ENTITIES)
    records = {entity: dataset.landed(entity) for entity in (USERS, PRODUCTS)}

    assert values(repair.repair(warehouse, records)) == [
        ("carts", 1, 2, 1, None),
        ("carts", 3, 6, 3, None),
        ("carts", 5, 2, 1, None),
        ("carts", 7, 4, 1, None),
        ("products", 10, 2, 1, None),
        ("products", 11, 0, 1, 4),
        ("users", 1, 3, 1, None),
        ("users", 3, 0, 1, 1),
    ]
    users = values(warehouse.target(USERS).read(), "user_id", "city", "load_timestamp")
    assert users == [(1, "Oakton", run(0)), (2, "Oakton", run(0)), (3, "New", run(2))]
    assert values(warehouse.target(CARTS).read(), "cart_id") == [
        1,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        4,
        4,
        5,
        6,
        6,
        7,
    ]
    totals = values(
        reports.compute_control_totals(warehouse), "report", "row_count", "total_items"
    )
    assert totals == [
        ("cart_details", 15, 15),
        ("category_summary", 1, 13),
        ("user_summary", 3, 13),
    ]

    parts = [warehouse.target(entity).parts for entity in ENTITIES]
    assert repair.repair(warehouse, records).isEmpty()
    assert [warehouse.target(entity).parts for entity in ENTITIES] == parts
