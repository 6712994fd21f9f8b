import pytest

from tests.builders import make_dataframe, line, reopen_warehouse, values, write_dataset
from tillhouse.entities import CARTS
from tillhouse.plans.incremental_reports import (
    apply_to_cart_details,
    catch_up_cart_details,
)
from tillhouse.plans.reports import CART_DETAILS, to_cart_details
from tillhouse.sources.dataset import Dataset
from tillhouse.warehouse.database import trial_warehouse


def test_cart_update_rewrites_one_report_partition_and_is_idempotent(spark, shop_data):
    warehouse = trial_warehouse(Dataset(spark, shop_data), CARTS)
    report = warehouse.table(CART_DETAILS.name)
    updated_cart_id = warehouse.watermark(CARTS)
    catch_up_cart_details(warehouse)
    original_parts = set(report.parts)

    for _ in range(2):
        apply_to_cart_details(
            warehouse,
            make_dataframe(
                spark, "staging_carts", [line(updated_cart_id, user_id=-5)] * 2
            ),
        )
        assert values(
            report.read().filter(f"cart_id = {updated_cart_id}"), "user_id"
        ) == [-5, -5]
    assert len(original_parts) > 2
    assert len(original_parts - set(report.parts)) == 1
    assert values(report.read()) == values(
        to_cart_details(warehouse.target(CARTS).read())
    )


def test_recovers_from_failure_between_merge_and_report_update(
    spark, tmp_path, monkeypatch
):
    initial_tables = {"carts_table": [line(5), line(5, product_id=11), line(6)]}
    warehouse = trial_warehouse(
        Dataset(spark, write_dataset(tmp_path, initial_tables)), CARTS
    )

    def simulate_failure(*_):
        raise InterruptedError

    monkeypatch.setattr(warehouse.table(CART_DETAILS.name), "merge", simulate_failure)
    with pytest.raises(InterruptedError):
        apply_to_cart_details(
            warehouse,
            make_dataframe(spark, "staging_carts", [line(5, product_id=12), line(1)]),
        )
    restarted = reopen_warehouse(warehouse)
    apply_to_cart_details(restarted, make_dataframe(spark, "staging_carts", []))
    assert values(CART_DETAILS.read(restarted), "cart_id", "product_id") == [
        (1, 10),
        (5, 12),
        (6, 10),
    ]
