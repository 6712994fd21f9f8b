"""Check that query plans have the structure required to scale to large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, line, plan_of
from tillhouse.analytics import affinity
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.baskets import Baskets
from tillhouse.entities import CARTS, USERS
from tillhouse.models import recommendations
from tillhouse.plans import reports
from tillhouse.plans.queries import extraction, transformation
from tillhouse.session import BYTES_PER_TASK, ROWS_PER_TASK, bounded_tasks
from tillhouse.sources.dataset import Dataset
from tillhouse.storage import scratch
from tillhouse.warehouse.database import trial_warehouse


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        transformation.users_clean,
        transformation.products_clean,
        transformation.cart_lines_explode,
    ],
)
def test_cleaning_pushes_down_watermark_filter_without_shuffling(
    spark, shop_data, query
):
    plan = plan_of(query(spark, shop_data))
    assert re.search(r"PushedFilters: .*GreaterThan\(id,\d+\)", plan)
    assert set(get_plan_nodes(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Generate",
        "Project",
    }


def test_user_report_prunes_columns_and_aggregates_before_shuffle(spark, shop_data):
    warehouse = trial_warehouse(Dataset(spark, shop_data), USERS, CARTS)
    plan = plan_of(reports.line_totals(warehouse.target(CARTS).read(), "user_id"))
    assert (
        "ReadSchema: struct<user_id:bigint,quantity:bigint,total_cart_value:double>"
        in plan
    )
    assert get_plan_nodes(plan).index("HashAggregate") < get_plan_nodes(plan).index(
        "Exchange"
    )


def test_pages_are_parsed_once_in_jvm(spark, shop_data):
    plan = plan_of(extraction.raw_json_scan(spark, shop_data))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Arrow|Pandas|Exchange", " ".join(get_plan_nodes(plan)))


def test_top_products_applies_partial_window_limit_before_shuffle(
    spark_at_scale, shop_data
):
    assert "row_number(), 10, Partial" in plan_of(
        analytics.top_products_per_category(spark_at_scale, shop_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.sort_users_by_spend,
        analytics.user_rfm_scores,
        transformation.cart_price_as_of,
    ],
)
def test_global_ordering_avoids_single_partition_and_nested_loop_joins(
    spark_at_scale, shop_data, query
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian",
        plan_of(query(spark_at_scale, shop_data)),
    )


def get_shuffle_columns(df):
    """Return the columns of each pending shuffle in the plan, excluding shuffles that populated a cache."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append(list(node.schema().fieldNames()))
    return shuffles


@pytest.mark.parametrize(("session", "shuffles"), [("spark", 0), ("spark_at_scale", 1)])
def test_ranking_iteration_joins_scores_without_shuffling_memberships(
    request, shop_data, session, shuffles
):
    dataset = Dataset(request.getfixturevalue(session), shop_data)
    scores_df = dataset.products.select("product_id", F.col("price").alias("value"))
    with Baskets(dataset.lines, block_size=100_000).neighbour_sums(
        like=scores_df
    ) as sum_neighbours:
        assert (
            sum(
                "cart_id" in columns
                for columns in get_shuffle_columns(sum_neighbours(scores_df))
            )
            == shuffles
        )


def test_scores_are_not_broadcast_when_total_across_iterations_exceeds_threshold(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "25k")
    baskets = Baskets(
        make_dataframe(session, CARTS.table, [line(n // 2, 1, n) for n in range(3000)])
    )
    monkeypatch.setattr(
        scratch, "materialize", materialize_spy := Mock(wraps=scratch.materialize)
    )
    ranks = affinity.compute_copurchase_pagerank(baskets, iterations=3).collect()
    assert [rank.score for rank in ranks] == pytest.approx([1 / 3000] * 3000)
    plans = "".join(plan_of(call.args[0]) for call in materialize_spy.call_args_list)
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_ranking_iterations_that_shuffle_all_members_enable_shuffle_file_cleanup(
    spark_at_scale,
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    baskets = Baskets(
        make_dataframe(
            spark_at_scale, CARTS.table, [line(n // 2, 1, n) for n in range(6)]
        )
    )
    with baskets.neighbour_sums(like=baskets.members):
        assert spark_at_scale.conf.get(config_key) == "true"
    assert spark_at_scale.conf.get(config_key) == "false"


def test_recommendations_do_not_broadcast_data_that_grows_with_history(
    spark, monkeypatch
):
    monkeypatch.setattr(
        recommendations,
        "materialize",
        materialize_spy := Mock(wraps=recommendations.materialize),
    )
    result_df = recommendations.recommend_products(
        make_dataframe(spark, CARTS.table, [line(n, n % 7, n % 11) for n in range(30)])
    )
    plans = "".join(
        map(
            plan_of,
            [result_df, *(call.args[0] for call in materialize_spy.call_args_list)],
        )
    )
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", plans)
    assert broadcasts and not re.search("user_id|product_id", "".join(broadcasts))


def test_bounded_tasks_never_increases_task_size_and_restores_config_on_error(spark):
    session = spark.newSession()
    original_config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    }
    for name, value in original_config.items():
        session.conf.set(name, value)
    with pytest.raises(InterruptedError), bounded_tasks(session, 50 * ROWS_PER_TASK):
        assert [session.conf.get(name) for name in original_config] == [
            "50",
            "1m",
            str(BYTES_PER_TASK),
        ]
        raise InterruptedError
    assert {name: session.conf.get(name) for name in original_config} == original_config
