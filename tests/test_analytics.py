"""Test cases not covered by the SQL definitions: wide baskets, partition overwrites and estimate accuracy."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe, line, product, run, user, values
from tests.comparison import assert_same_rows, connect_duckdb
from tillhouse.analytics import accounts, affinity, queries, sketches, transactions
from tillhouse.analytics.baskets import Baskets
from tillhouse.definitions import load_sql_definition
from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.functions.times import timestamp_ntz_lit


@pytest.fixture(scope="module")
def carts():
    """Return baskets of varying sizes. At block size 4, there are more wide baskets than can be handled separately."""
    rng = random.Random(3)
    sizes = [1, 1, *(rng.randint(2, 4) for _ in range(60)), *range(5, 19)]
    overlapping = [
        sorted(rng.sample(range(-3, 12 if size < 5 else 40), size)) for size in sizes
    ]
    return [*overlapping, [99], list(range(50, 70))]


@pytest.fixture(scope="module")
def baskets(spark, carts):
    lines = [
        line(cart_id, product_id=product_id)
        for cart_id, ids in enumerate(carts)
        for product_id in [*ids, ids[0]]
    ]
    return Baskets(make_dataframe(spark, CARTS.table, lines), block_size=4)


def test_pair_counts_are_exact_with_wide_baskets(baskets, carts):
    counts = Counter(pair for products in carts for pair in combinations(products, 2))
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert (
        values(
            affinity.compute_pair_affinity(baskets),
            "product_a",
            "product_b",
            "pair_carts",
        )
        == expected
    )


def test_frequent_itemsets_are_exact_with_wide_baskets(baskets, carts):
    counts = Counter(
        itemset
        for products in carts
        for size in (2, 3, 4)
        for itemset in combinations(products, size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in counts.items()
        if count >= 3
    )
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert (
        values(
            affinity.find_frequent_itemsets(baskets, min_carts=3),
            "product_ids",
            "set_size",
            "carts",
        )
        == expected
    )


def test_copurchase_pagerank_matches_edge_list_reference(baskets, carts):
    weights = Counter(pair for products in carts for pair in permutations(products, 2))
    degree = Counter(src for src, _ in weights)
    weighted_degree = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(10):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / weighted_degree[src]
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }
    expected = [(node, degree[node], scores[node]) for node in scores]
    assert_same_rows(affinity.compute_copurchase_pagerank(baskets).collect(), expected)


def test_huge_cart_avoids_pair_enumeration(spark):
    size = 100_000
    huge_cart = spark.range(size).select(
        F.lit(0).alias("cart_id"), F.col("id").alias("product_id")
    )
    small_carts = make_dataframe(
        spark,
        CARTS.table,
        [
            line(cart_id, product_id=product_id)
            for cart_id in (1, 2)
            for product_id in (5, 6, -1)
        ],
    )
    baskets = Baskets(huge_cart.unionByName(small_carts.select(*huge_cart.columns)))
    assert values(
        affinity.compute_pair_affinity(baskets), "product_a", "product_b", "pair_carts"
    ) == [(5, 6, 3)]
    degree_distribution = (
        affinity.count_neighbours(baskets).groupBy("neighbours").count()
    )
    assert values(degree_distribution) == [(2, 1), (size - 1, size - 2), (size, 2)]


def test_many_huge_carts_avoid_pair_enumeration(spark):
    size = 20_000
    huge_carts = spark.range(20 * size).select(
        F.floor(F.col("id") / size).alias("cart_id"), F.col("id").alias("product_id")
    )
    duplicate_carts = huge_carts.withColumn("cart_id", F.col("cart_id") + 20)
    small_carts = huge_carts.withColumn(
        "cart_id", -1 - F.greatest("product_id", F.lit(1))
    )
    baskets = Baskets(huge_carts.union(duplicate_carts).union(small_carts))
    assert values(
        affinity.compute_pair_affinity(baskets), "product_a", "product_b", "pair_carts"
    ) == [(0, 1, 3)]
    assert values(affinity.count_neighbours(baskets).groupBy("neighbours").count()) == [
        (size - 1, 20 * size)
    ]


def test_accounts_link_transitively_but_not_on_missing_values(spark):
    users = [
        user(5, first_name="Ada"),
        user(4, first_name=" ADA", street="Shared"),
        user(3, street="shared "),
        user(2, first_name="Ada", age=None, street=""),
        user(1, first_name="Ada", age=None, street=""),
    ]
    lines = make_dataframe(spark, CARTS.table, [line(1, 5), line(2, 4)])
    groups = accounts.group_linked_accounts(
        make_dataframe(spark, USERS.table, users), lines
    )
    assert values(groups) == [
        (1, 1, 1, 0),
        (2, 2, 1, 0),
        (3, 3, 3, 20),
        (4, 3, 3, 20),
        (5, 3, 3, 20),
    ]


def test_overwriting_one_month_preserves_other_partitions(spark, tmp_path):
    lines = make_dataframe(
        spark,
        CARTS.table,
        [line(1, load_timestamp=run(-1)), line(2, load_timestamp=run(0))],
    )
    products = make_dataframe(spark, PRODUCTS.table, [product(10)])
    transactions.publish_enriched_lines(
        lines, make_dataframe(spark, USERS.table, [user(1)]), products, str(tmp_path)
    )
    february_files = sorted((tmp_path / "load_month=2025-02-01").iterdir())

    updated_users = make_dataframe(spark, USERS.table, [user(1, city="Bayford")])
    table = transactions.publish_enriched_lines(
        lines, updated_users, products, str(tmp_path), month=date(2025, 3, 1)
    )
    assert values(table, "cart_id", "city") == [(1, "Oakton"), (2, "Bayford")]
    assert sorted((tmp_path / "load_month=2025-02-01").iterdir()) == february_files


def test_buyer_sketches_update_incrementally_and_ignore_duplicate_buyers(
    spark, warehouse
):
    def make_lines(start_user_id, end_user_id, run_no):
        columns = [
            F.lit(10).alias("product_id"),
            timestamp_ntz_lit(run(run_no)).alias("load_timestamp"),
        ]
        return spark.range(start_user_id, end_user_id).select(
            F.col("id").alias("user_id"), *columns
        )

    table = warehouse.table("sketches")
    products = make_dataframe(spark, PRODUCTS.table, [product(10, None)] * 2)
    sketches.upsert_buyer_sketches(table, make_lines(0, 100_000, -1), products)
    sketches.upsert_buyer_sketches(table, make_lines(50_000, 250_000, 0), products)
    buyers = dict(
        values(sketches.estimate_buyers(table.read()), "load_month", "buyers")
    )
    assert buyers == pytest.approx(
        {"2025-02": 100_000, "2025-03": 200_000, "all": 250_000}, rel=0.03
    )

    sketches.upsert_buyer_sketches(
        table, make_lines(50_000, 90_000, 0).repartition(3), products
    )
    estimates = sketches.estimate_buyers(table.read())
    assert dict(values(estimates, "load_month", "buyers")) == buyers
    assert values(estimates, "line_count") == [100_000, 240_000, 340_000]


def test_buyer_estimates_are_exact_for_small_dataset(spark, shop_data):
    exact = connect_duckdb(shop_data).sql(
        load_sql_definition("exact_buyers_per_category")
    )
    assert_same_rows(
        queries.approx_buyers_per_category(spark, shop_data).collect(), exact.fetchall()
    )


def test_cart_value_quantiles_are_within_rank_error(spark, shop_data):
    totals = dict(
        connect_duckdb(shop_data)
        .sql(load_sql_definition("sorted_cart_values"))
        .fetchall()
    )
    estimates = queries.approx_cart_value_quantiles(spark, shop_data).collect()
    assert {row.load_month: row.carts for row in estimates} == {
        month: len(cart_values) for month, cart_values in totals.items()
    }
    for row in estimates:
        for name, quantile in sketches.QUANTILES.items():
            lower_rank, upper_rank = (
                bisect_fn(totals[row.load_month], row[name])
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank - 1 <= (quantile + 0.001) * row.carts
                and upper_rank + 1 >= (quantile - 0.001) * row.carts
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user_id = (
        F.when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 342, -3)
        .otherwise(F.col("id"))
    )
    lines = spark.range(1_000_000).select(
        user_id.alias("user_id"), F.col("id").alias("product_id")
    )
    heavy_hitters = sketches.find_heavy_hitters(lines).collect()
    assert {(row.data_type, row.total_lines) for row in heavy_hitters} == {
        ("users", 1_000_000)
    }
    assert {row.id: row.line_estimate for row in heavy_hitters} == pytest.approx(
        {-1: 333_000, -2: 5_000}, abs=350
    )


def test_sketches_handle_empty_table(spark):
    empty_df = make_dataframe(spark, CARTS.table, [])
    assert values(sketches.find_heavy_hitters(empty_df)) == []
    assert values(sketches.estimate_cart_value_quantiles(empty_df)) == [
        ("all", 0, None, None, None)
    ]


def test_enrichment_parallelism_scales_with_line_count(
    spark_at_scale, most_tasks, tmp_path
):
    lines = make_dataframe(
        spark_at_scale, CARTS.table, [line(n, n, n) for n in range(300)]
    ).coalesce(2)
    users = make_dataframe(spark_at_scale, USERS.table, [user(1)])
    products = make_dataframe(spark_at_scale, PRODUCTS.table, [product(10)])
    assert (
        most_tasks(
            lambda: transactions.publish_enriched_lines(
                lines, users, products, str(tmp_path)
            )
        )
        >= 30
    )
    rows_per_file = values(
        spark_at_scale.read.parquet(str(tmp_path))
        .groupBy("_metadata.file_path")
        .count(),
        "count",
    )
    assert sum(rows_per_file) == 300 and max(rows_per_file) <= 25


def test_pair_affinity_parallelism_scales_with_pair_count(spark, most_tasks):
    lines = make_dataframe(
        spark,
        CARTS.table,
        [line(cart_id, 1, cart_id + n) for cart_id in range(4) for n in range(15)],
    )
    pairs = []
    assert (
        most_tasks(
            lambda: pairs.extend(
                affinity.compute_pair_affinity(Baskets(lines)).collect()
            )
        )
        >= 42
    )
    assert sorted(pair[:2] for pair in pairs) == sorted(
        set(combinations(range(2, 16), 2)) - {(2, 15)}
    )
