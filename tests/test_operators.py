"""Test the operators against brute-force reference results, using large-table query plans."""

import random
from datetime import date
from itertools import accumulate, pairwise

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    api_cart,
    api_product,
    api_user,
    make_dataframe,
    landed,
    plan_of,
    run,
    values,
)
from tillhouse.entities import CARTS, PRODUCTS, USERS
from tillhouse.errors import AmbiguousMerge
from tillhouse.operators import cleaning, joins
from tillhouse.operators.calendars import DateSpan, fill_missing_dates
from tillhouse.operators.completeness import missing_fields
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import replace_groups, upsert
from tillhouse.operators.ordering import as_of_join, add_running_totals, sort_with_salt
from tillhouse.operators.versions import get_latest_records
from tillhouse.session import create_literal_df


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def crowded(spark_at_scale):
    """Return a skewed DataFrame in which two thirds of the rows are duplicates with key 7."""
    key = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 1000)
    return spark_at_scale.range(60_000, numPartitions=48).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 8])
def test_lookup_matches_unsalted_join(spark_at_scale, crowded, how, first_key):
    left_df = crowded.withColumn("key", F.nullif(F.col("key"), F.lit(3)))
    right_df = spark_at_scale.range(first_key, 500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted_df = lookup(left_df, right_df, "key", how)
    unsalted_df = left_df.join(right_df, "key", how)
    assert values(salted_df.groupBy(*salted_df.columns).count()) == values(
        unsalted_df.groupBy(*unsalted_df.columns).count()
    )


def test_lookup_distributes_hot_key_across_partitions(spark_at_scale, crowded):
    right_df = spark_at_scale.range(1000).select((F.col("id") % 1000).alias("key"))
    assert largest_partition_share(crowded.join(right_df, "key")) > 2 / 3
    assert largest_partition_share(lookup(crowded, right_df, "key", "inner")) < 0.45


def test_anti_join_with_low_cardinality_keys_avoids_shuffle(spark):
    large_df = spark.range(joins.SKEW_DETECTION_THRESHOLD_BYTES // 4)
    unmatched_df = joins.without_keys_in(
        large_df, spark.range(5_000_000).select((F.col("id") % 10).alias("id")), "id"
    )
    assert "hashpartitioning" not in plan_of(unmatched_df)
    assert unmatched_df.count() == large_df.count() - 10


def test_sort_with_salt_orders_rows_and_splits_ties_across_partitions(
    crowded, tmp_path
):
    sorted_df = sort_with_salt(crowded, F.desc("key"))
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys, reverse=True)
    sorted_df.write.parquet(str(tmp_path / "sorted"))
    rows_per_file_df = (
        crowded.sparkSession.read.parquet(str(tmp_path / "sorted"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) < 0.35 * len(keys)


@pytest.mark.parametrize(
    ("target", "source", "expected"),
    [
        ([(1, "a"), (2, "b")], [(2, "B"), (3, "c")], [(1, "a"), (2, "B"), (3, "c")]),
        ([(1, "a")], [(1, None)], [(1, None)]),
        ([(1, "a"), (1, "a")], [(1, "b")], [(1, "b"), (1, "b")]),
        ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
        (
            [(None, "a")],
            [(None, "b"), (None, "c")],
            [(None, "a"), (None, "b"), (None, "c")],
        ),
    ],
    ids=[
        "update and insert",
        "null overwrites",
        "stored copies stay",
        "new repeats stay",
        "null keys never match",
    ],
)
def test_upsert(spark, target, source, expected):
    target, source = (
        create_literal_df(spark, rows, "key bigint, value string")
        for rows in (target, source)
    )
    assert values(upsert(target, source, "key")) == expected


def test_upsert_rejects_multiple_source_rows_for_existing_key(spark):
    target_df, source_df = (
        create_literal_df(spark, rows, "key bigint, value string")
        for rows in ([(1, "a")], [(1, "x")] * 2)
    )
    with pytest.raises(AmbiguousMerge, match="such as 1"):
        upsert(target_df, source_df, "key")


def test_replace_groups_is_idempotent(spark):
    target_df = create_literal_df(
        spark, [(1, 10), (1, 11), (2, 10), (2, 10)], "cart bigint, product bigint"
    )
    source_df = create_literal_df(spark, [(1, 13), (3, 13), (3, 13)], target_df.schema)
    merged_df = replace_groups(target_df, source_df, "cart")
    assert (
        values(merged_df)
        == values(replace_groups(merged_df, source_df, "cart"))
        == [(1, 13), (2, 10), (2, 10), (3, 13), (3, 13)]
    )


def test_get_latest_records_orders_by_update_time_then_arrival(spark):
    versions = [
        (1, 1, 5),
        (1, 2, 3),
        (1, 3, None),
        (2, 4, 1),
        (2, 5, 1),
        (3, 6, None),
        (None, 7, 9),
    ]
    records = [
        landed(api_user(user_id), record_no, updated=updated)
        for user_id, record_no, updated in versions
    ]
    assert values(
        get_latest_records(make_dataframe(spark, "raw_users", records)),
        "id",
        "record_no",
    ) == [(1, 1), (2, 5), (3, 6)]


def test_get_new_rows_filters_products_by_watermark_and_price_threshold(spark):
    product_prices = [
        (6, 50.0),
        (7, 50.01),
        (8, None),
        (9, float("nan")),
        (5, 99.0),
        (None, 99.0),
    ]
    raw_df = make_dataframe(
        spark,
        "raw_products",
        [landed(api_product(*id_and_price), 1) for id_and_price in product_prices],
    )
    assert values(cleaning.get_new_rows(raw_df, PRODUCTS, watermark=5)) == [
        (7, "Pan", "kitchen", "Pott", 50.01, run(1))
    ]


def test_cart_explodes_to_one_row_per_line_item(spark):
    carts = [
        api_cart(1, 4, (10, 2, 5.0), (10, 2, 5.0), total=99.0),
        api_cart(2, 4),
        api_cart(3, 4, products=None),
    ]
    raw_df = make_dataframe(spark, "raw_carts", [landed(cart, 1) for cart in carts])
    assert (
        values(cleaning.to_target_rows(raw_df, CARTS))
        == [(1, 4, 10, 2, 5.0, 99.0, run(1))] * 2
    )
    assert values(raw_df.select("id", cleaning.rows_per_record(CARTS))) == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, struct(struct(2 AS `l.at`) AS geo, array(struct(3 AS n)) AS tags) AS address"
    )
    assert cleaning.flatten(nested_df).first().asDict() == {
        "id": 1,
        "address.geo.l.at": 2,
        "address.tags": [(3,)],
    }


@pytest.mark.parametrize(
    ("entity", "record", "expected"),
    [
        (USERS, api_user(1, firstName=""), ""),
        (
            USERS,
            api_user(None, address=None),
            "id,address.address,address.city,address.postalcode",
        ),
        (PRODUCTS, api_product(1, float("nan"), brand=None), "brand,price"),
        (CARTS, api_cart(1, 1), ""),
        (CARTS, api_cart(1, 1, products=None), "products"),
        (
            CARTS,
            api_cart(1, 1, products=[None]),
            "products.id,products.quantity,products.price",
        ),
    ],
)
def test_missing_fields(spark, entity, record, expected):
    assert values(
        make_dataframe(spark, entity.raw_table, [landed(record, 1)]).select(
            missing_fields(entity)
        )
    ) == [expected]


@given(st.lists(st.integers(-1000, 1000), min_size=10, max_size=80))
@example([])
def test_running_totals_match_sequential_sum(spark_at_scale, amounts):
    df = create_literal_df(
        spark_at_scale, list(enumerate(amounts)), "place bigint, amount bigint"
    )
    totals_df = add_running_totals(df, ["place"], {"sum": F.col("amount")})
    expected = [
        (position, running_total, sum(amounts))
        for position, running_total in enumerate(accumulate(amounts))
    ]
    assert values(totals_df, "place", "sum", "sum_overall") == expected


key_and_time_strategy = st.tuples(
    st.sampled_from([1, 1, 1, 2, 3, None]), st.none() | st.integers(0, 20)
)


@given(
    st.lists(key_and_time_strategy, min_size=20, max_size=80),
    st.dictionaries(key_and_time_strategy, st.integers(0, 99), min_size=4),
)
@example([(1, time) for time in range(60)] + [(2, 5)], {(1, 3): 7})
def test_as_of_join_matches_brute_force_search(spark_at_scale, probes, history):
    def get_value_as_of(key, time):
        key_matches = [
            (entry_time, value)
            for (entry_key, entry_time), value in history.items()
            if None not in (entry_key, entry_time, time) and entry_key == key
        ]
        candidates = [
            (entry_time, value)
            for entry_time, value in key_matches
            if entry_time <= time
        ]
        return max(candidates)[1] if candidates else None

    probes_df = create_literal_df(
        spark_at_scale,
        [(n, *probe) for n, probe in enumerate(probes)],
        "n int, key int, time int",
    )
    history_rows = [(*key_and_time, value) for key_and_time, value in history.items()]
    history_df = create_literal_df(
        spark_at_scale, history_rows, "key int, time int, value int"
    )
    joined_df = as_of_join(probes_df, history_df, "key", "time", "value")
    assert values(joined_df, "n", "value") == [
        (n, get_value_as_of(*probe)) for n, probe in enumerate(probes)
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain_nodes = random.Random(0).sample(range(-5, 295), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges_df = create_literal_df(
        spark,
        [*pairwise(chain_nodes), *star_edges, *star_edges, (5000, 5000)],
        "one bigint, other bigint",
    )
    expected = [(node, -5) for node in range(-4, 295)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert values(connected_components(edges_df)) == expected


def test_fill_missing_dates_handles_null_keys(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    daily_df = create_literal_df(
        spark, [(None, days[1], 5)], "key string, day date, amount bigint"
    )
    filled_df = fill_missing_dates(daily_df, ["key"], "day", DateSpan(days[0], days[2]))
    assert values(filled_df) == [
        (None, days[0], 0),
        (None, days[1], 5),
        (None, days[2], 0),
    ]
