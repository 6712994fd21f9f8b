from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import cube, queries
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix


def make_docs_by_source(spark, sizes_by_source):
    specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        [
            (n, "w " * size, None, source, None)
            for n, (source, size) in enumerate(specs)
        ],
        DOCUMENT_SCHEMA,
    )


@pytest.mark.parametrize(
    "sizes",
    [
        np.arange(3000) ** 2,
        np.full(500, 7),
        np.zeros(9, int),
        np.array([5] * 40 + [900]),
    ],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_undecided(sizes):
    rng = np.random.default_rng(0)
    probs = rng.random(len(sizes))
    updated_probs = cube.run_flight_phase(probs, sizes, rng)
    assert (
        cube.is_undecided(updated_probs).sum() <= 2
        and updated_probs.min() >= 0
        and updated_probs.max() <= 1
    )
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = np.linspace(0.1, 0.9, 8)
    sizes = np.array([1, 50, 3, 400, 9, 9, 70, 0])
    assert np.mean(
        [cube.run_flight_phase(probs, sizes, rng) for _ in range(2000)], axis=0
    ) == pytest.approx(probs, abs=0.04)


def test_weights_follow_code_point_order_and_excess_is_redistributed(spark):
    # "B" is capped first. Its excess pushes "a" over its cap too, and the rest split 1,500 - 20 - 300 words 1:5.
    docs = make_docs_by_source(spark, {None: [640], "é": [200], "a": [150], "B": [10]})
    targets = dict(
        plan_mix(docs, queries.MIX_CONFIG).select("source", "target").collect()
    )
    assert targets == pytest.approx({"B": 20, "a": 300, "é": 1180 / 6, None: 5900 / 6})


def test_multi_block_sampling_is_balanced_and_deterministic(spark_at_scale):
    sizes = np.random.default_rng(2).integers(0, 200, 600).tolist()
    docs = make_docs_by_source(
        spark_at_scale,
        {"hot": sizes, None: sizes[:200], "unwanted": sizes[:20], "blank": [0, 0]},
    )
    config = MixConfig({"hot": 1, None: 1, "blank": 1}, total=0.8, block_documents=16)
    plan = plan_mix(docs, config)
    assert Counter(plan.collect()) == Counter(
        plan_mix(docs.repartition(3), config).collect()
    )
    for source, rows in plan.toPandas().groupby("source", dropna=False):
        target = rows.target.iloc[0]
        rate = rows.target.iloc[0] / max(rows.source_size.iloc[0], 1)
        assert (target == 0) == (source in ("unwanted", "blank"))
        assert (
            abs(rows.taken.sum() - target) <= 100
            and abs(rows.copies.sum() - rate * len(rows)) < 2
        )
        assert set(rows.copies) <= {np.floor(rate), np.ceil(rate)}


def test_mixing_preserves_columns_for_edge_case_and_duplicate_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2)
    )
    sizes = sorted(len(split_words(text)) for text in EDGE_CASE_TEXTS * 2)
    assert (
        sorted(row.size for row in plan_mix(docs, queries.MIX_CONFIG).collect())
        == sizes
    )
    assert Counter(mix_sources(docs, MixConfig([1], total=5)).collect()) == Counter(
        docs.collect() * 2
    )
    assert mix_sources(docs.limit(0), queries.MIX_CONFIG).count() == 0


def test_identical_rows_are_sampled_individually(spark):
    identical_docs = documents(spark, ["two words"] * 200, [7] * 200)
    assert (
        mix_sources(
            identical_docs, MixConfig([1], total=0.3, block_documents=32)
        ).count()
        == 60
    )


def test_query_meets_target_for_each_source(spark, corpus):
    plan = queries.source_mix(spark, corpus)
    source_totals = (
        plan.groupBy("source", "target", "source_size")
        .agg(F.sum("taken").alias("taken"))
        .toPandas()
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * source_totals.source_size.sum()
    )
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.05
    )
    assert plan.where("taken > 2 * size").isEmpty()
