from itertools import pairwise

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import assert_matches_definition, table, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.cap_filters import ProductCode
from tillhouse.llm.definitions import NEAR_DUPLICATE_VECTORS_SQL
from tillhouse.llm.embedding_duplicates import find_embedding_duplicates

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_filter_sets(code, vectors):
    filters, offsets = code.decode(vectors, code.code_words(vectors.shape[1]))
    return [set(filters[start:end].tolist()) for start, end in pairwise(offsets)]


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = ProductCode(words=12, slack=0.3)
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 50)))
    first, second, third = code.code_words(50)
    dot_products = (
        vectors @ (first[:, None, None] + second[:, None] + third).reshape(-1, 50).T
    )
    above_threshold = (
        dot_products >= code.thresholds(dot_products.max(axis=1), 50)[:, None]
    )
    assert get_filter_sets(code, vectors) == [
        set(np.flatnonzero(row).tolist()) for row in above_threshold
    ]


@pytest.mark.parametrize(
    ("dimensions", "table_size"), [(3, 100), (64, 10**4), (64, 10**9), (768, 10**6)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, table_size):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, dimensions)))
    noise = rng.normal(size=(1000, dimensions))
    neighbors = 0.98 * base + np.sqrt(1 - 0.98**2) * l2_normalize(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    code = ProductCode.sized_for(table_size, 0.98, reach=1.25, seed=0)
    filter_sets = get_filter_sets(code, base)
    assert (
        np.mean(
            [
                bool(a & b)
                for a, b in zip(
                    filter_sets, get_filter_sets(code, neighbors), strict=True
                )
            ]
        )
        > 0.99
    )
    assert np.mean([len(filters) for filters in filter_sets]) < 60


def test_edges_and_clusters_match_brute_force(spark_at_scale):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.normal(size=(4, 64)))
    noisy_vectors = centroids[rng.choice(4, 200, p=[0.7, 0.1, 0.1, 0.1])] + rng.normal(
        0, 0.018, (200, 64)
    )
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [None] + [1.0] * 63,
        [np.nan] * 64,
        [np.inf] * 64,
        [1.0, 2.0],
        [2.0, 4.1],
    ]
    vectors = [
        *noisy_vectors.tolist(),
        *[noisy_vectors[0].tolist()] * 30,
        *edge_cases,
        *edge_cases,
    ]
    rows = [
        (n, vector, None if n % 37 == 5 else int(n % 11 == 3))
        for n, vector in enumerate(vectors)
    ]
    df = table(spark_at_scale, rows, VECTOR_SCHEMA)
    expected = (
        duckdb.connect()
        .register("embeddings", df.toArrow())
        .sql(NEAR_DUPLICATE_VECTORS_SQL)
        .fetchall()
    )
    assert_same_rows(
        find_embedding_duplicates(
            with_conflicting_columns(df), reach=2, block_rows=32
        ).collect(),
        expected,
    )


def test_chain_across_filters_counts_each_edge_once(spark):
    angles = np.arange(40) * 0.12
    basis, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(64, 2)))
    arc = np.column_stack([np.cos(angles), np.sin(angles)]) @ basis.T
    df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(arc.tolist())], VECTOR_SCHEMA
    )
    expected = [(n, 1 if n in (0, 39) else 2, 0, n == 0) for n in range(40)]
    assert_same_rows(find_embedding_duplicates(df).collect(), expected)


def test_handles_duplicate_rows_null_ids_and_extreme_magnitudes(spark):
    rows = [
        (1, [1e200, 2e200], 0),
        (1, [1e200, 2e200], 0),
        (2, [1e-200, 2e-200], 0),
        (None, [1.0, 2.0], 0),
    ]
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]
    assert_same_rows(
        find_embedding_duplicates(table(spark, rows, VECTOR_SCHEMA)).collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [], VECTOR_SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_definition(
        queries.near_duplicate_vectors(spark, corpus),
        NEAR_DUPLICATE_VECTORS_SQL,
        corpus,
    )
