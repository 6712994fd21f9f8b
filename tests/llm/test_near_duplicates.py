from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries, selection
from tillhouse.llm.definitions import NEAR_DUPLICATE_TEXTS_SQL
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.odd_sketch import MinHash


def brute_force_duplicates(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def numbers(start, end):
    return " ".join(map(str, range(start, end)))


def test_sketch_hamming_distance_tracks_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    texts = [
        numbers(1000 * n + shift, 1000 * n + shift + 180)
        for n in range(300)
        for shift in (0, 20)
    ]
    sketches = np.array(
        minhash.signatures(pa.array(texts)).field("sketch").to_pylist()
    ).view(np.uint64)
    distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        minhash.expected_differing_bits(0.8), rel=0.02
    )
    assert (
        distances.max()
        < minhash.most_differing_bits
        < minhash.expected_differing_bits(0.7)
    )


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_near_threshold_match_brute_force(spark_at_scale, width):
    rng = Random(width)
    variants = [
        apply_random_edits(prose(1, 60 * width), rng.randrange(1, 9), rng)
        for _ in range(120)
    ]
    chain = [numbers(10 * n, 10 * n + 120) for n in range(25)]
    texts = [
        *variants,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa b",
        "éa b",
        *[prose(2)] * 40,
        prose(3, 30_000),
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark_at_scale, texts)),
        MinHash(width),
        block_rows=8,
    )
    assert sorted(map(tuple, result.collect())) == brute_force_duplicates(texts, width)


def test_similarity_threshold_is_inclusive_at_eighty_percent(spark):
    texts = [numbers(0, 400), numbers(0, 500), numbers(1000, 1399), numbers(1000, 1500)]
    result = find_near_duplicates(documents(spark, texts), MinHash(shingle_words=1))
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


def test_clusters_similar_pair_when_neither_matches_bucket_pivot(spark):
    minhash = MinHash(shingle_words=1, bands=1, band_samples=1)
    for offset in range(1000, 30_000, 1000):
        texts = [
            f"{numbers(0, 100)} {numbers(offset, offset + 60)}",
            numbers(0, 100),
            numbers(0, 101),
        ]
        if (
            len(minhash.signatures(pa.array(texts)).field("bands").flatten().unique())
            == 1
        ):
            break
    result = find_near_duplicates(documents(spark, texts), minhash)
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == [0, 1, 1]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(selection, "BROADCAST_IDS", broadcast_ids)
    texts = [prose(1), prose(1), prose(1).upper(), prose(1), prose(2), None, None]
    docs = with_conflicting_columns(documents(spark, texts, [4, 4, 9, None, 5, 6, 7]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        4: 1,
        None: 1,
        5: 1,
        6: 1,
        7: 1,
    }


def test_empty_input_returns_no_rows(spark_at_scale):
    assert drop_near_duplicates(documents(spark_at_scale, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus):
    assert_matches_definition(
        queries.near_duplicate_texts(spark, corpus), NEAR_DUPLICATE_TEXTS_SQL, corpus
    )
