import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import plan_of
from tests.llm import samples
from tests.llm.samples import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import queries
from tillhouse.llm.definitions import TEXT_COUNTS_SQL
from tillhouse.llm.measures import MEASURE_COLUMNS, with_measures
from tillhouse.llm.quality_classifier import (
    Shrinkage,
    features,
    fit_quality_model,
    score_quality,
)
from tillhouse.llm.quality_rules import (
    RiskConfig,
    apply_rules,
    binomial_upper_bound,
    calibrate_rules,
    drop_rejected,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        len(lines),
        len(set(words)),
    )


def make_measures_and_labels(spark, rows):
    """Build measures and labels from (stratum, symbols, quality) rows, for 200-word texts differing only in symbol count."""
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    labels = table(
        spark, indexed_rows, "doc_id long, lang string, n_symbols long, quality int"
    )
    constant_measures = dict.fromkeys(set(MEASURE_COLUMNS) - {"n_symbols"}, 0) | {
        "n_words": 200,
        "word_chars": 900,
    }
    return (
        labels.withColumns(
            {name: F.lit(value) for name, value in constant_measures.items()}
        ),
        labels,
    )


def test_measures_match_reference_counts(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é|", "\n", "\r\n", " "], k=n))
        for n in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c d e",
        "a b c d e",
        "a a a a a a",
        prose(1, 50_000) * 2,
    ]
    measures_df = (
        with_measures(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .select(*MEASURE_COLUMNS[:7])
    )
    assert [tuple(row) for row in measures_df.collect()] == [
        compute_expected_counts(text) for text in texts
    ]


def test_counts_match_sql_definition(spark, corpus):
    samples.assert_matches_definition(
        queries.quality_rule_verdicts(spark, corpus), TEXT_COUNTS_SQL, corpus
    )


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 59), (3, 100), (40, 900)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05, rel=1e-6)


def test_risk_bound_holds_per_stratum_even_if_stricter_cutoff_is_more_accurate(spark):
    rng = Random(2)
    rows = [
        (lang, rng.randrange(scale) + (scale // 3) * (1 - quality), quality)
        for lang, scale in (("en", 60), (None, 300))
        for quality in (1, 0, 0)
        for _ in range(1500)
    ]
    measures_df, labels = make_measures_and_labels(
        spark, [*rows, ("rare", 800, 0), ("rare", 1, 1)]
    )
    calibration = calibrate_rules(measures_df, labels, risk=RiskConfig(0.05, 0.95))
    by_stratum = {row.stratum: row for row in calibration.collect()}
    assert set(by_stratum) == {"en", None}
    for stratum, scale in (("en", 60), (None, 300)):
        stratum_row = by_stratum[stratum]
        true_risk = np.mean(np.arange(scale) / 1000 > stratum_row.cutoffs.symbols)
        assert true_risk <= 0.05
        corrected_bound = binomial_upper_bound(
            stratum_row.false_rejections, stratum_row.holdout, 0.05 / 3
        )
        assert stratum_row.risk_bound == pytest.approx(corrected_bound)
        assert stratum_row.risk_bound <= 0.05
    assert by_stratum[None].false_rejections > 0
    verdicts = apply_rules(measures_df, calibration)
    assert verdicts.filter("lang = 'rare' and not kept").isEmpty()
    assert {
        row.lang for row in verdicts.filter("broken_rules = array('symbols')").collect()
    } == {"en", None}


def test_fixed_thresholds_apply_without_labels_and_preserve_extra_columns(
    spark_at_scale,
):
    at_repetition_limit, over_repetition_limit = (
        f"a b c d e {prose(2, num_words)} a b c d e" for num_words in (40, 39)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 9),
        prose(1, 10),
        prose(1, 10),
        at_repetition_limit,
        over_repetition_limit,
    ]
    docs = with_conflicting_columns(
        documents(spark_at_scale, texts, [*range(9), None, None, 11, 12])
    )
    filtered_df = drop_rejected(docs, table(spark_at_scale, [], LABEL_SCHEMA))
    assert filtered_df.columns == docs.columns
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == {
        (None, "extra"): 2,
        (11, "extra"): 1,
    }
    assert (
        drop_rejected(
            docs.limit(0), table(spark_at_scale, [(1, 1, 0)], LABEL_SCHEMA)
        ).count()
        == 0
    )


def test_filtering_evaluates_measures_udf_once(spark, corpus):
    docs, labels = (
        queries.read_corpus_table(spark, corpus, name)
        for name in ("documents", "labels")
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                plan_of(drop_rejected(docs, labels)),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_rules_reject_low_quality_and_keep_high_quality_documents(spark, large_corpus):
    verdicts = queries.quality_rule_verdicts(spark, large_corpus).filter(
        "not base_failed"
    )
    labelled = verdicts.join(
        queries.read_corpus_table(spark, large_corpus, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.03


def test_score_matches_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = Random(3)
    texts = [
        prose(n, 20 + n).replace(" ", rng.choice(["# ", " "]), n % 2 * 3 + 1)
        for n in range(120)
    ]
    measures_df = with_measures(documents(spark, texts))
    labels = table(spark, [(n, n % 2, 0) for n in range(120)], LABEL_SCHEMA)
    model = fit_quality_model(measures_df, labels, shrinkage=Shrinkage(0.3, 0.2))
    rows = (
        score_quality(measures_df, model)
        .orderBy("doc_id")
        .select(features(), "score")
        .collect()
    )
    feature_matrix = np.array([row[0] for row in rows])
    covariances = [np.cov(feature_matrix[label::2].T, bias=True) for label in (0, 1)]
    densities = []
    for label, class_cov in enumerate(covariances):
        shrunk_cov = 0.8 * (0.7 * class_cov + 0.15 * sum(covariances)) + np.diag(
            0.2 * feature_matrix.var(axis=0) + 1e-6
        )
        centred = feature_matrix - feature_matrix[label::2].mean(axis=0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1)
        densities.append(np.exp(-distances / 2) / np.sqrt(np.linalg.det(shrunk_cov)))
    assert [row.score for row in rows] == pytest.approx(
        densities[1] / sum(densities), abs=1e-6
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, None)], [(0, 1, 0), (1, 0, 0), (None, 1, 0), (2, None, 0)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    measures_df = with_measures(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_TEXTS * 2, [*range(7), None] * 2)
        )
    )
    model = fit_quality_model(measures_df, table(spark, labels, LABEL_SCHEMA))
    scores = [row.score for row in score_quality(measures_df, model).collect()]
    assert scores == pytest.approx([3 / 4 if len(labels) == 1 else 0.5] * 16)
    assert score_quality(measures_df.limit(0), model).count() == 0


def test_quality_model_is_accurate_on_held_out_documents(spark, large_corpus):
    scored = queries.quality_scores(spark, large_corpus).filter("held_out")
    labelled = scored.join(
        queries.read_corpus_table(spark, large_corpus, "labels"), "doc_id"
    )
    positive_rates = dict(labelled.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.995 and positive_rates[0] < 0.03
