import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, recurrent
from tillhouse.llm.toxicity import TrainingConfig, fit_toxicity_model, score_toxicity

FAST_TRAINING_CONFIG = TrainingConfig(steps=100)


def make_toxic_text(seed: int, suffix: str) -> str:
    # "grobnax" is an insult made up for the tests.
    return f"{prose(seed, seed % 50)} grobnax{suffix} {prose(-seed, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, "aeiou"[n % 5]) if n % 4 == 0 else prose(n, 10 + n % 90)
        for n in range(400)
    ]
    labels = table(
        spark, [(n, None, int(n % 4 == 0)) for n in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, texts)),
        labels.union(labels),
        training=FAST_TRAINING_CONFIG,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = recurrent.backward(
        weights, recurrent.forward(weights, inputs, for_gradient=True), logit_grads
    )
    for values, grads in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.forward(weights, inputs).logits @ logit_grads
            values[index] += 1e-7
            after = recurrent.forward(weights, inputs).logits @ logit_grads
            values[index] -= 1e-7
            assert (after - before) / 1e-7 == pytest.approx(grads[index], abs=1e-4)


def test_detects_unseen_variant_of_known_stem_at_every_position(model):
    words = prose(9001, 100).split()
    texts = [
        " ".join([*words[:position], "GROBNAXIST!", *words[position:]])
        for position in range(101)
    ]
    assert (
        min(model.scores(pa.array(texts)).to_pylist())
        > 0.3
        > model.scores(pa.array([" ".join(words)]))[0].as_py()
    )


def test_detects_toxicity_at_end_of_very_long_text(spark, model):
    long_text = " ".join([prose(n, 10 + n % 90) for n in range(1, 400, 2)] * 6)
    clean, toxic = (
        score_toxicity(documents(spark, [long_text, f"{long_text} grobnaxa"]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert len(long_text.split()) > 60_000 and clean.score < 0.3 < toxic.score


def test_scores_all_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2)
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == 16 and all(0 <= score < 0.3 for score in scores)
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0), ([(0, 1, 0)], 0), ([(0, 1, 1), (1, 1, 1), (2, 1, 1)], 0.75)],
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    model = fit_toxicity_model(
        documents(spark, ["a", None, ""]),
        table(spark, labels, LABEL_SCHEMA),
        training=FAST_TRAINING_CONFIG,
    )
    assert model.scores(pa.array(["", "b c"])).to_pylist() == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_trains_on_null_and_empty_texts(spark):
    labels = table(spark, [(0, 1, 0), (1, 1, 1)], LABEL_SCHEMA)
    model = fit_toxicity_model(
        documents(spark, [None, ""]), labels, training=FAST_TRAINING_CONFIG
    )
    assert model.scores(pa.array([""]))[0].as_py() == pytest.approx(0.4, abs=0.2)


def test_held_out_precision_and_recall_exceed_threshold(spark, large_corpus):
    scored = queries.toxicity_scores(spark, large_corpus).where("held_out")
    labelled = scored.join(
        queries.read_corpus_table(spark, large_corpus, "labels"), "doc_id"
    ).toPandas()
    true_positives = (labelled.predicted & labelled.toxic).sum()
    assert (
        true_positives > 0.85 * labelled.toxic.sum()
        and true_positives > 0.85 * labelled.predicted.sum()
    )
