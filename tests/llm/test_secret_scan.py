from base64 import b64encode
from hashlib import sha256
from itertools import batched, pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.crf import OUTSIDE, TAGS, Crf
from tillhouse.llm.secret_examples import generate_synthetic_examples
from tillhouse.llm.secret_scan import LEARNED, find_secrets, fit_secret_tagger, redacted
from tillhouse.llm.secret_tagger import predict_spans

# All credentials in this file are fake test values.
HEX = "0a1b2c3d" * 4
ACCESS = "AKIA" + "Q7X2" * 4
VENDOR_KEY = "ghp_" + "a8Kd93KfmZx0" * 3


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        documents(spark, [prose(n).capitalize().replace("q", "é") for n in range(200)])
    )


def collect_secrets(spark, tagger, texts):
    rows = (
        find_secrets(with_conflicting_columns(documents(spark, texts)), tagger)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def path_scores(crf, emissions):
    return {
        tags: emissions[np.arange(len(tags)), tags].sum()
        + sum(
            crf.transitions[transition]
            for transition in pairwise([OUTSIDE, *tags, OUTSIDE])
        )
        for tags in product(TAGS, repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 7, 11])
    crf = Crf(None, rng.normal(size=(3, 3)))
    emissions = rng.normal([2, 0, 0], 3, (11, 3))
    tags, (marginals, _) = crf.decode(emissions, offsets), crf.marginals(
        emissions, offsets
    )
    for start, end in pairwise(offsets):
        scores = path_scores(crf, emissions[start:end])
        assert tuple(tags[start:end]) == max(scores, key=scores.get)
        expected = np.average(
            np.eye(3)[list(scores)], axis=0, weights=np.exp(list(scores.values()))
        )
        assert marginals[start:end] == pytest.approx(expected)


def test_patterns_return_ordered_code_point_spans(spark, tagger):
    cases = {
        f'😀 Token = "{HEX}"': [("assign", 11, 43), ("hex", 11, 43)],
        "API_KEY':12345678 apikey=1234567": [("assign", 9, 17)],
        "token=secret: 12345678": [],
        "to\u212aen=12345678": [],
        f"{ACCESS} {ACCESS[:15]} {HEX[:31]}": [("access", 0, 20)],
        f"{'word ' * 100_000}{HEX}": [("hex", 500_000, 500_032)],
    }
    findings = collect_secrets(spark, tagger, list(cases))
    assert [
        [secret for secret in secrets if secret[0] != LEARNED] for secrets in findings
    ] == list(cases.values())


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(
    spark, tagger
):
    benign_text = "The token is lost. Call +1 (555) 555-0142 or write to kim.42@mail1.example.com from 10.0.0.7 today."
    texts = [
        f"use {VENDOR_KEY} now",
        "café pwd: hunter42 then",
        "db://kim:s3cr3tPw@db.example.com/x",
        benign_text,
    ]
    assert collect_secrets(spark, tagger, texts) == [
        [(LEARNED, 4, 44)],
        [(LEARNED, 10, 18)],
        [(LEARNED, 9, 17)],
        [],
    ]


def test_redacts_entire_private_key_body(spark, tagger):
    def make_pem_message(body):
        return f"Here it is:\n-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----\nThanks."

    bodies = [
        b64encode(Random(size).randbytes(size)).decode() for size in range(1190, 1200)
    ]
    texts = [
        make_pem_message("\n".join(map("".join, batched(body, 64)))) for body in bodies
    ]
    rows = documents(spark, texts).select(redacted("text", tagger)).collect()
    assert [row[0] for row in rows] == [make_pem_message("[SECRET]")] * len(texts)


def test_short_code_is_flagged_only_after_credential_keyword(spark, tagger):
    texts = [
        "set smtpPwd = K7Q2M9X4TZ now",
        "the order K7Q2M9X4TZ left",
        "smtpPwd",
        "K7Q2M9X4TZ",
    ]
    assert collect_secrets(spark, tagger, texts) == [[(LEARNED, 14, 24)], [], [], []]


def test_technical_identifiers_are_not_flagged(spark, tagger):
    texts = [
        "fixed in commit 3fa9c1e today",
        "a fault at 0x7ffd3a2c91b0",
        "see doi:10.1000/s12345-020-2649-2 there",
    ]
    assert collect_secrets(spark, tagger, texts) == [[], [], []]


def test_tagger_detects_synthetic_secrets_in_unseen_text(tagger):
    examples = list(
        generate_synthetic_examples([prose(n) for n in range(1000, 1100)], 2000, seed=9)
    )
    expected = {
        (index, *span)
        for index, example in enumerate(examples)
        for span in example.secrets
    }
    predicted = set(
        predict_spans(tagger, pa.array([example.text for example in examples]))
    )
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark, tagger):
    texts = [f'é token = "{HEX}" and {ACCESS}', HEX, *EDGE_CASE_TEXTS]
    rows = (
        documents(spark, texts, [None] * len(texts))
        .select(redacted("text", tagger))
        .collect()
    )
    assert [row[0] for row in rows] == [
        'é token = "[SECRET]" and [SECRET]',
        "[SECRET]",
        *EDGE_CASE_TEXTS,
    ]


def test_fits_tagger_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        find_secrets(empty_df, fit_secret_tagger(empty_df, examples=500)).count() == 0
    )


def test_secret_findings_hashes_only_pattern_spans(spark, tmp_path):
    texts = [f"secret={HEX} {VENDOR_KEY}", None, *map(prose, range(100))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = (
        queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").take(2)
    )
    digest = sha256(b"assign:0:39,hex:7:39").hexdigest()
    assert tuple(first) == (0, 1, 0, 1, digest, "assign:0:39,hex:7:39,learned:40:80", 1)
    assert tuple(second) == (1, 0, 0, 0, sha256().hexdigest(), "", 0)


def test_secret_findings_starts_assignment_span_at_key_but_validates_value(
    spark, tmp_path
):
    cases = {
        f'😀 Token = "{HEX}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        f"{ACCESS} my_api_key:{ACCESS}": (
            1,
            2,
            0,
            "access:0:20,assign:24:52,access:32:52",
        ),
        "\ufeff\x00\r\npasswd=12345678": (1, 0, 0, "assign:4:19"),
        "password=1234567": (0, 0, 0, ""),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        (*counts, sha256(spans.encode()).hexdigest())
        for *counts, spans in cases.values()
    ]
    assert [
        (row.n_assign, row.n_access, row.n_hex, row.base_sha256) for row in rows
    ] == expected
