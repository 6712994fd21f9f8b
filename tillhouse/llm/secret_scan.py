"""Detect and redact credentials using three regex patterns and a trained tagger for secrets the patterns miss."""

import re
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import Crf
from tillhouse.llm.secret_examples import TrainingExample, generate_synthetic_examples
from tillhouse.llm.secret_tagger import predict_spans, train_tagger
from tillhouse.llm.selection import SampleLimits, sample_texts
from tillhouse.llm.text import map_texts


class SecretPattern(NamedTuple):
    """Regex fragments that define one kind of secret.

    The secret follows ``lead`` and consists of ``prefix`` plus a run of ``characters``, with a combined length of
    at least ``min_length``.
    """

    kind: str
    lead: str
    prefix: str
    characters: str
    min_length: int


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "[A-Za-z0-9+/_.=-]",
        8,
    ),
    SecretPattern("access", "", "AKIA", "[A-Z0-9]", 16),
    SecretPattern("hex", "", "", "[0-9a-f]", 32),
)
LEARNED = "learned"
MIN_LEARNED_LENGTH = 6
SECRET_KINDS = (*(pattern.kind for pattern in PATTERNS), LEARNED)

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class SecretSpan(NamedTuple):
    """A detected secret, located by the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def fit_secret_tagger(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(1000, 2 << 20),
    examples: int = 18_000,
    seed: int = 0,
) -> Crf:
    """Train a tagger on passages from a bounded sample of ``docs``, injected with synthetic secrets and hard negatives.

    Regex matches in a passage are also labelled as secrets. A tagger is returned even if the corpus has no words.
    To train on manually labelled secrets, call ``train_tagger`` instead.
    """
    synthetic = list(
        generate_synthetic_examples(
            sample_texts(docs, docs, sample_limits, seed).to_pylist(), examples, seed
        )
    )
    pattern_matches = _find_pattern_secrets(
        pa.array([example.text for example in synthetic], pa.string())
    )
    training_examples = []
    for (text, secrets), matches in zip(synthetic, pattern_matches, strict=True):
        extra_spans = [
            (start, end)
            for _, start, end in matches
            if not any(a < end and start < b for a, b in secrets)
        ]
        training_examples.append(TrainingExample(text, secrets + extra_spans))
    return train_tagger(training_examples)


def find_secrets(
    docs: DataFrame, tagger: Crf, whole_matches: bool = False
) -> DataFrame:
    """Add or replace ``secrets``, an array of the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Secrets are sorted by start, then in ``SECRET_KINDS`` order. Each pattern reports its leftmost non-overlapping
    matches, and for assignments only the value is reported. The tagger adds spans of at least six characters that
    are not contained in a pattern span. Null and empty texts get an empty array. Rows are scanned independently.

    With ``whole_matches``, an assignment's span starts at the key name, so a report can show what the secret is for.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_secrets(tagger, texts, whole_matches), _SECRETS_ARROW_TYPE
        )

    return docs.withColumn(
        "secrets",
        map_texts(
            scan_batch, "text", "array<struct<kind: string, start: int, end: int>>"
        ),
    )


def redacted(text: Column | str, tagger: Crf, replacement: str = "[SECRET]") -> Column:
    """Return the text with its secrets replaced by ``replacement``.

    Secrets that overlap or are separated only by whitespace share one replacement. Nulls and texts without
    secrets are returned unchanged.
    """
    return F.coalesce(
        map_texts(partial(_redact_batch, tagger, replacement), text, "string"), text
    )


def _redact_batch(tagger: Crf, replacement: str, texts: pa.Array) -> pa.Array:
    def redact_text(secrets: list[SecretSpan], text: str) -> str:
        segments, position = [], 0
        for secret in secrets:
            if (gap := text[position : secret.start]).strip() or not segments:
                segments.append(gap)
            position = max(position, secret.end)
        return replacement.join([*segments, text[position:]])

    detections = zip(_detect_secrets(tagger, texts), texts, strict=True)
    return pa.array(
        [
            redact_text(secrets, text.as_py()) if secrets else None
            for secrets, text in detections
        ],
        pa.string(),
    )


def _detect_secrets(
    tagger: Crf, texts: pa.Array, whole_matches: bool = False
) -> list[list[SecretSpan]]:
    spans_by_text = _find_pattern_secrets(texts, whole_matches)
    for text_index, start, end in predict_spans(tagger, texts):
        if end - start >= MIN_LEARNED_LENGTH:
            spans_by_text[text_index].append(SecretSpan(LEARNED, start, end))
    return [_sort_secrets(secrets) for secrets in spans_by_text]


def _sort_secrets(secrets: list[SecretSpan]) -> list[SecretSpan]:
    sorted_secrets, max_end = [], 0
    for secret in sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    ):
        if secret.kind != LEARNED or secret.end > max_end:
            sorted_secrets.append(secret)
        max_end = max(max_end, secret.end)
    return sorted_secrets


def _find_pattern_secrets(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[SecretSpan]]:
    group = 0 if whole_matches else 1
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, lead, prefix, characters, min_length in PATTERNS:
        # Few texts contain a full-length match, so prefilter with a fast vectorised search.
        is_candidate = pc.match_substring_regex(
            texts, f"{lead}{prefix}{characters}{{{min_length - len(prefix)}}}"
        )
        for i in pc.indices_nonzero(is_candidate).to_pylist():
            matches = re.finditer(
                f"{lead}({prefix}{characters}+)", texts[i].as_py(), re.ASCII
            )
            spans_by_text[i] += [
                SecretSpan(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans_by_text
