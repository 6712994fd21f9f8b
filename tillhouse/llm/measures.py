"""Compute text quality measures in a single pass over the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    is_run_start,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct,
)
from tillhouse.llm.text import (
    CONTINUATION_BYTES,
    WORD_BYTES,
    Spans,
    TextBuffer,
    byte_class,
    map_texts,
    hash_sequences,
)

MEASURE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_exclamations",
)
REPEAT_WINDOW_WORDS = 5

# Added to ratio denominators, as if every document had this much extra plain text.
_DENOMINATOR_SMOOTHING = {"word_chars": 100, "n_words": 20, "n_lines": 4}
_LINE_BYTES = byte_class(r"[^\n]")
_COUNTED_CHARACTERS = {
    "n_symbols": byte_class(r"[#*$%&|<>]"),
    "n_capitals": byte_class(r"[A-Z]"),
    "n_digits": byte_class(r"[0-9]"),
    "n_stops": byte_class(r"[.,;:]"),
    "n_exclamations": byte_class(r"[!?]"),
}


def with_measures(docs: DataFrame) -> DataFrame:
    """Add or replace the ``MEASURE_COLUMNS``, computed from each row's ``text``. Null or empty text yields zeros.

    - ``n_words``, ``n_distinct_words``: tokens split on ASCII whitespace; ``word_chars``: their code points.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a five-word window that occurs more than once, including its first occurrence.
    - ``n_doubled_words``: words equal to the previous word.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops``, ``n_exclamations``: ASCII characters in each class.

    Words, lines and windows are compared by 64-bit hash, and only within the same document.
    """
    measures = map_texts(
        _compute_measures,
        "text",
        ", ".join(f"{name} bigint" for name in MEASURE_COLUMNS),
    )
    return docs.withColumns({name: measures[name] for name in MEASURE_COLUMNS})


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two measures, smoothed so that a single unusual word cannot dominate a short text."""
    return F.col(numerator) / (F.col(denominator) + _DENOMINATOR_SMOOTHING[denominator])


def _compute_measures(column: pa.Array) -> pa.Array:
    texts = TextBuffer(column)
    words = texts.runs(WORD_BYTES)
    word_doc_indices = offsets_to_parent_indices(words.offsets)
    word_hashes = texts.hashes(words) ^ mix64(np.arange(len(texts)))[word_doc_indices]
    line_doc_indices, line_hashes = _hash_nonblank_lines(texts, words)

    def count_per_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    counts = {
        name: texts.count(table) for name, table in _COUNTED_CHARACTERS.items()
    } | {
        "n_words": np.diff(words.offsets),
        "word_chars": count_per_doc(word_doc_indices, words.ends - words.starts)
        - texts.count(CONTINUATION_BYTES),
        "n_lines": count_per_doc(line_doc_indices),
        "n_dup_lines": count_per_doc(line_doc_indices)
        - count_per_doc(line_doc_indices[_unique_indices(line_hashes)]),
        "n_repeat_words": count_per_doc(
            word_doc_indices[_in_repeated_window(word_hashes, words.offsets)]
        ),
        "n_distinct_words": count_per_doc(
            word_doc_indices[_unique_indices(word_hashes)]
        ),
        "n_doubled_words": count_per_doc(word_doc_indices[~is_run_start(word_hashes)]),
    }
    return to_struct(**{name: counts[name] for name in MEASURE_COLUMNS})


def _hash_nonblank_lines(
    texts: TextBuffer, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's document index and its hash, salted with that index."""
    lines = texts.runs(_LINE_BYTES)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    doc_indices = offsets_to_parent_indices(lines.offsets)[has_word]
    return doc_indices, texts.hashes(lines)[has_word] ^ mix64(doc_indices)


def _unique_indices(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    return order[is_run_start(hashes[order])]


def _in_repeated_window(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - REPEAT_WINDOW_WORDS + 1, 0)
    )
    window_hashes = hash_sequences(hashes, starts, REPEAT_WINDOW_WORDS)
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(window_hashes[order]))
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_covered = np.zeros(len(hashes), bool)
    for position in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + position] = True
    return is_covered
