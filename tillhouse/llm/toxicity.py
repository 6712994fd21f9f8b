"""Toxicity scoring with a bidirectional recurrent network over overlapping sliding windows of text.

Each word is represented by the sum of the embeddings of its pieces (the word itself and its character n-grams), so
unseen forms of a known stem are recognised. Window scores are max-pooled, so a single toxic passage in a long text
is not diluted. Labels are per document; training backpropagates through the highest-scoring window.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import recurrent
from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from tillhouse.llm.optimizer import Adam
from tillhouse.llm.selection import SampleLimits, get_binary_labels, sample_texts
from tillhouse.llm.text import (
    PREFIX_MASKS,
    LETTERS_AND_DIGITS,
    TextBuffer,
    map_texts,
    iter_slices,
)
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_space

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
# Longer runs of letters, such as sentences in scripts without spaces, are split into several words.
MAX_WORD_BYTES = 20
# Character n-gram lengths in bytes, for word prefixes and for n-grams at any position.
STEM_BYTES = range(3, 9)
INNER_NGRAM_BYTES = 4

_WINDOWS_PER_BATCH = 512
_SLOT_BITS = 20
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The ``sample`` limits apply to each of the two classes separately.

    A piece's embedding is initialised from its log odds ratio minus ``caution`` standard errors, scaled by
    ``evidence_scale``.
    """

    sample: SampleLimits = SampleLimits(documents=2000, text_bytes=8 << 20)
    vocabulary: int = 16384
    embedding_size: int = 12
    units: int = 12
    steps: int = 300
    texts_per_class: int = 12
    rate: float = 0.02
    embedding_rate: float = 0.1
    label_smoothing: float = 0.01
    caution: float = 2.0
    evidence_scale: float = 0.15
    seed: int = 0


class _EncodedTexts(NamedTuple):
    """A batch of texts encoded as network input.

    ``pieces`` has one column of hashes per distinct word plus a final padding column, where 0 means no piece.
    ``windows`` has shape (step, window) and indexes those columns. ``offsets`` delimits each text's windows.
    """

    pieces: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


class ToxicityModel:
    """The piece vocabulary, ordered from least to most informative, with its embeddings and the network weights."""

    def __init__(
        self, pieces: np.ndarray, embeddings: np.ndarray, weights: recurrent.Weights
    ):
        # Row 0 is reserved for out-of-vocabulary pieces and stays zero.
        self.pieces = np.insert(pieces, 0, 0)
        self.embeddings = np.insert(embeddings.astype(np.float32), 0, 0, axis=0)
        self.weights = weights
        self._row_by_slot = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(pieces)))
        self._row_by_slot[self._slots(self.pieces)] = np.arange(len(self.pieces))

    def scores(self, texts: pa.Array) -> pa.Array:
        encoded = _read(texts)
        logits = self._logits(self._embed(self._rows(encoded.pieces)), encoded.windows)
        return pa.array(
            recurrent.sigmoid(
                np.maximum.reduceat(logits, encoded.offsets[:-1]).astype(np.float64)
            )
        )

    def learn(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        optimizer: Adam,
        lr: float,
        embedding_lr: float,
    ) -> None:
        """Take one gradient step on the cross-entropy loss of each text's highest-scoring window."""
        encoded = _read(texts)
        rows = self._rows(encoded.pieces)
        vectors = self._embed(rows)
        window_order = np.lexsort(
            (
                self._logits(vectors, encoded.windows),
                offsets_to_parent_indices(encoded.offsets),
            )
        )
        top_windows = encoded.windows[:, window_order[encoded.offsets[1:] - 1]]
        forward_pass = recurrent.forward(
            self.weights, vectors[top_windows], for_gradient=True
        )
        logit_grads = (recurrent.sigmoid(forward_pass.logits) - labels) / len(labels)
        weight_grads, input_grads = recurrent.backward(
            self.weights, forward_pass, logit_grads
        )
        optimizer.step(weight_grads, lr)
        # Update the embeddings with plain SGD so that rare pieces do not overfit to their documents.
        piece, step, window = np.nonzero(rows[:, top_windows])
        np.subtract.at(
            self.embeddings,
            rows[piece, top_windows[step, window]],
            embedding_lr * input_grads[step, window],
        )

    @staticmethod
    def _slots(pieces: np.ndarray) -> np.ndarray:
        return (pieces >> (64 - _SLOT_BITS)).view(np.int64)

    def _rows(self, pieces: np.ndarray) -> np.ndarray:
        rows = self._row_by_slot.take(self._slots(pieces)).astype(np.intp)
        return rows * (self.pieces.take(rows) == pieces)

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(row, axis=0) for row in rows)

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, math.ceil(windows.shape[1] / _WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [
                recurrent.forward(self.weights, vectors.take(batch, axis=0)).logits
                for batch in batches
            ]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on a bounded sample of the full texts whose ``doc_id`` is labelled 1 (toxic) or 0 (clean).

    Training batches are class-balanced, and the bias is then corrected for the true class prior. Duplicate
    documents count once. If either class is missing, the model predicts a constant score: the fraction of toxic
    labels, or almost zero if there are no labels.
    """
    spark = docs.sparkSession
    with scratch_space(spark) as scratch:
        doc_labels = scratch.materialize(
            get_binary_labels(labels, label_col).join(
                docs.select("doc_id").distinct(), "doc_id"
            )
        )
        counts = dict(doc_labels.groupBy("label").count().collect())
        class_dfs = [doc_labels.filter(F.col("label") == value) for value in (0, 1)]
        clean, toxic = run_concurrently(
            spark,
            lambda ids: sample_texts(docs, ids, training.sample, training.seed),
            class_dfs,
        )
    model = train(clean, toxic, training)
    model.weights["bias"] += math.log(
        (counts.get(1, 0) + 0.001) / (counts.get(0, 0) + 1)
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the row's ``text`` is toxic. Requires no shuffle.

    Texts are never truncated. Nulls and texts without words are scored as a single window of padding.
    """
    return docs.withColumn("score", map_texts(model.scores, "text", "double"))


def train(clean: pa.Array, toxic: pa.Array, training: TrainingConfig) -> ToxicityModel:
    """Train a model assuming equal class priors."""
    rng = np.random.default_rng(training.seed)
    weights = recurrent.init_weights(training.embedding_size, training.units, rng)
    if not (len(clean) and len(toxic)):
        weights["output"][:] = 0
        return ToxicityModel(
            np.zeros(0, np.uint64), np.zeros((0, training.embedding_size)), weights
        )

    # Document-level labels do not identify the toxic words. Initialising one embedding dimension from each
    # piece's log odds ratio helps the network select the relevant windows from the first step.
    pieces, log_odds = _build_vocabulary(
        clean, toxic, training.vocabulary, training.caution
    )
    embeddings = rng.normal(0, 0.01, (len(pieces), training.embedding_size))
    embeddings[:, 0] = log_odds * training.evidence_scale
    model = ToxicityModel(pieces, embeddings, weights)
    optimizer = Adam(weights)
    labels = np.repeat(
        np.float32([training.label_smoothing, 1 - training.label_smoothing]),
        training.texts_per_class,
    )
    for lr_scale in np.linspace(1, 0, training.steps, endpoint=False).tolist():
        samples = [
            texts.take(rng.integers(len(texts), size=training.texts_per_class))
            for texts in (clean, toxic)
        ]
        learning_rates = lr_scale * training.rate, lr_scale * training.embedding_rate
        model.learn(pa.concat_arrays(samples), labels, optimizer, *learning_rates)
    return model


def _read(column: pa.Array) -> _EncodedTexts:
    texts = TextBuffer(pc.utf8_lower(column))
    runs = texts.runs(LETTERS_AND_DIGITS)
    words_per_run = (runs.ends - runs.starts - 1) // MAX_WORD_BYTES + 1
    starts = np.repeat(runs.starts, words_per_run) + MAX_WORD_BYTES * concat_ranges(
        0, words_per_run
    )
    words = texts.spans(
        starts, np.minimum(starts + MAX_WORD_BYTES, np.repeat(runs.ends, words_per_run))
    )

    hashes, word_ids = np.unique(texts.hashes(words), return_inverse=True)
    unique_indices = np.empty(len(hashes), np.intp)
    unique_indices[word_ids] = np.arange(len(word_ids))
    pieces = np.vstack(
        [
            hashes,
            _hash_char_ngrams(
                texts, words.starts[unique_indices], words.ends[unique_indices]
            ),
        ]
    )

    counts = (
        np.maximum(np.diff(words.offsets) - WINDOW_WORDS + WINDOW_STRIDE - 1, 0)
        // WINDOW_STRIDE
        + 1
    )
    window_starts = np.repeat(
        words.offsets[:-1], counts
    ) + WINDOW_STRIDE * concat_ranges(0, counts)
    positions = window_starts + np.arange(WINDOW_WORDS)[:, None]
    positions[positions >= np.repeat(words.offsets[1:], counts)] = len(word_ids)
    return _EncodedTexts(
        np.pad(pieces, ((0, 0), (0, 1))),
        np.append(word_ids, len(hashes))[positions],
        counts_to_offsets(counts),
    )


def _hash_char_ngrams(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    u64_view = texts.eight_bytes()
    lengths = ends - starts
    prefixes = u64_view[starts]
    stems = [(lengths > size) * ~(prefixes & PREFIX_MASKS[size]) for size in STEM_BYTES]
    inner_ngrams = np.zeros(
        (MAX_WORD_BYTES - INNER_NGRAM_BYTES + 1, len(starts)), np.uint64
    )
    for offset, row in enumerate(inner_ngrams):
        in_bounds = np.flatnonzero(lengths >= offset + INNER_NGRAM_BYTES)
        row[in_bounds] = (
            u64_view[starts[in_bounds] + offset] & PREFIX_MASKS[INNER_NGRAM_BYTES]
        )
    return np.vstack([*stems, inner_ngrams]) * GOLDEN_GAMMA


def _build_vocabulary(
    clean: pa.Array, toxic: pa.Array, vocab_size: int, z_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``vocab_size`` pieces and the lower confidence bounds of their log odds ratios.

    Each bound is ``z_score`` standard errors below the estimate, clipped at zero. Pieces are ranked by this bound,
    then by document frequency.
    """
    class_freqs = [_compute_doc_frequencies(texts) for texts in (clean, toxic)]
    pieces = np.union1d(class_freqs[0][0], class_freqs[1][0])
    present = np.zeros((2, len(pieces)), np.float32)
    for row, (class_pieces, counts) in zip(present, class_freqs, strict=True):
        row[np.searchsorted(pieces, class_pieces)] = counts
    is_frequent = present.sum(axis=0) >= _MIN_DOC_FREQUENCY
    pieces = pieces[is_frequent]
    present = present[:, is_frequent] + 0.5
    absent = np.array([[len(clean)], [len(toxic)]]) + 1 - present
    log_odds = np.diff(np.log(present / absent), axis=0)[0]
    std_errors = np.sqrt((1 / present + 1 / absent).sum(axis=0))
    lower_bounds = np.maximum(log_odds - z_score * std_errors, 0)
    top_indices = np.lexsort((present.sum(axis=0), lower_bounds))[-vocab_size:]
    return pieces[top_indices], lower_bounds[top_indices]


def _compute_doc_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pieces and the document frequency of each."""
    pieces = np.zeros(0, np.uint64)
    counts = np.zeros(0)
    for encoded in map(_read, iter_slices(texts)):
        n_words = encoded.pieces.shape[1]
        text_word_keys = np.sort(
            offsets_to_parent_indices(encoded.offsets) * n_words + encoded.windows,
            axis=None,
        )
        text_indices, word_ids = np.divmod(
            text_word_keys[is_run_start(text_word_keys)], n_words
        )
        row, column = np.nonzero((encoded.pieces != 0)[:, word_ids])
        batch_pieces = encoded.pieces[row, word_ids[column]]
        batch_pieces = batch_pieces[
            np.unique(batch_pieces ^ mix64(text_indices[column]), return_index=True)[1]
        ]
        pieces, inverse = np.unique(
            np.concatenate([pieces, batch_pieces]), return_inverse=True
        )
        counts = np.bincount(
            inverse, np.concatenate([counts, np.ones(len(batch_pieces))])
        )
    return pieces, counts
