"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated and processed in batches, with ``offsets`` marking their boundaries. ``features``
has one row per feature template and one column per token.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.optimizer import Adam

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with (feature, tag) and (tag, next tag) weights. Sequences are implicitly padded with OUTSIDE tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(row, axis=0) for row in features)

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable tags using Viterbi decoding.

        If a token's OUTSIDE margin exceeds the maximum gain from two transitions, it is OUTSIDE on the best path.
        These tokens split the sequence into short independent segments, which avoids a long loop on long texts.
        """
        outside_scores = emissions[:, OUTSIDE]
        entity_scores = np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
        max_gain = np.max(self.transitions - self.transitions[:, :1]) + np.max(
            self.transitions - self.transitions[0]
        )
        ambiguous = np.flatnonzero(outside_scores - entity_scores <= max_gain)
        segment_starts = np.flatnonzero(
            (np.diff(ambiguous, prepend=-2) > 1) | np.isin(ambiguous, offsets)
        )
        tags = np.zeros(len(emissions), np.int8)
        if len(ambiguous):
            tags[ambiguous] = self._viterbi(
                emissions[ambiguous], np.append(segment_starts, len(ambiguous))
            )
        return tags

    def marginals(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute tag probabilities and expected transition counts by forward-backward over non-empty sequences."""
        potentials = np.exp(self.transitions)
        likelihoods = np.exp(emissions - emissions[:, :1], dtype=np.float64)
        steps = _token_indices_by_step(offsets)
        last_tokens = offsets[1:] - 1
        alpha = np.empty_like(likelihoods)
        beta = np.empty_like(likelihoods)
        alpha[steps[0]], beta[last_tokens] = (
            _normalize_rows(likelihoods[steps[0]] * potentials[OUTSIDE]),
            potentials[:, OUTSIDE],
        )
        for tokens in steps[1:]:
            alpha[tokens] = _normalize_rows(
                alpha[tokens - 1] @ potentials * likelihoods[tokens]
            )
        expected_counts = np.zeros(potentials.shape)
        for tokens in steps[:0:-1]:
            prev_alpha = alpha[tokens - 1]
            weighted_beta = likelihoods[tokens] * beta[tokens]
            weighted_beta /= _row_sums(prev_alpha @ potentials * weighted_beta)
            expected_counts += potentials * (prev_alpha.T @ weighted_beta)
            beta[tokens - 1] = weighted_beta @ potentials.T
        tag_probs = _normalize_rows(alpha * beta)
        expected_counts[OUTSIDE] += tag_probs[steps[0]].sum(axis=0)
        expected_counts[:, OUTSIDE] += tag_probs[last_tokens].sum(axis=0)
        return tag_probs, expected_counts

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps = _token_indices_by_step(offsets)
        last_tokens = offsets[1:] - 1
        best_scores = emissions.astype(np.float64)
        backpointers = np.zeros(emissions.shape, np.int8)
        best_scores[steps[0]] += self.transitions[OUTSIDE]
        for tokens in steps[1:]:
            path_scores = best_scores[tokens - 1, :, None] + self.transitions
            backpointers[tokens] = path_scores.argmax(axis=1)
            best_scores[tokens] += path_scores.max(axis=1)
        tags = np.zeros(len(best_scores), np.int8)
        tags[last_tokens] = np.argmax(
            best_scores[last_tokens] + self.transitions[:, OUTSIDE], axis=1
        )
        for tokens in steps[:0:-1]:
            tags[tokens - 1] = backpointers[tokens, tags[tokens]]
        return tags


def fit_crf(
    batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    n_features: int,
    epochs: int,
    learning_rate: float,
    l2_penalty: float,
) -> Crf:
    """Fit a CRF to batches of (features, tags, offsets) by maximizing the L2-regularized conditional likelihood."""
    crf = Crf(
        np.zeros((n_features, len(TAGS)), np.float32),
        np.zeros((len(TAGS), len(TAGS)), np.float32),
    )
    optimizer = Adam(vars(crf))
    for lr_scale in np.linspace(1, 0, epochs, endpoint=False).tolist():
        for features, tags, offsets in batches:
            errors, transition_grad = crf.marginals(crf.emissions(features), offsets)
            errors[np.arange(len(tags)), tags] -= 1
            padded_tags = np.insert(tags, offsets, OUTSIDE)
            np.subtract.at(transition_grad, (padded_tags[:-1], padded_tags[1:]), 1)
            grads_by_tag = [
                np.bincount(features.ravel(), np.tile(error, len(features)), n_features)
                for error in errors.T
            ]
            grads = {
                "weights": np.column_stack(grads_by_tag).astype(np.float32),
                "transitions": transition_grad,
            }
            optimizer.step(
                {name: grads[name] + l2_penalty * vars(crf)[name] for name in grads},
                lr_scale * learning_rate,
            )
    return crf


def _token_indices_by_step(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by their position within a sequence, skipping sequences that have already ended."""
    steps = []
    tokens = offsets[:-1]
    ends = offsets[1:]
    while (is_active := tokens < ends).any():
        steps.append(tokens[is_active])
        tokens, ends = steps[-1] + 1, ends[is_active]
    return steps


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones((len(TAGS), 1))


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / _row_sums(values)
