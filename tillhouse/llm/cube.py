"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on word and document counts.

The inclusion probabilities form a point in the unit cube. The flight phase takes a random walk from that point,
preserving both totals, until almost all coordinates are 0 or 1. Every step has zero mean,
so each document's inclusion probability is preserved.
"""

import numpy as np

# Documents per group in the flight phase. Each step is vectorized across groups.
_GROUP_SIZE = 64
_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    keep_count: bool = True,
) -> np.ndarray:
    """Randomly round probabilities to 0 or 1, preserving ``probs @ sizes`` and, with ``keep_count``, their sum.

    At most two probabilities remain undecided, or at most one without ``keep_count``.
    """
    probs, n_constraints = probs.copy(), 1 + keep_count
    while len(undecided := np.flatnonzero(is_undecided(probs))) > n_constraints:
        group_size = min(_GROUP_SIZE, len(undecided))
        padded_arrays = (
            np.pad(values[undecided], (0, -len(undecided) % group_size))
            for values in (probs, sizes)
        )
        updated_probs = _run_group_flights(
            *(values.reshape(-1, group_size) for values in padded_arrays),
            rng,
            n_constraints,
        )
        probs[undecided] = updated_probs.ravel()[: len(undecided)]
    return probs


def land(probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the landing phase to resolve the remaining probabilities.

    Rerun the flight phase without the document count constraint, then round the last probability to minimize
    the word count error.
    """
    return np.round(run_flight_phase(probs, sizes, rng, keep_count=False))


def _run_group_flights(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, n_constraints: int
) -> np.ndarray:
    while len(
        active_groups := np.flatnonzero(is_undecided(probs).sum(axis=1) > n_constraints)
    ):
        point = probs[active_groups]
        direction = _null_direction(
            is_undecided(point), sizes[active_groups], rng, n_constraints
        )
        forward = _max_step_size(point, direction)
        backward = _max_step_size(point, -direction)
        point += direction * np.where(
            rng.random(forward.shape) * (forward + backward) < backward,
            forward,
            -backward,
        )
        probs[active_groups] = np.where(
            np.abs(point - np.round(point)) < _TOLERANCE, np.round(point), point
        )
    return probs


def _null_direction(
    undecided: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    n_constraints: int,
) -> np.ndarray:
    """Sample a direction in each group's constraint null space, weighted toward its largest undecided document.

    This resolves large documents early and leaves small ones for the landing phase.
    """
    word_counts = undecided * sizes.astype(np.float64)
    direction = undecided * rng.normal(0, 0.01, undecided.shape)
    direction[np.arange(len(undecided)), np.argmax(word_counts + undecided, axis=1)] = 1
    if n_constraints == 2:
        direction, word_counts = (
            _remove_projection(values, undecided) for values in (direction, word_counts)
        )
    return _remove_projection(direction, word_counts)


def _remove_projection(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Subtract from each row of ``vectors`` its projection onto the corresponding row of ``basis``."""
    squared_norms = np.maximum((basis * basis).sum(axis=1, keepdims=True), _TOLERANCE)
    return vectors - basis * (
        (vectors * basis).sum(axis=1, keepdims=True) / squared_norms
    )


def _max_step_size(point: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each group can take before a probability reaches 0 or 1."""
    distance_to_bound = np.where(direction > 0, 1 - point, point)
    steps = np.divide(
        distance_to_bound,
        np.abs(direction),
        out=np.full(point.shape, np.inf),
        where=direction != 0,
    )
    return steps.min(axis=1, keepdims=True)
