"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, unit, window), so each step is one matrix product for all windows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """Per-window logits and the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. In each direction, rows are ordered as reset gate, update gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "gate_bias": np.zeros((2, 3 * units, 1)),
        "attention": rng.normal(0, 0.1, 2 * units),
        "output": rng.normal(0, 0.1, 2 * units),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def forward(
    weights: Weights, inputs: np.ndarray, for_gradient: bool = False
) -> ForwardPass:
    """Run the bidirectional GRU on ``inputs`` (step, window, feature) and pool the states into a logit per window."""
    steps, windows, _ = inputs.shape
    units = weights["recurrent"].shape[2]
    states = np.zeros((steps + 1, 2, units, windows), inputs.dtype)
    gates = []
    input_proj = np.empty((2, 3 * units, windows), inputs.dtype)
    for step in range(steps):
        np.matmul(weights["input"][0], inputs[step].T, out=input_proj[0])
        np.matmul(weights["input"][1], inputs[-1 - step].T, out=input_proj[1])
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate_values = sigmoid(input_proj[:, :-units] + hidden_proj[:, :-units])
        reset = gate_values[:, :units]
        update = gate_values[:, units:]
        candidate_proj = hidden_proj[:, -units:]
        candidate = np.tanh(input_proj[:, -units:] + reset * candidate_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if for_gradient:
            gates.append((reset, update, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = weights["attention"] @ outputs
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    logits = (attention * (weights["output"] @ outputs)).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, inputs, states, gates, outputs, attention)


def backward(
    weights: Weights, cache: ForwardPass, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` through time and return the loss gradients for the weights and the inputs."""
    units = weights["recurrent"].shape[2]
    grad_values = cache.attention * grad_logits
    grad_scores = grad_values * (
        weights["output"] @ cache.outputs - (cache.logits - weights["bias"])
    )
    grad_outputs = (
        weights["output"][:, None] * grad_values[:, None]
        + weights["attention"][:, None] * grad_scores[:, None]
    )
    grad_from_pooling = np.stack(
        [grad_outputs[:, :units], grad_outputs[::-1, units:]], axis=1
    )

    grad_input_proj = []
    grad_hidden_proj = []
    grad_state = 0
    for step, (reset, update, candidate_proj, candidate) in reversed(
        list(enumerate(cache.gates))
    ):
        grad_state = grad_state + grad_from_pooling[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_update = (
            grad_state * (cache.states[step] - candidate) * update * (1 - update)
        )
        grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
        grad_input_proj.append(
            np.concatenate([grad_reset, grad_update, grad_candidate], axis=1)
        )
        grad_hidden_proj.append(
            np.concatenate([grad_reset, grad_update, grad_candidate * reset], axis=1)
        )
        grad_state = (
            grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[-1]
        )
    grad_input_proj = np.array(grad_input_proj[::-1])
    grad_hidden_proj = np.array(grad_hidden_proj[::-1])

    grad_weights = {
        "input": (
            grad_input_proj @ np.stack([cache.inputs, cache.inputs[::-1]], axis=1)
        ).sum(axis=0),
        "recurrent": (grad_hidden_proj @ cache.states[:-1].mT).sum(axis=0),
        "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("suw,sw->u", cache.outputs, grad_scores),
        "output": np.einsum("suw,sw->u", cache.outputs, grad_values),
        "bias": grad_logits.sum(keepdims=True),
    }
    grad_inputs = grad_input_proj.mT @ weights["input"]
    return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]
