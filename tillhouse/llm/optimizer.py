"""The Adam optimiser of Kingma and Ba (2015)."""

import numpy as np


class Adam:
    """Updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, grad in gradients.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.01 * (grad**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            self._weights[name] -= learning_rate * m_hat / (np.sqrt(v_hat) + 1e-8)
