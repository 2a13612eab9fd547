"""The Adam optimizer (Kingma and Ba, 2015) over named arrays."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
# Keeps the moment estimates of unused weights from decaying to zero or to slow subnormal floats.
_EPSILON = 1e-12


class Adam:
    """Adam optimizer that updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected gradient update to the weights."""
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient + _EPSILON - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                gradient * gradient + _EPSILON - second_moment
            )
            self._weights[name] -= learning_rate * first_moment / np.sqrt(second_moment)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial weights from a normal distribution."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)
