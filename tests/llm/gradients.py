"""Numerical checks for a network's analytic gradients."""

import numpy as np
import pytest


def assert_gradients_match_finite_differences(network, *batch) -> None:
    """Compare each gradient with a finite difference of the loss in a random direction."""
    rng = np.random.default_rng(0)
    weights = network.weights
    epsilon = 1e-7
    for name, values in weights.items():
        weights[name] = values + 0.1 * rng.standard_normal(values.shape)
    loss, gradients = network.loss_and_gradients(*batch)
    for name, values in weights.items():
        direction = rng.standard_normal(values.shape)
        values += epsilon * direction
        numerical_derivative = (network.loss_and_gradients(*batch)[0] - loss) / epsilon
        values -= epsilon * direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            numerical_derivative, rel=1e-3, abs=1e-6
        )
