"""Gradient checking: verify analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from starhouse.llm.training import Weights

FINITE_DIFFERENCE_STEP = 1e-6


def assert_gradients(
    loss_fn: Callable[[], float], weights: Weights, gradients: Weights
) -> None:
    """Check ``gradients`` against a central difference of ``loss_fn`` along a random direction per weight array."""
    rng = np.random.default_rng(0)
    for name, shape in weights.shapes.items():
        direction = rng.normal(size=shape)
        original = weights[name].copy()
        weights[name] = original + FINITE_DIFFERENCE_STEP * direction
        loss_plus = loss_fn()
        weights[name] = original - FINITE_DIFFERENCE_STEP * direction
        numerical_derivative = (loss_plus - loss_fn()) / (2 * FINITE_DIFFERENCE_STEP)
        weights[name] = original
        assert np.sum(gradients[name] * direction) == pytest.approx(
            numerical_derivative, rel=1e-4
        ), name
