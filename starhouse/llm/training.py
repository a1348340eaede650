"""Shared training utilities for the small NumPy networks: a flat weight container and the Adam optimiser."""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


class Weights:
    """Named arrays of the given shapes, stored as views of one flat ``vector`` that defaults to zeros."""

    def __init__(self, shapes: Shapes, vector: np.ndarray | None = None):
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.shapes = dict(shapes)
        self.vector = (
            np.zeros(end_offsets[-1], np.float32) if vector is None else vector
        )
        views = np.split(self.vector, end_offsets[:-1])
        self._arrays = {
            name: view.reshape(shape)
            for (name, shape), view in zip(shapes.items(), views)
        }

    def __reduce__(self):
        return Weights, (self.shapes, self.vector)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._arrays[name]

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self._arrays[name][...] = values

    def zeros_like(self) -> Weights:
        return Weights(self.shapes, np.zeros_like(self.vector))

    def randomise(self, rng: np.random.Generator, **stddevs: float) -> None:
        """Draw each named array from a normal distribution with the given standard deviation."""
        for name, stddev in stddevs.items():
            self[name] = rng.normal(0, stddev, self.shapes[name])


class Adam:
    """Adam optimiser that updates weights in place (Kingma and Ba, ICLR 2015)."""

    MOMENTUM, SCALE_MOMENTUM = 0.9, 0.99

    def __init__(self, weights: Weights):
        self._vector, self._steps = weights.vector, 0
        self._mean = np.zeros_like(weights.vector)
        self._square = np.zeros_like(weights.vector)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        # The tiny offset keeps the moments of unused weights from decaying into subnormal floats, which are slow.
        gradient = gradients.vector + 1e-15
        self._mean += (1 - self.MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self.SCALE_MOMENTUM) * (gradient * gradient - self._square)
        bias_corrected_rate = (
            learning_rate
            * math.sqrt(1 - self.SCALE_MOMENTUM**self._steps)
            / (1 - self.MOMENTUM**self._steps)
        )
        self._vector -= (
            bias_corrected_rate * self._mean / (np.sqrt(self._square) + 1e-8)
        )
