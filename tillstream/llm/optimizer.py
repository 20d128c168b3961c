"""Gradient descent for the small networks that are trained in NumPy."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

_BETAS = 0.9, 0.99
# Chunk size at which the weights, gradients and moments fit in a core's cache during an update.
_WEIGHTS_PER_PART = 1 << 15


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates named weight arrays in place.

    `lr_multipliers` scales the learning rate of individual arrays, keyed by name.
    """

    def __init__(
        self, weights: Weights, lr_multipliers: Mapping[str, float] | None = None
    ):
        self._weights = weights
        self._pace = lr_multipliers or {}
        self._means = {name: np.zeros_like(array) for name, array in weights.items()}
        self._squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Run one optimization step, changing each weight by at most about `lr`."""
        self._steps += 1
        beta1, beta2 = _BETAS
        lr *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for name, gradient in gradients.items():
            arrays = (
                self._weights[name],
                self._means[name],
                self._squares[name],
                gradient,
            )
            chunk_rows = max(_WEIGHTS_PER_PART * len(gradient) // gradient.size, 1)
            for start in range(0, len(gradient), chunk_rows):
                chunks = [array[start : start + chunk_rows] for array in arrays]
                _apply_adam_update(*chunks, lr * self._pace.get(name, 1))


def _apply_adam_update(
    weights: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    gradient: np.ndarray,
    lr: float,
) -> None:
    beta1, beta2 = _BETAS
    buffer = gradient - moment1
    buffer *= 1 - beta1
    moment1 += buffer
    np.multiply(gradient, gradient, out=buffer)
    buffer -= moment2
    buffer *= 1 - beta2
    moment2 += buffer
    np.sqrt(moment2, out=buffer)
    buffer += 1e-6
    weights -= np.divide(lr * moment1, buffer, out=buffer)


def sum_by_row(indices: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    """Compute an embedding table's gradient by scatter-adding `values` at the row `indices`."""
    sums = np.zeros((num_rows, values.shape[-1]), values.dtype)
    target, values = sums, values.ravel()
    if sums.shape[1] % 2 == 0 and sums.dtype == np.float32:
        # The cost of np.add.at is per index, and a complex view adds two adjacent floats at once.
        target = sums.view(np.complex64)
        values = values.view(np.complex64)
    flat_indices = np.arange(target.size).reshape(target.shape).take(indices, axis=0)
    np.add.at(target.reshape(-1), flat_indices.ravel(), values)
    return sums
