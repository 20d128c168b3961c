"""Test that optimizer updates and row sums are bitwise identical regardless of chunking."""

import numpy as np
import pytest

from tillstream.llm.optimizer import Adam, sum_by_row


def test_adam_update_of_large_array_matches_per_row_updates():
    initial, *gradients = (
        np.random.default_rng(0).normal(size=(4, 70, 1000)).astype(np.float32)
    )
    full_params = {"all": initial.copy()}
    row_params = {str(n): row.copy() for n, row in enumerate(initial)}
    full_optimizer = Adam(full_params)
    row_optimizer = Adam(row_params)
    for gradient in gradients:
        full_optimizer.step({"all": gradient}, 0.1)
        row_optimizer.step(dict(zip(row_params, gradient)), 0.1)
    assert np.array_equal(full_params["all"], list(row_params.values()))
    assert (full_params["all"] != initial).any(axis=1).all()


@pytest.mark.parametrize("width", [5, 6])
def test_sum_by_row_matches_naive_loop(width):
    rng = np.random.default_rng(1)
    expected = np.zeros((7, width), np.float32)
    row_indices = rng.integers(0, 7, (30, 4))
    values = np.float32(rng.normal(size=(30, 4, width)))
    for row_index, vector in zip(row_indices.ravel(), values.reshape(-1, width)):
        expected[row_index] += vector
    assert np.array_equal(sum_by_row(row_indices, values, 7), expected)
