"""Tests that MixedRows stores logistic regression inputs compactly and matches dense products."""

import pickle

import numpy as np
import pytest

from swipesift.modelling.sparse_rows import MixedRows
from tests.made_up_blocks import block_and_points


def test_frequent_features_are_stored_without_indices():
    inputs = block_and_points(4_096)[0].inputs
    assert len(pickle.dumps(MixedRows.of(inputs))) < 0.65 * len(pickle.dumps(inputs))


@pytest.mark.parametrize("n_rows", [1, 500])
@pytest.mark.parametrize(
    "scales", [[1, 1, 10, 1e3, 1e9, 1e50, 0], [0] + [1] * 6, [0] * 7]
)
def test_weighted_sums_match_dense_matrix(n_rows, scales):
    block, split_points = block_and_points(n_rows)
    sparse = block.inputs._replace(values=np.rint(block.inputs.values * scales))
    mixed = MixedRows.of(sparse)
    dense = sparse.columns(np.arange(split_points.n_inputs))
    rng = np.random.default_rng(1)
    coefficients = rng.random(split_points.n_inputs)
    weights = rng.random(n_rows)
    assert mixed.row_sums(coefficients, n_rows) == pytest.approx(
        dense @ coefficients, rel=1e-10
    )
    for power in (1, 2):
        actual = mixed.input_sums(weights, split_points.n_inputs, power)
        assert actual == pytest.approx(weights @ dense**power, rel=1e-10)
