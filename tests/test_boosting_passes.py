"""Tests for the size of boosting state and the exactness of optimised histogram sums."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from swipesift.modelling import boosting, histograms
from swipesift.modelling.balancing import ClassCounts
from swipesift.modelling.boosting import BoostingParams
from swipesift.modelling.histograms import BoostedBlock, FilledBins
from swipesift.modelling.sparse_rows import sigmoid
from tests.made_up_blocks import N_NUMBERS, block_and_points

N_ROWS = 20_000


def init_boosting_state(params):
    block, split_points = block_and_points(N_ROWS)
    n_frauds = np.count_nonzero(block.labels)
    training_set = SimpleNamespace(counts=ClassCounts(n_frauds, N_ROWS - n_frauds))
    trainer = boosting._BoostingTrainer(training_set, split_points, [params], seed=0)
    return (
        block,
        split_points,
        trainer,
        BoostedBlock.at_roots(block, split_points, trainer.priors),
    )


def grow_level(trainer, state, split_points):
    sums = {
        key: [FilledBins.of(hist)]
        for key, hist in state.histograms(trainer.level(), split_points)
    }
    state.after([trainer.grow(sums)], split_points)


def test_numeric_feature_uses_one_byte_per_row():
    *_, state = init_boosting_state(BoostingParams(1, 0.1, 1))
    assert len(pickle.dumps(state)) < (21 + N_NUMBERS) * N_ROWS


def test_state_of_completed_fit_is_released():
    _, split_points, trainer, state = init_boosting_state(BoostingParams(1, 0.1, 1))
    initial_bytes = len(pickle.dumps(state))
    grow_level(trainer, state, split_points)
    assert initial_bytes - len(pickle.dumps(state)) >= 9 * N_ROWS


@pytest.mark.parametrize("large_node_rows", [1, N_ROWS + 1])
@pytest.mark.parametrize("quantum", [histograms.QUANTUM, 2.0**-36])
def test_histogram_bin_sums_are_exact(monkeypatch, large_node_rows, quantum):
    monkeypatch.setattr("swipesift.modelling.lanes._LARGE_NODE_ROWS", large_node_rows)
    block, split_points, trainer, state = init_boosting_state(
        BoostingParams(1, 0.1, 1, fraud_weight=2.3, quantum=quantum)
    )
    [(_, sums)] = state.histograms(trainer.level(), split_points)
    p = sigmoid(state.log_odds[0])
    weights = np.where(block.labels, 2.3, 1)
    bins = split_points.bins_of(*block.inputs)
    terms = weights * (p - block.labels), weights * p * (1 - p), weights
    for actual, quantised in zip(
        sums[:, 0], np.rint(np.array(terms) / quantum) * quantum
    ):
        expected = np.bincount(bins.ravel(), quantised.repeat(bins.shape[1]))
        assert actual.tolist() == [*expected[:-1], quantised.sum()]


def test_rows_are_routed_correctly_with_more_than_256_leaves():
    block, split_points, trainer, state = init_boosting_state(
        BoostingParams(2, 0.5, 24, row_share=0.8)
    )
    for _ in range(24):
        grow_level(trainer, state, split_points)
    [model] = trainer.models()
    leaves = model.leaves(block.inputs)[:, 0]
    assert len(set(leaves)) > 256
    assert (state.log_odds[0] == model.prior + model.nodes["value"][leaves]).all()
