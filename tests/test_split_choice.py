"""Tests for the peak memory usage of split finding in boosted trees."""

import tracemalloc

import numpy as np

from swipesift.modelling import histograms
from tests.made_up_blocks import block_and_points

N_NODES = 64


def test_find_best_splits_has_bounded_peak_memory():
    _, split_points = block_and_points(1)
    bin_sums = np.random.default_rng(0).random((3, N_NODES, split_points.n_bins + 1))
    bin_sums[:, :, -1] = 100
    rules = np.ones(N_NODES, histograms.RULES)
    tracemalloc.start()
    try:
        histograms.find_best_splits(bin_sums, rules, np.arange(N_NODES), split_points)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / bin_sums.nbytes < 2.5
