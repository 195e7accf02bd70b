"""Tests for compact, lossless histogram serialisation."""

import pickle

import numpy as np
import pytest

from swipesift.modelling.histograms import QUANTUM, FilledBins, added_up


def histograms(scale):
    rng = np.random.default_rng(0)
    sums = np.ceil(rng.exponential(scale, (3, 7, 2_001)) / QUANTUM) * QUANTUM
    return sums * (rng.random(sums.shape[1:]) < 0.5)


def test_bins_with_small_sums_serialise_at_half_size():
    sums = histograms(3.0)
    assert len(pickle.dumps(FilledBins.of(sums))) < 13 * np.count_nonzero(sums[0])


@pytest.mark.parametrize("scale", [0.0, 1.0, 10.0, 1e6])
def test_serialisation_is_lossless_for_sums_of_any_magnitude(scale):
    sums = histograms(scale)
    restored = pickle.loads(pickle.dumps(FilledBins.of(sums)))
    assert (added_up([restored, restored]) == 2 * sums).all()
