"""Training rows as a task holds them, made up for the tests."""

import numpy as np

from swipesift.modelling.sparse_rows import SparseRows
from swipesift.modelling.split_points import SplitPoints
from swipesift.modelling.training_set import Block
from swipesift.operators import arrays

N_LEVELS, N_NUMBERS = 300, 6


def block_and_points(n_rows):
    """One category and a few numbers around zero, with random labels and fixed thresholds."""
    draw = np.random.default_rng(0)
    numbers = np.tile(N_LEVELS + np.arange(N_NUMBERS), (n_rows, 1))
    positions = np.column_stack([draw.integers(0, N_LEVELS, n_rows), numbers])
    values = np.column_stack(
        [np.ones(n_rows), draw.standard_normal(numbers.shape).round(1)]
    )
    labels = (draw.random(n_rows) < 0.3).astype(np.int8)

    edges = [np.zeros(1)] * N_LEVELS + [np.arange(-16, 17) / 8] * N_NUMBERS
    offsets = arrays.lengths_to_offsets(list(map(len, edges)))
    thresholds = np.concatenate(edges)
    inputs = np.arange(len(edges)).repeat(np.diff(offsets))
    bins = np.arange(len(thresholds))
    low = np.where(thresholds < 0, offsets[inputs], bins)
    high = np.where(thresholds < 0, bins + 1, offsets[inputs + 1])
    points = SplitPoints(offsets, inputs, thresholds, low, high)
    return Block(np.arange(n_rows), labels, SparseRows(positions, values)), points
