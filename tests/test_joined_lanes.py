"""Check that merging binned blocks adds no lanes, since every lane is aggregated on each pass."""

import numpy as np

from swipesift.modelling.sparse_rows import SparseRows
from swipesift.modelling.split_points import BinnedRows, bin_and_merge_blocks
from swipesift.modelling.training_set import Block
from tests.made_up_blocks import block_and_points


def make_block(levels):
    features = SparseRows(np.array(levels), np.ones((len(levels), 2)))
    return Block(np.arange(len(levels)), np.zeros(len(levels), np.int8), features)


def test_two_categorical_features_use_two_lanes_when_block_levels_differ():
    _, split_points = block_and_points(1)
    levels = [[0, 100], [1, 101], [2, 102]]
    [merged] = bin_and_merge_blocks(
        (make_block([row]) for row in levels), split_points, len(levels)
    )
    assert merged.inputs.firsts.tolist() == [0, 100]
    assert (
        merged.inputs.bins.tolist()
        == BinnedRows.of(make_block(levels), split_points).bins.tolist()
    )
