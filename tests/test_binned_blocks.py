"""Tests for the memory usage and row order of binned blocks in tree training tasks."""

import tracemalloc

import numpy as np

from swipesift.modelling.split_points import bin_and_merge_blocks
from tests.made_up_blocks import block_and_points


def test_feature_vectors_are_freed_after_binning():
    block, split_points = block_and_points(1_000)
    tracemalloc.start()
    [merged] = bin_and_merge_blocks(
        (block_and_points(1_000)[0] for _ in range(64)), split_points, 64_000
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(merged.labels) == 64_000
    assert peak_bytes < 64 * sum(array.nbytes for array in block.inputs)


def test_merging_blocks_with_different_lanes_preserves_row_order():
    blocks, (split_points, *_) = zip(*map(block_and_points, (50, 1, 70, 9)))
    blocks[0].inputs.values[::2, 2] = blocks[0].inputs.values[1::2, 3] = 0
    merged, remainder = bin_and_merge_blocks(blocks, split_points, 100)
    assert (len(merged.labels), len(remainder.labels)) == (121, 9)
    values = np.vstack(
        [block.inputs.columns(np.arange(split_points.n_inputs)) for block in blocks[:3]]
    )
    thresholds = split_points.thresholds[:, None]
    expected_is_outer = (values.T[split_points.inputs] > thresholds) != (thresholds < 0)
    splits = merged.inputs.cuts(np.arange(split_points.n_bins)[:, None], split_points)
    assert (merged.inputs.is_outer(np.arange(121), splits) == expected_is_outer).all()
