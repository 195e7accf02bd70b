"""Check that each forest level sorts only the entries for its nodes' candidate features."""

from unittest.mock import Mock

import numpy as np

from swipesift.modelling.class_tallies import OPEN_NODE_DTYPE, DrawnBlock, Tally
from tests.made_up_blocks import block_and_points

N_TREES = 20


def test_node_totals_do_not_require_an_entry_per_sampled_row(monkeypatch):
    block, split_points = block_and_points(5_000)
    state = DrawnBlock.at_roots(block, split_points, np.arange(N_TREES) << 20)
    open_nodes = np.ones(N_TREES, OPEN_NODE_DTYPE)
    open_nodes["shift"], open_nodes["n_offered"] = 15 * np.arange(N_TREES), 15
    monkeypatch.setattr(Tally, "of_sorted", Mock(wraps=Tally.of_sorted))
    [(_, histogram)] = state.tallies(open_nodes, split_points)
    assert (
        sum(len(call.args[0]) for call in Tally.of_sorted.call_args_list)
        < len(state.rows) / 2
    )
    is_total = histogram.cells // 2 % (split_points.n_bins + 1) == split_points.n_bins
    node_class_keys = 2 * state.nodes.repeat(state.lengths) + block.labels[state.rows]
    assert (
        histogram.counts[is_total].tolist()
        == np.bincount(node_class_keys, state.times).tolist()
    )
