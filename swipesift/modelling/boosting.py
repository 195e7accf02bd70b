"""Train gradient-boosted trees with logistic loss, sharing data passes across fits.

MLlib runs one job per fit and tree level, and cannot constrain splits by a node's row count or
total gain. Here one job grows a level of every fit on every fold, so a whole search takes as many
jobs as its longest fit. Only the lower-weight sibling is aggregated; the other is derived from the
parent by histogram subtraction. The driver collects only histograms, whose size is independent of
the row count.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np

from swipesift.modelling import histograms
from swipesift.modelling.fitted import LEAF, NODE_DTYPE, BoostedTrees
from swipesift.modelling.histograms import (
    CURVATURE,
    RIDGE,
    SLOPE,
    WEIGHT,
    BoostedBlock,
    FilledBins,
    Level,
    LevelUpdate,
)
from swipesift.modelling.split_points import SplitPoints, bin_and_merge_blocks
from swipesift.modelling.training_set import Block, Passes, TrainingSet
from swipesift.operators import arrays

# Tasks replay level updates on top of their cached state, which is refreshed at this interval.
_STEPS_PER_UPDATE = 10
_BLOCK_ROWS = 65_536
_BYTES_PER_BIN = 28


class BoostingParams(NamedTuple):
    """Hyperparameters for one fit. `min_split` and `min_leaf` apply to total sampled row weight."""

    trees: int
    learning_rate: float
    max_depth: int
    row_share: float = 1.0
    column_share: float = 1.0
    min_split: float = 0.0
    min_leaf: float = 1.0
    min_gain: float = 0.0
    fraud_weight: float = 1.0
    min_curvature: float = 0.0
    quantum: float = histograms.QUANTUM


def fit_boosted(
    datasets: Sequence[TrainingSet],
    param_grids: Sequence[Sequence[BoostingParams]],
    n_split_points: int,
    seed: int,
) -> dict[tuple[int, int], BoostedTrees]:
    """Fit each dataset's parameter grid and return models keyed by (dataset index, grid index)."""
    sc = datasets[0].vectors.sparkSession.sparkContext
    split_points = SplitPoints.of_each(datasets, n_split_points)
    trainers = [
        _BoostingTrainer(*args, seed)
        for args in zip(datasets, split_points, param_grids, strict=True)
    ]
    points_bc = sc.broadcast(split_points)
    priors = [trainer.priors for trainer in trainers]

    def grow_level(
        passes: Passes, updates: list[list[LevelUpdate]]
    ) -> list[list[LevelUpdate]]:
        levels = [trainer.level() for trainer in trainers]

        def build_histograms(
            dataset_idx: int, state: BoostedBlock
        ) -> Iterator[tuple[int, np.ndarray]]:
            points = points_bc.value[dataset_idx]
            return state.after(updates[dataset_idx], points).histograms(
                levels[dataset_idx], points
            )

        n_bins = max(
            trainer.n_summed * points.n_bins
            for trainer, points in zip(trainers, split_points)
        )
        partials = passes.subtotals(
            build_histograms,
            _BYTES_PER_BIN * n_bins,
            lambda _dataset_idx, _start, hists: FilledBins.of(hists),
        )
        by_dataset = [
            {key[1]: partials[key] for key in partials if key[0] == i}
            for i in range(len(datasets))
        ]
        new_updates = pool.map(
            lambda trainer, hists: [trainer.grow(hists)] if hists else [],
            trainers,
            by_dataset,
        )
        return [pending + new for pending, new in zip(updates, new_updates)]

    def grow_and_update_cache(passes: Passes) -> None:
        updates: list[list[LevelUpdate]] = [[] for _ in datasets]
        while max(map(len, updates)) < _STEPS_PER_UPDATE and any(
            trainer.n_growing for trainer in trainers
        ):
            updates = grow_level(passes, updates)
        # Broadcast the updates so the lineage does not serialize them with every later task.
        updates_bc = sc.broadcast(updates)
        n_active = max(trainer.n_growing for trainer in trainers)
        passes.update(
            lambda i, state: state.after(updates_bc.value[i], points_bc.value[i]),
            n_active,
        )

    def init_blocks(
        dataset_idx: int, blocks: Iterable[Block]
    ) -> Iterator[BoostedBlock]:
        for block in bin_and_merge_blocks(
            blocks, points_bc.value[dataset_idx], _BLOCK_ROWS
        ):
            yield BoostedBlock.at_roots(
                block, points_bc.value[dataset_idx], priors[dataset_idx]
            )

    # Executors are idle during split selection, so run it concurrently for all datasets.
    with (
        ThreadPoolExecutor(len(datasets)) as pool,
        Passes(datasets, init_blocks, max(map(len, param_grids))) as passes,
    ):
        while any(trainer.n_growing for trainer in trainers):
            grow_and_update_cache(passes)
    return {
        (dataset_idx, grid_idx): model
        for dataset_idx, trainer in enumerate(trainers)
        for grid_idx, model in enumerate(trainer.models())
    }


class _BoostingTrainer:
    """Grows the trees for all fits on one training set, stored in a single node table.

    Open (frontier) nodes are ordered as sibling pairs followed by roots. Rows reference the
    leaves of a growing tree by slot index.
    """

    def __init__(
        self,
        dataset: TrainingSet,
        split_points: SplitPoints,
        param_grid: Sequence[BoostingParams],
        seed: int,
    ) -> None:
        self._points, self._seed = split_points, seed
        self._recipes = BoostingParams(*map(np.array, zip(*param_grid)))
        self._rules = np.zeros(len(param_grid), histograms.RULES)
        for name in histograms.RULES.names:
            self._rules[name] = getattr(self._recipes, name)
        self.priors = np.log(
            self._recipes.fraud_weight * dataset.counts.frauds / dataset.counts.legit
        )

        self._nodes = np.zeros(0, NODE_DTYPE)
        self._n_nodes = 0
        self._owners: list[np.ndarray] = []
        self._n_finished = np.zeros(len(param_grid), int)
        self._depths = np.zeros(len(param_grid), int)
        self._open_fits = np.arange(len(param_grid))
        self._open_nodes = self._add_leaves(self._open_fits)
        self._open_slots = np.zeros(len(param_grid), int)
        self._slot_nodes = [[root] for root in self._open_nodes.tolist()]
        self._summed = np.arange(len(param_grid))
        self._parents: list[np.ndarray] = []

    @property
    def n_growing(self) -> int:
        return len(np.unique(self._open_fits))

    @property
    def n_summed(self) -> int:
        return len(self._summed)

    def level(self) -> list[Level]:
        starts, lengths = arrays.find_runs(
            arrays.mark_run_starts(self._open_fits[self._summed])
        )
        fits, slots = (
            arr[self._summed[starts]] for arr in (self._open_fits, self._open_slots)
        )
        fit_params = (
            self._recipes.fraud_weight,
            self._recipes.row_share,
            self._tree_seeds(),
        )
        fields = (fits, slots, lengths, *(param[fits] for param in fit_params))
        quantum = float(self._recipes.quantum.min())
        return [
            Level(*args, quantum) for args in zip(*(field.tolist() for field in fields))
        ]

    def grow(self, partials: Mapping[int, Sequence[FilledBins]]) -> LevelUpdate:
        """Split the open nodes and start the next tree for each fit whose tree is complete."""
        splits, parent_hists = self._best_splits(partials)
        fits = self._open_fits
        params = self._recipes
        is_split = splits["gain"] > 0
        # Unsplit nodes use their own totals for both child entries.
        child_stats = np.stack([splits["left"], splits["all"] - splits["left"]], axis=1)
        child_stats[~is_split] = splits["all"][~is_split, None]
        rates = params.learning_rate[fits, None]
        values = (
            -rates * child_stats[..., SLOPE] / (child_stats[..., CURVATURE] + RIDGE)
        )

        children = np.full((len(fits), 2), LEAF)
        children[is_split] = self._add_leaves(fits[is_split].repeat(2)).reshape(-1, 2)
        self._fill(
            children[is_split],
            value=values[is_split],
            weight=child_stats[is_split, :, WEIGHT],
        )
        split_fields = {name: splits[name] for name in ("input", "threshold", "gain")}
        node_fields = {
            "value": values[:, 0] * ~is_split,
            "weight": splits["all"][:, WEIGHT],
        }
        self._fill(self._open_nodes, left=children[:, 0], **split_fields, **node_fields)

        self._depths += 1
        min_weight = np.maximum(params.min_split, 2 * params.min_leaf)[fits, None]
        can_grow = is_split & (self._depths < params.max_depth)[fits]
        is_open = can_grow[:, None] & (child_stats[..., WEIGHT] >= min_weight)
        is_open &= child_stats[..., CURVATURE] >= 2 * params.min_curvature[fits, None]
        # Keep siblings open as a pair. One below the minimum weight will have no valid split.
        parents = np.flatnonzero(is_open.any(axis=1))
        is_open[parents] = True
        # Give the last slots to the nodes aggregated next, so one comparison selects their rows.
        smaller_child = child_stats[..., WEIGHT].argmin(axis=1)
        split_order = np.append(np.flatnonzero(is_split & ~is_open[:, 0]), parents)
        moves, slots = self._deal_slots(split_order, splits, children, smaller_child)

        growing_fits = fits[parents].repeat(2)
        finishing_fits = np.setdiff1d(fits, growing_fits)
        self._n_finished[finishing_fits] += 1
        new_tree_fits = finishing_fits[
            (self._n_finished < params.trees)[finishing_fits]
        ]
        self._depths[new_tree_fits] = 0
        self._open_fits = np.append(growing_fits, new_tree_fits)
        self._open_nodes = np.append(children[is_open], self._add_leaves(new_tree_fits))
        self._open_slots = np.append(slots[is_open], np.zeros_like(new_tree_fits))

        roots = len(growing_fits) + np.arange(len(new_tree_fits))
        self._summed = np.append(
            2 * np.arange(len(parents)) + smaller_child[parents], roots
        )
        self._parents = [parent_hists[node] for node in parents.tolist()]

        leaf_values = {
            fit: self._nodes["value"][self._slot_nodes[fit]]
            for fit in new_tree_fits.tolist()
        }
        for fit, root in zip(leaf_values, self._open_nodes[roots].tolist()):
            self._slot_nodes[fit] = [root]
        return LevelUpdate(
            moves, leaf_values, np.setdiff1d(finishing_fits, new_tree_fits).tolist()
        )

    def models(self) -> list[BoostedTrees]:
        node_fits = np.concatenate(self._owners)
        models = []
        for fit, prior in enumerate(self.priors.tolist()):
            indices = np.flatnonzero(node_fits == fit)
            nodes = self._nodes[indices]
            is_split = nodes["left"] != LEAF
            left = nodes["left"][is_split] = np.searchsorted(
                indices, nodes["left"][is_split]
            )
            roots = np.setdiff1d(np.arange(len(nodes)), [left, left + 1])
            models.append(BoostedTrees(prior, roots, nodes))
        return models

    def _deal_slots(
        self,
        nodes: np.ndarray,
        splits: np.ndarray,
        children: np.ndarray,
        smaller_child: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each of `nodes` in order, assign its lower-weight child the tree's next slot.

        Returns the row moves between slots and the child slots of each open node.
        """
        slots = np.column_stack([self._open_slots, self._open_slots])
        fits = self._open_fits[nodes]
        sources = self._open_slots[nodes]
        sides = smaller_child[nodes]
        for node, fit, source, side in np.column_stack(
            [nodes, fits, sources, sides]
        ).tolist():
            slot_nodes = self._slot_nodes[fit]
            slots[node, side], slot_nodes[source] = (
                len(slot_nodes),
                children[node, 1 - side],
            )
            slot_nodes.append(children[node, side])
        moves = np.zeros(len(nodes), histograms.MOVE)
        moves["fit"], moves["bin"] = fits, splits["bin"][nodes]
        moves["is_outer"] = sides == (splits["threshold"][nodes] >= 0)
        moves["source"], moves["target"] = sources, slots[nodes, sides]
        return moves, slots

    def _tree_seeds(self) -> np.ndarray:
        return arrays.mix64(arrays.mix64(self._n_finished) ^ self._seed)

    def _best_splits(
        self, partials: Mapping[int, Sequence[FilledBins]]
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return each open node's best split, and histograms of nodes whose children may split."""
        splits = np.zeros(len(self._open_fits), histograms.SPLIT)
        parent_hists = {}
        seeds = self._tree_seeds()
        can_grow = self._depths + 1 < self._recipes.max_depth

        def select_splits(nodes: np.ndarray, hists: np.ndarray) -> None:
            fits = self._open_fits[nodes]
            best = histograms.find_best_splits(
                hists, self._rules[fits], seeds[fits], self._points
            )
            splits[nodes] = best
            for i in np.flatnonzero(can_grow[fits] & (best["gain"] > 0)):
                parent_hists[int(nodes[i])] = hists[:, i]

        for start, parts in partials.items():
            hists = histograms.added_up(parts)
            node_slice = slice(start, start + hists.shape[1])
            select_splits(self._summed[node_slice], hists)
            if parents := self._parents[node_slice]:
                siblings = self._summed[node_slice][: len(parents)] ^ 1
                select_splits(
                    siblings, np.stack(parents, axis=1) - hists[:, : len(parents)]
                )
        return splits, parent_hists

    def _add_leaves(self, fits: np.ndarray) -> np.ndarray:
        self._owners.append(fits)
        self._n_nodes += len(fits)
        if self._n_nodes > len(self._nodes):
            extra_nodes = np.zeros(self._n_nodes, NODE_DTYPE)
            extra_nodes["left"] = LEAF
            self._nodes = np.append(self._nodes, extra_nodes)
        return np.arange(self._n_nodes - len(fits), self._n_nodes)

    def _fill(self, indices: np.ndarray, **fields: np.ndarray) -> None:
        for name, values in fields.items():
            self._nodes[name][indices] = values
