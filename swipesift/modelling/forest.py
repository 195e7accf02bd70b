"""Class-balanced random forests trained together in shared passes over the data.

MLlib runs separate jobs per forest, stores rows densely even though few features are non-zero, and
has no minimum row count for splitting a node. Here one job grows one level of every tree across
several forests and all folds, and executors return only the best split for each open node.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from swipesift.modelling import class_tallies
from swipesift.modelling.class_tallies import (
    FRAUD,
    LEGIT,
    OPEN_NODE_DTYPE,
    SPLIT_DTYPE,
    LevelRouting,
    DrawnBlock,
)
from swipesift.modelling.fitted import LEAF, NODE_DTYPE, FittedForest
from swipesift.modelling.split_points import (
    SplitPoints,
    bin_and_merge_blocks,
    reorder_inner_first,
)
from swipesift.modelling.training_set import (
    Block,
    Passes,
    TrainingSet,
    repartition_across_cores,
)
from swipesift.operators import arrays

_ROWS_PER_TASK = 4_000
_BLOCK_ROWS = 32_768


class ForestParams(NamedTuple):
    """Hyperparameters for one forest. Row minimums count a row once per bootstrap draw."""

    trees: int
    max_depth: int
    min_split: int
    min_leaf: int
    n_offered: int


def fit_forests(
    training_sets: Sequence[TrainingSet],
    param_grid: Sequence[ForestParams],
    n_split_points: int,
    seed: int,
) -> dict[tuple[int, int], FittedForest]:
    """Fit a forest per training set and parameter set, keyed by (set index, parameter index).

    Each forest is independent of the partitioning and of the other forests trained with it.
    """
    sc = training_sets[0].vectors.sparkSession.sparkContext
    points_bc = sc.broadcast(SplitPoints.of_each(training_sets, n_split_points))
    trainers = [
        _ForestTrainer(training_set, param_grid, seed) for training_set in training_sets
    ]
    tree_seeds = trainers[0].seeds
    fraud_weights = [trainer.fraud_weight for trainer in trainers]
    all_feature_trees = np.flatnonzero(
        trainers[0].level()["n_offered"] >= training_sets[0].n_inputs
    ).tolist()

    def init_blocks(set_idx: int, blocks: Iterable[Block]) -> Iterator[DrawnBlock]:
        for block in bin_and_merge_blocks(
            blocks, points_bc.value[set_idx], _BLOCK_ROWS
        ):
            yield DrawnBlock.at_roots(
                block, points_bc.value[set_idx], tree_seeds, all_feature_trees
            )

    def grow_level(passes: Passes) -> None:
        levels = [trainer.level() for trainer in trainers]
        best_splits = passes.run(
            lambda set_idx, state: state.tallies(
                levels[set_idx], points_bc.value[set_idx]
            ),
            lambda set_idx, start, histogram: class_tallies.find_best_splits(
                histogram,
                start,
                levels[set_idx],
                points_bc.value[set_idx],
                fraud_weights[set_idx],
            ),
        )
        splits = [np.zeros(len(level), SPLIT_DTYPE) for level in levels]
        for (set_idx, start), batch in best_splits.items():
            splits[set_idx][start : start + len(batch)] = batch
        routing_bc = sc.broadcast(
            [trainer.grow(set_splits) for trainer, set_splits in zip(trainers, splits)]
        )
        passes.update(
            lambda i, state: state.after(routing_bc.value[i], points_bc.value[i]),
            n_trees,
        )

    n_trees = len(tree_seeds)
    with Passes(
        repartition_across_cores(training_sets, _ROWS_PER_TASK), init_blocks, n_trees
    ) as passes:
        while any(len(trainer.seeds) for trainer in trainers):
            grow_level(passes)
    return {
        (set_idx, param_idx): model
        for set_idx, trainer in enumerate(trainers)
        for param_idx, model in enumerate(trainer.models())
    }


class _ForestTrainer:
    """Grows all forests for one training set, level by level. Each open node has its own seed."""

    def __init__(
        self, training_set: TrainingSet, param_grid: Sequence[ForestParams], seed: int
    ) -> None:
        self.fraud_weight = training_set.counts.positive_weights().fraud
        self._n_inputs = training_set.n_inputs
        self._multipliers = np.flatnonzero(
            np.gcd(np.arange(self._n_inputs), self._n_inputs) == 1
        )
        self._recipes = ForestParams(*map(np.array, zip(*param_grid)))
        n_trees = self._recipes.trees
        self._fit_of_tree = np.arange(len(param_grid)).repeat(n_trees)
        self.seeds = arrays.mix64(
            arrays.mix64(arrays.concat_ranges(0 * n_trees, n_trees)) ^ seed
        )

        self._levels: list[np.ndarray] = []
        self._trees: list[np.ndarray] = []
        self._open = np.arange(len(self.seeds))
        self._add_level(self._open, np.zeros((len(self._open), 2)))

    def level(self) -> np.ndarray:
        level = np.zeros(len(self.seeds), OPEN_NODE_DTYPE)
        level["multiplier"] = self._multipliers[
            (self.seeds >> 32) % len(self._multipliers)
        ]
        level["shift"] = (self.seeds & 0xFFFFFFFF) % self._n_inputs
        fit_ids = self._fit_of_tree[self._trees[-1][self._open]]
        for name in ("n_offered", "min_split", "min_leaf"):
            level[name] = getattr(self._recipes, name)[fit_ids]
        return level

    def grow(self, splits: np.ndarray) -> LevelRouting:
        """Apply the splits to the open nodes and open the children that can be split further."""
        parents = self._levels[-1]
        params = self._recipes
        order = np.argsort(self._open)
        split_idx = order[splits["gain"][order] > 0]
        selected = splits[split_idx]
        parent_idx = self._open[split_idx]
        self._weigh(parents, self._open, splits["all"])
        parents["left"][parent_idx] = sum(map(len, self._levels)) + 2 * np.arange(
            len(parent_idx)
        )
        for name in ("input", "threshold", "gain"):
            parents[name][parent_idx] = selected[name]

        child_counts = np.stack(
            [selected["left"], selected["all"] - selected["left"]], axis=1
        ).reshape(-1, 2)
        tree_ids = self._trees[-1][parent_idx].repeat(2)
        fit_ids = self._fit_of_tree[tree_ids]
        is_open = child_counts.all(axis=1) & (
            len(self._levels) < params.max_depth[fit_ids]
        )
        is_open &= (
            child_counts.sum(axis=1)
            >= np.maximum(params.min_split, 2 * params.min_leaf)[fit_ids]
        )
        self._add_level(tree_ids, child_counts)

        children = np.full((len(splits), 2), -1)
        children[split_idx] = np.where(is_open, np.arange(len(is_open)), -1).reshape(
            -1, 2
        )
        # Putting inner children first keeps each task's samples ordered by node without a sort.
        children = reorder_inner_first(children, splits).T.ravel()
        self._open = children[children >= 0]
        self.seeds = arrays.mix64(
            (self.seeds[split_idx, None] + [1, 2]).ravel()[self._open]
        )
        targets = np.where(
            children >= 0, (children >= 0).cumsum(dtype=np.int32) - 1, -1
        )
        return LevelRouting(splits["bin"].copy(), targets.reshape(2, -1).T)

    def models(self) -> list[FittedForest]:
        all_nodes = np.concatenate(self._levels)
        tree_ids = np.concatenate(self._trees)
        models = []
        # Normalise gains per tree so that every tree contributes equally to feature importance.
        gain_per_tree = np.bincount(tree_ids, all_nodes["gain"])
        all_nodes["gain"] /= np.where(gain_per_tree, gain_per_tree, 1)[tree_ids]
        for fit_id, n_trees in enumerate(self._recipes.trees):
            node_idx = np.flatnonzero(self._fit_of_tree[tree_ids] == fit_id)
            nodes = all_nodes[node_idx]
            is_split = nodes["left"] != LEAF
            nodes["left"][is_split] = np.searchsorted(node_idx, nodes["left"][is_split])
            models.append(FittedForest(np.arange(n_trees), nodes))
        return models

    def _add_level(self, tree_ids: np.ndarray, counts: np.ndarray) -> None:
        leaves = np.zeros(len(tree_ids), NODE_DTYPE)
        leaves["left"] = LEAF
        self._weigh(leaves, np.arange(len(tree_ids)), counts)
        self._levels.append(leaves)
        self._trees.append(tree_ids)

    def _weigh(
        self, nodes: np.ndarray, node_idx: np.ndarray, counts: np.ndarray
    ) -> None:
        """Set each node's weight and value (weighted fraud rate, or 0.5 for an empty sample)."""
        weighted_frauds = self.fraud_weight * counts[:, FRAUD]
        weight = nodes["weight"][node_idx] = counts[:, LEGIT] + weighted_frauds
        defaults = np.full(len(node_idx), 0.5)
        nodes["value"][node_idx] = np.divide(
            weighted_frauds, weight, out=defaults, where=weight > 0
        )
