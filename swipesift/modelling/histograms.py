"""Gradient boosting primitives: row routing, histogram aggregation and split finding."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

from swipesift.modelling.lanes import Lanes
from swipesift.modelling.sparse_rows import sigmoid
from swipesift.modelling.split_points import BinnedRows, SplitPoints
from swipesift.modelling.training_set import Block
from swipesift.operators import arrays

# Indices of the statistics summed per bin or node: gradient, Hessian and sample weight.
SLOPE, CURVATURE, WEIGHT = range(3)

# L2 regularisation added to a leaf's Hessian, which keeps the step of a nearly pure leaf finite.
RIDGE = 1.0

# A fit's per-node split constraints, and the fraction of features it samples per tree.
_DEMANDS = ("min_split", "min_leaf", "min_curvature", "min_gain")
RULES = np.dtype([(name, float) for name in (*_DEMANDS, "column_share")])

# A node's best split (valid if `gain` is positive), with sums for the node and its left child.
SPLIT = np.dtype(
    [("gain", float), ("bin", int), ("input", int), ("threshold", float)]
    + [("all", float, 3), ("left", float, 3)]
)

# Moves the rows on one side of the split at `bin` from slot `source` to the new slot `target`.
MOVE = np.dtype(
    [(name, np.int32) for name in ("fit", "bin", "is_outer", "source", "target")]
)

# Quantization step. Its multiples sum exactly, so trees do not depend on the partitioning.
QUANTUM = 2.0**-20
_SMALLEST_GAIN = 1e-6
_BINS_AT_ONCE = 1 << 16


class Level(NamedTuple):
    """The nodes a pass aggregates for one fit: its last `n_nodes` slots, from `first_slot`."""

    fit: int
    first_slot: int
    n_nodes: int
    fraud_weight: float
    row_share: float
    seed: int
    quantum: float


class LevelUpdate(NamedTuple):
    """The result of growing one level across all fits: one move per split, and leaf values by slot
    for each fit that completed a tree. `ended` lists the fits that have finished training.
    """

    moves: np.ndarray
    leaves: dict[int, np.ndarray]
    ended: list[int]


class FilledBins(NamedTuple):
    """Histograms compressed for transfer: the non-empty (node, bin) cells and their sums.

    Most sums are exact in single precision and are sent as float32. `inexact` holds the indices
    of the rest, and `whole` holds their full-precision values.
    """

    shape: tuple[int, int]
    cells: np.ndarray
    sums: np.ndarray
    inexact: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray) -> "FilledBins":
        """Compress (statistic, node, bin) sums to their non-empty cells, marked in a bitmap."""
        is_nonempty = sums[WEIGHT] > 0
        values = sums.reshape(len(sums), -1).take(np.flatnonzero(is_nonempty), axis=1)
        compact = values.astype(np.float32)
        inexact = np.flatnonzero(compact != values).astype(
            np.min_scalar_type(values.size)
        )
        if 3 * len(inexact) > values.size:
            compact, inexact = values, inexact[:0]
        return cls(
            sums.shape[1:],
            np.packbits(is_nonempty),
            compact,
            inexact,
            values.take(inexact),
        )


def added_up(parts: Sequence[FilledBins]) -> np.ndarray:
    """Merge per-task histograms into dense sums indexed by (statistic, node, bin)."""
    total = np.zeros((3, *parts[0].shape))
    for part in parts:
        cells = np.flatnonzero(np.unpackbits(part.cells).view(bool))
        values = part.sums.astype(float)
        values.put(part.inexact, part.whole)
        for stat_total, sums in zip(total, values):
            np.add.at(stat_total.ravel(), cells, sums)
    return total


@dataclass
class BoostedBlock:
    """Binned rows with their log-odds and current tree slot for each active fit.

    The root has slot 0. After a split, the child with less weight moves to a new slot and the
    other keeps its parent's, so only rows on the lighter side are reassigned.
    """

    row_ids: np.ndarray
    labels: np.ndarray
    lanes: Lanes
    log_odds: dict[int, np.ndarray]
    slots: dict[int, np.ndarray]

    @classmethod
    def at_roots(
        cls, block: Block, split_points: SplitPoints, priors: np.ndarray
    ) -> "BoostedBlock":
        """Create the initial state, with every row at the root and at each fit's prior log-odds."""
        lanes = Lanes.of(BinnedRows.of(block, split_points), split_points)
        n_rows = len(block.labels)
        log_odds = {
            fit_id: np.full(n_rows, prior) for fit_id, prior in enumerate(priors)
        }
        slots = {fit_id: np.zeros(n_rows, np.uint8) for fit_id in log_odds}
        return cls(block.row_ids, block.labels, lanes, log_odds, slots)

    def after(
        self, updates: list[LevelUpdate], split_points: SplitPoints
    ) -> "BoostedBlock":
        """Apply the level updates in place."""
        for update in updates:
            cuts = self.lanes.cuts(update.moves["bin"], split_points)
            for (fit_id, _, is_outer, source, target), cut in zip(
                update.moves.tolist(), cuts
            ):
                move_mask = self.lanes.is_on_side(cut, is_outer)
                move_mask &= self.slots[fit_id] == source
                # A new slot is always the highest so far, and widens the dtype if necessary.
                new_slots = move_mask.view(np.uint8) * np.min_scalar_type(target).type(
                    target
                )
                self.slots[fit_id] = np.maximum(self.slots[fit_id], new_slots)
            for fit_id, leaf_values in update.leaves.items():
                self.log_odds[fit_id] += leaf_values.take(self.slots[fit_id])
                self.slots[fit_id] = np.zeros(len(self.labels), np.uint8)
            for fit_id in update.ended:
                del self.log_odds[fit_id], self.slots[fit_id]
        return self

    def histograms(
        self, levels: Sequence[Level], split_points: SplitPoints
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (statistic, node, bin) sums in batches of nodes, keyed by first node index."""
        batch_size = max(1, _BINS_AT_ONCE // (split_points.n_bins + 1))
        nodes = (node for level in levels for node in self._sums(level).swapaxes(0, 1))
        for batch_idx, batch in enumerate(batched(nodes, batch_size)):
            yield batch_idx * batch_size, np.stack(batch, axis=1)

    def _sums(self, level: Level) -> np.ndarray:
        """Compute one fit's sums, indexed by (statistic, node, bin)."""
        row_idx, node_sizes, is_sampled = self._rows(level)
        labels = self.labels.take(row_idx)
        frauds = (labels & is_sampled).astype(float)
        legit = (~labels & is_sampled).astype(float)
        weights = legit + level.fraud_weight * frauds
        probs = sigmoid(self.log_odds[level.fit].take(row_idx))
        gradients = _quantize(weights * (probs - frauds), level.quantum)
        hessians = _quantize(weights * probs * (1 - probs), level.quantum)

        # Scatter-adds dominate the runtime, so use complex numbers to compute two sums at once.
        # If the sums leave enough high-order bits unused, pack the class counts into those bits.
        terms = np.empty(len(row_idx), complex)
        fraud_unit = _counting_unit(gradients, frauds, level.quantum)
        legit_unit = _counting_unit(hessians, legit, level.quantum)
        if fraud_unit is None or legit_unit is None:
            terms.real, terms.imag = gradients, hessians
            packed, weight = self.lanes.sums(
                row_idx, node_sizes, terms, _quantize(weights, level.quantum)
            )
            return np.array([packed.real, packed.imag, weight])
        terms.real, terms.imag = (
            gradients + fraud_unit * frauds,
            hessians + legit_unit * legit,
        )
        [packed] = self.lanes.sums(row_idx, node_sizes, terms)
        n_frauds = np.rint(packed.real / fraud_unit)
        n_legit = np.rint(packed.imag / legit_unit)
        weight = n_legit + _quantize(level.fraud_weight, level.quantum) * n_frauds
        return np.array(
            [
                packed.real - fraud_unit * n_frauds,
                packed.imag - legit_unit * n_legit,
                weight,
            ]
        )

    def _rows(self, level: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray | bool]:
        """Return row indices grouped by node, the row count per node, and the subsample mask."""
        slots, is_sampled = self.slots[level.fit], True
        row_idx = np.flatnonzero(slots >= level.first_slot)
        if level.row_share < 1:
            is_sampled = (
                _uniform_draws(self.row_ids.take(row_idx), np.int64(level.seed))
                < level.row_share
            )
            # At the root, scanning whole lanes is cheaper than gathering most of their rows.
            if level.first_slot:
                row_idx = row_idx.compress(is_sampled)
                is_sampled = True
        if level.n_nodes == 1:
            return row_idx, np.array([len(row_idx)]), is_sampled
        row_slots = slots.take(row_idx)
        node_sizes = np.bincount(row_slots, minlength=level.first_slot + level.n_nodes)[
            level.first_slot :
        ]
        return (
            row_idx.take(np.argsort(row_slots, kind="stable")),
            node_sizes,
            is_sampled,
        )


def _quantize(values: np.ndarray | float, quantum: float) -> np.ndarray:
    return np.rint(values / quantum) * quantum


def _counting_unit(
    terms: np.ndarray, indicator: np.ndarray, quantum: float
) -> float | None:
    """Return a power of two for packing counts above any sum of `terms`, or None if inexact."""
    unit = 2.0 ** math.frexp(2 * np.abs(terms).sum())[1]
    return unit if unit * (indicator.sum() + 1) <= 2**53 * quantum else None


def find_best_splits(
    sums: np.ndarray,
    constraints: np.ndarray,
    seeds: np.ndarray,
    split_points: SplitPoints,
) -> np.ndarray:
    """Find the valid split with the largest loss reduction for each node of a merged histogram."""
    splits = np.zeros(sums.shape[1], SPLIT)
    totals = sums[:, :, -1:]
    constraints = constraints[:, None]
    splits["all"] = totals[:, :, 0].T
    outer = _sum_outer_sides(sums, split_points)

    # Compute scores in place: allocating arrays of this size costs more than the arithmetic.
    buffer = outer[CURVATURE] + RIDGE
    scores = np.square(outer[SLOPE])
    inner = totals[SLOPE] - outer[SLOPE]
    scores /= buffer
    inner *= inner
    inner /= np.add(
        np.subtract(totals[CURVATURE], outer[CURVATURE], out=buffer), RIDGE, out=buffer
    )
    scores += inner
    scores -= totals[SLOPE] ** 2 / (totals[CURVATURE] + RIDGE)

    is_valid = sums[WEIGHT, :, :-1] > 0
    for stat, minimum in (
        (WEIGHT, constraints["min_leaf"]),
        (CURVATURE, constraints["min_curvature"]),
    ):
        if minimum.any():
            is_valid &= outer[stat] >= minimum
            is_valid &= np.subtract(totals[stat], outer[stat], out=buffer) >= minimum
    if (constraints["column_share"] < 1).any():
        tree_starts, lengths = arrays.find_runs(
            arrays.mark_run_starts(seeds, constraints["column_share"][:, 0])
        )
        draws = _uniform_draws(~split_points.inputs, seeds[tree_starts, None])
        is_valid &= (draws < constraints["column_share"][tree_starts]).repeat(
            lengths, axis=0
        )

    scores *= is_valid
    best_bins = scores.argmax(axis=1)
    # A Newton step reduces the total loss by half the score.
    gains = scores[np.arange(len(best_bins)), best_bins, None] / 2
    meets_min_gain = gains >= np.maximum(constraints["min_gain"], _SMALLEST_GAIN)
    node_idx = np.flatnonzero(
        meets_min_gain & (totals[WEIGHT] >= constraints["min_split"])
    )
    splits["gain"][node_idx] = gains[node_idx, 0]
    split_points.fill_in(
        splits, node_idx, best_bins[node_idx], outer[:, node_idx, best_bins[node_idx]].T
    )
    return splits


def _sum_outer_sides(sums: np.ndarray, split_points: SplitPoints) -> np.ndarray:
    """Sum the outer side of each candidate split, indexed by (statistic, node, bin)."""
    # Before the first multi-bin feature, a split's outer side is just its own bin.
    start = int(np.argmax(split_points.high - split_points.low > 1))
    start = split_points.offsets[split_points.inputs[start]]
    prefix_sums = np.zeros(sums[0, :, start:].shape)
    outer = sums[:, :, :-1].copy()
    low = split_points.low[start:] - start
    high = split_points.high[start:] - start
    for stat_sums in outer[:, :, start:]:
        np.cumsum(stat_sums, axis=1, out=prefix_sums[:, 1:])
        np.subtract(
            prefix_sums.take(high, axis=1), prefix_sums.take(low, axis=1), out=stat_sums
        )
    return outer


def _uniform_draws(ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return uniform values in [0, 1) determined only by the id and the tree's seed."""
    return (arrays.mix64(ids ^ seeds) & 0xFFFFFFFF) / 2**32
