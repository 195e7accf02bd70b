"""Executor-side forest training: bootstrap sampling, class counts per bin, and split selection.

A forest has many small nodes, each with few candidate features, so only non-empty bins are counted
rather than building a dense histogram. A large node that considers all features does keep a dense
histogram, so that only its smaller child has to be counted (histogram subtraction).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from swipesift.modelling.split_points import BinnedRows, BlockSplits, SplitPoints
from swipesift.modelling.training_set import Block
from swipesift.operators import arrays

LEGIT, FRAUD = range(2)

# A node waiting to be split. Features get shuffled ids, and the node's candidates are those for
# which its own permutation, `(feature_id * multiplier + shift) % n_inputs`, is below `n_offered`.
OPEN_NODE_DTYPE = np.dtype(
    [
        (name, np.int32)
        for name in ("multiplier", "shift", "n_offered", "min_split", "min_leaf")
    ]
)

# A node's best split (valid if `gain` is positive), with the total and left-child class counts.
SPLIT_DTYPE = np.dtype(
    [("gain", float), ("bin", np.int32), ("input", np.int32), ("threshold", float)]
    + [("all", float, 2), ("left", float, 2)]
)

# Poisson bootstrap: a tree samples each row Poisson(1) times. The count fits in this many bits.
_DRAW_BITS = 4
_POISSON_CDF = np.cumsum(
    [1 / math.e / math.factorial(n) for n in range(2**_DRAW_BITS - 1)]
)

_NODES_PER_HISTOGRAM = 256
_DRAW_BATCH_SIZE = 1 << 15
_MIN_GAIN = 1e-9

# For a lane with at most this many features, it is faster to first find the nodes that use them.
_NARROW_LANE = 8

# A node is large if its samples in a block have at least this many entries per bin.
_ENTRIES_PER_BIN = 6


@dataclass(frozen=True)
class Tally:
    """A sparse histogram sorted by cell, where a cell is `2 * (node * (n_bins + 1) + bin) + label`.

    Node indices are relative to the tally's first node. Each node's extra last bin holds its total.
    """

    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_sorted(cls, cells: np.ndarray, counts: np.ndarray) -> "Tally":
        """Build a tally from sorted cells, summing the counts of duplicates."""
        starts = np.flatnonzero(arrays.mark_run_starts(cells))
        prefix_sums = arrays.lengths_to_offsets(counts.astype(np.int64))
        sums = np.diff(prefix_sums.take(starts), append=prefix_sums[-1])
        return cls(
            cells.take(starts), sums.astype(np.min_scalar_type(sums.max(initial=0)))
        )

    @classmethod
    def chained(cls, tallies: Sequence["Tally"]) -> "Tally":
        """Concatenate tallies without sorting or merging their cells."""
        cells = np.concatenate([tally.cells for tally in tallies])
        return cls(cells, np.concatenate([tally.counts for tally in tallies]))

    def __add__(self, other: "Tally") -> "Tally":
        combined = Tally.chained([self, other])
        order = np.argsort(combined.cells, kind="stable")
        return Tally.of_sorted(combined.cells.take(order), combined.counts.take(order))


class LevelRouting(NamedTuple):
    """The splits of one tree level: each open node's split bin, and the next open node (or -1) for
    its inner and outer child. All inner children are numbered before the outer ones.
    """

    offers: np.ndarray
    targets: np.ndarray


@dataclass(frozen=True)
class DrawnBlock:
    """Binned rows and their bootstrap samples that have not yet reached a leaf.

    A sample is a row index (`rows`) and a bootstrap weight (`times`). Samples are grouped by node:
    `nodes` is ascending, and `lengths` holds the group sizes. `histograms` holds the counts,
    indexed by `2 * bin + label`, of the large nodes that consider all features.
    """

    labels: np.ndarray
    binned: BinnedRows
    nodes: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    times: np.ndarray
    histograms: dict[int, np.ndarray]

    @classmethod
    def at_roots(
        cls,
        block: Block,
        points: SplitPoints,
        seeds: np.ndarray,
        all_feature_trees: Sequence[int] = (),
    ) -> "DrawnBlock":
        """Bootstrap rows by hashing row id and tree seed; tree `i` starts at open node `i`."""
        rows, weights = [], []
        for seed in seeds:
            uniforms = (arrays.mix64(seed ^ block.row_ids) & 0xFFFFFFFF) / 2**32
            sampled_rows = np.flatnonzero(uniforms > _POISSON_CDF[0])
            exceeds_cdf = uniforms.take(sampled_rows) > _POISSON_CDF[:, None]
            rows.append(sampled_rows.astype(np.min_scalar_type(len(block.labels))))
            weights.append(exceeds_cdf.sum(axis=0, dtype=np.uint8))
        lengths = np.array(list(map(len, rows)), np.int32)
        nodes = np.flatnonzero(lengths).astype(np.int32)
        samples = nodes, lengths[nodes], np.concatenate(rows), np.concatenate(weights)
        root_block = cls(block.labels, BinnedRows.of(block, points), *samples, {})
        for tree in all_feature_trees:
            if root_block._is_large(len(rows[tree]), points):
                root_block.histograms[tree] = root_block._histogram(
                    rows[tree], weights[tree], points
                )
        return root_block

    def after(self, routing: LevelRouting, points: SplitPoints) -> "DrawnBlock":
        """Route each sample to its child node, dropping samples that have reached a leaf."""
        if not len(self.nodes):
            return self
        sides: tuple[list, list] = [], []
        for nodes, lengths, rows, weights in self._portions(
            slice(0, len(self.nodes)), 0
        ):
            splits = self.binned.cuts(routing.offers[nodes], points)
            is_outer = self.binned.is_outer(
                rows, BlockSplits(*(field.repeat(lengths) for field in splits))
            )
            per_side = zip(sides, routing.targets[nodes].T, (~is_outer, is_outer))
            for side, children, side_mask in per_side:
                active = np.flatnonzero(side_mask & (children >= 0).repeat(lengths))
                sizes = np.diff(
                    np.searchsorted(active, arrays.lengths_to_offsets(lengths))
                ).astype(np.int32)
                side.append(
                    (
                        children[sizes > 0],
                        sizes[sizes > 0],
                        rows[active],
                        weights[active],
                    )
                )
        nodes, lengths, rows, weights = map(np.concatenate, zip(*sides[0], *sides[1]))
        histograms = dict(self._histograms_after(routing, points))
        return DrawnBlock(
            self.labels, self.binned, nodes, lengths, rows, weights, histograms
        )

    def tallies(
        self, open_nodes: np.ndarray, points: SplitPoints
    ) -> Iterator[tuple[int, Tally]]:
        """Yield a tally per group of `_NODES_PER_HISTOGRAM` open nodes, keyed by its first node."""
        permutation = np.argsort(arrays.mix64(np.arange(points.n_inputs)))
        feature_ids = permutation.astype(
            _int_dtype_for(points.n_inputs * (points.n_inputs + 1))
        )
        offsets = arrays.lengths_to_offsets(self.lengths)
        is_cached = np.zeros(len(open_nodes), bool)
        is_cached[list(self.histograms)] = True
        for start, length in zip(
            *arrays.find_runs(
                arrays.mark_run_starts(self.nodes // _NODES_PER_HISTOGRAM)
            )
        ):
            first_node = (
                int(self.nodes[start]) // _NODES_PER_HISTOGRAM * _NODES_PER_HISTOGRAM
            )
            batches = self._portions(slice(start, start + length), offsets[start])
            computed = [
                self._tally(batch, open_nodes, is_cached, feature_ids, points)
                for batch in batches
            ]
            cached = []
            for node in np.flatnonzero(
                is_cached[first_node : first_node + _NODES_PER_HISTOGRAM]
            ).tolist():
                counts = self.histograms[first_node + node]
                cells = np.flatnonzero(counts > 0).astype(computed[0].cells.dtype)
                cached.append(Tally(node * len(counts) + cells, counts[cells]))
            tally = Tally.chained(computed)
            yield first_node, tally + Tally.chained(cached) if cached else tally

    def _is_large(self, n_samples: int, points: SplitPoints) -> bool:
        return n_samples * len(self.binned.bins) >= _ENTRIES_PER_BIN * points.n_bins

    def _histogram(
        self, rows: np.ndarray, weights: np.ndarray, points: SplitPoints
    ) -> np.ndarray:
        labels = self.labels.take(rows)
        cells = 2 * self.binned.bins.take(rows, axis=1).astype(np.intp) + labels
        counts = np.bincount(
            cells.ravel(), np.tile(weights, len(cells)), 2 * (points.n_bins + 1)
        )
        counts[-2:] = np.bincount(labels, weights, 2)
        return counts.astype(np.min_scalar_type(int(counts.max())))

    def _histograms_after(
        self, routing: LevelRouting, points: SplitPoints
    ) -> Iterator[tuple[int, np.ndarray]]:
        offsets = arrays.lengths_to_offsets(self.lengths)
        for node, counts in self.histograms.items():
            node_idx = np.searchsorted(self.nodes, np.int32(node))
            samples = slice(offsets[node_idx], offsets[node_idx + 1])
            rows = self.rows[samples]
            weights = self.times[samples]
            is_outer = self.binned.is_outer(
                rows, self.binned.cuts(routing.offers[[node]], points)
            )
            sizes = np.count_nonzero(~is_outer), np.count_nonzero(is_outer)
            smaller_side = int(sizes[1] < sizes[0])
            smaller_idx = np.flatnonzero(is_outer if smaller_side else ~is_outer)
            smaller_counts = self._histogram(
                rows[smaller_idx], weights[smaller_idx], points
            )
            for side, child in enumerate(routing.targets[node].tolist()):
                if child >= 0 and self._is_large(sizes[side], points):
                    yield child, (
                        smaller_counts
                        if side == smaller_side
                        else counts - smaller_counts
                    )

    def _portions(
        self, node_slice: slice, sample_offset: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (nodes, lengths, rows, weights) for `node_slice`, in batches of whole nodes."""
        nodes = self.nodes[node_slice]
        lengths = self.lengths[node_slice].astype(np.intp)
        offsets = sample_offset + arrays.lengths_to_offsets(lengths)
        for batch in arrays.batch_slices(lengths, _DRAW_BATCH_SIZE):
            samples = slice(offsets[batch.start], offsets[batch.stop])
            yield nodes[batch], lengths[batch], self.rows[samples], self.times[samples]

    def _tally(
        self,
        batch: tuple[np.ndarray, ...],
        open_nodes: np.ndarray,
        is_cached: np.ndarray,
        feature_ids: np.ndarray,
        points: SplitPoints,
    ) -> Tally:
        nodes, lengths, rows, weights = batch
        if not (is_uncached := ~is_cached[nodes]).all():
            samples = is_uncached.repeat(lengths)
            nodes, lengths, rows, weights = (
                nodes[is_uncached],
                lengths[is_uncached],
                rows[samples],
                weights[samples],
            )

        # Pack the bootstrap weight into the lowest bits, so a plain sort groups rows by cell.
        stride = points.n_bins + 1
        rows = rows.astype(np.intp)
        node_params = open_nodes[nodes]
        bin_stride = _int_dtype_for(_NODES_PER_HISTOGRAM * stride << _DRAW_BITS + 1)(
            2 << _DRAW_BITS
        )
        base_keys = nodes % _NODES_PER_HISTOGRAM * bin_stride * stride
        labels = self.labels.take(rows)
        packed = base_keys.repeat(lengths)
        packed += labels * 2**_DRAW_BITS + weights

        # A node's samples are contiguous, so its totals need no sort. Each gets a placeholder key.
        starts = arrays.lengths_to_offsets(lengths)[:-1]
        weights_by_class = (weights * (labels == label) for label in (LEGIT, FRAUD))
        totals = np.array(
            [np.add.reduceat(w, starts, dtype=np.int32) for w in weights_by_class]
        )
        label, node = np.nonzero(totals)
        keys = [
            base_keys[node]
            + bin_stride * points.n_bins
            + label.astype(np.int8) * 2**_DRAW_BITS
        ]

        uses_feature_subset = node_params["n_offered"] < points.n_inputs
        if not uses_feature_subset.all():
            samples = np.flatnonzero((~uses_feature_subset).repeat(lengths))
            bins = self.binned.bins.take(rows[samples], axis=1)
            keys.append((packed[samples] + bin_stride * bins)[bins < points.n_bins])
        if uses_feature_subset.any():
            for samples, bins in self._offered(
                rows, lengths, node_params, feature_ids, points
            ):
                keys.append(
                    (packed.take(samples) + bin_stride * bins).compress(
                        bins < points.n_bins
                    )
                )
        all_keys = np.concatenate(keys)
        all_keys.sort()
        counts = all_keys & 2**_DRAW_BITS - 1
        counts[np.searchsorted(all_keys, keys[0])] = totals[label, node]
        return Tally.of_sorted(all_keys >> _DRAW_BITS, counts)

    def _offered(
        self,
        rows: np.ndarray,
        lengths: np.ndarray,
        node_params: np.ndarray,
        feature_ids: np.ndarray,
        points: SplitPoints,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sample indices and candidate-feature bins for nodes that use a feature subset."""
        lane_starts = self.binned.firsts
        n_inputs = points.n_inputs
        n_candidates = node_params["n_offered"] * (node_params["n_offered"] < n_inputs)
        subset_params = node_params["multiplier"], node_params["shift"], n_candidates
        lane_sizes = np.diff(lane_starts, append=n_inputs)
        is_wide = lane_sizes > _NARROW_LANE

        features = np.flatnonzero(~is_wide.repeat(lane_sizes))
        candidates, node = np.nonzero(
            _is_candidate_feature(feature_ids[features, None], *subset_params, n_inputs)
        )
        lanes = np.searchsorted(lane_starts, features[candidates], "right") - 1
        samples = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[node], lengths[node]
        )
        flat_idx = (lanes * len(self.labels)).repeat(lengths[node]) + rows.take(samples)
        bins = self.binned.bins.take(flat_idx)
        bin_feature_ids = feature_ids[np.append(points.inputs, 0)]
        if (lane_sizes[lanes] > 1).any():
            candidate_ids = feature_ids[features[candidates]].repeat(lengths[node])
            bins[bin_feature_ids.take(bins) != candidate_ids] = points.n_bins
        yield samples, bins

        sample_params = (
            [param.repeat(lengths) for param in subset_params] if is_wide.any() else []
        )
        for lane in np.flatnonzero(is_wide):
            bins = self.binned.bins[lane].take(rows)
            samples = np.flatnonzero(
                _is_candidate_feature(
                    bin_feature_ids.take(bins), *sample_params, n_inputs
                )
            )
            yield samples, bins.take(samples)


def _int_dtype_for(limit: int) -> type:
    return np.int32 if limit < 2**31 else np.int64


def _is_candidate_feature(
    feature_ids: np.ndarray,
    multiplier: np.ndarray,
    shift: np.ndarray,
    n_candidates: np.ndarray,
    n: int,
) -> np.ndarray:
    positions = feature_ids * multiplier + shift
    # In NumPy, floor division by a constant is several times faster than modulo.
    return positions - positions // n * n < n_candidates


def find_best_splits(
    tally: Tally,
    first_node: int,
    open_nodes: np.ndarray,
    points: SplitPoints,
    fraud_weight: float,
) -> np.ndarray:
    """Return the valid split that most reduces Gini impurity for each node of a merged tally."""
    open_nodes = open_nodes[first_node : first_node + _NODES_PER_HISTOGRAM]
    is_bin_start = arrays.mark_run_starts(tally.cells >> 1)
    counts = np.zeros((2, np.count_nonzero(is_bin_start)))
    counts[tally.cells & 1, is_bin_start.cumsum() - 1] = tally.counts
    nonempty_bins = tally.cells.compress(is_bin_start).astype(np.intp) >> 1
    node = nonempty_bins // (points.n_bins + 1)
    bin_idx = nonempty_bins - node * (points.n_bins + 1)
    is_total = bin_idx == points.n_bins
    splits = np.zeros(len(open_nodes), SPLIT_DTYPE)
    splits["all"][node[is_total]] = counts[:, is_total].T

    def weighted_gini(class_counts: np.ndarray) -> np.ndarray:
        legit = class_counts[LEGIT]
        frauds = fraud_weight * class_counts[FRAUD]
        return 2 * legit * frauds / np.maximum(legit + frauds, _MIN_GAIN)

    node = node[~is_total]
    bin_idx = bin_idx[~is_total]
    totals = splits["all"].T
    outer = points.outer_sums(node, bin_idx, counts.compress(~is_total, axis=1))
    inner = totals.take(node, axis=1) - outer
    gains = weighted_gini(totals)[node] - weighted_gini(outer) - weighted_gini(inner)
    is_valid = (totals.sum(axis=0) >= open_nodes["min_split"])[node] & (
        gains >= _MIN_GAIN
    )
    is_valid &= (
        np.minimum(outer.sum(axis=0), inner.sum(axis=0)) >= open_nodes["min_leaf"][node]
    )

    gains = np.where(is_valid, gains, 0)
    starts = np.flatnonzero(arrays.mark_run_starts(node))
    splits["gain"][node[starts]] = np.maximum.reduceat(gains, starts)
    best = np.flatnonzero((gains > 0) & (gains == splits["gain"].take(node)))
    best = best[arrays.mark_run_starts(node[best])]
    points.fill_in(splits, node[best], bin_idx[best], outer[:, best].T)
    return splits
