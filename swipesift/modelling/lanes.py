"""Compact columnar bins (usually one byte per feature) that boosting scans thousands of times."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from swipesift.modelling.split_points import BinnedRows, SplitPoints
from swipesift.operators import arrays

# Large nodes are aggregated into joint histograms over several lanes at once. A joint histogram
# must fit in the CPU cache, and the node needs enough rows to amortise marginalising it.
_MAX_JOINT_BINS = 5_500
_LARGE_NODE_ROWS = 6_000

# One (output sums, per-row values) pair for each statistic.
_Kinds = Sequence[tuple[np.ndarray, np.ndarray]]


class Lanes(NamedTuple):
    """The lanes (bin columns) of `BinnedRows`, with bin indices relative to `starts`.

    A lane's last index, `size - 1`, is a sentinel for rows that fall in none of its bins.
    `bundles` groups the lanes that share a joint histogram.
    """

    starts: list[int]
    sizes: list[int]
    bins: list[np.ndarray]
    bundles: list[list[int]]

    @classmethod
    def of(cls, binned: BinnedRows, split_points: SplitPoints) -> "Lanes":
        """Downcast each lane to the smallest dtype that holds its bin indices."""
        starts = split_points.offsets[binned.firsts].tolist()
        sizes = (np.diff(starts, append=split_points.n_bins) + 1).tolist()
        bins = [
            np.minimum(lane - start, size - 1).astype(np.min_scalar_type(size - 1))
            for lane, start, size in zip(binned.bins, starts, sizes)
        ]
        return cls(starts, sizes, bins, _pack_bundles(sizes))

    def cuts(
        self, split_bins: np.ndarray, split_points: SplitPoints
    ) -> list[list[int]]:
        """Return [lane, first outer bin, number of outer bins] for each split."""
        lanes = np.searchsorted(self.starts, split_bins, "right") - 1
        low = split_points.low[split_bins]
        high = split_points.high[split_bins]
        return np.column_stack(
            [lanes, low - np.take(self.starts, lanes), high - low]
        ).tolist()

    def is_on_side(self, cut: Sequence[int], is_outer: bool) -> np.ndarray:
        """Return a row mask for the cut's outer side if `is_outer`, otherwise its inner side."""
        lane, low, n_outer = cut
        # Bins are unsigned, so those below `low` wrap around to large numbers.
        relative_bins = self.bins[lane] - low
        return relative_bins < n_outer if is_outer else relative_bins >= n_outer

    def sums(
        self, row_idx: np.ndarray, node_sizes: np.ndarray, *stats: np.ndarray
    ) -> list[np.ndarray]:
        """Sum each array in `stats` by (node, bin). An extra last bin holds each node's total.

        `row_idx` must be grouped by node, in runs of `node_sizes`, and ascending within each node.
        """
        width = self.starts[-1] + self.sizes[-1]
        is_large = node_sizes >= _LARGE_NODE_ROWS
        aggregates = [
            (np.zeros((len(node_sizes), width), values.dtype), values)
            for values in stats
        ]
        if not is_large.all():
            small_idx = np.flatnonzero((~is_large).repeat(node_sizes))
            cell_offsets = (width * np.flatnonzero(~is_large)).repeat(
                node_sizes[~is_large]
            )
            small_aggregates = [
                (sums, values.take(small_idx)) for sums, values in aggregates
            ]
            self._sum_by_lane(cell_offsets, row_idx.take(small_idx), small_aggregates)
        row_offsets = arrays.lengths_to_offsets(node_sizes)
        for node in np.flatnonzero(is_large):
            node_slice = slice(row_offsets[node], row_offsets[node + 1])
            self._sum_by_bundle(
                row_idx[node_slice],
                [(sums[node], values[node_slice]) for sums, values in aggregates],
            )
        return [sums for sums, _ in aggregates]

    def _sum_by_lane(
        self, cell_offsets: np.ndarray, row_idx: np.ndarray, aggregates: _Kinds
    ) -> None:
        for start, lane in zip(self.starts, self.bins):
            cells = cell_offsets + lane.take(row_idx)
            for sums, values in aggregates:
                # Clear the previous lane's sentinel bin, which overlaps this lane's first bin.
                sums[:, start] = 0
                np.add.at(sums.ravel()[start:], cells, values)
        for sums, _ in aggregates:
            sums[:, -1] = sums[:, self.starts[-1] :].sum(axis=1)

    def _sum_by_bundle(self, row_idx: np.ndarray, aggregates: _Kinds) -> None:
        has_all_rows = len(row_idx) == len(self.bins[0])
        bins = self.bins if has_all_rows else [lane.take(row_idx) for lane in self.bins]
        for bundle in self.bundles:
            cells = bins[bundle[0]]
            for lane in bundle[1:]:
                cells = cells * np.uint16(self.sizes[lane]) + bins[lane]
            cells = cells.astype(np.intp)
            for sums, values in aggregates:
                joint = np.zeros(
                    math.prod(self.sizes[lane] for lane in bundle), values.dtype
                )
                np.add.at(joint, cells, values)
                for lane in bundle:
                    start, size = self.starts[lane], self.sizes[lane]
                    joint = joint.reshape(size, -1)
                    sums[start : start + size - 1] = joint[:-1].sum(axis=1)
                    joint = joint.sum(axis=0)
                sums[-1] = joint[0]


def _pack_bundles(sizes: Sequence[int]) -> list[list[int]]:
    """Group lanes into bundles using first-fit decreasing bin packing."""
    bundles: list[list[int]] = []
    for lane in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        for bundle in bundles:
            if math.prod(sizes[i] for i in (*bundle, lane)) <= _MAX_JOINT_BINS:
                bundle.append(lane)
                break
        else:
            bundles.append([lane])
    return bundles
