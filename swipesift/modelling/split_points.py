"""Candidate split thresholds and feature binning for tree models."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from swipesift.modelling.sparse_rows import vector_parts
from swipesift.modelling.training_set import Block, TrainingSet
from swipesift.operators import arrays
from swipesift.session import run_concurrently_as_list

# Approximate sample size for quantiles, drawn by row ID hash. Training still uses all rows.
QUANTILE_SAMPLE_ROWS = 50_000


@dataclass(frozen=True, eq=False)
class SplitPoints:
    """Consecutively indexed bins for all features; `offsets` gives each feature's first bin.

    Zero is a bin edge for every feature, so even rare one-hot levels can be split on. The bin that
    ends at zero has no index and is derived by subtraction. Every other bin defines a candidate
    split at its edge nearest zero, whose outer side is the bin range [`low`, `high`).
    """

    offsets: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, dataset: TrainingSet, max_points: int) -> "SplitPoints":
        """Place thresholds midway between `max_points` quantiles and the next larger values."""
        sample_modulus = 1 + dataset.counts.total // QUANTILE_SAMPLE_ROWS
        sample_df = dataset.vectors.where(
            F.pmod(F.xxhash64("row_id"), F.lit(sample_modulus)) == 0
        )
        sample = sample_df.select(*vector_parts()).toArrow()
        indices, values = (
            column.combine_chunks().flatten().to_numpy() for column in sample.columns
        )
        order = np.lexsort((values, indices))
        bounds = np.searchsorted(indices[order], np.arange(1, dataset.n_inputs))
        edges = [
            _compute_bin_edges(feature_values, max_points)
            for feature_values in np.split(values[order], bounds)
        ]
        offsets = arrays.lengths_to_offsets(
            [len(feature_edges) for feature_edges in edges]
        )
        features = np.arange(len(edges)).repeat(np.diff(offsets))
        thresholds = np.concatenate(edges)
        low = np.where(thresholds < 0, offsets[features], np.arange(len(features)))
        high = np.where(
            thresholds < 0, np.arange(len(features)) + 1, offsets[features + 1]
        )
        return cls(offsets, features, thresholds, low, high)

    @classmethod
    def of_each(
        cls, datasets: Sequence[TrainingSet], max_points: int
    ) -> list["SplitPoints"]:
        """Compute split points for several training sets concurrently."""
        jobs = (partial(cls.of, dataset, max_points) for dataset in datasets)
        return run_concurrently_as_list(datasets[0].vectors.sparkSession, *jobs)

    @property
    def n_bins(self) -> int:
        """The number of bins, also used as the sentinel for entries that need not be counted."""
        return len(self.thresholds)

    @property
    def n_inputs(self) -> int:
        """The number of features."""
        return len(self.offsets) - 1

    def bins_of(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Find the bin of each (feature index, value) pair by vectorised binary search."""
        low = self.offsets.take(features)
        stop = self.offsets[1:].take(features)
        for power in reversed(range(int((stop - low).max(initial=0)).bit_length())):
            probe = low + (2**power - 1)
            is_above = values > self.thresholds.take(probe, mode="clip")
            is_above &= probe < stop
            low += is_above * 2**power
        ends_at_zero = (low < stop) & (self.thresholds.take(low, mode="clip") == 0)
        return np.where(ends_at_zero, self.n_bins, low - (values > 0))

    def outer_sums(
        self, node_ids: np.ndarray, bin_ids: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Sum the outer side of the candidate split for each non-empty bin.

        Bins must be sorted by node and bin index, with one column of `sums` per bin.
        """
        starts, lengths = arrays.find_runs(
            arrays.mark_run_starts(node_ids, self.inputs.take(bin_ids))
        )
        is_negative = (self.thresholds < 0).take(bin_ids)
        indices = np.arange(len(node_ids))
        low = np.where(is_negative, starts.repeat(lengths), indices)
        high = np.where(is_negative, indices + 1, (starts + lengths).repeat(lengths))
        prefix_sums = np.zeros((len(sums), len(node_ids) + 1))
        np.cumsum(sums, axis=1, out=prefix_sums[:, 1:])
        return prefix_sums.take(high, axis=1) - prefix_sums.take(low, axis=1)

    def fill_in(
        self,
        splits: np.ndarray,
        node_ids: np.ndarray,
        bin_ids: np.ndarray,
        outer_sums: np.ndarray,
    ) -> None:
        """Set each given node's split from its bin, in place. `all` must hold the node totals."""
        thresholds = splits["threshold"][node_ids] = self.thresholds[bin_ids]
        splits["bin"][node_ids], splits["input"][node_ids] = (
            bin_ids,
            self.inputs[bin_ids],
        )
        splits["left"][node_ids] = np.where(
            thresholds[:, None] < 0, outer_sums, splits["all"][node_ids] - outer_sums
        )


class BlockSplits(NamedTuple):
    """Splits within a block, each given by its feature bundle's offset and its outer bin range."""

    starts: np.ndarray
    low: np.ndarray
    n_outer: np.ndarray


class BinnedRows(NamedTuple):
    """A block's binned features for tree training: one bin index per feature bundle and row.

    A bundle groups consecutive, mutually exclusive features, such as the one-hot levels of a
    categorical column. `firsts` holds the index of each bundle's first feature.
    """

    firsts: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, block: Block, split_points: SplitPoints) -> "BinnedRows":
        """Bin the rows using as few bundles as possible, unless they are already binned."""
        if isinstance(block.inputs, cls):
            return block.inputs

        def iter_nonzero_entries() -> (
            Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
        ):
            for features, values in zip(
                block.inputs.positions.T, block.inputs.values.T
            ):
                rows = np.flatnonzero(values != 0)
                yield rows, features[rows].astype(np.intp), values[rows]

        prev_feature = np.full(len(block.labels), -1)
        last_conflict = np.full(split_points.n_inputs, -1)
        for rows, features, _ in iter_nonzero_entries():
            np.maximum.at(last_conflict, features, prev_feature[rows])
            prev_feature[rows] = features
        bundle_starts = [0]
        for feature in np.flatnonzero(last_conflict >= 0).tolist():
            if last_conflict[feature] >= bundle_starts[-1]:
                bundle_starts.append(feature)
        bundle_ids = (
            np.searchsorted(bundle_starts, np.arange(split_points.n_inputs), "right")
            - 1
        )
        shape = len(bundle_starts), len(block.labels)
        bins = np.full(
            shape, split_points.n_bins, np.min_scalar_type(split_points.n_bins)
        )
        for rows, features, values in iter_nonzero_entries():
            bins[bundle_ids[features], rows] = split_points.bins_of(features, values)
        return cls(np.array(bundle_starts), bins)

    @classmethod
    def chained(
        cls, parts: Sequence["BinnedRows"], split_points: SplitPoints
    ) -> "BinnedRows":
        """Concatenate binned rows, aligning bundle boundaries that differ around rare levels."""
        bundle_starts = np.unique(np.concatenate([part.firsts for part in parts]))
        bounds = split_points.offsets[
            np.append(bundle_starts, split_points.n_inputs), None
        ]
        aligned_bins = []
        for part in parts:
            bins = part.bins[np.searchsorted(part.firsts, bundle_starts, "right") - 1]
            bins[(bins < bounds[:-1]) | (bins >= bounds[1:])] = split_points.n_bins
            aligned_bins.append(bins)
        bins, retained_ids = np.hstack(aligned_bins), [0]
        for bundle_id in range(1, len(bundle_starts)):
            if (
                np.maximum(bins[retained_ids[-1]], bins[bundle_id]).min()
                < split_points.n_bins
            ):
                retained_ids.append(bundle_id)
            else:
                np.minimum(
                    bins[retained_ids[-1]], bins[bundle_id], out=bins[retained_ids[-1]]
                )
        return cls(bundle_starts[retained_ids], bins[retained_ids])

    def cuts(self, bin_ids: np.ndarray, split_points: SplitPoints) -> BlockSplits:
        """Return the block-local splits defined by the given bins."""
        bundle_ids = (
            np.searchsorted(self.firsts, split_points.inputs[bin_ids], "right") - 1
        )
        low, high = (
            bounds[bin_ids].astype(self.bins.dtype)
            for bounds in (split_points.low, split_points.high)
        )
        return BlockSplits(bundle_ids * self.bins.shape[1], low, high - low)

    def is_outer(self, rows: np.ndarray, splits: BlockSplits) -> np.ndarray:
        """Return whether each row falls on the outer side of its corresponding split."""
        # Bins are unsigned, so those below `low` wrap around to large numbers.
        return self.bins.take(splits.starts + rows) - splits.low < splits.n_outer


def bin_and_merge_blocks(
    blocks: Iterable[Block], split_points: SplitPoints, n_rows: int
) -> Iterator[Block]:
    """Merge small blocks into blocks of about `n_rows` rows with `BinnedRows` inputs.

    Vectors use six times the memory of their bins, so each block is binned before the next is read.
    """

    def concat_blocks(parts: Sequence[Block]) -> Block:
        row_ids, labels, inputs = zip(*parts)
        return Block(
            *map(np.concatenate, (row_ids, labels)),
            BinnedRows.chained(inputs, split_points),
        )

    buffer: list[Block] = []
    for block in blocks:
        buffer.append(block._replace(inputs=BinnedRows.of(block, split_points)))
        if sum(len(part.labels) for part in buffer) >= n_rows:
            yield concat_blocks(buffer)
            buffer = []
    if buffer:
        yield concat_blocks(buffer)


def reorder_inner_first(sides: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Reorder each split's pair from (left, right) to (inner, outer)."""
    return np.where(splits["threshold"][:, None] < 0, sides[:, ::-1], sides)


def _compute_bin_edges(sorted_values: np.ndarray, max_points: int) -> np.ndarray:
    distinct = np.unique(sorted_values)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > max_points:
        ranks = np.arange(1, max_points) * len(sorted_values) // max_points
        lower_indices = np.minimum(
            np.searchsorted(distinct, sorted_values[ranks]), len(distinct) - 2
        )
    return np.union1d((distinct[lower_indices] + distinct[lower_indices + 1]) / 2, [0])
