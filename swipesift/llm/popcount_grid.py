"""Similarity join of 64-bit fingerprints by Hamming distance, using a grid-based range join.

Each fingerprint is embedded as the popcounts of its segments. Flipping a bit changes one count by
one, so the Manhattan distance between two embeddings is a lower bound on the Hamming distance.

A single grid over all axes would require probing thousands of cells per point. Instead, several
grids each cover a subset of the axes, chosen so that every matching pair is at most one step apart
in at least one grid. Each point is assigned to its home cell and also probes the cells one step
below it (`is_visitor`). Candidate pairs in a cell are filtered by Manhattan distance and then
verified by exact Hamming distance. There are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.llm.batches import (
    Batches,
    Columns,
    ShuffleBatches,
    slice_by_rows,
    shuffle_records,
    map_batches,
)
from swipesift.operators import arrays

_MAX_ENTRIES_PER_CHUNK = 1 << 20
_PAIR_BATCH_SIZE = 1 << 18

# Approximate cost of shuffling one entry, measured in pair comparisons.
_PAIRS_PER_ENTRY = 5

# Skewed cells are detected by sampling, which affects only how work is distributed. The list of
# cells is broadcast, so its size is capped.
_SAMPLES_PER_TILE = 16
_MAX_SKEWED_CELLS = 1_000_000


def compute_segment_popcounts(
    fingerprints: np.ndarray, segment_bits: int
) -> np.ndarray:
    """Return one row per fingerprint with the number of set bits in each segment."""
    segments = (
        fingerprints[:, None] >> np.arange(0, 64, segment_bits)
        & (1 << segment_bits) - 1
    )
    return np.bitwise_count(segments).astype(np.int8)


def plan_grids(n_points: int, max_distance: int, segment_bits: int) -> list[np.ndarray]:
    """Choose the axes of each grid. Larger inputs get more, finer grids to keep cells sparse."""
    n_axes = 64 // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def blocks_per_grid(n_blocks: int) -> int:
        """Count the axis blocks with total distance <= 1 in the worst case, an even spread."""
        distances = ((max_distance + block) // n_blocks for block in range(n_blocks))
        return sum(total <= 1 for total in accumulate(distances))

    def estimate_cost(n_blocks: int) -> float:
        axes_per_grid = n_axes * blocks_per_grid(n_blocks) / n_blocks
        entries_per_point = math.comb(n_blocks, blocks_per_grid(n_blocks)) * (
            1 + axes_per_grid
        )
        return entries_per_point * (
            _PAIRS_PER_ENTRY + n_points * collision_prob**axes_per_grid
        )

    n_blocks = min(
        range(1, n_axes + 1), key=lambda n: (blocks_per_grid(n) == 0, estimate_cost(n))
    )
    axis_to_block = np.arange(n_axes) % n_blocks
    block_subsets = combinations(range(n_blocks), blocks_per_grid(n_blocks))
    return [np.flatnonzero(np.isin(axis_to_block, blocks)) for blocks in block_subsets]


@dataclass(frozen=True)
class GridJoin:
    """Self-join that matches fingerprints within a Hamming distance of `max_distance`.

    The other settings affect only partitioning. To mitigate skew, a cell with more than
    `tile_points` entries is split into parts, and each pair of parts is compared in its own tile.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError("segment_bits must be 2, 4, 8, 16 or 32.")

    def spanning_links(self, points: DataFrame) -> DataFrame:
        """Return edges (a, b) spanning the connected components of the distinct `fingerprint`s.

        Each bucket emits a spanning forest of its matches rather than every matching pair.
        """
        spark = points.sparkSession
        n_points = points.count()
        grids = plan_grids(n_points, self.max_distance, self.segment_bits)
        n_entries = n_points * sum(1 + len(axes) for axes in grids)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(4 * n_partitions, 2 * n_entries // _MAX_ENTRIES_PER_CHUNK)
        skew_broadcast = spark.sparkContext.broadcast(
            self._crowded_cells(points, grids)
        )

        def assign_buckets(batches: Batches) -> ShuffleBatches:
            for entries in self._entries(batches, grids):
                for tiled in _replicate_to_tiles(entries, *skew_broadcast.value):
                    yield tiled["cell"] % n_buckets, tiled

        record_schema = "cell long, fingerprint long, is_visitor boolean"
        return shuffle_records(
            points, [assign_buckets], record_schema, self._link, "a long, b long"
        )

    def _entries(self, batches: Batches, grids: list[np.ndarray]) -> Iterator[Columns]:
        for batch in slice_by_rows(batches, _MAX_ENTRIES_PER_CHUNK // 64):
            fingerprints = batch["fingerprint"].to_numpy()
            popcounts = compute_segment_popcounts(fingerprints, self.segment_bits)
            for grid_id, axes in enumerate(grids, start=1):
                # Cell keys are linear in the coordinates, so a step down subtracts one random weight.
                weights = arrays.mix64(grid_id * 64 + axes)
                home_cells = popcounts[:, axes] @ weights + grid_id
                point, axis = np.nonzero(popcounts[:, axes])
                yield {
                    "cell": arrays.mix64(
                        np.append(home_cells, home_cells[point] - weights[axis])
                    ),
                    "fingerprint": np.append(fingerprints, fingerprints[point]),
                    "is_visitor": np.arange(len(home_cells) + len(point))
                    >= len(home_cells),
                }

    def _crowded_cells(
        self, points: DataFrame, grids: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        fraction = min(1.0, _SAMPLES_PER_TILE / self.tile_points)
        sample = points.sample(fraction, seed=0)
        cells = map_batches(
            sample, lambda batches: self._entries(batches, grids), "cell long"
        )
        n_parts = F.ceil(F.count("*") / (fraction * self.tile_points)).alias("n_parts")
        skewed_cells = cells.groupBy("cell").agg(n_parts).where("n_parts > 2")
        largest_cells = skewed_cells.orderBy(F.desc("n_parts")).limit(_MAX_SKEWED_CELLS)
        table = largest_cells.toArrow().sort_by("cell")
        return table["cell"].to_numpy(), table["n_parts"].to_numpy()

    def _link(self, records: Batches) -> Iterator[Columns]:
        bucket = pa.concat_batches(list(records))
        cells = bucket["cell"].to_numpy()
        is_probe = np.asarray(bucket["is_visitor"])
        order = np.argsort(cells & ~1 | is_probe)
        fingerprints = bucket["fingerprint"].to_numpy()[order]
        starts, lengths = arrays.find_runs(arrays.mark_run_starts(cells[order] & ~1))
        next_indices = np.arange(len(order)) + 1
        cell_ends = np.repeat(starts + lengths, lengths)
        n_candidates = np.where(is_probe[order], 0, cell_ends - next_indices)

        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        popcounts = np.zeros((len(distinct), 64 // self.segment_bits), np.int8)
        candidate_nodes = node_ids[np.repeat(lengths > 1, lengths)]
        for chunk in np.array_split(candidate_nodes, 64):
            popcounts[chunk] = compute_segment_popcounts(
                distinct[chunk], self.segment_bits
            )
        for batch in arrays.batch_slices(n_candidates, _PAIR_BATCH_SIZE):
            a = np.repeat(node_ids[batch], n_candidates[batch])
            b = node_ids[arrays.concat_ranges(next_indices[batch], n_candidates[batch])]
            is_in_range = (
                np.abs(popcounts[a] - popcounts[b]).sum(axis=1) <= self.max_distance
            )
            a, b = a[is_in_range], b[is_in_range]
            hamming_dist = np.bitwise_count((distinct[a] ^ distinct[b]).view(np.uint64))
            _union_components(
                roots,
                a[hamming_dist <= self.max_distance],
                b[hamming_dist <= self.max_distance],
            )
        is_non_root = roots != np.arange(len(roots))
        yield {"a": distinct[roots[is_non_root]], "b": distinct[is_non_root]}


def _replicate_to_tiles(
    entries: Columns, skewed_cells: np.ndarray, n_parts: np.ndarray
) -> Iterator[Columns]:
    """Replicate each entry of a skewed cell to one tile for every other part of that cell."""
    is_skewed = np.isin(entries["cell"], skewed_cells)
    yield {name: values[~is_skewed] for name, values in entries.items()}
    skewed_idx = np.flatnonzero(is_skewed)
    n_other_parts = (
        n_parts[np.searchsorted(skewed_cells, entries["cell"][skewed_idx])] - 1
    )
    for batch in arrays.batch_slices(n_other_parts, _MAX_ENTRIES_PER_CHUNK):
        n_replicas = n_other_parts[batch]
        replicas = {
            name: np.repeat(values[skewed_idx[batch]], n_replicas)
            for name, values in entries.items()
        }
        total_parts = np.repeat(n_replicas + 1, n_replicas)
        own_part = arrays.mix64(replicas["fingerprint"]) % total_parts
        other_part = (
            own_part + arrays.concat_ranges(np.ones_like(n_replicas), n_replicas)
        ) % total_parts
        tile_id = np.minimum(own_part, other_part) << 32 | np.maximum(
            own_part, other_part
        )
        yield replicas | {"cell": arrays.mix64(replicas["cell"] ^ tile_id)}


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges (a, b) to a union-find forest in place, keeping all paths fully compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
