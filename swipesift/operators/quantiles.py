"""Exact order statistics using histograms, without sorting or shuffling a whole column.

Each pass splits the range containing a target rank into equal-width cells and computes the count,
min and max of each. The cell containing the rank becomes the next pass's range, until it is small
enough to sort. Ties need no special handling, and a trillion uniformly distributed values take
three passes.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.operators.frames import create_local_table
from swipesift.operators.series import SeriesStats, Series
from swipesift.operators.slicing import get_min_slice_rows
from swipesift.sources.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Each pass collects at most this many counts per target rank, regardless of table size.
CELLS_PER_RANGE = 1024

# Materialize the unresolved ranges once they hold less than this fraction of the scanned values,
# so that later passes read only those ranges.
_WORTH_STORING = 0.1

# Sample size for estimating a median, and the margin around that estimate in standard errors.
_SAMPLE_ROWS = 20_000
_STANDARD_ERRORS = 4


class _RankSearch(NamedTuple):
    """Search state for a zero-based rank within a range of `n` values from `low` to `high`."""

    rank: int
    range_id: int
    n: int
    low: float
    high: float

    @property
    def value(self) -> float | None:
        """The value at the rank if the range bounds determine it, otherwise None."""
        if self.rank == 0 or self.low == self.high:
            return self.low
        return self.high if self.rank == self.n - 1 else None


def find_values_at_ranks(
    series: Series, series_stats: SeriesStats, get_ranks: Callable[[int], Iterable[int]]
) -> dict[tuple[int, int], float]:
    """Return the value at each zero-based rank, keyed by (series ID, rank).

    `series_stats` comes from `Series.measure`. `get_ranks` maps a series' size to its target ranks.
    """
    searches = {
        (series_id, rank): _RankSearch(
            rank, series_id, stats["n"], stats["min_value"], stats["max_value"]
        )
        for series_id, stats in series_stats.items()
        for rank in get_ranks(stats["n"])
    }
    return _resolve_searches(
        _assign_initial_ranges(series),
        searches,
        sum(stats["n"] for stats in series_stats.values()),
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column that has a non-null value.

    A sample gives a candidate range around each median. Only values in that range are searched;
    the rest are just counted. If the counts place the median outside the range, the search falls
    back to the whole column.
    """
    medians = _find_medians_in_ranges(df, _middle_ranges(df, columns))
    if remaining_columns := [name for name in columns if name not in medians]:
        series = Series.of(df, remaining_columns)
        series_stats = with_quantiles(series, series.measure(), {"median": 0.5})
        medians |= {
            remaining_columns[series_id]: stats["median"]
            for series_id, stats in series_stats.items()
        }
    return medians


def with_quantiles(
    series: Series,
    series_stats: SeriesStats,
    probabilities: Mapping[str, float] = QUARTILES,
) -> SeriesStats:
    """Add named quantiles, interpolated linearly at q(n-1), to the result of `Series.measure`."""

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn((n - 1) * q)
            for q in probabilities.values()
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(series_id: int, rank: float) -> float:
        lower = rank_values[series_id, math.floor(rank)]
        upper = rank_values[series_id, math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    rank_values = find_values_at_ranks(series, series_stats, get_adjacent_ranks)
    return {
        series_id: stats
        | {
            name: interpolate(series_id, (stats["n"] - 1) * q)
            for name, q in probabilities.items()
        }
        for series_id, stats in series_stats.items()
    }


def equal_frequency_edges(
    series: Series, series_stats: SeriesStats, bins: int
) -> dict[int, list[float]]:
    """Return the ascending equal-frequency bin edges of each non-empty series.

    `series_stats` comes from `Series.measure`. A value greater than c of the n values exceeds
    floor(bins * c / n) edges, capped at the number of edges.
    """

    def get_edge_ranks(n: int) -> list[int]:
        return [(i * n - 1) // bins for i in range(1, bins)]

    rank_values = find_values_at_ranks(series, series_stats, get_edge_ranks)
    return {
        series_id: [rank_values[series_id, rank] for rank in get_edge_ranks(stats["n"])]
        for series_id, stats in series_stats.items()
    }


def _middle_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Estimate a confidence interval for the median of each column with enough sampled values."""
    n_rows = df.count()
    if n_rows <= _SAMPLE_ROWS:
        return {}
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    sample = numeric_df.sample(_SAMPLE_ROWS / n_rows, seed=0).toArrow()
    ranges = {}
    for name, column in zip(columns, sample.columns):
        values = np.sort(column.drop_null().to_numpy())
        tail_size = math.floor(
            (len(values) - 1 - _STANDARD_ERRORS * math.sqrt(len(values))) / 2
        )
        if (
            tail_size > 0
            and np.isfinite(bounds := values[[tail_size, -1 - tail_size]]).all()
        ):
            ranges[name] = tuple(bounds.tolist())
    return ranges


def _find_medians_in_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> dict[str, float]:
    """Return the exact medians that fall within their column's candidate range."""
    if not ranges:
        return {}
    df = df.select(*(F.col(name).cast("double") for name in ranges))
    counts = (
        F.array(
            F.count(name),
            F.count_if(F.col(name) < low),
            F.count_if(F.col(name) <= high),
        )
        for name, (low, high) in ranges.items()
    )
    searches, candidates = {}, {}
    for (name, bounds), (n, start_rank, end_rank) in zip(
        ranges.items(), df.agg(*counts).first()
    ):
        if start_rank <= (n - 1) // 2 and n // 2 < end_rank:
            series_id = len(candidates)
            for side, rank in enumerate(((n - 1) // 2, n // 2)):
                searches[series_id, side] = _RankSearch(
                    rank - start_rank, series_id, end_rank - start_rank, *bounds
                )
            is_candidate = F.col(name).between(*bounds) & (bounds[0] < bounds[1])
            candidates[name] = F.when(is_candidate, F.col(name))
    if not candidates:
        return {}
    values = materialize(
        _assign_initial_ranges(Series.of(df.withColumns(candidates), list(candidates))),
        "middles",
    )
    n_stored = (
        sum(search.n for search in searches.values() if search.low < search.high) // 2
    )
    resolved = _resolve_searches(values, searches, n_stored)
    return {
        name: resolved[i, 0] + (resolved[i, 1] - resolved[i, 0]) / 2
        for i, name in enumerate(candidates)
    }


def _assign_initial_ranges(series: Series) -> DataFrame:
    return series.values.select(F.col("series").cast("long").alias("range_id"), "value")


def _resolve_searches(
    values: DataFrame, searches: dict[tuple[int, int], _RankSearch], n_scanned: int
) -> dict[tuple[int, int], float]:
    """Return the value at each search's target rank; `values` has `n_scanned` rows."""
    searches, max_sort_rows = dict(searches), get_min_slice_rows(values)
    while pending := {
        key: search for key, search in searches.items() if search.value is None
    }:
        ranges = list({search.range_id: search for search in pending.values()}.values())
        if max(search.n for search in ranges) <= max_sort_rows:
            resolved = _resolve_by_sorting(values, pending.values())
            return {
                key: resolved.get(search, search.value)
                for key, search in searches.items()
            }
        values = _assign_cells(values, ranges)
        n_candidates = sum(search.n for search in ranges)
        if n_candidates < _WORTH_STORING * n_scanned:
            values = materialize(values, "near-ranks")
            n_scanned = n_candidates
        searches.update(
            zip(pending, _narrow_searches(values, ranges, pending.values()))
        )
    return {key: search.value for key, search in searches.items()}


def _assign_cells(values: DataFrame, ranges: list[_RankSearch]) -> DataFrame:
    """Filter to the values in `ranges` and replace `range_id` with each value's cell ID."""
    range_rows = (
        (search.range_id, index * CELLS_PER_RANGE, search.low, search.high - search.low)
        for index, search in enumerate(ranges)
    )
    ddl = "range_id bigint, first_cell bigint, low double, width double"
    in_range_df = values.join(
        F.broadcast(create_local_table(values.sparkSession, range_rows, ddl)),
        "range_id",
    )
    cell = F.floor(
        (F.col("value") - F.col("low")) / F.col("width") * (CELLS_PER_RANGE - 1)
    )
    return in_range_df.select((F.col("first_cell") + cell).alias("range_id"), "value")


def _narrow_searches(
    binned_df: DataFrame, ranges: list[_RankSearch], searches: Iterable[_RankSearch]
) -> list[_RankSearch]:
    """Narrow each search to the cell that contains its rank."""
    histogram_df = binned_df.groupBy("range_id").agg(
        F.count("*"), F.min("value"), F.max("value")
    )
    cell_stats = [
        column.to_numpy()
        for column in histogram_df.toArrow().sort_by("range_id").columns
    ]
    # Concatenating the ranges lets all searches share one cumulative count.
    cell_starts = np.cumsum([0, *cell_stats[1]])
    range_starts = np.cumsum([0, *(search_range.n for search_range in ranges)])
    offsets = {
        search_range.range_id: start
        for search_range, start in zip(ranges, range_starts)
    }
    narrowed = []
    for search in searches:
        global_rank = offsets[search.range_id] + search.rank
        index = np.searchsorted(cell_starts, global_rank, side="right") - 1
        rank = (global_rank - cell_starts[index]).item()
        narrowed.append(
            _RankSearch(rank, *(column[index].item() for column in cell_stats))
        )
    return narrowed


def _resolve_by_sorting(
    values: DataFrame, searches: Iterable[_RankSearch]
) -> dict[_RankSearch, float]:
    """Return the value at each search's target rank by sorting its range, which must be small."""
    searches_by_range: dict[int, list[_RankSearch]] = {}
    for search in searches:
        searches_by_range.setdefault(search.range_id, []).append(search)
    rank_rows = (
        (range_id, [s.rank for s in group])
        for range_id, group in searches_by_range.items()
    )
    ranks_df = create_local_table(
        values.sparkSession, rank_rows, "range_id bigint, ranks array<int>"
    )
    grouped = values.join(F.broadcast(ranks_df), "range_id").groupBy("range_id")
    sorted_df = grouped.agg(
        F.sort_array(F.collect_list("value")).alias("in_order"),
        F.first("ranks").alias("ranks"),
    )
    selected_df = sorted_df.select(
        "range_id", F.transform("ranks", lambda rank: F.get("in_order", rank))
    )
    return {
        search: value
        for range_id, rank_values in selected_df.collect()
        for search, value in zip(searches_by_range[range_id], rank_values)
    }
