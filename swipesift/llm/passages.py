"""Compute anchors and find duplicate windows among the document passages within one task.

A window is a substring of the minimum match length. Its anchor (minimizer) is the substring of a
fixed shorter length with the smallest hash, so equal windows have equal anchors. Consecutive
windows usually share an anchor, forming an anchor run.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from swipesift.llm.suffix_sort import PrefixHashes, Suffixes
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

# Long passages are split into overlapping segments of this many windows and processed in slices.
_SEGMENT_WINDOWS = 1 << 16
_SLICE_BYTES = 1 << 18
_MAX_WINDOWS_PER_SORT = 1 << 18
_POSITION_MASK = np.uint64((1 << 28) - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. Only `is_periodic` runs can have internal duplicates."""

    passage: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


class WindowRuns(NamedTuple):
    """Runs of consecutive windows; `start` is the byte offset within the passage."""

    passage: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray


@dataclass(frozen=True)
class Passages:
    """Byte strings at offset `start` in the documents keyed by (`place`, `version`).

    Only passages with the same `owner` are compared with each other.
    """

    window: int
    owner: np.ndarray
    place: np.ndarray
    version: np.ndarray
    start: np.ndarray
    content: Ragged

    def whole(self) -> WindowRuns:
        """Return one run per passage, covering all its windows."""
        n_windows = np.maximum(self.content.lengths - self.window + 1, 0)
        return WindowRuns(
            np.arange(len(n_windows)), np.zeros_like(n_windows), n_windows
        )

    def excerpts(self, runs: WindowRuns) -> "Passages":
        """Extract the shortest passage that covers each run."""
        passage_idx = runs.passage
        starts = self.content.offsets[passage_idx] + runs.start
        content = self.content.excerpts(starts, runs.n_windows + self.window - 1)
        keys = (
            self.owner[passage_idx],
            self.place[passage_idx],
            self.version[passage_idx],
        )
        return Passages(
            self.window, *keys, self.start[passage_idx] + runs.start, content
        )

    def in_slices(
        self, runs: WindowRuns, slice_bytes: int = _SLICE_BYTES
    ) -> Iterator["Passages"]:
        """Yield the runs' excerpts in slices of bounded size, splitting long runs as needed."""
        n_segments = -(-runs.n_windows // _SEGMENT_WINDOWS)
        passage_idx, start, n_windows = (
            np.repeat(column, n_segments) for column in runs
        )
        offsets = _SEGMENT_WINDOWS * arrays.concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        segments = WindowRuns(
            passage_idx,
            start + offsets,
            np.minimum(n_windows - offsets, _SEGMENT_WINDOWS),
        )
        for batch_slice in arrays.batch_slices(
            segments.n_windows + self.window, slice_bytes
        ):
            yield self.excerpts(
                WindowRuns(*(column[batch_slice] for column in segments))
            )

    def stretches(self) -> AnchorRuns:
        """Group the windows into anchor runs. Every passage must be at least one window long."""
        anchor_bytes = self.window // 3
        hashes = PrefixHashes(self.content.values).sliding(anchor_bytes)
        tagged_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(tagged_hashes, self.window - anchor_bytes + 1)

        offsets = self.content.offsets
        is_run_start = arrays.mark_run_starts(minimizers)
        is_run_start[offsets[:-1]] = True
        starts, lengths = arrays.find_runs(is_run_start)
        passage_idx = np.searchsorted(offsets, starts, "right") - 1
        lengths = np.minimum(
            lengths, offsets[passage_idx + 1] - self.window + 1 - starts
        )
        passage_idx, starts, lengths = (
            column[lengths > 0] for column in (passage_idx, starts, lengths)
        )

        anchors = arrays.mix64(hashes[minimizers[starts] & _POSITION_MASK])
        first, n_merged = arrays.find_runs(arrays.mark_run_starts(passage_idx, anchors))
        run_passage = passage_idx[first]
        n_windows = np.add.reduceat(lengths, first)
        return AnchorRuns(
            run_passage,
            starts[first] - offsets[run_passage],
            n_windows,
            anchors[first],
            n_merged > 1,
        )

    def find_repeats(self) -> tuple[WindowRuns, WindowRuns]:
        """Return the duplicate windows and the first occurrences among these passages.

        A sparse suffix array, with one suffix per anchor run, detects runs duplicated in full.
        If an anchor still has several distinct runs, all their suffixes are sorted.
        """
        runs = self.stretches()
        starts = self.content.offsets[runs.passage] + runs.start
        corpus_positions = self._ages()[runs.passage] + runs.start
        groups = np.unique(runs.anchor ^ self.owner[runs.passage], return_inverse=True)[
            1
        ]
        is_duplicate, is_original = np.zeros((2, len(self.content.values)), bool)

        run_suffixes = Suffixes(
            self.content.values, starts, runs.n_windows + self.window - 1
        )
        originals, duplicates = _find_originals_and_duplicates(
            run_suffixes, groups, corpus_positions
        )
        is_duplicate[
            arrays.concat_ranges(starts[duplicates], runs.n_windows[duplicates])
        ] = True

        n_candidates = np.bincount(groups[originals], 1 + runs.is_periodic[originals])[
            groups[originals]
        ]
        singletons = originals[n_candidates == 1]
        unresolved = originals[n_candidates > 1]
        is_original[
            arrays.concat_ranges(starts[singletons], runs.n_windows[singletons])
        ] = True
        sizes = runs.n_windows[unresolved]
        for batch_slice in arrays.batch_slices_by_group(
            groups[unresolved], sizes, _MAX_WINDOWS_PER_SORT
        ):
            run_idx = unresolved[batch_slice]
            n_windows = sizes[batch_slice]
            windows = arrays.concat_ranges(starts[run_idx], n_windows)
            originals, duplicates = _find_originals_and_duplicates(
                Suffixes(
                    self.content.values, windows, np.full(len(windows), self.window)
                ),
                np.repeat(groups[run_idx], n_windows),
                arrays.concat_ranges(corpus_positions[run_idx], n_windows),
            )
            is_original[windows[originals]] = is_duplicate[windows[duplicates]] = True
        return self._as_runs(is_duplicate), self._as_runs(is_original)

    def _ages(self) -> np.ndarray:
        """Return sort keys that order the passages by their start position in the corpus."""
        order = np.lexsort((self.version, self.place))
        doc_ranks = np.empty(len(order), np.int64)
        doc_ranks[order] = np.cumsum(
            arrays.mark_run_starts(self.place[order], self.version[order])
        )
        return (doc_ranks << 32) + self.start

    def _as_runs(self, mask: np.ndarray) -> WindowRuns:
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        passage_idx = np.searchsorted(self.content.offsets, starts, "right") - 1
        return WindowRuns(
            passage_idx, starts - self.content.offsets[passage_idx], ends - starts
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_originals_and_duplicates(
    suffixes: Suffixes, groups: np.ndarray, corpus_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of first occurrences and strictly later duplicate suffixes, by group."""
    corpus_order = np.argsort(corpus_positions, kind="stable")
    ordered_suffixes = Suffixes(
        suffixes.content, suffixes.starts[corpus_order], suffixes.depths[corpus_order]
    )
    order, is_original = ordered_suffixes.sort(groups[corpus_order])
    order = corpus_order[order]
    originals = order[is_original]
    return (
        originals,
        order[
            corpus_positions[order]
            > corpus_positions[originals][np.cumsum(is_original) - 1]
        ],
    )
