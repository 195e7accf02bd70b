"""Suffix array construction by merge sort, comparing suffixes with polynomial prefix hashes.

A binary search over hashes finds the longest common prefix (LCP) of two suffixes in logarithmic
time, and the next byte determines their order. Hashes can collide, so the result is verified
against the bytes, and the sort is retried with another base if verification fails.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swipesift.errors import SwipesiftError
from swipesift.operators import arrays

# Bases must be odd to be invertible modulo 2**64.
HASH_BASES = tuple(
    int(base) | 1 for base in arrays.mix64(np.arange(1, 9)).view(np.uint64)
)

_LEADING_BYTES = 4
_VERIFY_BATCH_SIZE = 1 << 14

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PrefixHashes:
    """Prefix sums for computing the hash of any substring in constant time."""

    def __init__(self, content: np.ndarray, base: int = HASH_BASES[0]) -> None:
        def powers_of(number: int) -> np.ndarray:
            return np.cumprod(np.full(len(content), number, np.uint64))

        self._sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(powers_of(base) * content, out=self._sums[1:])
        self._unshift = powers_of(pow(base, -1, 2**64))

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of every substring of the given length."""
        sums = self._sums[length:] - self._sums[:-length]
        sums *= self._unshift[: len(sums)]
        return sums

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP lengths of the suffixes at `a` and `b`, capped at `limits`."""

        def make_matcher(
            pairs: np.ndarray | slice,
        ) -> Callable[[np.ndarray], np.ndarray]:
            left, right, sums = a[pairs], b[pairs], self._sums
            left_scale = self._unshift[left]
            right_scale = self._unshift[right]
            delta = sums[left] * left_scale - sums[right] * right_scale
            return (
                lambda n: sums[left + n] * left_scale - sums[right + n] * right_scale
                == delta
            )

        mismatched = np.flatnonzero(~make_matcher(slice(None))(limits))
        prefixes_match = make_matcher(mismatched)
        upper_bounds = limits[mismatched]
        lcp = np.zeros_like(upper_bounds)
        for power in reversed(range(int(upper_bounds.max(initial=0)).bit_length())):
            lcp += prefixes_match(np.minimum(lcp + (1 << power), upper_bounds)) * (
                1 << power
            )
        extensions = limits.copy()
        extensions[mismatched] = lcp
        return extensions


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, and whether each suffix differs from the previous one."""

    order: np.ndarray
    is_new: np.ndarray


class Suffixes(NamedTuple):
    """Suffixes of `content`, each compared on its first `depths` bytes (at least four)."""

    content: np.ndarray
    starts: np.ndarray
    depths: np.ndarray

    def sort(
        self, groups: np.ndarray, bases: Sequence[int] = HASH_BASES
    ) -> SuffixArray:
        """Sort by group id, then by bytes. The sort is stable."""
        keys = groups.astype(np.int64)
        for offset in range(_LEADING_BYTES):
            keys = keys << 8 | self.content[self.starts + offset]
        prefix_order = np.argsort(keys, kind="stable")
        is_bucket_start = arrays.mark_run_starts(keys[prefix_order])
        for base in bases:
            order = prefix_order.copy()
            self._merge_sort(
                order,
                *arrays.find_runs(is_bucket_start),
                PrefixHashes(self.content, base),
            )
            if (is_new := self._verify(order, is_bucket_start)) is not None:
                return SuffixArray(order, is_new)
        raise SwipesiftError("The hashes of a suffix sort collided under every base.")

    def _compare(
        self, first: np.ndarray, second: np.ndarray, lcp_fn: Extension
    ) -> np.ndarray:
        """Compare suffix pairs: negative if `first` is smaller, zero if equal, else positive."""
        a, b = self.starts[first], self.starts[second]
        depth_a = self.depths[first]
        depth_b = self.depths[second]
        limits = np.minimum(depth_a, depth_b)
        lcp = lcp_fn(a, b, limits)
        next_a, next_b = (
            self.content.take(start + lcp, mode="clip") for start in (a, b)
        )
        return np.where(
            lcp < limits, next_a.astype(np.int16) - next_b, depth_a - depth_b
        )

    def _merge_sort(
        self,
        order: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: PrefixHashes,
    ) -> None:
        """Sort the given segments of `order` in place with a vectorised bottom-up merge sort."""

        def precedes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            return (
                self._compare(order[first], order[second], hashes.common_extension) < 0
            )

        width = 1
        while (is_unsorted := lengths > width).any():
            starts = starts[is_unsorted]
            lengths = lengths[is_unsorted]
            n_merges = (lengths + width - 1) // (2 * width)
            merge_indices = arrays.concat_ranges(np.zeros_like(n_merges), n_merges)
            middles = np.repeat(starts + width, n_merges) + 2 * width * merge_indices
            n_right = np.minimum(width, np.repeat(starts + lengths, n_merges) - middles)
            needs_merge = precedes(middles, middles - 1)
            middles = middles[needs_merge]
            n_right = n_right[needs_merge]

            # For each right-run suffix, binary search for how many left-run suffixes it precedes.
            right = arrays.concat_ranges(middles, n_right)
            middle = np.repeat(middles, n_right)
            low = (right == middle).astype(np.int64)
            high = np.full(len(right), width)
            while len(active := np.flatnonzero(low < high)):
                probe = (low[active] + high[active] + 1) // 2
                is_less = precedes(right[active], middle[active] - probe)
                low[active[is_less]] = probe[is_less]
                high[active[~is_less]] = probe[~is_less] - 1
            # Hash collisions can make comparisons inconsistent; the merge must not drop elements.
            low = np.minimum.accumulate(low - middle) + middle

            left = arrays.concat_ranges(middles - width, np.full(len(middles), width))
            is_free = np.zeros(len(order), bool)
            is_free[left] = is_free[right] = True
            is_free[right - low] = False
            order[right - low], order[is_free] = order[right], order[left]
            width *= 2

    def _verify(
        self, order: np.ndarray, is_bucket_start: np.ndarray
    ) -> np.ndarray | None:
        """Compare adjacent suffixes bytewise. Return the `is_new` mask, or None if out of order."""
        width = int(self.depths.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.content, (0, width)), width)

        def compute_exact_lcp(
            a: np.ndarray, b: np.ndarray, limits: np.ndarray
        ) -> np.ndarray:
            differs = windows[a] != windows[b]
            differs[np.arange(len(a)), limits] = True
            return differs.argmax(axis=1)

        is_new = is_bucket_start.copy()
        tied = np.flatnonzero(~is_bucket_start)
        for start in range(0, len(tied), _VERIFY_BATCH_SIZE):
            positions = tied[start : start + _VERIFY_BATCH_SIZE]
            previous = order[positions - 1]
            current = order[positions]
            signs = self._compare(previous, current, compute_exact_lcp)
            if (np.where(signs, signs, previous - current) > 0).any():
                return None
            is_new[positions] = signs != 0
        return is_new
