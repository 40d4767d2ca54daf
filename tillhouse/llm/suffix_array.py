"""Generalized suffix arrays and longest common prefix (LCP) arrays for many short, concatenated byte strings.

Suffixes stop at string boundaries. Identical suffixes of different strings are ordered by string index.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import mark_run_starts

_INITIAL_DEPTH = 7
_BYTES_PER_COMPARISON = 16


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, zero-padding past the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


class SuffixArray:
    """A suffix array where `order` holds the positions sorted by suffix and `rank` is its inverse permutation."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._data, self._offsets = data, offsets
        self.string_at = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        self.remaining = (offsets[1:][self.string_at] - np.arange(len(data))).astype(
            np.int32
        )
        self.order, self.rank = np.empty((2, len(data)), np.int32)
        self._refine()

    def _refine(self) -> None:
        """Sort by prefix doubling (Larsson and Sadakane, 2007), re-sorting only tied groups by the rank `depth` bytes ahead.

        A group's rank is its first index in `order`, so groups can be refined independently. The depth doubles each pass.
        """
        size, depth = len(self._data), _INITIAL_DEPTH
        key_lengths = np.minimum(self.remaining, depth).astype(np.uint64)
        unused_bits = np.uint64(64) - np.uint64(8) * key_lengths
        keys = sliding_uint64(self._data) >> unused_bits << unused_bits | key_lengths
        slots = positions = np.arange(size, dtype=np.int32)
        while len(slots):
            sort_order = np.argsort(keys)
            positions = positions[sort_order]
            is_group_start = mark_run_starts(keys[sort_order])
            group_ranks = np.maximum.accumulate(slots * is_group_start)
            self.order[slots], self.rank[positions] = positions, group_ranks
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots[is_tied]
            positions = positions[is_tied]
            next_ranks = size + self.rank.take(positions + depth, mode="clip").astype(
                np.int64
            )
            tiebreak = np.where(
                self.remaining[positions] > depth, next_ranks, self.string_at[positions]
            )
            keys = group_ranks[is_tied].astype(np.int64) << 32 | tiebreak
            depth *= 2

    def common_prefixes(self, length: int) -> np.ndarray:
        """Return each suffix's LCP length with its predecessor in sorted order, indexed by position and capped at `length`.

        Follows Kasai et al. (2001): the LCP drops by at most one at the next position, so comparison resumes from there.
        The scan is vectorized across strings. Suffixes shorter than `length` are skipped and get 0.
        """
        padded = np.append(self._data, np.zeros(_BYTES_PER_COMPARISON, np.uint8))
        windows = sliding_window_view(padded, _BYTES_PER_COMPARISON)
        result = np.zeros(len(self._data), np.int32)
        positions = self._offsets[:-1][np.diff(self._offsets) >= length]
        lcp = np.zeros(len(positions), np.int64)
        while len(positions):
            predecessors = self.order[self.rank[positions] - 1]
            max_lcp = np.minimum(self.remaining[predecessors], length) * (
                self.rank[positions] > 0
            )
            active = np.flatnonzero(lcp < max_lcp)
            while len(active):
                mismatches = (
                    windows[positions[active] + lcp[active]]
                    != windows[predecessors[active] + lcp[active]]
                )
                has_mismatch = mismatches.any(axis=1)
                lcp[active] += np.where(
                    has_mismatch, mismatches.argmax(axis=1), _BYTES_PER_COMPARISON
                )
                active = active[~has_mismatch & (lcp[active] < max_lcp[active])]
            result[positions] = lcp = np.minimum(lcp, max_lcp)
            has_next = self.remaining[positions] > length
            positions = positions[has_next] + 1
            lcp = np.maximum(lcp[has_next] - 1, 0)
        return result
