"""A suffix array and a wavelet tree over it, used to find the next occurrence of a substring."""

from dataclasses import dataclass

import numpy as np

from placeloom.functions.arrays import run_start_mask


@dataclass(frozen=True)
class SuffixArray:
    """The sorted `suffixes` of a text, with their ranks at each prefix-doubling level.

    `ranks[k][i]` is the index of the first sorted suffix that shares a 2^k-symbol prefix with suffix i.
    """

    suffixes: np.ndarray
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixArray":
        """Build the suffix array by prefix doubling. Each round sorts only the tied suffixes, until none remain."""
        n = len(symbols)
        suffixes = np.arange(n)
        tied = np.arange(n)
        keys = symbols
        ranks = []
        # The extra rank is a sentinel for out-of-bounds positions.
        rank = np.full(n + 1, -1, dtype=np.int32)
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied], is_first = suffixes[tied][order], run_start_mask(
                keys[order]
            )
            rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_first, tied, 0))
            tied = tied[~(is_first & np.roll(is_first, -1))]
            second_halves = np.minimum(suffixes[tied] + (1 << len(ranks)), n)
            keys = (rank[suffixes[tied]].astype(np.int64) << 32) + rank[second_halves]
            ranks.append(rank.copy())
        return cls(suffixes.astype(np.int32), ranks)

    def intervals(
        self, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranges of `suffixes` prefixed by the 2^level symbols at each position in `starts`."""
        first = self.ranks[level][starts]
        return first, first + np.bincount(self.ranks[level][:-1])[first]

    def agreement(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct positions.

        With `backwards`, return the longest common suffix length of the text before them instead.
        """
        match_lengths = np.zeros(len(left), dtype=np.int64)
        for level, rank in reversed(list(enumerate(self.ranks))):
            shift = -match_lengths - (1 << level) if backwards else match_lengths
            left_rank, right_rank = (
                rank[np.maximum(position + shift, -1)] for position in (left, right)
            )
            match_lengths += ((left_rank == right_rank) & (left_rank >= 0)) << level
        return match_lengths


class WaveletTree:
    """Answers range successor queries on non-negative integers. Levels are stored flat, as a wavelet matrix."""

    def __init__(self, values: np.ndarray):
        self._zeros_before = {}
        for bit in reversed(range((int(values.max(initial=0)) + 1).bit_length())):
            is_zero = values & (1 << bit) == 0
            self._zeros_before[bit] = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(is_zero, out=self._zeros_before[bit][1:])
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, start: np.ndarray, stop: np.ndarray, lower_bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `lower_bound` in values[start:stop], or -1 if there is none.

        `lower_bound` must not exceed the maximum value plus 1. The first traversal counts the values
        below `lower_bound`, and the second selects the next value in sorted order.
        """
        n_below = np.zeros(len(start), dtype=np.int64)
        bounds = np.stack([start, stop])
        for bit in self._zeros_before:
            zeros, ones = self._children(bit, bounds)
            is_one = lower_bound & (1 << bit) > 0
            n_below = n_below + is_one * (zeros[1] - zeros[0])
            bounds = np.where(is_one, ones, zeros)
        successors = np.where(n_below < stop - start, 0, -1)
        bounds = np.stack([start, stop])
        for bit in self._zeros_before:
            zeros, ones = self._children(bit, bounds)
            is_one = n_below >= zeros[1] - zeros[0]
            n_below = n_below - is_one * (zeros[1] - zeros[0])
            bounds = np.where(is_one, ones, zeros)
            successors |= is_one << bit
        return successors

    def _children(self, bit: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self._zeros_before[bit][bounds]
        return zeros, self._zeros_before[bit][-1] + bounds - zeros
