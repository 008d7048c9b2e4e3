"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush


def partition_into_windows(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `n_windows` balanced windows and return each window's load and item indices.

    Every item starts as its own partial partition. The two partitions with the largest difference
    between maximum and minimum load are merged, pairing the most loaded windows with the least loaded
    so that their imbalances cancel, until one partition remains. Each partition is a heap of only its
    non-empty windows, so the cost of a merge scales with the smaller partition.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, windows), (_, _, other_max_load, other_windows) = (
            heappop(partitions),
            heappop(partitions),
        )
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load)
        # Each side's most loaded windows pair with the other's empty ones, so only the least loaded need merging.
        to_merge = [
            heappop(other_windows)
            for _ in range(len(windows) + len(other_windows) - n_windows)
        ]
        for other_load, other_items in reversed(to_merge):
            load, items = heappop(windows)
            items += other_items
            other_windows.append((load + other_load, items))
            max_load = max(max_load, load + other_load)
        for window in other_windows:
            heappush(windows, window)
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return sorted(partitions[0][3], reverse=True) if partitions else []
