"""Binary tree that recursively partitions points, traversed level by level for a batch of queries."""

from collections.abc import Callable

import numpy as np

from placeloom.functions.arrays import run_start_mask

_PAIRS_PER_BATCH = 1 << 16


def traverse_tree(
    points: np.ndarray,
    compute_bounds: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
    ],
    n_queries: int,
    visit: Callable[..., np.ndarray],
) -> None:
    """Build a tree over `points` and, for each query, visit the root and both children of every expanded node.

    `compute_bounds` takes the point indices sorted by node, each point's node id and each node's start
    offset, and returns arrays describing one level's nodes. `visit` takes query indices paired with
    node bounds and returns a mask of the pairs to expand. Each leaf holds one point.
    """
    n = len(points)
    order = np.arange(len(points))
    levels = []
    for depth in range((n - 1).bit_length() + 1):
        slots = (np.arange(n) << depth) // n
        node_ids = np.cumsum(run_start_mask(slots)) - 1
        node_starts = np.flatnonzero(run_start_mask(slots))
        spread = np.maximum.reduceat(points[order], node_starts) - np.minimum.reduceat(
            points[order], node_starts
        )
        order = order[
            np.lexsort((points[order, spread.argmax(axis=1)[node_ids]], node_ids))
        ]
        slot_to_node = np.full(1 << depth, -1)
        slot_to_node[slots] = node_ids
        levels.append((slot_to_node, compute_bounds(order, node_ids, node_starts)))

    stack = [(0, np.arange(n_queries), np.zeros(n_queries, dtype=np.int64))]
    while stack:
        depth, query_idx, slots = stack.pop()
        slot_to_node, bounds = levels[depth]
        query_idx, slots = (
            values[slot_to_node[slots] >= 0] for values in (query_idx, slots)
        )
        should_expand = visit(
            query_idx, *(bound[slot_to_node[slots]] for bound in bounds)
        ) & (depth + 1 < len(levels))
        query_idx, slots = (
            np.repeat(query_idx[should_expand], 2),
            (2 * slots[should_expand, None] + [0, 1]).ravel(),
        )
        for i in range(0, len(query_idx), _PAIRS_PER_BATCH):
            stack.append(
                (
                    depth + 1,
                    query_idx[i : i + _PAIRS_PER_BATCH],
                    slots[i : i + _PAIRS_PER_BATCH],
                )
            )
