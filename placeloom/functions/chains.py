"""Vectorized union-find and list ranking using pointer jumping."""

import numpy as np


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair in `a` and `b`. `root` maps each node to the smallest index in its set."""
    while np.any(root[a] != root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while np.any(root != root[root]):
            root = root[root]
    return root


def rank_chain_items(
    successor: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's chain head and rank, which is the count (or summed `weights`) of the preceding items.

    `successor` is -1 at the end of a chain. A cycle starts at its smallest index.
    """
    indices = np.arange(len(successor))
    has_successor = successor >= 0
    predecessor = indices.copy()
    predecessor[successor[has_successor]] = indices[has_successor]
    min_idx = np.where(predecessor == indices, -1, indices)
    jump = predecessor
    while np.any(min_idx[jump] < min_idx):
        min_idx = np.minimum(min_idx, min_idx[jump])
        jump = jump[jump]
    predecessor = np.where(min_idx == indices, indices, predecessor)
    rank = (
        np.ones(len(indices), dtype=np.int64)
        if weights is None
        else weights[predecessor]
    )
    rank[predecessor == indices] = 0
    while np.any(predecessor != predecessor[predecessor]):
        rank = rank + rank[predecessor]
        predecessor = predecessor[predecessor]
    return predecessor, rank
