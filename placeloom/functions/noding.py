"""Noding: split each row's segments wherever they cross or touch, until they meet only at endpoints.

An intersection is rarely representable in double precision, and rounding it shifts both segments
slightly. So vertices within `TOLERANCE` of each other are snapped together, a vertex that close to
a segment splits it, and rows are reprocessed until nothing changes. The result is a planar graph
regardless of rounding.
"""

from collections.abc import Iterator

import numpy as np

from placeloom.functions.arrays import expand_ranges, run_start_mask, sum_by_group
from placeloom.functions.chains import unite
from placeloom.functions.clipping import Tiles
from placeloom.functions.segments import (
    Segments,
    cross,
    dot,
    expand_ranges_in_chunks,
    norm,
)

TOLERANCE = 1e-6
# Noding needs about 30 times the memory of the packed segments, so limit the input size per chunk.
MAX_CHUNK_BYTES = 1 << 20

_MAX_PASSES = 50


def find_candidate_pairs(segments: Segments) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-row segment pairs whose bounding boxes are within tolerance, sweeping along x in bands of y."""
    (min_x, max_x), (min_y, max_y) = (
        (np.minimum(a, b), np.maximum(a, b) + TOLERANCE)
        for a, b in (
            (segments.start.real, segments.end.real),
            (segments.start.imag, segments.end.imag),
        )
    )
    extent_sums = sum_by_group(
        segments.row, np.maximum(max_x - min_x, max_y - min_y), segments.n_rows
    )
    band_height = (
        2 * extent_sums[segments.row] / np.bincount(segments.row)[segments.row]
    )
    min_band, max_band = (
        np.floor(y / band_height).astype(np.int64) for y in (min_y, max_y)
    )
    seg_idx, band = expand_ranges(min_band, max_band + 1)
    order = np.lexsort((min_x[seg_idx], band, segments.row[seg_idx]))
    seg_idx, band = seg_idx[order], band[order]
    group_id = np.cumsum(run_start_mask(segments.row[seg_idx], band))
    stop_idx = np.searchsorted(
        group_id + 1j * min_x[seg_idx], group_id + 1j * max_x[seg_idx], "right"
    )
    for first, second in expand_ranges_in_chunks(np.arange(len(seg_idx)) + 1, stop_idx):
        a, b = seg_idx[first], seg_idx[second]
        is_candidate = (
            (min_y[a] <= max_y[b])
            & (min_y[b] <= max_y[a])
            & (np.maximum(min_band[a], min_band[b]) == band[first])
        )
        yield a[is_candidate], b[is_candidate]


def assign_vertex_ids(
    points: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign IDs to distinct points in (row, x, y) order. Return each point's ID and each ID's first point index."""
    order = np.lexsort((points, row))
    is_new = run_start_mask(row[order], points[order])
    vertex_ids = np.empty(len(order), dtype=np.int64)
    vertex_ids[order] = np.cumsum(is_new) - 1
    return vertex_ids, order[is_new]


def node(
    segments: Segments, tiles: Tiles, directed: bool
) -> tuple[Segments, np.ndarray]:
    """Return the edges of the planar graph and the number of input segments along each.

    Each edge starts at its smaller endpoint in (x, y) order. If `directed`, segments in the opposite
    direction count negatively, and edges with a net count of zero are dropped. Zero-length segments
    are always dropped.
    """
    (segments, weight), noded_parts, weights = (
        _merge_duplicate_segments(
            segments, np.ones(len(segments.row), dtype=np.int64), directed
        ),
        [],
        [],
    )
    for _ in range(_MAX_PASSES):
        n, (split_idx, split_points) = len(segments.row), _cuts(segments, tiles)
        seg_idx = np.r_[np.arange(n), np.arange(n), split_idx]
        points = np.r_[segments.start, segments.end, split_points]
        snapped = _snap_points(points, segments.row[seg_idx], 2 * n, tiles)
        is_changed = np.isin(
            segments.row, segments.row[np.r_[split_idx, seg_idx[snapped != points]]]
        )
        noded_parts.append(segments.take(~is_changed))
        weights.append(weight[~is_changed])
        if not is_changed.any():
            edges = Segments.together(*noded_parts)
            order = np.argsort(edges.row, kind="stable")
            return edges.take(order), np.concatenate(weights)[order]
        projection = np.r_[
            np.repeat([-np.inf, np.inf], n),
            dot(
                split_points - segments.start[split_idx],
                (segments.end - segments.start)[split_idx],
            ),
        ]
        order = np.flatnonzero(is_changed[seg_idx])
        order = order[np.lexsort((projection[order], seg_idx[order]))]
        seg_idx, snapped = seg_idx[order], snapped[order]
        end_idx = np.flatnonzero(~run_start_mask(seg_idx))
        subsegments = Segments(
            snapped[end_idx - 1],
            snapped[end_idx],
            segments.row[seg_idx[end_idx]],
            segments.n_rows,
        )
        segments, weight = _merge_duplicate_segments(
            subsegments, weight[seg_idx[end_idx]], directed
        )
    raise ArithmeticError(
        f"segments near {segments.start[0]} still cross after {_MAX_PASSES} passes of noding"
    )


def _merge_duplicate_segments(
    segments: Segments, weight: np.ndarray, directed: bool
) -> tuple[Segments, np.ndarray]:
    low = np.minimum(segments.start, segments.end)
    high = np.maximum(segments.start, segments.end)
    signed_weight = np.where(directed & (low != segments.start), -weight, weight) * (
        low != high
    )
    order = np.lexsort((high, low, segments.row))
    group_starts = np.flatnonzero(
        run_start_mask(segments.row[order], low[order], high[order])
    )
    total = np.add.reduceat(signed_weight[order], group_starts)
    return (
        Segments(low, high, segments.row, segments.n_rows).take(
            order[group_starts[total != 0]]
        ),
        total[total != 0],
    )


def _cuts(segments: Segments, tiles: Tiles) -> tuple[np.ndarray, np.ndarray]:
    """Return segment indices and split points: touching endpoints of other segments, or else proper intersections."""
    split_indices = [np.empty(0, dtype=np.int64)]
    split_points = [np.empty(0, dtype=complex)]
    directions = segments.end - segments.start
    lengths = norm(segments.end - segments.start)
    endpoints = [
        (endpoint, tiles.border(endpoint, segments.row) == 0)
        for endpoint in (segments.start, segments.end)
    ]
    for a, b in find_candidate_pairs(segments):
        is_crossing = np.ones(len(a), dtype=bool)
        for target, other in ((a, b), (b, a)):
            sides = [
                cross(directions[target], endpoint[other] - segments.start[target])
                for endpoint, _ in endpoints
            ]
            is_crossing &= sides[0] * sides[1] < 0
            for (endpoint, can_split), side in zip(endpoints, sides):
                pair_idx = np.flatnonzero(
                    (np.abs(side) <= TOLERANCE * lengths[target]) & can_split[other]
                )
                seg_idx = target[pair_idx]
                point = endpoint[other[pair_idx]]
                is_between = (
                    np.maximum(
                        norm(point - segments.start[seg_idx]),
                        norm(point - segments.end[seg_idx]),
                    )
                    < lengths[seg_idx]
                )
                is_crossing[pair_idx[is_between]] = False
                split_indices.append(seg_idx[is_between])
                split_points.append(point[is_between])
        a, b, start_side, end_side = (values[is_crossing] for values in (a, b, *sides))
        split_indices += [a, b]
        split_points += 2 * [
            segments.start[a] + start_side / (start_side - end_side) * directions[a]
        ]
    return np.concatenate(split_indices), np.concatenate(split_points)


def _snap_points(
    points: np.ndarray, row: np.ndarray, n_endpoints: int, tiles: Tiles
) -> np.ndarray:
    """Snap nearby points to the smallest of them, preferring the first `n_endpoints` over computed intersections.

    Points on a tile border move only along that border, so the adjacent tile snaps them identically.
    """
    vertex_ids, first_idx = assign_vertex_ids(points, row)
    priority_order = np.argsort(first_idx >= n_endpoints, kind="stable")
    vertices = points[first_idx[priority_order]]
    row = row[first_idx[priority_order]]
    root = np.arange(len(vertices))
    for a, b in find_candidate_pairs(
        Segments(
            vertices,
            vertices,
            3 * row + tiles.border(vertices, row),
            3 * len(tiles.size),
        )
    ):
        is_near = norm(vertices[a] - vertices[b]) <= TOLERANCE
        root = unite(root, a[is_near], b[is_near])
    return vertices[root[np.argsort(priority_order)[vertex_ids]]]
