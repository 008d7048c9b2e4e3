"""Overlay: find the edges of noded rings that separate the interior from the exterior.

An *outline* is an unordered set of these edges, each with the interior on its left. Points in the
exterior are included as zero-length segments. Outlines can be overlaid again, so a union can be
computed in any number of stages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import (
    first_by_group,
    run_start_mask,
    make_struct_array,
    sum_by_group,
    unnest,
    vectorized,
)
from placeloom.functions.clipping import Tiles
from placeloom.functions.noding import (
    MAX_CHUNK_BYTES,
    TOLERANCE,
    find_candidate_pairs,
    node,
    assign_vertex_ids,
)
from placeloom.functions.segments import (
    PACKED_SEGMENTS,
    Segments,
    cross,
    gaps,
    expand_ranges_in_chunks,
)
from placeloom.schemas import POINT, columns

# Shapes per union batch. Batching drops the interior edges of overlapping shapes before most intersections are computed.
_FAN_IN = 8
# Overlay needs several times the working memory of other kernels, so it uses smaller chunks.
_OVERLAY_BYTES = MAX_CHUNK_BYTES // 4


def find_spanning_pairs(
    edges: Segments, points: np.ndarray, row: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each edge with the same-row points in its x range. Ties are broken as if points lay slightly further east."""
    order = np.lexsort((points.real, row))
    sorted_keys = (row + 1j * points.real)[order]
    x_bounds = np.sort([edges.start.real, edges.end.real], axis=0)
    for edge_idx, sorted_idx in expand_ranges_in_chunks(
        *np.searchsorted(sorted_keys, edges.row + 1j * x_bounds)
    ):
        yield edge_idx, order[sorted_idx]


def _compute_winding_numbers(
    edges: Segments, weight: np.ndarray, points: Segments, tiles: Tiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the winding numbers to the right of each edge and at each point, casting a ray from the south."""
    midpoints = (edges.start + edges.end) / 2
    probes = np.r_[midpoints, points.start]
    row = np.r_[edges.row, points.row]
    winding, _ = tiles.on_floor(edges, weight, probes, row)
    for edge_idx, probe_idx in find_spanning_pairs(edges, probes, row):
        is_below = (
            cross(
                edges.end[edge_idx] - edges.start[edge_idx],
                probes[probe_idx] - edges.start[edge_idx],
            )
            > 0
        ) & (edge_idx != probe_idx)
        np.add.at(winding, probe_idx[is_below], weight[edge_idx[is_below]])
    # Rounding can put the midpoint of a near-vertical downward edge on the edge's left side.
    is_left = (midpoints.real >= edges.end.real) & (edges.end.imag < edges.start.imag)
    return winding[: len(midpoints)] - is_left * weight, winding[len(midpoints) :]


def _extract_boundary_edges(
    edges: Segments, left_inside: np.ndarray, right_inside: np.ndarray
) -> Segments:
    return edges.turned(right_inside).take(left_inside != right_inside)


def _union(segments: Segments, tiles: Tiles) -> Segments:
    edges, weight = node(segments, tiles, directed=True)
    points = segments.take(segments.start == segments.end)
    points = points.take(points.first_drawn())
    right_winding, point_winding = _compute_winding_numbers(
        edges, weight, points, tiles
    )
    outline = _extract_boundary_edges(
        edges, right_winding + weight > 0, right_winding > 0
    )
    points = points.take(point_winding <= 0)
    is_isolated = np.ones(len(points.row), dtype=bool)
    candidates = Segments.together(
        points, outline.take(np.isin(outline.row, points.row))
    )
    for pair in find_candidate_pairs(candidates):
        point_idx, edge_idx = np.sort(pair, axis=0)
        touches = (
            gaps(
                candidates.start[point_idx],
                candidates.end[point_idx],
                candidates.start[edge_idx],
                candidates.end[edge_idx],
            )
            <= TOLERANCE
        )
        is_isolated[
            point_idx[
                touches
                & (point_idx < len(is_isolated))
                & (edge_idx >= len(is_isolated))
            ]
        ] = False
    return Segments.together(outline, points.take(is_isolated)).by_row()


@vectorized(PACKED_SEGMENTS)
def outline_of(shapes: pa.Array) -> pa.Array:
    """Return the outline of valid polygons with any ring orientation, or of a point encoded as zero-area polygons."""
    polygons, row = unnest(shapes)
    rings, polygon_idx = unnest(polygons)
    edges = Segments.of(rings)
    ring_origins = first_by_group(edges.row, edges.start, len(rings))[edges.row]
    is_ccw = (
        sum_by_group(
            edges.row,
            cross(edges.start - ring_origins, edges.end - ring_origins),
            len(rings),
        )
        > 0
    )
    oriented = edges.turned((is_ccw != run_start_mask(polygon_idx))[edges.row])
    return oriented.in_rows(row[polygon_idx[edges.row]], len(shapes)).packed()


@vectorized(PACKED_SEGMENTS, _OVERLAY_BYTES)
def united(outline_lists: pa.Array) -> pa.Array:
    """Return the union of each list of outlines as a single outline."""
    outlines, parent_row = unnest(outline_lists)
    segments = Segments.of(outlines)
    while np.any(exceeds_fan_in := np.bincount(parent_row)[parent_row] > _FAN_IN):
        is_batch_start = (
            np.arange(len(parent_row)) - np.searchsorted(parent_row, parent_row)
        ) % _FAN_IN == 0
        needs_union = exceeds_fan_in[segments.row]
        parent_row = parent_row[is_batch_start]
        segments = segments.in_rows(
            (np.cumsum(is_batch_start) - 1)[segments.row], len(parent_row)
        )
        segments = Segments.together(
            segments.take(~needs_union),
            _union(segments.take(needs_union), Tiles.uncut(len(parent_row))),
        )
    return _union(
        segments.in_rows(parent_row[segments.row], len(outline_lists)),
        Tiles.uncut(len(outline_lists)),
    ).packed()


@vectorized(PACKED_SEGMENTS, _OVERLAY_BYTES)
def united_in_tile(pieces: pa.Array, tiles: pa.Array, windings: pa.Array) -> pa.Array:
    """Compute the part of `united` within one tile, from the outlines clipped to that tile."""
    return _union(Segments.of(pieces), Tiles.of(tiles, windings)).packed()


@vectorized(columns(segments=PACKED_SEGMENTS, fault=POINT), _OVERLAY_BYTES)
def filled(lines: pa.Array, *tile_and_winding: pa.Array) -> pa.Array:
    """Return the outline of the area that closed lines enclose under the even-odd rule, optionally within one tile.

    `fault` is the smallest point in (x, y) order at which the lines cross, touch or overlap.
    """
    tiles = Tiles.of(*tile_and_winding) if tile_and_winding else Tiles.uncut(len(lines))
    edges, multiplicity = node(Segments.of(lines), tiles, directed=False)
    right_winding, _ = _compute_winding_numbers(
        edges, multiplicity, edges.take(slice(0)), tiles
    )
    endpoints = np.r_[edges.start, edges.end]
    row = np.tile(edges.row, 2)
    vertex_ids, first_idx = assign_vertex_ids(endpoints, row)
    # A vertex of a simple ring has two edges of multiplicity 1; on a tile border, it has one on each side.
    weighted_degree = np.bincount(vertex_ids, np.tile(multiplicity, 2) ** 2)
    fault_idx = first_idx[
        weighted_degree
        > np.where(tiles.border(endpoints[first_idx], row[first_idx]), 1, 2)
    ]
    fault_idx = fault_idx[run_start_mask(row[fault_idx])]
    fault_points = np.full(len(lines), complex(np.nan, np.nan))
    fault_points[row[fault_idx]] = endpoints[fault_idx]
    outline = _extract_boundary_edges(
        edges, (right_winding + multiplicity) % 2 == 1, right_winding % 2 == 1
    )
    return make_struct_array(
        segments=outline.packed(),
        fault=make_struct_array(x=fault_points.real, y=fault_points.imag),
    )
