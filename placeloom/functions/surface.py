"""Representative points (point on surface) that, unlike centroids, always lie on their geometry.

Each geometry type generates candidate points with a cost, and the lowest-cost candidate is selected.
Costs within a tolerance of the minimum tie, and ties are broken by smallest x, then y. Generation and
selection are separate so that an aggregation can select the point for a feature spanning many rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    expand_ranges,
    min_by_group,
    nest,
    positions,
    run_start_mask,
    make_struct_array,
    unnest,
    vectorized,
)
from placeloom.functions.planar import line_centroids, point_centroids
from placeloom.functions.segments import Segments, norm
from placeloom.schemas import DOUBLE, POINT, columns

PLANE_TOLERANCE = 1e-6
DEGREE_TOLERANCE = 1e-11

CANDIDATES = ArrayType(columns(cost=DOUBLE, x=DOUBLE, y=DOUBLE))


class _Offers(NamedTuple):
    row: np.ndarray
    cost: np.ndarray
    point: np.ndarray

    def tying(self, n_rows: int, tolerance: float) -> "_Offers":
        within_tolerance = (
            self.cost - min_by_group(self.row, self.cost, n_rows)[self.row] <= tolerance
        )
        return _Offers(*(column[within_tolerance] for column in self))

    def front_runners(self, n_rows: int, tolerance: float) -> pa.Array:
        row, cost, point = self.tying(n_rows, tolerance)
        return nest(
            make_struct_array(cost=cost, x=point.real, y=point.imag),
            np.bincount(row, minlength=n_rows),
        )

    def winners(self, n_rows: int) -> pa.Array:
        row, _, point = self.tying(n_rows, PLANE_TOLERANCE)
        order = np.lexsort((point, row))
        first = order[run_start_mask(row[order])]
        selected = np.full(n_rows, complex(np.nan, np.nan))
        selected[row[first]] = point[first]
        return make_struct_array(x=selected.real, y=selected.imag)


def _find_interior_intervals(edges: Segments, scan_y: np.ndarray) -> Segments:
    """Return the horizontal scan-line intervals inside the outlines, given a scan-line y for each edge."""
    is_crossed = (edges.start.imag > scan_y) != (edges.end.imag > scan_y)
    edges = edges.take(is_crossed)
    scan_y = scan_y[is_crossed]
    # Interpolate from the lower endpoint so the result is bit-identical for either ring orientation.
    lower_end = np.where(edges.start.imag > scan_y, edges.end, edges.start)
    delta = edges.end - edges.start
    x = lower_end.real + (scan_y - lower_end.imag) * delta.real / delta.imag
    order = np.lexsort((x, scan_y, edges.row))
    crossings = (x + 1j * scan_y)[order]
    return Segments(
        crossings[0::2], crossings[1::2], edges.row[order][0::2], edges.n_rows
    )


def _find_polygon_candidates(shapes: pa.Array) -> _Offers:
    """Return the midpoints of each polygon's interior scan-line intervals, with negative width as the cost.

    The scan line runs halfway between the vertices just below and above mid-height, so it never
    touches a vertex.
    """
    polygons, row = unnest(shapes)
    edges, n = Segments.of(polygons), len(polygons)
    y = edges.start.imag
    above = (
        y
        > ((min_by_group(edges.row, y, n) - min_by_group(edges.row, -y, n)) / 2)[
            edges.row
        ]
    )
    scan_y = (
        min_by_group(edges.row[above], y[above], n)
        - min_by_group(edges.row[~above], -y[~above], n)
    ) / 2
    intervals = _find_interior_intervals(edges, scan_y[edges.row])
    return _Offers(
        row[intervals.row],
        (intervals.start - intervals.end).real,
        (intervals.start + intervals.end) * 0.5,
    )


@vectorized(POINT)
def on_polygons(shapes: pa.Array) -> pa.Array:
    """Return the midpoint of the widest interior scan-line interval."""
    return _find_polygon_candidates(shapes).winners(len(shapes))


def _nearest_vertex(line_lists: pa.Array, centroid_segments: Segments) -> pa.Array:
    lines, row_of_line = unnest(line_lists)
    points, line = unnest(lines)
    row = row_of_line[line]
    is_first = run_start_mask(line)
    is_interior = ~is_first & ~np.roll(is_first, -1)
    is_candidate = (
        is_interior
        | (np.bincount(row[is_interior], minlength=len(line_lists)) == 0)[row]
    )
    row, point, (_, centres) = (
        row[is_candidate],
        positions(points)[is_candidate],
        line_centroids(centroid_segments),
    )
    return _Offers(row, norm(point - centres[row]), point).winners(len(line_lists))


@vectorized(POINT)
def on_lines(line_lists: pa.Array) -> pa.Array:
    """Return the interior vertex nearest the centroid, falling back to the nearest endpoint."""
    return _nearest_vertex(line_lists, Segments.of(line_lists))


@vectorized(POINT)
def on_network(line_lists: pa.Array) -> pa.Array:
    """Like `on_lines`, but deduplicate segments before computing the centroid."""
    segments = Segments.of(line_lists)
    return _nearest_vertex(line_lists, segments.take(segments.first_drawn()))


@vectorized(POINT)
def among_points(point_lists: pa.Array) -> pa.Array:
    """Return the point nearest the centroid of each point list."""
    points, row = unnest(point_lists)
    point = positions(points)
    _, centres = point_centroids(point, row, len(point_lists))
    return _Offers(row, norm(point - centres[row]), point).winners(len(point_lists))


@vectorized(CANDIDATES)
def polygon_candidates(shapes: pa.Array, tolerance: float) -> pa.Array:
    """Return the interval midpoints within `tolerance` of each row's minimum cost, for later aggregation."""
    return _find_polygon_candidates(shapes).front_runners(len(shapes), tolerance)


@vectorized(CANDIDATES)
def vertex_candidates(
    point_lists: pa.Array, centres: pa.Array, tolerance: float
) -> pa.Array:
    """Return each row's points nearest its feature's centre, within `tolerance`, for later aggregation."""
    points, row = unnest(point_lists)
    point = positions(points)
    return _Offers(row, norm(point - positions(centres)[row]), point).front_runners(
        len(point_lists), tolerance
    )


def add_hatch_lines(edges: Segments, spacing: float) -> Segments:
    """Add horizontal hatch lines to an outline so that every interior point is within `spacing` of a segment."""
    low, high = np.sort(
        np.floor(np.array([edges.start.imag, edges.end.imag]) / spacing).astype(
            np.int64
        ),
        axis=0,
    )
    edge_idx, level = expand_ranges(low, high + 2)
    lines = _find_interior_intervals(edges.take(edge_idx), level * spacing)
    combined = Segments(
        np.r_[edges.start, lines.start],
        np.r_[edges.end, lines.end],
        np.r_[edges.row, lines.row],
        edges.n_rows,
    )
    return combined.take(np.argsort(combined.row, kind="stable"))
