"""Planar bounds, lengths, areas and centroids.

A *mass* is a weighted centroid, struct<weight, x, y>: a geometry's point count, length or area, and
its centroid. Sums are computed relative to the geometry's first vertex to preserve precision for
small shapes far from the origin.
"""

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import (
    first_by_group,
    positions,
    run_start_mask,
    make_struct_array,
    sum_by_group,
    unnest,
    vectorized,
)
from placeloom.functions.segments import Segments, cross, norm
from placeloom.functions.sql import named_struct
from placeloom.schemas import DOUBLE, columns

WEIGHTED_CENTROID = columns(weight=DOUBLE, x=DOUBLE, y=DOUBLE)


def vertices(polygons: str) -> str:
    return f"flatten(flatten({polygons}))"


def point_to_polygons(point: str) -> str:
    """Encode a point as zero-area polygons so that it can share a column with footprints."""
    return f"array(array(array({point}, {point})))"


def bounds(points: str) -> str:
    return named_struct(
        min_x=f"array_min({points}.x)",
        min_y=f"array_min({points}.y)",
        max_x=f"array_max({points}.x)",
        max_y=f"array_max({points}.y)",
    )


def box_within(inner: str, outer: str) -> str:
    return " AND ".join(
        f"{inner}.min_{axis} >= {outer}.min_{axis} AND {inner}.max_{axis} <= {outer}.max_{axis}"
        for axis in "xy"
    )


def _centroids_from_moments(
    origins: np.ndarray, moments: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    divisors = np.where(weights == 0, np.nan, weights)
    return origins + (moments.real / divisors + 1j * (moments.imag / divisors))


def point_centroids(
    points: np.ndarray, row: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    origins = first_by_group(row, points, n_rows)
    counts = sum_by_group(row, np.ones(len(row)), n_rows)
    return counts, _centroids_from_moments(
        origins, sum_by_group(row, points - origins[row], n_rows), counts
    )


def line_centroids(segments: Segments) -> tuple[np.ndarray, np.ndarray]:
    origins = first_by_group(segments.row, segments.start, segments.n_rows)
    segment_lengths = norm(segments.end - segments.start)
    lengths = sum_by_group(segments.row, segment_lengths, segments.n_rows)
    moments = sum_by_group(
        segments.row,
        segment_lengths
        * (
            segments.start
            - origins[segments.row]
            + (segments.end - origins[segments.row])
        ),
        segments.n_rows,
    )
    return lengths, _centroids_from_moments(origins, moments, 2 * lengths)


def _to_weighted_centroids(weights: np.ndarray, centroids: np.ndarray) -> pa.Array:
    return make_struct_array(weight=weights, x=centroids.real, y=centroids.imag)


@vectorized(WEIGHTED_CENTROID)
def point_mass(point_lists: pa.Array) -> pa.Array:
    """Return the number of points and their centroid."""
    points, row = unnest(point_lists)
    return _to_weighted_centroids(
        *point_centroids(positions(points), row, len(point_lists))
    )


@vectorized(WEIGHTED_CENTROID)
def line_mass(lines: pa.Array) -> pa.Array:
    """Return the total length and the length-weighted centroid."""
    return _to_weighted_centroids(*line_centroids(Segments.of(lines)))


@vectorized(WEIGHTED_CENTROID)
def area_mass(shapes: pa.Array) -> pa.Array:
    """Return the area (shells minus holes) and the area-weighted centroid. Rings may have either orientation."""
    polygons, row_of_polygon = unnest(shapes)
    rings, polygon_idx = unnest(polygons)
    edges = Segments.of(rings)
    row = row_of_polygon[polygon_idx]
    ring_origins = first_by_group(edges.row, edges.start, len(rings))
    start = edges.start - ring_origins[edges.row]
    end = edges.end - ring_origins[edges.row]
    cross_products = cross(start, end)
    double_areas = sum_by_group(edges.row, cross_products, len(rings))
    moments = sum_by_group(edges.row, cross_products * (start + end), len(rings))
    sign = np.sign(double_areas) * np.where(run_start_mask(polygon_idx), 1, -1)
    origins = first_by_group(row, ring_origins, len(shapes))
    areas = sum_by_group(row, sign * double_areas, len(shapes)) / 2
    moments = sum_by_group(
        row,
        sign * (moments + 3 * double_areas * (ring_origins - origins[row])),
        len(shapes),
    )
    return _to_weighted_centroids(
        areas, _centroids_from_moments(origins, moments, 6 * areas)
    )
