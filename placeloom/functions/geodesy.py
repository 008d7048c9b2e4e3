"""Geodesic lengths and areas on the WGS84 ellipsoid, for imported and output geometries.

A geodesic maps to a great circle on an auxiliary sphere, on which its length, its longitude and
the area below it are smooth integrals (Karney, "Algorithms for geodesics", 2013). They are evaluated
by Gauss-Legendre quadrature for all edges of an Arrow batch at once. Results are approximate only
for edges between nearly antipodal points (longer than 19,900 km).
"""

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import (
    run_start_mask,
    make_struct_array,
    sum_by_group,
    unnest,
    vectorized,
)
from placeloom.functions.projection import EARTH_RADIUS, to_plane
from placeloom.functions.segments import Segments
from placeloom.schemas import DEGREES_SRID, DOUBLE, columns

# The WGS84 ellipsoid.
FLATTENING = 1 / 298.257223563
POLAR_RADIUS = EARTH_RADIUS * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

_QUADRATURE_POINTS = 8
_MAX_ITERATIONS = 60


def _zone_area(sin_latitude: np.ndarray | float) -> np.ndarray:
    """Return the area between the equator and a parallel, per radian of longitude."""
    e = np.sqrt(ECCENTRICITY_SQUARED)
    return (
        POLAR_RADIUS**2
        / 2
        * (
            sin_latitude / (1 - (e * sin_latitude) ** 2)
            + np.arctanh(e * sin_latitude) / e
        )
    )


class _Geodesics:
    """Geodesics between the endpoints of projected segments."""

    def __init__(self, legs: Segments):
        nodes, weights = np.polynomial.legendre.leggauss(_QUADRATURE_POINTS)
        self._nodes = (nodes + 1) / 2
        self._weights = weights / 2
        self._beta1, self._beta2 = (
            np.arctan((1 - FLATTENING) * np.sinh(end.imag / EARTH_RADIUS))
            for end in (legs.start, legs.end)
        )
        delta_lon = (legs.end - legs.start).real / EARTH_RADIUS
        self.sweep = delta_lon - 2 * np.pi * np.rint(delta_lon / (2 * np.pi))
        omega = self.sweep / np.sqrt(
            1 - ECCENTRICITY_SQUARED * np.cos((self._beta1 + self._beta2) / 2) ** 2
        )
        for _ in range(_MAX_ITERATIONS):
            self._trace(np.clip(omega, -np.pi, np.pi))
            lon_correction = self._integral(ECCENTRICITY_SQUARED / (1 + self._scale))
            omega = self.sweep + self._sin_alpha0 * lon_correction
            if np.all(np.abs(omega - self._omega) <= 1e-15 * np.abs(omega)):
                break

    def _trace(self, omega: np.ndarray) -> None:
        """Sample the great circles that span the longitude differences `omega` on the auxiliary sphere."""
        sin1 = np.sin(self._beta1)
        cos1 = np.cos(self._beta1)
        sin2 = np.sin(self._beta2)
        cos2 = np.cos(self._beta2)
        east = cos2 * np.sin(omega)
        north = (
            np.sin(self._beta2 - self._beta1) + 2 * sin1 * cos2 * np.sin(omega / 2) ** 2
        )
        azimuth = np.arctan2(east, north)
        self._omega = omega
        self._arc = np.arctan2(
            np.hypot(east, north), sin1 * sin2 + cos1 * cos2 * np.cos(omega)
        )
        self._sin_alpha0 = np.sin(azimuth) * cos1
        sample_arcs = self._arc[:, None] * self._nodes
        self._sin_beta = sin1[:, None] * np.cos(sample_arcs) + (cos1 * np.cos(azimuth))[
            :, None
        ] * np.sin(sample_arcs)
        self._scale = np.sqrt(1 - ECCENTRICITY_SQUARED * (1 - self._sin_beta**2))

    def _integral(self, samples: np.ndarray) -> np.ndarray:
        return self._arc * (samples * self._weights).sum(axis=1)

    def lengths(self) -> np.ndarray:
        return EARTH_RADIUS * self._integral(self._scale)

    def areas_to_equator(self) -> np.ndarray:
        """Return signed areas, computed as the closed-form spherical excess plus an ellipsoidal correction."""
        tan1 = np.tan(self._beta1 / 2)
        tan2 = np.tan(self._beta2 / 2)
        excess = 2 * np.arctan(
            np.tan(self._omega / 2) * (tan1 + tan2) / (1 + tan1 * tan2)
        )
        zone_area_diff = (
            _zone_area(self._sin_beta / self._scale) * self._scale
            - _zone_area(1.0) * self._sin_beta
        )
        correction = self._integral(
            zone_area_diff / np.maximum(1 - self._sin_beta**2, 1e-12)
        )
        return _zone_area(1.0) * excess + self._sin_alpha0 * correction


def _length(lines: pa.Array) -> pa.Array:
    """Return the geodesic length in metres of projected lines or packed segments, or 0 for null."""
    segments = Segments.of(lines)
    return pa.array(
        sum_by_group(segments.row, _Geodesics(segments).lengths(), segments.n_rows)
    )


def _area(shapes: pa.Array) -> pa.Array:
    """Return the geodesic area in square metres of projected polygons, excluding holes, or 0 for null."""
    polygons, row = unnest(shapes)
    rings, polygon_idx = unnest(polygons)
    edges = Segments.of(rings)
    geodesics = _Geodesics(edges)
    ring_areas = np.abs(
        sum_by_group(edges.row, geodesics.areas_to_equator(), len(rings))
    )
    encloses_pole = np.abs(sum_by_group(edges.row, geodesics.sweep, len(rings))) > np.pi
    ring_areas = np.where(
        encloses_pole, 2 * np.pi * _zone_area(1.0) - ring_areas, ring_areas
    )
    signed_areas = np.where(run_start_mask(polygon_idx), ring_areas, -ring_areas)
    return pa.array(
        np.maximum(sum_by_group(row[polygon_idx], signed_areas, len(shapes)), 0.0)
    )


geodesic_length = vectorized(DOUBLE)(_length)
geodesic_area = vectorized(DOUBLE)(_area)


@vectorized(columns(length_m=DOUBLE, area_m2=DOUBLE))
def measure_geometry(geometries: pa.Array) -> pa.Array:
    """Return the line length and polygon area of each output geometry. Coordinates must be in degrees."""
    _, lines, polygons, srids = geometries.flatten()
    if unsupported_srids := set(
        srids.filter(geometries.is_valid()).unique().to_pylist()
    ) - {DEGREES_SRID}:
        raise ValueError(
            f"only reference system {DEGREES_SRID} can be measured, not {unsupported_srids}"
        )
    return make_struct_array(
        length_m=_length(to_plane(lines)), area_m2=_area(to_plane(polygons))
    )
