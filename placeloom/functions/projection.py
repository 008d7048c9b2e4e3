"""Conversion between WGS84 degrees and Web Mercator coordinates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    fields,
    offsets,
    sizes,
    make_struct_array,
    vectorized,
)
from placeloom.functions.sql import named_struct
from placeloom.schemas import GEOMETRY, LINE, POLYGONS

EARTH_RADIUS = 6378137


def plane_x(lon: str) -> str:
    return f"({EARTH_RADIUS} * radians({lon}))"


def plane_y(lat: str) -> str:
    return f"({EARTH_RADIUS} * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def longitude(x: str) -> str:
    return f"degrees({x} / {EARTH_RADIUS})"


def latitude(y: str) -> str:
    return f"degrees(2 * atan(exp({y} / {EARTH_RADIUS})) - pi() / 2)"


def plane_point(lon: str = "lon", lat: str = "lat") -> str:
    return named_struct(x=plane_x(lon), y=plane_y(lat))


def lon_lat(x: str = "x", y: str = "y") -> tuple[str, str]:
    """Return SQL expressions for the `lon` and `lat` columns of a Web Mercator point."""
    return f"{longitude(x)} AS lon", f"{latitude(y)} AS lat"


def _transform_coordinates(
    geometry: pa.Array, convert: Callable[[np.ndarray, np.ndarray], tuple]
) -> pa.Array:
    if pa.types.is_list(geometry.type):
        items = _transform_coordinates(geometry.flatten(), convert)
        return pa.ListArray.from_arrays(
            offsets(sizes(geometry)), items, mask=geometry.is_null()
        )
    return pa.StructArray.from_arrays(
        convert(*fields(geometry)), ["x", "y"], mask=geometry.is_null()
    )


def _to_degrees(geometry: pa.Array) -> pa.Array:
    return _transform_coordinates(
        geometry,
        lambda x, y: (
            np.degrees(x / EARTH_RADIUS),
            np.degrees(2 * np.arctan(np.exp(y / EARTH_RADIUS)) - np.pi / 2),
        ),
    )


def to_plane(geometry: pa.Array) -> pa.Array:
    """Project points, nested to any depth, from WGS84 degrees to Web Mercator."""
    return _transform_coordinates(
        geometry,
        lambda lon, lat: (
            EARTH_RADIUS * np.radians(lon),
            EARTH_RADIUS * np.arcsinh(np.tan(np.radians(lat))),
        ),
    )


points_in_degrees = vectorized(LINE)(_to_degrees)
lines_in_degrees = vectorized(ArrayType(LINE))(_to_degrees)
polygons_in_degrees = vectorized(POLYGONS)(_to_degrees)


@vectorized(GEOMETRY[:3])
def geometry_in_plane(geometries: pa.Array) -> pa.Array:
    """Project the points, lines and polygons of a fully built geometry to Web Mercator."""
    points, lines, polygons, _ = geometries.flatten()
    return make_struct_array(
        points=to_plane(points), lines=to_plane(lines), polygons=to_plane(polygons)
    )
