"""Encoders and decoders for 2D well-known binary (WKB), the interchange format of spatial databases and GIS tools.

Encoding is little-endian. Decoding accepts either byte order. Both preserve nulls.
"""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import BinaryType

from placeloom.functions.arrays import (
    fields,
    nest,
    sizes,
    make_struct_array,
    vectorized,
)
from placeloom.schemas import GEOMETRY, LINE, POINT, POLYGONS

# Geometry type codes of the OGC simple features standard.
WKB_POINT = 1
WKB_LINESTRING = 2
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
WKB_MULTIPOINT = 4
WKB_MULTILINESTRING = 5
WKB_COLLECTION = 7
# Extended WKB (EWKB) sets this bit in the type code when an SRID follows.
EWKB_HAS_SRID = 0x20000000

_SINGLE_TYPES = (WKB_POINT, WKB_LINESTRING, WKB_POLYGON)
_MULTI_TYPES = (WKB_MULTIPOINT, WKB_MULTILINESTRING, WKB_MULTIPOLYGON)


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    width = matrix.shape[1] * matrix.itemsize
    fixed_binary = pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return fixed_binary.cast(pa.binary())


def _coordinates(points: pa.Array) -> pa.Array:
    return _matrix_to_binary(np.column_stack(fields(points)).astype("<f8"))


def _encode_length_prefixed(lists: pa.Array, encoded_items: pa.Array) -> pa.Array:
    """Encode each list as its length followed by its encoded items."""
    counts = sizes(lists)
    items = pc.binary_join(nest(encoded_items, counts), b"")
    return pc.binary_join_element_wise(
        _matrix_to_binary(counts.astype("<u4")[:, None]), items, b""
    )


def _prepend_header(type_code: int, source: pa.Array, bodies: pa.Array) -> pa.Array:
    encoded = pc.binary_join_element_wise(struct.pack("<BI", 1, type_code), bodies, b"")
    return pc.if_else(source.is_valid(), encoded, None)


def _encode_paths(lines: pa.Array) -> pa.Array:
    return _encode_length_prefixed(lines, _coordinates(lines.flatten()))


@vectorized(BinaryType())
def point_to_wkb(points: pa.Array) -> pa.Array:
    return _prepend_header(WKB_POINT, points, _coordinates(points))


@vectorized(BinaryType())
def line_to_wkb(lines: pa.Array) -> pa.Array:
    return _prepend_header(WKB_LINESTRING, lines, _encode_paths(lines))


@vectorized(BinaryType())
def polygons_to_wkb(shapes: pa.Array) -> pa.Array:
    """Encode a single polygon as a WKB Polygon and multiple polygons as a MultiPolygon."""
    polygons = shapes.flatten()
    encoded = _prepend_header(
        WKB_POLYGON,
        polygons,
        _encode_length_prefixed(polygons, _encode_paths(polygons.flatten())),
    )
    single = pc.binary_join(nest(encoded, sizes(shapes)), b"")
    return pc.if_else(
        sizes(shapes) == 1,
        single,
        _prepend_header(
            WKB_MULTIPOLYGON, shapes, _encode_length_prefixed(shapes, encoded)
        ),
    )


@vectorized(BinaryType())
def geometry_to_ewkb(geometries: pa.Array) -> pa.Array:
    """Encode an assembled geometry and its SRID as EWKB, using the simplest type that holds all its parts."""
    points, lines, shapes, srids = geometries.flatten()
    flat_points = points.flatten()
    paths = lines.flatten()
    polygons = shapes.flatten()
    encoded = (
        _prepend_header(WKB_POINT, flat_points, _coordinates(flat_points)),
        _prepend_header(WKB_LINESTRING, paths, _encode_paths(paths)),
        _prepend_header(
            WKB_POLYGON,
            polygons,
            _encode_length_prefixed(polygons, _encode_paths(polygons.flatten())),
        ),
    )
    counts = np.array([sizes(points), sizes(lines), sizes(shapes)])
    parts = pc.binary_join_element_wise(
        *(pc.binary_join(nest(*pair), b"") for pair in zip(encoded, counts)), b""
    )
    n_parts = counts.sum(axis=0)
    dominant_type = counts.argmax(axis=0)
    type_codes = np.select(
        [n_parts == 1, np.count_nonzero(counts, axis=0) == 1],
        [np.take(_SINGLE_TYPES, dominant_type), np.take(_MULTI_TYPES, dominant_type)],
        WKB_COLLECTION,
    )
    headers = _matrix_to_binary(
        np.column_stack([type_codes | EWKB_HAS_SRID, srids.fill_null(0)]).astype("<u4")
    )
    multipart = pc.binary_join_element_wise(
        _matrix_to_binary(n_parts.astype("<u4")[:, None]), parts, b""
    )
    bodies = pc.if_else(
        n_parts == 1,
        pc.binary_replace_slice(parts, 0, struct.calcsize("<BI"), b""),
        multipart,
    )
    return pc.if_else(
        geometries.is_valid(),
        pc.binary_join_element_wise(b"\1", headers, bodies, b""),
        None,
    )


class _Decoder:
    """Sequential WKB reader that accumulates coordinates and part sizes across values."""

    def __init__(self):
        self._coordinates = [np.empty(0)]
        self.path_sizes, self.polygon_sizes = [], []

    def open(self, value: bytes, *expected: int) -> int:
        self._value, self._at, self.srid = value, 0, 0
        return self.header(*expected)

    def header(self, *expected: int) -> int:
        self._order = "<" if self._value[self._at] else ">"
        self._at += 1
        type_code = self.count()
        if type_code & EWKB_HAS_SRID:
            type_code, self.srid = type_code ^ EWKB_HAS_SRID, self.count()
        if type_code not in expected:
            raise ValueError(
                f"well-known binary of type {type_code} where one of {expected} was expected"
            )
        return type_code

    def count(self) -> int:
        self._at += 4
        return struct.unpack_from(self._order + "I", self._value, self._at - 4)[0]

    def path(self, n_points: int) -> None:
        self._coordinates.append(
            np.frombuffer(self._value, self._order + "f8", 2 * n_points, self._at)
        )
        self._at += 16 * n_points
        self.path_sizes.append(n_points)

    def polygon(self) -> None:
        self.polygon_sizes.append(self.count())
        for _ in range(self.polygon_sizes[-1]):
            self.path(self.count())

    def points(self) -> pa.Array:
        coords = np.concatenate(self._coordinates)
        return make_struct_array(x=coords[0::2], y=coords[1::2])


def _restore_nulls(values: pa.Array, decoded: pa.Array) -> pa.Array:
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    return decoded.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))


@vectorized(POINT)
def point_from_wkb(values: pa.Array) -> pa.Array:
    decoder = _Decoder()
    for value in values.drop_null().to_pylist():
        decoder.open(value, WKB_POINT)
        decoder.path(1)
    return _restore_nulls(values, decoder.points())


@vectorized(LINE)
def line_from_wkb(values: pa.Array) -> pa.Array:
    decoder = _Decoder()
    for value in values.drop_null().to_pylist():
        decoder.open(value, WKB_LINESTRING)
        decoder.path(decoder.count())
    return _restore_nulls(values, nest(decoder.points(), decoder.path_sizes))


@vectorized(POLYGONS)
def polygons_from_wkb(values: pa.Array) -> pa.Array:
    decoder, shape_sizes = _Decoder(), []
    for value in values.drop_null().to_pylist():
        is_multipolygon = (
            decoder.open(value, WKB_POLYGON, WKB_MULTIPOLYGON) == WKB_MULTIPOLYGON
        )
        shape_sizes.append(decoder.count() if is_multipolygon else 1)
        for _ in range(shape_sizes[-1]):
            if is_multipolygon:
                decoder.header(WKB_POLYGON)
            decoder.polygon()
    polygons = nest(nest(decoder.points(), decoder.path_sizes), decoder.polygon_sizes)
    return _restore_nulls(values, nest(polygons, shape_sizes))


@vectorized(GEOMETRY)
def geometry_from_ewkb(values: pa.Array) -> pa.Array:
    """Decode EWKB of any geometry type into points, lines and polygons. `srid` defaults to 0 if absent."""
    decoder = _Decoder()
    all_types = (*_SINGLE_TYPES, *_MULTI_TYPES, WKB_COLLECTION)
    parts, path_types, srids = [], [], []

    def read_geometry(type_code: int) -> None:
        if type_code not in _SINGLE_TYPES:
            for _ in range(decoder.count()):
                read_geometry(decoder.header(*all_types))
            return
        if type_code == WKB_POLYGON:
            decoder.polygon()
        else:
            decoder.path(1 if type_code == WKB_POINT else decoder.count())
        parts.append((len(srids), type_code))
        path_types.extend([type_code] * (len(decoder.path_sizes) - len(path_types)))

    for value in values.drop_null().to_pylist():
        read_geometry(decoder.open(value, *all_types))
        srids.append(decoder.srid)
    row, part_type = np.array(parts, np.int64).reshape(-1, 2).T
    paths = nest(decoder.points(), decoder.path_sizes)
    points, lines, rings = (
        paths.filter(np.array(path_types) == type_code) for type_code in _SINGLE_TYPES
    )
    field_arrays = [
        nest(items, np.bincount(row[part_type == type_code], minlength=len(srids)))
        for type_code, items in zip(
            _SINGLE_TYPES, (points.flatten(), lines, nest(rings, decoder.polygon_sizes))
        )
    ]
    return _restore_nulls(
        values,
        pa.StructArray.from_arrays(
            [*field_arrays, pa.array(srids, pa.int32())], GEOMETRY.names
        ),
    )
