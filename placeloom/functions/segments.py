"""Line segments of a batch of geometries, and distances between geometries.

Segments are passed between Spark stages *packed*: as a single binary value with four doubles per
segment, which the JVM treats as opaque bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, BinaryType

from placeloom.functions.arrays import (
    expand_ranges,
    first_by_group,
    min_by_group,
    nest,
    offsets,
    positions,
    run_start_mask,
    sizes,
    make_struct_array,
    unnest,
    vectorized,
)
from placeloom.functions.ball_tree import traverse_tree
from placeloom.schemas import DOUBLE, LINE, LONG, columns

PACKED_SEGMENTS = BinaryType()
SEGMENT_BYTES = 32

_PAIRS_PER_CHUNK = 1 << 15
# Upper bound on the rounding error of a planar distance.
_ROUNDING_TOLERANCE = 1e-7


def cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the 2D cross product: positive where v points to the left of u, exactly zero where they are collinear."""
    return u.real * v.imag - u.imag * v.real


def dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u.real * v.real + u.imag * v.imag


def norm(u: np.ndarray) -> np.ndarray:
    return np.sqrt(dot(u, u))


def ray_crosses(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return whether a ray cast east from the point crosses the segment. A shared vertex counts once."""
    straddles = (start.imag > point.imag) != (end.imag > point.imag)
    return straddles & (
        (cross(end - start, point - start) > 0) == (end.imag > start.imag)
    )


def gaps(a1: np.ndarray, a2: np.ndarray, b1: np.ndarray, b2: np.ndarray) -> np.ndarray:
    """Return the minimum distance between segments a and b, or 0 where they cross."""
    min_dist = np.sqrt(
        np.minimum.reduce(
            [dot(delta, delta) for delta in (a1 - b1, a1 - b2, a2 - b1, a2 - b2)]
        )
    )
    is_crossing = True
    for start, direction, endpoints in (
        (a1, a2 - a1, (b1, b2)),
        (b1, b2 - b1, (a1, a2)),
    ):
        length_sq = dot(direction, direction)
        side_product = 1.0
        for endpoint in endpoints:
            projection = dot(direction, endpoint - start)
            side = cross(direction, endpoint - start)
            interior_idx = np.flatnonzero((projection > 0) & (projection < length_sq))
            min_dist[interior_idx] = np.minimum(
                min_dist[interior_idx],
                np.abs(side[interior_idx]) / np.sqrt(length_sq[interior_idx]),
            )
            side_product = side_product * side
        is_crossing &= side_product < 0
    return np.where(is_crossing, 0.0, min_dist)


@dataclass(frozen=True)
class Segments:
    """Segments from `start` to `end`, ordered by the `row` of the batch that they belong to."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, geometry: pa.Array) -> "Segments":
        """Extract segments from lines, polygons, packed values or arrays of these. Nulls yield no segments."""
        if not pa.types.is_list(geometry.type):
            packed = geometry.cast(pa.binary()).fill_null(b"")
            byte_offsets = np.frombuffer(
                packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset
            )
            endpoints = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[
                byte_offsets[0] : byte_offsets[-1]
            ].view(complex)
            return cls(
                endpoints[0::2],
                endpoints[1::2],
                np.repeat(
                    np.arange(len(packed)), np.diff(byte_offsets) // SEGMENT_BYTES
                ),
                len(packed),
            )
        items, row = unnest(geometry)
        if not pa.types.is_struct(items.type):
            inner = cls.of(items)
            return cls(inner.start, inner.end, row[inner.row], len(geometry))
        vertices = positions(items)
        end_idx = np.flatnonzero(~run_start_mask(row))
        return cls(
            vertices[end_idx - 1], vertices[end_idx], row[end_idx], len(geometry)
        )

    @classmethod
    def together(cls, *parts: "Segments") -> "Segments":
        """Concatenate segments from the same batch. Use `by_row` to restore row order."""
        concatenated = (
            np.concatenate([getattr(part, name) for part in parts])
            for name in ("start", "end", "row")
        )
        return cls(*concatenated, parts[0].n_rows)

    def take(self, chosen: np.ndarray) -> "Segments":
        return Segments(
            self.start[chosen], self.end[chosen], self.row[chosen], self.n_rows
        )

    def by_row(self) -> "Segments":
        return self.take(np.argsort(self.row, kind="stable"))

    def in_rows(self, row: np.ndarray, n_rows: int) -> "Segments":
        return Segments(self.start, self.end, row, n_rows)

    def turned(self, chosen: np.ndarray | bool) -> "Segments":
        """Return the segments, reversed where `chosen` is true."""
        start = np.where(chosen, self.end, self.start)
        end = np.where(chosen, self.start, self.end)
        return Segments(start, end, self.row, self.n_rows)

    def first_drawn(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct segment in its row, ignoring direction."""
        low = np.minimum(self.start, self.end)
        high = np.maximum(self.start, self.end)
        order = np.lexsort((high, low, self.row))
        return np.sort(order[run_start_mask(self.row[order], low[order], high[order])])

    def chained(self, line: np.ndarray) -> pa.Array:
        """Merge each row's segments into lines, joining consecutive segments that connect and share an ID in `line`."""
        segments = self.take(self.start != self.end)
        line = line[self.start != self.end]
        line_starts = np.flatnonzero(
            run_start_mask(line) | (segments.start != np.roll(segments.end, 1))
        )
        vertices = np.insert(segments.end, line_starts, segments.start[line_starts])
        lines = nest(
            make_struct_array(x=vertices.real, y=vertices.imag),
            np.diff(line_starts, append=len(line)) + 1,
        )
        return nest(
            lines, np.bincount(segments.row[line_starts], minlength=self.n_rows)
        )

    def packed(self) -> pa.Array:
        byte_offsets = offsets(
            np.bincount(self.row, minlength=self.n_rows) * SEGMENT_BYTES
        )
        data = pa.py_buffer(np.column_stack([self.start, self.end]).tobytes())
        return pa.Array.from_buffers(
            pa.binary(), self.n_rows, [None, byte_offsets.buffers()[1], data]
        )

    def against(
        self, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pair each item with every segment in its row. Yield item indices, segment starts and segment ends."""
        row_offsets = np.searchsorted(self.row, np.arange(self.n_rows + 1))
        for item_idx, seg_idx in expand_ranges_in_chunks(
            row_offsets[rows], row_offsets[rows + 1]
        ):
            yield item_idx, self.start[seg_idx], self.end[seg_idx]


def expand_ranges_in_chunks(
    first: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run `expand_ranges` in cache-sized chunks so that memory does not grow with the number of pairs."""
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(stop - first) // _PAIRS_PER_CHUNK)
    )
    for low, high in zip(chunk_starts, [*chunk_starts[1:], len(first)]):
        range_idx, value = expand_ranges(first[low:high], stop[low:high])
        yield range_idx + low, value


@vectorized(PACKED_SEGMENTS)
def packed(geometry: pa.Array) -> pa.Array:
    return Segments.of(geometry).packed()


@vectorized(PACKED_SEGMENTS)
def distinct_segments(lines: pa.Array) -> pa.Array:
    """Return the deduplicated segments of the lines, ignoring direction."""
    segments = Segments.of(lines)
    return segments.take(segments.first_drawn()).packed()


@vectorized(ArrayType(LINE))
def drawn_once(lines: pa.Array) -> pa.Array:
    """Remove duplicate segments from the lines, ignoring direction. A line is split where a segment is removed."""
    segments = Segments.of(lines)
    unique_idx = segments.first_drawn()
    return segments.take(unique_idx).chained(
        Segments.of(lines.flatten()).row[unique_idx]
    )


@vectorized(ArrayType(LINE))
def chained(lines: pa.Array) -> pa.Array:
    """Merge each line into the previous one if it starts where that one ends."""
    segments = Segments.of(lines)
    return segments.chained(segments.row)


def segments_to_lines(segments: Segments) -> pa.Array:
    """Convert each segment to a two-point line, grouped by row."""
    endpoints = np.column_stack([segments.start, segments.end]).ravel()
    lines = nest(
        make_struct_array(x=endpoints.real, y=endpoints.imag),
        np.full(len(segments.row), 2),
    )
    return nest(lines, np.bincount(segments.row, minlength=segments.n_rows))


def _contenders(legs: Segments, edges: Segments) -> Segments:
    """Use bounding circles to filter `legs` to the segments that could be nearest to, or inside, their row's edges."""
    center = first_by_group(edges.row, edges.start, edges.n_rows)
    edge_radii = np.maximum(
        norm(edges.start - center[edges.row]), norm(edges.end - center[edges.row])
    )
    radius = -min_by_group(edges.row, -edge_radii, len(center))
    center_dist = norm(legs.start - center[legs.row])
    max_dist = (
        min_by_group(legs.row, center_dist, len(center)) + np.maximum(radius, 0)
    ) * (1 + 1e-9)
    return legs.take(center_dist - norm(legs.end - legs.start) <= max_dist[legs.row])


def _segment_distances(edges: Segments, legs: Segments, is_area: bool) -> np.ndarray:
    """Return each segment's distance to its row's edges: 0 if it touches them or, when `is_area`, lies inside them."""
    min_dist = np.full(len(legs.row), np.inf)
    crossings = np.zeros(len(legs.row), dtype=np.int64)
    for seg_idx, start, end in edges.against(legs.row):
        np.minimum.at(
            min_dist, seg_idx, gaps(start, end, legs.start[seg_idx], legs.end[seg_idx])
        )
        if is_area:
            np.add.at(
                crossings, seg_idx[ray_crosses(start, end, legs.start[seg_idx])], 1
            )
    return np.where(crossings % 2 == 1, 0.0, min_dist)


@vectorized(DOUBLE)
def distance(
    first: pa.Array, second: pa.Array, first_is_area: bool = False
) -> pa.Array:
    """Return the minimum distance between two geometries: 0 if they touch or the first is an area containing the second."""
    edges = Segments.of(first)
    candidates = _contenders(Segments.of(second), edges)
    min_dist = min_by_group(
        candidates.row, _segment_distances(edges, candidates, first_is_area), len(first)
    )
    return pa.array(min_dist, mask=np.isinf(min_dist))


def _search_tree(
    edges: Segments, legs: Segments, visit: Callable[..., np.ndarray]
) -> None:
    """Search a strip tree built over the segments in `legs`.

    A node's segments lie within some width of a chord, so on a smooth road few nodes per level can be nearest.

    `visit` returns a mask of the nodes to expand. It receives a shape index, a lower bound on the
    distance from that shape to the node's segments, and the index and distance of the node's first segment.
    """
    endpoints = np.sort(np.column_stack([legs.start, legs.end]), axis=1)

    def compute_strips(
        order: np.ndarray, node_idx: np.ndarray, first: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        points = endpoints[order].ravel()
        node_idx = np.repeat(node_idx, 2)
        x_extremes, y_extremes = (
            np.array(
                [
                    ufunc.reduceat(points * rotation, 2 * first) / rotation
                    for ufunc in (np.minimum, np.maximum)
                ]
            )
            for rotation in (1, 1j)
        )
        chord = np.where(
            norm(x_extremes[1] - x_extremes[0]) > norm(y_extremes[1] - y_extremes[0]),
            x_extremes,
            y_extremes,
        ).T
        width = np.maximum.reduceat(gaps(points, points, *chord[node_idx].T), 2 * first)
        return chord, width, np.minimum.reduceat(order, first)

    def evaluate_nodes(
        shape_idx: np.ndarray, chord: np.ndarray, width: np.ndarray, seg_idx: np.ndarray
    ) -> np.ndarray:
        chord_dist, seg_dist = (
            _segment_distances(edges, Segments(*pairs.T, shape_idx, edges.n_rows), True)
            for pairs in (chord, endpoints[seg_idx])
        )
        return visit(shape_idx, np.maximum(chord_dist - width, 0), seg_idx, seg_dist)

    traverse_tree(endpoints.view(float), compute_strips, edges.n_rows, evaluate_nodes)


def _distances_by_tree(edges: Segments, legs: Segments, reach: float) -> np.ndarray:
    min_dist = np.full(edges.n_rows, np.inf)

    def visit(
        shape_idx: np.ndarray, lower_bound: np.ndarray, _: np.ndarray, dist: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(min_dist, shape_idx, dist)
        return (lower_bound < min_dist[shape_idx]) & (
            lower_bound <= reach + _ROUNDING_TOLERANCE
        )

    _search_tree(edges, legs, visit)
    return min_dist


def _find_first_within_distance(
    edges: Segments, legs: Segments, max_dist: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape's first segment index within `max_dist` and its distance, which is infinite if there is none."""
    first_idx = np.full(edges.n_rows, len(legs.row))
    first_dist = np.full(edges.n_rows, np.inf)

    def visit(
        shape_idx: np.ndarray,
        lower_bound: np.ndarray,
        seg_idx: np.ndarray,
        dist: np.ndarray,
    ) -> np.ndarray:
        is_within = dist <= max_dist[shape_idx]
        np.minimum.at(first_idx, shape_idx[is_within], seg_idx[is_within])
        is_first = seg_idx == first_idx[shape_idx]
        first_dist[shape_idx[is_first]] = dist[is_first]
        return (lower_bound <= max_dist[shape_idx] + _ROUNDING_TOLERANCE) & (
            seg_idx < first_idx[shape_idx]
        )

    _search_tree(edges, legs, visit)
    return first_idx, first_dist


@vectorized(ArrayType(DOUBLE))
def distances_from(shape_lists: pa.Array, lines: pa.Array, reach: float) -> pa.Array:
    """Compute `distance` from many polygons to one line of many segments. Distances beyond `reach` may be overestimated."""
    distances = [
        _distances_by_tree(
            Segments.of(shape_lists[row : row + 1].flatten()),
            Segments.of(lines[row : row + 1]),
            reach,
        )
        for row in range(len(lines))
    ]
    return nest(np.concatenate(distances), sizes(shape_lists))


@vectorized(ArrayType(columns(nth_shape=LONG, nth_line=LONG, distance=DOUBLE)))
def nearest_lines(
    shape_lists: pa.Array, line_lists: pa.Array, reach: float, tolerance: float
) -> pa.Array:
    """Return each polygon's nearest-line candidates within `reach`, with ties going to the earlier line.

    The candidates are the first line within `tolerance` of the minimum distance, then the first line
    closer than that one, and so on. No possible best match is lost, even if another list of lines
    contains a closer one.
    """

    def find_row_candidates(edges: Segments, legs: Segments) -> pa.Array:
        min_dist = _distances_by_tree(edges, legs, reach)
        candidates = []
        max_dist = np.where(
            min_dist <= reach, np.minimum(min_dist + tolerance, reach), -np.inf
        )
        while not candidates or np.any(max_dist >= 0):
            seg_idx, dist = _find_first_within_distance(edges, legs, max_dist)
            shape_idx = np.flatnonzero(dist <= max_dist)
            candidates.append(
                make_struct_array(
                    nth_shape=shape_idx,
                    nth_line=legs.row[seg_idx[shape_idx]],
                    distance=dist[shape_idx],
                )
            )
            max_dist = np.where(
                (dist <= max_dist) & (dist > min_dist), np.nextafter(dist, 0), -np.inf
            )
        return pa.concat_arrays(candidates)

    pairs = [
        find_row_candidates(
            *(
                Segments.of(lists[row : row + 1].flatten())
                for lists in (shape_lists, line_lists)
            )
        )
        for row in range(len(line_lists))
    ]
    return nest(
        pa.concat_arrays(pairs), np.array([len(row_pairs) for row_pairs in pairs])
    )
