"""Spatial predicates that test a point, line segments or another area's tile against an area, within one cell."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import BooleanType

from placeloom.functions.arrays import run_start_mask, make_struct_array, vectorized
from placeloom.functions.segments import Segments, cross, gaps, norm, ray_crosses
from placeloom.schemas import LONG, columns

OUTSIDE, BOUNDARY, INSIDE = -1, 0, 1

# Computed points within this distance of an edge (in projected units) count as on it. Input points are tested exactly.
ON_EDGE_TOLERANCE = 1e-8
_PROBE_OFFSET = 10 * ON_EDGE_TOLERANCE


def _in_box(
    point: np.ndarray, corner: np.ndarray, opposite: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    within = True
    for axis in (np.real, np.imag):
        low = np.minimum(axis(corner), axis(opposite))
        high = np.maximum(axis(corner), axis(opposite))
        within &= (low - axis(point) <= tolerance) & (axis(point) - high <= tolerance)
    return within


def _row_presence_mask(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(rows, minlength=n_rows) > 0


class _Tiles:
    """A batch of tiles, one per row."""

    def __init__(self, parts: pa.Array):
        cell_x, cell_y, size, segments, parity = parts.flatten()
        cell = cell_x.to_numpy() + 1j * cell_y.to_numpy()
        self.edges = Segments.of(segments)
        self._parity = parity.to_numpy(zero_copy_only=False)
        self._south_west = cell * size.to_numpy()
        self._north_east = (cell + 1 + 1j) * size.to_numpy()

    def sides(
        self, points: np.ndarray, row: np.ndarray, tolerance: float = 0.0
    ) -> np.ndarray:
        """Classify each point by counting edge crossings on a path east to the cell border, then north."""
        crossings = self._parity[row].astype(np.int64)
        on_edge = np.zeros(len(row), dtype=bool)
        max_x = self._north_east.real[row]
        for point_idx, start, end in self.edges.against(row):
            point, direction = points[point_idx], end - start
            is_north_east = [
                (vertex.real > max_x[point_idx]) & (vertex.imag > point.imag)
                for vertex in (start, end)
            ]
            np.add.at(
                crossings,
                point_idx[
                    ray_crosses(start, end, point) ^ is_north_east[0] ^ is_north_east[1]
                ],
                1,
            )
            collinear = np.flatnonzero(
                np.abs(cross(direction, point - start)) <= tolerance * norm(direction)
            )
            on_edge[
                point_idx[collinear][
                    _in_box(
                        point[collinear], start[collinear], end[collinear], tolerance
                    )
                ]
            ] = True
        return np.where(on_edge, BOUNDARY, np.where(crossings % 2, INSIDE, OUTSIDE))

    def probes(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the midpoint of each subsegment between two split points, and the index of its segment.

        A subsegment cannot cross the area's boundary, so these points are enough to classify the
        whole part of the segment that lies in the cell.
        """
        seg_idx, fraction = self._cuts(segments)
        end_idx = np.flatnonzero(~run_start_mask(seg_idx))
        seg_idx = seg_idx[end_idx]
        mid_fraction = (fraction[end_idx - 1] + fraction[end_idx]) / 2
        points = (
            segments.start[seg_idx]
            + mid_fraction * (segments.end - segments.start)[seg_idx]
        )
        in_cell = _in_box(
            points,
            self._south_west[segments.row[seg_idx]],
            self._north_east[segments.row[seg_idx]],
        )
        return points[in_cell], seg_idx[in_cell]

    def sides_of_legs(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and location (OUTSIDE, BOUNDARY or INSIDE) of every probe point on the segments."""
        points, seg_idx = self.probes(segments)
        return segments.row[seg_idx], self.sides(
            points, segments.row[seg_idx], ON_EDGE_TOLERANCE
        )

    def _cuts(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return segment indices and the sorted fractions where each starts, ends, or crosses an edge or cell border."""
        all_idx = np.arange(len(segments.row))
        direction = segments.end - segments.start
        splits = [(all_idx, np.zeros(len(all_idx))), (all_idx, np.ones(len(all_idx)))]

        def split_at_sign_change(
            seg_idx: np.ndarray, at_start: np.ndarray, at_end: np.ndarray
        ) -> None:
            changes_sign = at_start * at_end < 0
            splits.append(
                (
                    seg_idx[changes_sign],
                    at_start[changes_sign] / (at_start - at_end)[changes_sign],
                )
            )

        for corner in (self._south_west[segments.row], self._north_east[segments.row]):
            for axis in (np.real, np.imag):
                split_at_sign_change(
                    all_idx, axis(segments.start - corner), axis(segments.end - corner)
                )
        for seg_idx, start, end in self.edges.against(segments.row):
            straddles = (
                cross(direction[seg_idx], start - segments.start[seg_idx])
                * cross(direction[seg_idx], end - segments.start[seg_idx])
                <= 0
            )
            seg_idx, start, edge = (
                seg_idx[straddles],
                start[straddles],
                (end - start)[straddles],
            )
            split_at_sign_change(
                seg_idx,
                cross(edge, segments.start[seg_idx] - start),
                cross(edge, segments.end[seg_idx] - start),
            )

        seg_idx, fraction = map(np.concatenate, zip(*splits))
        order = np.lexsort((fraction, seg_idx))
        order = order[run_start_mask(seg_idx[order], fraction[order])]
        return seg_idx[order], fraction[order]


@vectorized(LONG)
def point_side(tile: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """Classify each point as OUTSIDE, BOUNDARY or INSIDE."""
    return pa.array(
        _Tiles(tile).sides(x.to_numpy() + 1j * y.to_numpy(), np.arange(len(tile)))
    )


@vectorized(columns(leaves=BooleanType(), enters=BooleanType()))
def line_sides(tile: pa.Array, segments: pa.Array) -> pa.Array:
    """Return whether any point of the segments is outside the area, and whether any is strictly inside."""
    row, location = _Tiles(tile).sides_of_legs(Segments.of(segments))
    return make_struct_array(
        leaves=_row_presence_mask(row[location == OUTSIDE], len(tile)),
        enters=_row_presence_mask(row[location == INSIDE], len(tile)),
    )


@vectorized(BooleanType())
def line_touches(tile: pa.Array, segments: pa.Array) -> pa.Array:
    """Return whether the segments intersect the area, including its boundary."""
    area = _Tiles(tile)
    line_segments = Segments.of(segments)
    row, location = area.sides_of_legs(line_segments)
    intersects = _row_presence_mask(row[location == INSIDE], len(tile))
    for seg_idx, start, end in area.edges.against(line_segments.row):
        intersects_edge = (
            gaps(start, end, line_segments.start[seg_idx], line_segments.end[seg_idx])
            == 0
        )
        intersects[line_segments.row[seg_idx[intersects_edge]]] = True
    return pa.array(intersects)


@vectorized(BooleanType())
def tile_covers(outer_tile: pa.Array, inner_tile: pa.Array) -> pa.Array:
    """Return whether the outer area covers the inner area.

    Any uncovered region is bounded by subsegments of the two outlines, so it is enough to test
    points just to the left and right of every subsegment.
    """
    outer = _Tiles(outer_tile)
    inner = _Tiles(inner_tile)
    covered = np.ones(len(outer_tile), dtype=bool)
    has_boundary = _row_presence_mask(outer.edges.row, len(outer_tile))
    uncovered_location = {outer: OUTSIDE, inner: INSIDE}
    for current, other in ((inner, outer), (outer, inner)):
        edges = current.edges.take(
            has_boundary[current.edges.row] & (current.edges.start != current.edges.end)
        )
        points, edge_idx = other.probes(edges)
        direction = (edges.end - edges.start)[edge_idx]
        normal_offset = 1j * direction * (_PROBE_OFFSET / norm(direction))
        points = np.concatenate([points + normal_offset, points - normal_offset])
        row = np.tile(edges.row[edge_idx], 2)
        for area in (other, current):
            is_candidate = area.sides(points, row) == uncovered_location[area]
            points = points[is_candidate]
            row = row[is_candidate]
        covered[row] = False
    return pa.array(covered)
