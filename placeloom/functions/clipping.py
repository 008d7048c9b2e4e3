"""Clip segments to a square grid so that each tile can be overlaid independently.

The pieces on either side of a grid line share an identical endpoint, which is used to stitch the
results together. The only outside state a tile needs is the winding number at its south-west
corner, which is a running sum of the segments that cross its west grid line further south.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    expand_ranges,
    fields,
    min_by_group,
    nest,
    run_start_mask,
    make_struct_array,
    sum_by_group,
    vectorized,
)
from placeloom.functions.segments import PACKED_SEGMENTS, Segments
from placeloom.schemas import DOUBLE, LINE, LONG, columns

TILE = columns(west=DOUBLE, south=DOUBLE, size=DOUBLE)
# This offset keeps grid lines off round coordinates and exactly representable for power-of-two tile sizes.
GRID_ORIGIN = 6_408_327 / 2**24

# Minimum distance from a vertex to a grid line: far above rounding error, and well below the noding tolerance.
_GRID_LINE_CLEARANCE = 2**-23


@dataclass(frozen=True)
class Tiles:
    """The tile for each row in a batch. Unclipped rows use NaN, which never matches a border."""

    west: np.ndarray
    south: np.ndarray
    size: np.ndarray
    winding: np.ndarray

    @classmethod
    def of(cls, tiles: pa.Array, windings: pa.Array | None = None) -> "Tiles":
        return cls(
            *fields(tiles),
            np.zeros(len(tiles), np.int64) if windings is None else windings.to_numpy(),
        )

    @classmethod
    def uncut(cls, n_rows: int) -> "Tiles":
        return cls(*np.full((3, n_rows), np.nan), np.zeros(n_rows, np.int64))

    def border(self, points: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Return 1 for points on their tile's west or east border, 2 on its south or north border, otherwise 0."""
        on_vertical, on_horizontal = (
            (coord == lower_bound[row]) | (coord == (lower_bound + self.size)[row])
            for coord, lower_bound in (
                (points.real, self.west),
                (points.imag, self.south),
            )
        )
        return np.where(on_vertical, 1, 2 * on_horizontal)

    def on_floor(
        self, edges: Segments, weight: np.ndarray, points: np.ndarray, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the south border's winding number at each point's x, and the last edge crossing up to there, or -1."""
        starts_on_south, ends_on_south = (
            end.imag == self.south[edges.row] for end in (edges.start, edges.end)
        )
        x = np.where(starts_on_south, edges.start, edges.end).real
        crossings = np.flatnonzero(
            (starts_on_south != ends_on_south) & (x > self.west[edges.row])
        )
        crossings = crossings[np.lexsort((x[crossings], edges.row[crossings]))]
        start = np.searchsorted(edges.row[crossings], row)
        stop = np.searchsorted(
            (edges.row + 1j * x)[crossings], row + 1j * points.real, "right"
        )
        prefix_sums = np.r_[
            0, np.cumsum(np.where(starts_on_south, -weight, weight)[crossings])
        ]
        return self.winding[row] + prefix_sums[stop] - prefix_sums[start], np.where(
            stop > start, np.r_[-1, crossings][stop], -1
        )


def _cell_index(coordinate: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.floor((coordinate - GRID_ORIGIN) / size).astype(np.int64)


def _nudge_off_grid_lines(points: np.ndarray, size: np.ndarray) -> np.ndarray:
    grid_x = _cell_index(points.real + size / 2, size) * size + GRID_ORIGIN
    return np.where(
        np.abs(points.real - grid_x) < _GRID_LINE_CLEARANCE,
        grid_x + _GRID_LINE_CLEARANCE + 1j * points.imag,
        points,
    )


def _split_and_swap_axes(edges: Segments, size: np.ndarray) -> Segments:
    """Split segments at vertical grid lines and swap x with y. Apply twice to split along both axes."""
    start, end = (
        _nudge_off_grid_lines(points, size[edges.row])
        for points in (edges.start, edges.end)
    )
    low = np.minimum(start, end)
    high = np.maximum(start, end)
    edge_idx, line_idx = expand_ranges(
        _cell_index(low.real, size[edges.row]),
        _cell_index(high.real, size[edges.row]) + 2,
    )
    x = line_idx * size[edges.row[edge_idx]] + GRID_ORIGIN
    delta = (high - low)[edge_idx]
    # Interpolate from the lower endpoint so the result is bit-identical for either segment direction.
    split_points = x + 1j * (
        low[edge_idx].imag
        + (x - low[edge_idx].real)
        * delta.imag
        / np.where(delta.real > 0, delta.real, 1)
    )
    is_first = run_start_mask(edge_idx)
    split_points[is_first], split_points[np.roll(is_first, -1)] = low, high
    end_idx = np.flatnonzero(~is_first)
    is_forward = (start == low)[edge_idx[end_idx]]
    swapped = split_points.imag + 1j * split_points.real
    return Segments(
        swapped[end_idx - is_forward],
        swapped[end_idx - ~is_forward],
        edges.row[edge_idx[end_idx]],
        edges.n_rows,
    )


@vectorized(ArrayType(columns(tile=TILE, segments=PACKED_SEGMENTS)))
def clipped(geometry: pa.Array, tile_sizes: pa.Array) -> pa.Array:
    """Clip a geometry's segments to the grid and group the pieces by tile."""
    size = tile_sizes.to_numpy()
    edges = _split_and_swap_axes(
        _split_and_swap_axes(Segments.of(geometry), size), size
    )
    west, south = (
        _cell_index(np.minimum(axis(edges.start), axis(edges.end)), size[edges.row])
        * size[edges.row]
        + GRID_ORIGIN
        for axis in (np.real, np.imag)
    )
    order = np.lexsort((south, west, edges.row))
    is_tile_start = run_start_mask(edges.row[order], west[order], south[order])
    first_idx = order[is_tile_start]
    parts = make_struct_array(
        tile=make_struct_array(
            west=west[first_idx],
            south=south[first_idx],
            size=size[edges.row[first_idx]],
        ),
        segments=edges.take(order)
        .in_rows(np.cumsum(is_tile_start) - 1, len(first_idx))
        .packed(),
    )
    return nest(parts, np.bincount(edges.row[first_idx], minlength=edges.n_rows))


@vectorized(columns(net=LONG, top=DOUBLE))
def west_crossings(segments: pa.Array, tiles: pa.Array) -> pa.Array:
    """Return the net crossings (entries minus exits) of each tile's west border and their maximum y."""
    edges = Segments.of(segments)
    enters, exits = (
        end.real == Tiles.of(tiles).west[edges.row] for end in (edges.start, edges.end)
    )
    y = np.where(enters, edges.start, edges.end).imag
    crosses = enters != exits
    net = sum_by_group(edges.row, enters * 1.0 - exits, edges.n_rows).astype(np.int64)
    return make_struct_array(
        net=net, top=-min_by_group(edges.row[crosses], -y[crosses], edges.n_rows)
    )


@vectorized(LINE)
def midpoints(segments: pa.Array) -> pa.Array:
    edges = Segments.of(segments)
    midpoint = (edges.start + edges.end) / 2
    return nest(
        make_struct_array(x=midpoint.real, y=midpoint.imag),
        np.bincount(edges.row, minlength=edges.n_rows),
    )
