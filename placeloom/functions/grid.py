"""Partition geometries on a square grid to turn spatial joins into equi-joins on cells.

A line is split into *pieces*, each holding the segments that intersect one cell. A polygon is split
into *tiles*, each holding the edges that intersect one cell and a parity bit summarizing all other
edges. A tile is enough for point-in-polygon tests within its cell, so joins never carry full polygons.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType, BooleanType

from placeloom.functions.arrays import (
    expand_ranges,
    nest,
    run_start_mask,
    make_struct_array,
    vectorized,
)
from placeloom.functions.segments import PACKED_SEGMENTS, Segments
from placeloom.schemas import DOUBLE, LONG, columns

CELL = ("cell_x", "cell_y")
CELL_PART = columns(
    cell_x=LONG,
    cell_y=LONG,
    cell_size=DOUBLE,
    segments=PACKED_SEGMENTS,
    parity=BooleanType(),
)

# Cell matching tolerance in projected units, so that no cell is missed due to floating-point error.
CELL_MARGIN = 1e-3


def _cell_index(coordinate: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.floor(coordinate / size).astype(np.int64)


def _interpolate_y(
    segments: Segments, x: np.ndarray, y_if_vertical: np.ndarray
) -> np.ndarray:
    delta = segments.end - segments.start
    non_vertical = delta.real != 0
    return np.where(
        non_vertical,
        segments.start.imag
        + (x - segments.start.real)
        / np.where(non_vertical, delta.real, 1)
        * delta.imag,
        y_if_vertical,
    )


def assign_segments_to_cells(
    segments: Segments, size: np.ndarray, margin: float
) -> tuple[Segments, np.ndarray, np.ndarray]:
    """Return each segment once for every cell within `margin` of it, along with that cell's x and y.

    Cells are scanned column by column, so the cost of a long diagonal scales with its length, not its bounding box.
    """
    pad, (west, east) = margin + CELL_MARGIN, np.sort(
        [segments.start.real, segments.end.real], axis=0
    )
    segment_idx, cell_x = expand_ranges(
        _cell_index(west - pad, size[segments.row]),
        _cell_index(east + pad, size[segments.row]) + 1,
    )
    segments = segments.take(segment_idx)
    cell_size = size[segments.row]
    clipped_y = [
        _interpolate_y(
            segments,
            np.clip(end.real, cell_x * cell_size - pad, (cell_x + 1) * cell_size + pad),
            end.imag,
        )
        for end in (segments.start, segments.end)
    ]
    segment_idx, cell_y = expand_ranges(
        _cell_index(np.minimum(*clipped_y) - pad, cell_size),
        _cell_index(np.maximum(*clipped_y) + pad, cell_size) + 1,
    )
    return segments.take(segment_idx), cell_x[segment_idx], cell_y


def _group_by_cell(
    segments: Segments,
    row: np.ndarray,
    cell_x: np.ndarray,
    cell_y: np.ndarray,
    parity_flips: np.ndarray,
    size: np.ndarray,
) -> pa.Array:
    """Group entries into one part per row and cell. The leading entries correspond to `segments`."""
    order = np.lexsort((cell_y, cell_x, row))
    is_part_start = run_start_mask(row[order], cell_x[order], cell_y[order])
    part_idx = np.cumsum(is_part_start) - 1
    first_idx = order[is_part_start]
    is_segment = order < len(segments.row)
    part_segments = Segments(
        segments.start[order[is_segment]],
        segments.end[order[is_segment]],
        part_idx[is_segment],
        len(first_idx),
    )
    parts = make_struct_array(
        cell_x=cell_x[first_idx],
        cell_y=cell_y[first_idx],
        cell_size=size[row[first_idx]],
        segments=part_segments.packed(),
        parity=np.bincount(part_idx, parity_flips[order], len(first_idx)) % 2 == 1,
    )
    return nest(parts, np.bincount(row[first_idx], minlength=segments.n_rows))


@vectorized(ArrayType(CELL_PART))
def pieces(lines: pa.Array, cell_sizes: pa.Array, margin: float = 0.0) -> pa.Array:
    """Group line segments by cell, assigning each segment to every cell within `margin` of it."""
    size = cell_sizes.to_numpy()
    segments, cell_x, cell_y = assign_segments_to_cells(
        Segments.of(lines), size, margin
    )
    return _group_by_cell(
        segments, segments.row, cell_x, cell_y, np.zeros(len(cell_x)), size
    )


@vectorized(ArrayType(CELL_PART))
def tiles(shapes: pa.Array, cell_sizes: pa.Array, margin: float = 0.0) -> pa.Array:
    """Split polygons into tiles. Cells fully outside are omitted; cells fully inside have no edges.

    The parity counts the edges, other than the tile's own, that cross the cell's east grid line
    above the cell.
    """
    size = cell_sizes.to_numpy()
    edges, cell_x, cell_y = assign_segments_to_cells(Segments.of(shapes), size, margin)
    east = (cell_x + 1) * size[edges.row]
    crossing_idx = np.flatnonzero((edges.start.real > east) != (edges.end.real > east))
    crossed_cell = _cell_index(
        _interpolate_y(edges.take(crossing_idx), east[crossing_idx], 0),
        size[edges.row[crossing_idx]],
    )
    parity_flips = np.zeros(len(cell_x))
    parity_flips[crossing_idx] = crossed_cell > cell_y[crossing_idx]
    # Even-odd rule: crossings along an east grid line alternate between entering and exiting the polygon,
    # so the cells between each pair have an odd number of crossings above them.
    crossings = crossing_idx[crossed_cell == cell_y[crossing_idx]]
    crossings = crossings[
        np.lexsort((cell_y[crossings], cell_x[crossings], edges.row[crossings]))
    ]
    pair_idx, fill_y = expand_ranges(cell_y[crossings[0::2]], cell_y[crossings[1::2]])
    fill_idx = crossings[0::2][pair_idx]
    entries = (
        (edges.row, edges.row[fill_idx]),
        (cell_x, cell_x[fill_idx]),
        (cell_y, fill_y),
        (parity_flips, np.ones(len(fill_idx))),
    )
    return _group_by_cell(edges, *map(np.concatenate, entries), size)
