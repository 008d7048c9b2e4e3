"""Spatial joins for axis-aligned boxes of widely varying sizes, and geometry-box intersection tests."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from placeloom.functions.arrays import fields, unnest, vectorized
from placeloom.functions.grid import CELL
from placeloom.functions.segments import Segments, cross, ray_crosses
from placeloom.functions.sql import named_struct
from placeloom.operators.crowding import salted_join
from placeloom.operators.relational import listed

MIN_CELL_SIZE = 256


def _level(box: str) -> str:
    """Return SQL for the finest grid level with cells at least as large as the box. Cell size doubles per level."""
    extent = f"greatest({box}.max_x - {box}.min_x, {box}.max_y - {box}.min_y, {MIN_CELL_SIZE})"
    return f"INT(ceil(log2({extent} / {MIN_CELL_SIZE})))"


def join_overlapping_boxes(
    probes: DataFrame, targets: DataFrame, probe_box: str, target_box: str
) -> DataFrame:
    """Return each pair of rows with intersecting boxes exactly once. Both inputs are read several times.

    Each pair is joined at the grid level of its larger box, where either box spans at most four cells.
    To avoid duplicates, it is kept only in the cell containing the south-west corner of the
    intersection. Skewed cells are salted.
    """
    sides = ((probes, probe_box), (targets, target_box))
    levels_by_side = [
        df.selectExpr(f"{side} AS side", f"{_level(box)} AS level")
        for side, (df, box) in enumerate(sides)
    ]
    # A grid is identified by a level and the join side that has boxes at that level.
    grids = sorted(
        levels_by_side[0].union(levels_by_side[1]).dropna().distinct().collect()
    ) or [(0, 0)]
    cell_size = f"({MIN_CELL_SIZE} * pow(2, _level))"

    def explode_to_cells(side: int) -> DataFrame:
        df, box = sides[side]
        grid_structs = listed(
            named_struct(_owner=str(owner), _level=str(level)) for owner, level in grids
        )
        is_smaller = f"{_level(box)} {'<=' if side else '<'} _level"
        exploded = df.selectExpr("*", f"inline(array({grid_structs}))")
        exploded = exploded.where(
            f"IF(_owner = {side}, {_level(box)} = _level, {is_smaller})"
        )
        for axis in "xy":
            first, last = (
                f"floor({box}.{bound}_{axis} / {cell_size})" for bound in ("min", "max")
            )
            exploded = exploded.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
            )
        return exploded

    pairs = salted_join(
        explode_to_cells(0), explode_to_cells(1), [*CELL, "_level", "_owner"]
    ).rows
    for axis in "xy":
        overlap_min = f"greatest({probe_box}.min_{axis}, {target_box}.min_{axis})"
        overlap_max = f"least({probe_box}.max_{axis}, {target_box}.max_{axis})"
        pairs = pairs.where(
            f"{overlap_min} <= {overlap_max} AND floor({overlap_min} / {cell_size}) = cell_{axis}"
        )
    return pairs.drop(*CELL, "_level", "_owner")


@vectorized(BooleanType())
def meets_box(part_lists: pa.Array, boxes: pa.Array, is_area: pa.Array) -> pa.Array:
    """Return whether any of a row's polygons or line arrays intersects its box, including the boundary."""
    parts, row = unnest(part_lists)
    segments = Segments.of(parts)
    west, south, east, north = (bound[row[segments.row]] for bound in fields(boxes))
    (left, right), (bottom, top) = (
        np.sort([axis(segments.start), axis(segments.end)], axis=0)
        for axis in (np.real, np.imag)
    )
    orientations = [
        cross(segments.end - segments.start, x + 1j * y - segments.start)
        for x in (west, east)
        for y in (south, north)
    ]
    # Separating axis test: a segment misses the box only if they are separated along x, y or the segment's normal.
    intersects = (left <= east) & (right >= west) & (bottom <= north) & (top >= south)
    intersects &= (np.min(orientations, axis=0) <= 0) & (
        np.max(orientations, axis=0) >= 0
    )
    crosses_ray = ray_crosses(segments.start, segments.end, west + 1j * south)
    n_intersections, n_crossings = (
        np.bincount(segments.row[mask], minlength=segments.n_rows)
        for mask in (intersects, crosses_ray)
    )
    contains_corner = (n_crossings % 2 == 1) & is_area.to_numpy(zero_copy_only=False)[
        row
    ]
    return pa.array(
        np.bincount(row[(n_intersections > 0) | contains_corner], minlength=len(boxes))
        > 0
    )
