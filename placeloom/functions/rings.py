"""Stitch a relation's lines into rings and classify the rings as shells or holes."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import (
    nest,
    positions,
    sizes,
    make_struct_array,
    vectorized,
)
from placeloom.schemas import POLYGONS

MIN_RING_POINTS = 4


def _stitch_rings(lines: list[np.ndarray]) -> list[np.ndarray]:
    """Join lines at shared endpoints, regardless of order and direction. Return no rings unless all of them close."""
    rings = [line for line in lines if line[0] == line[-1]]
    open_lines = {
        line_idx: line for line_idx, line in enumerate(lines) if line[0] != line[-1]
    }
    lines_by_endpoint = defaultdict(list)
    for line_idx, line in open_lines.items():
        lines_by_endpoint[line[0]].append(line_idx)
        lines_by_endpoint[line[-1]].append(line_idx)
    if any(len(line_indices) != 2 for line_indices in lines_by_endpoint.values()):
        return []
    while open_lines:
        parts = [open_lines.popitem()[1]]
        while (endpoint := parts[-1][-1]) != parts[0][0]:
            line = next(
                open_lines.pop(line_idx)
                for line_idx in lines_by_endpoint[endpoint]
                if line_idx in open_lines
            )
            parts.append(line[1:] if line[0] == endpoint else line[-2::-1])
        rings.append(np.concatenate(parts))
    return rings if all(len(ring) >= MIN_RING_POINTS for ring in rings) else []


def _find_scanline_crossings(ring: np.ndarray, y: float) -> np.ndarray:
    straddles = (ring[:-1].imag > y) != (ring[1:].imag > y)
    start = ring[:-1][straddles]
    direction = np.diff(ring)[straddles]
    return np.sort(start.real + (y - start.imag) * direction.real / direction.imag)


def _find_interior_point(ring: np.ndarray) -> complex:
    """Return a point well inside the ring, so that containment tests still work for rings that touch."""
    y_values = np.unique(ring.imag)
    if len(y_values) < 2:
        return ring[0]
    widest_band = np.diff(y_values).argmax()
    y = y_values[widest_band : widest_band + 2].mean()
    intervals = _find_scanline_crossings(ring, y).reshape(-1, 2)
    return (
        complex(intervals[np.diff(intervals).argmax()].mean(), y)
        if len(intervals)
        else ring[0]
    )


def _double_area(ring: np.ndarray) -> float:
    translated = ring - ring[0]
    return abs((translated[:-1].conj() * translated[1:]).imag.sum())


def _group_rings_into_polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings into polygons. A ring is a hole if its smallest enclosing ring is a shell, and otherwise a shell."""
    if len(rings) < 2:
        return [rings] if rings else []
    rings = sorted(rings, key=_double_area, reverse=True)
    min_x, max_x, min_y, max_y = np.array(
        [(r.real.min(), r.real.max(), r.imag.min(), r.imag.max()) for r in rings]
    ).T
    rings_by_shell: dict[int, list[np.ndarray]] = {}
    for ring_idx, ring in enumerate(rings):
        probe = _find_interior_point(ring)
        bbox_matches = np.flatnonzero(
            (
                (min_x < probe.real)
                & (probe.real < max_x)
                & (min_y < probe.imag)
                & (probe.imag < max_y)
            )[:ring_idx]
        )
        enclosing = (
            other
            for other in bbox_matches[::-1]
            if (_find_scanline_crossings(rings[other], probe.imag) > probe.real).sum()
            % 2
        )
        parent = next(enclosing, None)
        rings_by_shell.setdefault(
            parent if parent in rings_by_shell else ring_idx, []
        ).append(ring)
    return list(rings_by_shell.values())


@vectorized(POLYGONS)
def polygons_from_lines(members: pa.Array) -> pa.Array:
    """Build polygons from an array of lines. The result is empty if the lines do not form valid rings."""
    lines = iter(
        np.split(
            positions(members.flatten().flatten()), np.cumsum(sizes(members.flatten()))
        )
    )
    shapes = [
        _group_rings_into_polygons(_stitch_rings([next(lines) for _ in range(count)]))
        for count in sizes(members)
    ]
    polygons = [polygon for shape in shapes for polygon in shape]
    rings = [ring for polygon in polygons for ring in polygon]
    points = np.concatenate([np.empty(0, dtype=complex), *rings])
    nested = make_struct_array(x=points.real, y=points.imag)
    for level in (rings, polygons, shapes):
        nested = nest(nested, [len(item) for item in level])
    return nested
