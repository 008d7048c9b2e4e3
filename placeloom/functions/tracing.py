"""Planar graph traversal for building valid polygons from outlines and merging network edges into lines."""

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import (
    nest,
    run_start_mask,
    sizes,
    make_struct_array,
    sum_by_group,
    vectorized,
)
from placeloom.functions.chains import rank_chain_items, unite
from placeloom.functions.clipping import Tiles
from placeloom.functions.noding import (
    MAX_CHUNK_BYTES,
    TOLERANCE,
    node,
    assign_vertex_ids,
)
from placeloom.functions.overlay import find_spanning_pairs
from placeloom.functions.segments import PACKED_SEGMENTS, Segments, cross, norm
from placeloom.schemas import DOUBLE, LINE, LONG, POLYGONS, columns

AREA = columns(
    polygons=POLYGONS,
    points=LINE,
    n_shells=LONG,
    n_holes=LONG,
    plane_area=DOUBLE,
    perimeter=DOUBLE,
)
NETWORK = columns(
    lines=ArrayType(LINE),
    n_junctions=LONG,
    n_ends=LONG,
    plane_length=DOUBLE,
    exits=LINE,
)

# A vertex this close to the line between its neighbours is collinear up to rounding error.
_COLLINEAR_TOLERANCE = TOLERANCE / 100


def _build_point_lists(
    points: np.ndarray, group: np.ndarray, n_groups: int
) -> pa.Array:
    return nest(
        make_struct_array(x=points.real, y=points.imag),
        np.bincount(group, minlength=n_groups),
    )


def _next_cyclic_index(is_first: np.ndarray) -> np.ndarray:
    """Return the index of each item's successor, wrapping from the end of a run to its start."""
    next_idx = np.arange(len(is_first)) + 1
    next_idx[np.roll(is_first, -1)] = np.flatnonzero(is_first)
    return next_idx


def _find_successor_edges(
    edges: Segments, group: np.ndarray, turn_left: bool
) -> np.ndarray:
    """For each edge, find the leftmost or rightmost outgoing edge at its end vertex within the same group."""
    n = len(group)
    group = np.tile(group, 2)
    vertices = np.r_[edges.end, edges.start]
    angle = np.angle(np.r_[edges.start, edges.end] - vertices)
    order = np.lexsort((-angle if turn_left else angle, vertices, group))
    successor = np.empty(2 * n, dtype=np.int64)
    successor[order] = (
        order[_next_cyclic_index(run_start_mask(group[order], vertices[order]))] - n
    )
    if np.any(successor[:n] < 0):
        raise ArithmeticError(
            f"an outline does not close at {edges.end[successor[:n] < 0][0]}"
        )
    return successor[:n]


def _find_edge_below(
    edges: Segments, points: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Cast a ray south from each point and return the index of the first edge it hits, or -1."""
    low = np.minimum(edges.start, edges.end)
    high = np.maximum(edges.start, edges.end)
    highest = np.full(len(points), complex(-np.inf))
    nearest_edge = np.full(len(points), -1)
    for edge_idx, point_idx in find_spanning_pairs(edges, points, row):
        slope = (high[edge_idx] - low[edge_idx]).imag / (
            high[edge_idx] - low[edge_idx]
        ).real
        height_and_slope = (
            low[edge_idx].imag
            + slope * (points[point_idx] - low[edge_idx]).real
            + 1j * slope
        )
        is_below = height_and_slope.real < points[point_idx].imag
        np.maximum.at(highest, point_idx[is_below], height_and_slope[is_below])
        is_highest = height_and_slope == highest[point_idx]
        nearest_edge[point_idx[is_highest]] = edge_idx[is_highest]
    return nearest_edge


def _find_southernmost(points: np.ndarray, group: np.ndarray) -> np.ndarray:
    order = np.lexsort((points.real, points.imag, group))
    return order[run_start_mask(group[order])]


def _build_rings(edges: Segments, is_required: np.ndarray | bool = False) -> pa.Array:
    """Build one closed ring per row from edge ends, dropping collinear vertices unless marked `is_required`."""
    chord = edges.end[_next_cyclic_index(run_start_mask(edges.row))] - edges.start
    retained = edges.take(
        is_required
        | (
            np.abs(cross(edges.end - edges.start, chord))
            > _COLLINEAR_TOLERANCE * norm(chord)
        )
    )
    is_first = run_start_mask(retained.row)
    ring_points = np.insert(
        retained.end, np.flatnonzero(is_first), retained.end[np.roll(is_first, -1)]
    )
    return _build_point_lists(
        ring_points, np.r_[retained.row, retained.row[is_first]], edges.n_rows
    )


@vectorized(AREA, MAX_CHUNK_BYTES)
def polygons_of(outlines: pa.Array) -> pa.Array:
    """Polygonize each outline, returning valid polygons, isolated points, ring counts, area and perimeter.

    Turning left at every vertex traces a single face, which separates polygons that touch. Turning
    right within each of those cycles then splits off the holes that touch its shell or each other.
    Any remaining hole is assigned to the polygon of the edge below it. Shells are oriented
    anticlockwise. Collinear vertices are dropped, except where rings touch.
    """
    segments = Segments.of(outlines)
    segments = segments.take(np.lexsort((segments.end, segments.start, segments.row)))
    edges = segments.take(segments.start != segments.end)
    points = segments.take(segments.start == segments.end)
    cycle, _ = rank_chain_items(_find_successor_edges(edges, edges.row, turn_left=True))
    ring, rank = rank_chain_items(_find_successor_edges(edges, cycle, turn_left=False))
    signed_areas = (
        cross(edges.start - edges.start[ring], edges.end - edges.start[ring]) / 2
    )
    is_shell = sum_by_group(ring, signed_areas, len(ring))[ring] > 0
    n_shells, n_holes = (
        np.bincount(edges.row[(rank == 0) & mask], minlength=segments.n_rows)
        for mask in (is_shell, ~is_shell)
    )

    holes = _find_southernmost(edges.start, cycle)
    holes = holes[
        ~np.isin(cycle[holes], cycle[is_shell]) & (n_shells[edges.row[holes]] > 1)
    ]
    polygon_id = np.where(
        n_shells[edges.row] > 1, cycle, np.searchsorted(edges.row, edges.row)
    )
    polygon_id = unite(
        polygon_id, holes, _find_edge_below(edges, edges.start[holes], edges.row[holes])
    )

    order = np.lexsort((rank, ring, ~is_shell, polygon_id))
    vertex_id, _ = assign_vertex_ids(edges.end, edges.row)
    ring_starts = order[rank[order] == 0]
    ring_edges = edges.take(order).in_rows(
        np.cumsum(rank[order] == 0) - 1, len(ring_starts)
    )
    rings = _build_rings(ring_edges, np.bincount(vertex_id)[vertex_id[order]] > 1)
    return make_struct_array(
        polygons=nest(
            nest(
                rings,
                np.diff(np.flatnonzero(is_shell[ring_starts]), append=len(ring_starts)),
            ),
            n_shells,
        ),
        points=_build_point_lists(points.start, points.row, segments.n_rows),
        n_shells=n_shells,
        n_holes=n_holes,
        plane_area=sum_by_group(edges.row, signed_areas, segments.n_rows),
        perimeter=sum_by_group(
            edges.row, norm(edges.end - edges.start), segments.n_rows
        ),
    )


@vectorized(POLYGONS)
def corners_only(shapes: pa.Array) -> pa.Array:
    """Remove collinear vertices from polygon rings."""
    return nest(
        nest(
            _build_rings(Segments.of(shapes.flatten().flatten())),
            sizes(shapes.flatten()),
        ),
        sizes(shapes),
    )


@vectorized(
    ArrayType(columns(segments=PACKED_SEGMENTS, contacts=LINE)), MAX_CHUNK_BYTES
)
def fragments(
    outlines: pa.Array, tile_boxes: pa.Array, windings: pa.Array, anchors: pa.Array
) -> pa.Array:
    """Split a tile-clipped outline into fragments that form whole polygons when joined on shared contacts.

    Contacts are the points where a fragment touches the tile border. A hole is attached to the edge
    below it, falling back to the preceding edge on the south border. If neither exists, its contact
    comes from `anchors`: the last y further south at which the outline crosses the tile's west line.
    All components without a contact are grouped into a single fragment.
    """
    edges = Segments.of(outlines)
    tiles = Tiles.of(tile_boxes, windings)
    endpoints = np.r_[edges.start, edges.end]
    row = np.tile(edges.row, 2)
    vertex_id, first = assign_vertex_ids(endpoints, row)
    (src, dst), vertices, row = vertex_id.reshape(2, -1), endpoints[first], row[first]
    root = unite(np.arange(len(vertices)), src, dst)

    lowest = _find_southernmost(vertices, root)
    lowest = lowest[vertices[lowest].imag > tiles.south[row[lowest]]]
    edge_below = _find_edge_below(edges, vertices[lowest], row[lowest])
    winding, prev_edge = tiles.on_floor(
        edges, np.ones(len(src), dtype=np.int64), vertices[lowest], row[lowest]
    )
    is_enclosed = np.where(
        edge_below >= 0, (edges.end.real > edges.start.real)[edge_below], winding > 0
    )
    lowest = lowest[is_enclosed]
    parent_edge = np.where(edge_below >= 0, edge_below, prev_edge)[is_enclosed]
    root = unite(root, lowest[parent_edge >= 0], src[parent_edge[parent_edge >= 0]])

    on_border = np.flatnonzero(tiles.border(vertices, row))
    anchored = lowest[parent_edge < 0]
    anchor_y = anchors.to_numpy(zero_copy_only=False)[row[anchored]]
    contacts = np.r_[vertices[on_border], tiles.west[row[anchored]] + 1j * anchor_y]
    contact_ids = np.r_[on_border, anchored]
    fragment, first = assign_vertex_ids(
        np.where(np.isin(root, root[contact_ids]), root, -1), row
    )
    parts = make_struct_array(
        segments=edges.in_rows(fragment[src], len(first)).by_row().packed(),
        contacts=_build_point_lists(
            contacts[np.argsort(fragment[contact_ids])],
            fragment[contact_ids],
            len(first),
        ),
    )
    return nest(parts, np.bincount(row[first], minlength=edges.n_rows))


@vectorized(NETWORK, MAX_CHUNK_BYTES)
def network_of(lines: pa.Array, *tile: pa.Array) -> pa.Array:
    """Node and deduplicate segments, merge them into lines between junctions or endpoints, and compute network metrics.

    Vertices on a tile's border are not counted. They are listed in `exits`, once for each incident edge.
    """
    tiles = Tiles.of(*tile) if tile else Tiles.uncut(len(lines))
    edges, _ = node(Segments.of(lines), tiles, directed=False)
    half_edges = Segments.together(edges, edges.turned(True))
    order = np.lexsort((half_edges.end, half_edges.start, half_edges.row))
    arcs = half_edges.take(order)
    reverse = np.roll(np.argsort(order), len(edges.row))[order]
    first = np.flatnonzero(run_start_mask(arcs.row, arcs.start))
    is_exit = tiles.border(arcs.start, arcs.row) > 0
    degree = np.where(is_exit[first], 0, np.diff(first, append=len(order)))

    successor = np.full(len(order), -1)
    degree_two = first[degree == 2]
    successor[reverse[degree_two]], successor[reverse[degree_two + 1]] = (
        degree_two + 1,
        degree_two,
    )
    line, rank = rank_chain_items(successor)
    line_order = np.lexsort((rank, line))
    forward_idx = line_order[(line < line[reverse])[line_order]]
    return make_struct_array(
        lines=arcs.take(forward_idx).chained(line[forward_idx]),
        n_junctions=np.bincount(arcs.row[first[degree > 2]], minlength=len(lines)),
        n_ends=np.bincount(arcs.row[first[degree == 1]], minlength=len(lines)),
        plane_length=sum_by_group(edges.row, norm(edges.end - edges.start), len(lines)),
        exits=_build_point_lists(arcs.start[is_exit], arcs.row[is_exit], len(lines)),
    )
