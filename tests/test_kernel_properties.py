"""Property-based tests that compare the Arrow kernels with exact arithmetic, without a Spark session."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_type

from placeloom.functions import grid, planar, predicates, segments, surface
from placeloom.functions.rings import polygons_from_lines
from placeloom.schemas import LINE, POLYGONS
from tests.brute.geometry import Shape, plain

DIRECTIONS = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
ORIGIN = (-19_000_000, 4_000_000)
STEP = 64

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
cell_sizes = st.sampled_from([64.0, 100.0, 128.0, 333.3, 4096.0])


def on_lattice(x, y):
    return ORIGIN[0] + STEP * x, ORIGIN[1] + STEP * y


@st.composite
def stars(draw, centre, shortest, longest):
    radii = draw(st.lists(st.integers(shortest, longest), min_size=8, max_size=8))
    vertices = [
        on_lattice(centre[0] + dx * radius, centre[1] + dy * radius)
        for (dx, dy), radius in zip(DIRECTIONS, radii)
    ]
    return [*vertices, vertices[0]][:: draw(st.sampled_from([1, -1]))]


@st.composite
def areas(draw):
    centre = draw(st.tuples(st.integers(-2, 2), st.integers(-2, 2)))
    large_ring = draw(stars(centre, 4, 6))
    small_ring = draw(stars(centre, 1, 2))
    return Shape(
        draw(
            st.sampled_from(
                [[[large_ring, small_ring]], [[large_ring]], [[small_ring]]]
            )
        )
    )


corners = st.builds(on_lattice, st.integers(-6, 6), st.integers(-6, 6))
lines = st.lists(corners, min_size=2, max_size=4).filter(
    lambda line: len(set(line)) > 1
)


def run(kernel, *columns, **constants):
    return kernel.__wrapped__(*columns, **constants).to_pylist()


def column(values, kind):
    return pa.array(values, to_arrow_type(kind))


def cut(kernel, way, kind, cell_size, margin=0.0):
    (parts,) = run(kernel, column([way], kind), pa.array([cell_size]), margin=margin)
    return {(part["cell_x"], part["cell_y"]): part for part in parts}


def match_parts_to_tiles(area, parts, cell_size):
    """Join parts to the area's tiles by cell. Return whether all parts matched, then the aligned tiles and parts."""
    tiles = cut(grid.tiles, area.polygons, POLYGONS, cell_size, grid.CELL_MARGIN)
    shared_cells = sorted(parts.keys() & tiles.keys())
    return len(shared_cells) == len(parts), *(
        column([side[cell] for cell in shared_cells], grid.CELL_PART)
        for side in (tiles, parts)
    )


@property_test_settings
@given(areas(), cell_sizes)
def test_tiled_point_in_polygon_matches_brute_force(area, cell_size):
    tiles = cut(grid.tiles, area.polygons, POLYGONS, cell_size)
    points = [on_lattice(x, y) for x, y in product(range(-8, 9), repeat=2)]
    tile_by_point = {
        point: tile
        for point in points
        if (tile := tiles.get((point[0] // cell_size, point[1] // cell_size)))
    }
    xs, ys = (
        pa.array([point[axis] for point in tile_by_point], pa.float64())
        for axis in (0, 1)
    )
    sides = dict(
        zip(
            tile_by_point,
            run(
                predicates.point_side,
                column(tile_by_point.values(), grid.CELL_PART),
                xs,
                ys,
            ),
        )
    )
    assert [sides.get(point, predicates.OUTSIDE) for point in points] == [
        area.side(point) for point in points
    ]


@property_test_settings
@given(areas(), lines, cell_sizes)
def test_tiled_line_containment_and_intersection_match_brute_force(
    area, line, cell_size
):
    all_matched, tiles, pieces = match_parts_to_tiles(
        area, cut(grid.pieces, line, LINE, cell_size), cell_size
    )
    sides = run(predicates.line_sides, tiles, pieces.field("segments"))
    contained = (
        all_matched
        and any(side["enters"] for side in sides)
        and not any(side["leaves"] for side in sides)
    )
    assert contained == area.contains_line(Shape(lines=[line]))
    assert any(
        run(predicates.line_touches, tiles, pieces.field("segments"))
    ) == area.within(Shape(lines=[line]), 0)


@property_test_settings
@given(areas(), areas(), cell_sizes)
def test_tiled_covers_predicate_matches_brute_force(outer, inner, cell_size):
    all_matched, outer_tiles, inner_tiles = match_parts_to_tiles(
        outer, cut(grid.tiles, inner.polygons, POLYGONS, cell_size), cell_size
    )
    assert (
        all_matched and all(run(predicates.tile_covers, outer_tiles, inner_tiles))
    ) == outer.covers(inner)


@property_test_settings
@given(areas(), lines)
def test_distance_is_between_nearest_points(area, line):
    (actual,) = run(
        segments.distance,
        column([area.polygons], POLYGONS),
        column([line], LINE),
        first_is_area=True,
    )
    assert actual == pytest.approx(area.distance(Shape(lines=[line])), abs=1e-9)


@property_test_settings
@given(areas())
def test_area_and_centroid_are_accurate_and_surface_point_is_inside(area):
    shapes = column([None, area.polygons], POLYGONS)
    (_, mass), (_, surface_point) = run(planar.area_mass, shapes), run(
        surface.on_polygons, shapes
    )
    assert tuple(mass.values()) == pytest.approx(
        (area.area, *area.centroid), abs=1e-8, rel=0
    )
    assert area.side(plain(surface_point)) == predicates.INSIDE


@property_test_settings
@given(areas(), st.randoms(use_true_random=False))
def test_rings_are_reassembled_from_shuffled_and_reversed_lines(area, rng):
    pieces = [
        ring[start : start + 3][:: rng.choice((1, -1))]
        for ring in area.polygons[0]
        for start in range(0, 8, 2)
    ]
    rng.shuffle(pieces)
    (polygons,) = run(polygons_from_lines, column([pieces], POLYGONS.elementType))
    assert [[set(ring) for ring in polygon] for polygon in plain(polygons)] == [
        list(map(set, area.polygons[0]))
    ]
