"""Test polygon union, line union and ring filling against exact arithmetic, with and without tiling."""

import math
import random
from collections import Counter

import pytest

from placeloom.functions.clipping import GRID_ORIGIN
from placeloom.operators import union
from placeloom.operators.union import (
    AREA_MEASURES,
    NETWORK_MEASURES,
    MAX_EDGES_PER_TASK,
    Overlay,
)
from placeloom.schemas import LINE, LONG, POLYGONS, columns
from tests.brute import overlay
from tests.brute.geometry import Shape, plain, turn
from tests.brute.rows import group_rows
from tests.compare import collect_rows
from tests.worlds import create_dataframe, box, make_rectangular_ring

parametrize_tiling = pytest.mark.parametrize(
    "task_edges", [MAX_EDGES_PER_TASK, 3], ids=["whole", "tiled"]
)


def run(spark, operation, kind, cases: list[list]) -> list[list[dict]]:
    """Apply the operation and return the rows for each case (a list of geometries). The first case has a null key."""
    rows = [
        {"id": case_id or None, "way": geometry}
        for case_id, case in enumerate(cases)
        for geometry in case
    ]
    rows_by_id = group_rows(
        collect_rows(
            operation(
                create_dataframe(spark, rows, columns(id=LONG, way=kind)).repartition(4)
            )
        ),
        "id",
    )
    return [rows_by_id[case_id or None] for case_id in range(len(cases))]


def sum_measures(parts: list[dict], measures: tuple[str, ...]) -> dict:
    return {name: sum(part[name] for part in parts) for name in measures}


def assert_valid_and_equal(parts: list[dict], expected: dict) -> None:
    assert sum_measures(parts, AREA_MEASURES) == pytest.approx(
        {name: expected[name] for name in AREA_MEASURES}, abs=1e-5
    )
    polygons = [polygon for part in parts for polygon in plain(part["polygons"])]
    assert sum(Shape([polygon]).area for polygon in polygons) == pytest.approx(
        expected["plane_area"], abs=1e-5
    )
    assert (len(polygons), sum(len(polygon) - 1 for polygon in polygons)) == (
        expected["n_shells"],
        expected["n_holes"],
    )
    for shell, *holes in polygons:
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
            for ring in (shell, *holes)
        )
        assert all(
            Shape([[shell]]).side(Shape([[hole]]).surface_point()) == 1
            for hole in holes
        )


def path(rng: random.Random, n_points: int, origin=(0, 0)) -> list[tuple]:
    """Sample points from a coarse grid to make duplicate points, collinearity and shared intersections likely."""
    return [
        (origin[0] + 3 * rng.randint(0, 6), origin[1] + 3 * rng.randint(0, 6))
        for _ in range(n_points)
    ]


def shapes(rng: random.Random, origin: tuple) -> list[list]:
    geometries = []
    for _ in range(rng.randint(2, 12)):
        a, b, c = path(rng, 3, origin)
        polygon_with_hole = [
            make_rectangular_ring(*a, a[0] + 9, a[1] + 9),
            make_rectangular_ring(a[0] + 3, a[1] + 1, a[0] + 6, a[1] + 8),
        ]
        geometries.append(
            rng.choice(
                [
                    box(*a, a[0] + 3, a[1] + 6),
                    [polygon_with_hole],
                    *2 * [[[[a, b, c, a]]]] * bool(turn(a, b, c)),
                ]
            )
        )
    return geometries


def parse_ascii_grid(*rows: str) -> list[list]:
    return [
        box(x, y, x + 1, y + 1)
        for y, row in enumerate(rows)
        for x, cell in enumerate(row)
        if cell == "#"
    ]


def test_rings_touching_at_a_point_are_counted_separately(spark):
    cases = {
        (1, 0): parse_ascii_grid("##", "##"),
        (2, 0): parse_ascii_grid("#.", ".#"),
        (4, 0): parse_ascii_grid(".#.", "#.#", ".#."),
        (1, 1): parse_ascii_grid("###", "#.#", "##."),
        (1, 2): parse_ascii_grid("####", "#.##", "##.#", "####"),
        (2, 1): parse_ascii_grid("#####", "#...#", "#.#.#", "#..##", "#####"),
    }
    results = run(spark, Overlay(["id"]).union_areas, POLYGONS, list(cases.values()))
    assert [(row["n_shells"], row["n_holes"]) for (row,) in results] == list(cases)
    assert plain(results[0][0]["polygons"]) == box(0, 0, 2, 2)


@parametrize_tiling
def test_union_areas_matches_exact_arithmetic(spark, task_edges):
    rng = random.Random(0)
    origins = [(0, 0), (-1_500_000.5, 6_800_000.25)] * 30
    cases = [(shapes(rng, origin), path(rng, 6, origin)) for origin in origins]
    cases += [
        (
            parse_ascii_grid(*("".join(rng.choices("##.", k=9)) for _ in range(9))),
            [(2.5, 2.5)],
        )
        for _ in range(6)
    ]
    # Cover holes and islands far from the outer boundary, an edge on a grid line, and point-only input.
    holes = [
        make_rectangular_ring(x, y, x + 1, y + 1)
        for x, y in ((21, 21), (21, 23), (23, 21), (37, 45))
    ]
    cases += [
        (
            [
                [[make_rectangular_ring(0, 0, 60, 60), *holes]],
                box(21.25, 21.25, 21.5, 21.5),
                box(70, 0, 80, 9),
            ],
            [(30, 30), (37.5, 45.5)],
        ),
        (
            [box(GRID_ORIGIN, GRID_ORIGIN, 9, 9), *parse_ascii_grid("....#", "#.#.#")],
            [],
        ),
        ([], path(rng, 30)),
    ]
    inputs = [
        polygons + [[[[point, point]]] for point in points]
        for polygons, points in cases
    ]
    for parts, case in zip(
        run(spark, Overlay(["id"], task_edges).union_areas, POLYGONS, inputs), cases
    ):
        expected = overlay.union(*case)
        assert_valid_and_equal(parts, expected)
        assert (
            sorted(point for part in parts for point in plain(part["points"]))
            == expected["points"]
        )


@parametrize_tiling
def test_fill_rings_matches_exact_arithmetic(spark, task_edges):
    rng = random.Random(1)
    bow_tie = [(0, 0), (8, 8), (8, 0), (0, 8), (0, 0)]
    cases = [
        [bow_tie],
        [make_rectangular_ring(0, 0, 9, 9)] * 2,
        [make_rectangular_ring(0, 0, 30, 30), make_rectangular_ring(9, 9, 11, 11)],
        [[(0, 0), (5, 1), (0, 0)]],
    ]
    for origin in [(0, 0), (1_500_000.5, -6_800_000.25)] * 30:
        rings = [path(rng, rng.randint(3, 7), origin) for _ in range(rng.randint(1, 3))]
        cases.append(
            [
                line
                for points in rings
                for line in (points[:3], [points[0], *points[:1:-1]])
            ]
        )
    results = run(spark, Overlay(["id"], task_edges).fill_rings, LINE, cases)
    for parts, lines in zip(results, cases):
        expected = overlay.measure_even_odd_area(lines)
        assert_valid_and_equal(parts, expected)
        assert any(part["fault"] for part in parts) != expected["is_sound"]
    assert [plain(part["fault"]) for part in results[0] if part["fault"]] == [
        pytest.approx((4, 4))
    ]


@parametrize_tiling
def test_union_lines_matches_exact_arithmetic(spark, task_edges):
    rng = random.Random(2)
    tile_boundary_x = GRID_ORIGIN + 4
    cases = [
        [path(rng, rng.randint(2, 5), origin) for _ in range(7)]
        for origin in [(0, 0), (1.5e6, 6.8e6)] * 30
    ]
    cases += [
        [
            [(0, 1), (tile_boundary_x, 1), (9, 1)],
            [(tile_boundary_x, 1), (7, 3)],
            [(1, 2), (tile_boundary_x, 3)],
            make_rectangular_ring(1, 1, 2, 2),
        ],
        [[(tile_boundary_x - 1, y), (tile_boundary_x + 1, 4 - y)] for y in (1, 3)]
        + [make_rectangular_ring(1, 1, 2, 2)],
    ]
    for parts, lines in zip(
        run(spark, Overlay(["id"], task_edges).union_lines, LINE, cases), cases
    ):
        expected = overlay.measure_network(lines)
        assert sum_measures(parts, NETWORK_MEASURES) == pytest.approx(
            {name: expected[name] for name in NETWORK_MEASURES}
        )
        output_lines = [line for part in parts for line in plain(part["lines"])]
        vertex_counts = Counter(vertex for line in output_lines for vertex in line)
        assert all(
            vertex_counts[vertex] == 1 for line in output_lines for vertex in line[1:-1]
        )
        assert Shape(lines=output_lines).length == pytest.approx(
            expected["plane_length"]
        )


def test_vertex_within_tolerance_is_treated_as_on_segment(spark):
    road = [(0, 0), (100, 0)]
    cases = [[road, [(50, gap), (50, 9)]] for gap in (9e-7, -9e-7, 2e-6)] + [
        [road, [(150, 0), (50, 5e-7)]]
    ]
    results = run(spark, Overlay(["id"]).union_lines, LINE, cases)
    assert [
        tuple(sum_measures(parts, NETWORK_MEASURES).values()) for parts in results
    ] == [
        pytest.approx(row)
        for row in ((1, 3, 109), (1, 3, 109), (0, 4, 109), (0, 2, 150))
    ]


def test_large_groups_are_not_aggregated_into_one_row(spark, monkeypatch):
    max_segment_counts = []
    original_stage_table = union.stage_table

    def stage_table_spy(df, label):
        df = original_stage_table(df, label)
        if label == "tiles":
            max_segment_counts.append(
                df.selectExpr(
                    "max(aggregate(segments, 0, (n, one) -> n + length(one))) / 32"
                ).first()[0]
            )
        return df

    monkeypatch.setattr(union, "stage_table", stage_table_spy)
    n, rng = 6000, random.Random(3)
    chained_boxes = [box(7 * i, 0, 7 * i + 10, 10) for i in range(n)]
    disjoint_boxes = [box(0, 20 * i, 10, 20 * i + 10) for i in range(n)]
    corners = [
        (0, 0),
        (0, 5),
        (5, 0),
        (5, 5),
        *((rng.uniform(0, 5), rng.uniform(0, 5)) for _ in range(n)),
    ]
    overlapping_boxes = [box(x, y, x + 10, y + 10) for x, y in corners]
    results = run(
        spark,
        Overlay(["id"], task_edges=1000).union_areas,
        POLYGONS,
        [chained_boxes, disjoint_boxes, overlapping_boxes],
    )
    assert [
        tuple(sum_measures(parts, AREA_MEASURES).values()) for parts in results
    ] == [
        pytest.approx(row)
        for row in (
            (1, 0, 70 * n + 30, 14 * n + 26),
            (n, 0, 100 * n, 40 * n),
            (1, 0, 225, 60),
        )
    ]
    assert (
        max(max_segment_counts) < 2000
        and max(part["n_shells"] for part in results[1]) < 500
    )


def test_large_ring_of_overlapping_lines_is_split_into_tiles(spark):
    n = 5000
    vertices = [
        (9e4 * math.cos(2 * math.pi * i / n), 9e4 * math.sin(2 * math.pi * i / n))
        for i in range(n)
    ]
    lines = [[vertices[i - 2], vertices[i - 1], vertices[i]] for i in range(n)] + [
        [(-1e5, 1), (1e5, 1)]
    ]
    (parts,) = run(spark, Overlay(["id"], task_edges=500).union_lines, LINE, [lines])
    expected_length = 2e5 + n * math.dist(vertices[0], vertices[1])
    assert tuple(sum_measures(parts, NETWORK_MEASURES).values()) == pytest.approx(
        (2, 2, expected_length)
    )
    assert max(sum(map(len, part["lines"])) for part in parts) < 1000


def test_null_geometry_produces_no_rows(spark):
    overlay_by_id = Overlay(["id"])
    for operation, kind in (
        (overlay_by_id.union_areas, POLYGONS),
        (overlay_by_id.fill_rings, LINE),
        (overlay_by_id.union_lines, LINE),
    ):
        assert run(spark, operation, kind, [[None]]) == [[]]
