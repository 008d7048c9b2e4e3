"""Tests for spatial joins and clustering on random grid-aligned geometry, where touching shapes and ties are common."""

import math
import random
from itertools import product

import pytest

from placeloom.functions import segments
from placeloom.functions.segments import Segments, gaps
from placeloom.operators import containment, crowding, proximity
from placeloom.operators.clustering import Clustering
from placeloom.operators.containment import AreaIndex
from placeloom.operators.hull import convex_hulls
from placeloom.operators.neighbours import (
    count_within,
    k_nearest,
    nearest_within,
    pairs_within,
)
from placeloom.operators.proximity import LineIndex, nearest_point
from placeloom.operators.relational import summarize
from placeloom.schemas import DOUBLE, INT, LINE, LONG, POLYGONS, TEXT, columns
from placeloom.storage.scratch import materialize
from tests.brute.geometry import Shape, chains, great_circle, hull_area, plain
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.worlds import (
    create_dataframe,
    create_arrow_table,
    box,
    make_rectangular_ring,
)

GRID_STEP = 256
DIRECTION_OFFSETS = [
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
]


def spot(rng, span=8):
    return GRID_STEP * rng.randint(-span, span), GRID_STEP * rng.randint(-span, span)


def star(rng, centre, min_radius, max_radius):
    vertices = [
        (
            centre[0]
            + dx * GRID_STEP * (radius := rng.randint(min_radius, max_radius)),
            centre[1] + dy * GRID_STEP * radius,
        )
        for dx, dy in DIRECTION_OFFSETS
    ]
    return [*vertices, vertices[0]][:: rng.choice((1, -1))]


def generate_random_polygons(rng):
    shapes = [
        box(-2e7, -2e7, 2e7, 2e7),
        [
            [make_rectangular_ring(0, 0, 1024, 1024)],
            [[(1024, 512), (2048, 0), (2048, 1024), (1024, 512)]],
        ],
    ]
    for _ in range(12):
        centre, (x, y) = spot(rng, 3), spot(rng, 5)
        shell = star(rng, centre, 4, 7)
        hole = star(rng, centre, 1, 2)
        shapes += [
            [[shell, hole]],
            [[shell]],
            [[hole]],
            box(x, y, x + GRID_STEP * rng.randint(1, 3), y + GRID_STEP),
        ]
    return [Shape(polygons) for polygons in shapes]


def generate_random_lines(rng, n, span=8, reach=3):
    def generate_random_walk():
        line = [spot(rng, span)]
        while len(set(line)) < 2 or rng.random() < 0.3:
            line.append(tuple(map(sum, zip(line[-1], spot(rng, reach)))))
        return line

    return [Shape(lines=[generate_random_walk()]) for _ in range(n)] + [
        Shape(lines=[[(512, 512), (1536, 512)]])
    ]


def create_shapes_df(spark, shapes, id_col):
    rows = [
        {
            id_col: i,
            "country_code": "DE",
            "way": shape.polygons or shape.lines[0],
            "plane_area": shape.area,
        }
        for i, shape in enumerate(shapes)
    ]
    return create_dataframe(
        spark,
        rows,
        columns(
            **{id_col: LONG},
            country_code=TEXT,
            way=POLYGONS if shapes[0].polygons else LINE,
            plane_area=DOUBLE,
        ),
    )


def collect_sorted_pairs(df, *names):
    return sorted(tuple(row) for row in df.select(*names).collect())


def find_matching_pairs(left_items, right_items, predicate):
    return [
        (i, j)
        for (i, left), (j, right) in product(
            enumerate(left_items), enumerate(right_items)
        )
        if predicate(left, right)
    ]


@pytest.fixture(
    params=[
        (1, 128.0, 1 << 30, 0),
        (2, 512.0, 0, 0),
        (3, 333.3, 1 << 30, 0),
        (4, 512.0, 0, 1000),
    ],
    ids=["fine", "salted", "off-lattice", "shuffled"],
)
def scene(request, spark, monkeypatch):
    seed, min_cell_size, broadcast_limit, unsalted_limit = request.param
    monkeypatch.setattr(containment, "MAX_UNSALTED_TILES", unsalted_limit)
    monkeypatch.setattr(containment, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(containment, "GRID_RATIO", 2)
    monkeypatch.setattr(crowding, "PAIRS_PER_SALT", 200)
    areas = generate_random_polygons(rng := random.Random(seed))
    return (
        rng,
        areas,
        AreaIndex.of(create_shapes_df(spark, areas, "area"), ["area"], min_cell_size),
    )


def test_points_in_areas(spark, scene):
    _, areas, index = scene
    points = list(product(range(-8 * GRID_STEP, 9 * GRID_STEP, GRID_STEP), repeat=2))
    result_df = index.covering_points(
        spark.createDataFrame(
            [("DE", i, float(x), float(y)) for i, (x, y) in enumerate(points)],
            ["country_code", "point", "x", "y"],
        )
    )
    sides = [
        (i, j, area.side(point))
        for (i, area), (j, point) in product(enumerate(areas), enumerate(points))
    ]
    assert collect_sorted_pairs(result_df, "area", "point", "on_boundary") == [
        (i, j, side == 0) for i, j, side in sides if side >= 0
    ]


def test_lines_in_areas(spark, scene):
    rng, areas, index = scene
    lines = generate_random_lines(rng, 150)
    lines_df = create_shapes_df(spark, lines, "line")
    assert collect_sorted_pairs(
        index.containing_lines(lines_df), "area", "line"
    ) == find_matching_pairs(areas, lines, Shape.contains_line)
    area_with_hole_index = index.labelled(spark.range(2, 3).toDF("area"), ["area"])
    assert collect_sorted_pairs(
        area_with_hole_index.touching_lines(lines_df), "line"
    ) == [(i,) for i, line in enumerate(lines) if areas[2].within(line, 0)]


def test_areas_in_areas(spark, scene):
    _, areas, index = scene
    assert collect_sorted_pairs(
        index.covering_areas(create_shapes_df(spark, areas, "inner")), "area", "inner"
    ) == find_matching_pairs(areas, areas, Shape.covers)


@pytest.mark.parametrize("pairs_per_salt", [10**9, 20], ids=["plain", "salted"])
def test_shapes_near_lines(spark, monkeypatch, pairs_per_salt):
    monkeypatch.setattr(crowding, "PAIRS_PER_SALT", pairs_per_salt)
    rng = random.Random(4)
    shapes = generate_random_polygons(rng)[1:25]
    lines = generate_random_lines(rng, 30, span=12) + [
        Shape(lines=[[(-1e6, -1e6), (1e6, 1e6)]])
    ]
    result_df = LineIndex.of(
        create_shapes_df(spark, lines, "line").drop("plane_area"), 2.0 * GRID_STEP
    ).near(create_shapes_df(spark, shapes, "shape"), ["country_code"])
    expected_pairs = find_matching_pairs(
        shapes, lines, lambda shape, line: shape.within(line, 2 * GRID_STEP)
    )
    assert_same_rows(
        result_df.select("shape", "line", "distance"),
        [
            {"shape": i, "line": j, "distance": shapes[i].distance(lines[j])}
            for i, j in expected_pairs
        ],
    )


@pytest.mark.parametrize(
    "module", [proximity, containment], ids=["near lines", "in areas"]
)
def test_dense_cell_pairs_are_distributed_across_tasks(
    spark, monkeypatch, setting, module
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(containment, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(crowding, "PAIRS_PER_SALT", 1000)
    joins = []
    monkeypatch.setattr(
        module,
        "salted_join",
        lambda *args: joins.append(crowding.salted_join(*args)) or joins[-1],
    )
    houses_df = create_shapes_df(
        spark, [Shape(box(9, 9, 10 + i / 10, 20)) for i in range(600)], "house"
    )
    if module is proximity:
        lines_df = create_shapes_df(
            spark, [Shape(lines=[[(1, y), (90, y)]]) for y in range(1, 51)], "line"
        )
        result_df = LineIndex.of(lines_df.drop("plane_area"), 400.0).near(
            houses_df, ["country_code"]
        )
    else:
        points_df = spark.range(50).selectExpr(
            "id", "'DE' AS country_code", "9.5D AS x", "10D AS y", "map(1, 2) AS tags"
        )
        result_df = AreaIndex.of(houses_df, ["house"]).covering_points(points_df)
    partition_ids_df = joins[0].rows.selectExpr("spark_partition_id() AS task")
    row_counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        result_df.count() == sum(row_counts) == 600 * 50
        and len(row_counts) >= 8
        and max(row_counts) < sum(row_counts) / 3
    )


def generate_clustered_lines(rng, x, y, n):
    starts = [(x + rng.uniform(0, 90), y + rng.uniform(0, 90)) for _ in range(n)]
    return [
        Shape(lines=[[start, (start[0] + 1, start[1] + 1)]])
        for start in starts + starts[:3]
    ]


@pytest.mark.parametrize("task_vertices", [100_000, 6], ids=["in tasks", "by bundles"])
@pytest.mark.parametrize("areas", [False, True], ids=["lines", "areas"])
def test_clustering_labels_and_merges_nearby_shapes(spark, areas, task_vertices):
    rng = random.Random(5)
    max_distance = float(GRID_STEP)
    if areas:
        shapes = [
            Shape(box(x, y, x + 128, y + 256))
            for x, y in (spot(rng, 20) for _ in range(150))
        ]
        shapes += [
            Shape(
                [
                    [
                        make_rectangular_ring(0, 0, 5000, 5000),
                        make_rectangular_ring(500, 500, 2500, 2500),
                    ]
                ]
            )
        ] * 2
    else:
        shapes = generate_random_lines(rng, 150, span=25, reach=2)
        # Add pairs of dense groups where only the outermost lines are within max_distance, or just beyond it.
        shapes += [
            line
            for row, separation in enumerate((330, 340, 348))
            for x in (0, separation)
            for line in generate_clustered_lines(rng, 20_000 + x, 2000 * row, 40)
        ]
    extra_cols = (
        "IF(id = 0, 7, nullif(id % 2, 0)) AS team",
        "nullif(id % 3, 0) AS colour",
    )
    df = materialize(create_shapes_df(spark, shapes, "id").selectExpr("*", *extra_cols))
    groups = [[0], range(1, len(shapes), 2), range(2, len(shapes), 2)]
    components = [
        sorted(ids)
        for group in groups
        for ids in chains(group, lambda a, b: shapes[a].within(shapes[b], max_distance))
    ]
    clustering = Clustering(
        ["team"],
        "id",
        max_distance,
        areas,
        task_vertices,
        task_links=10 * task_vertices,
    )

    expected_labels = sorted(
        (i, component[0], len(component)) for component in components for i in component
    )
    assert (
        collect_sorted_pairs(clustering.label(df), "id", "cluster_id", "cluster_size")
        == expected_labels
    )
    subclusters = [
        [i for i in component if i % 3 == colour]
        for component in components
        for colour in range(3)
    ]
    merged_df = clustering.merge(
        df,
        lambda clusters_df: clusters_df.selectExpr("members.id AS ids"),
        lambda members_df: summarize(
            members_df, ["cluster"], ids="sort_array(collect_list(id))"
        ).select("ids"),
        split_by="colour",
    )
    assert collect_sorted_pairs(merged_df, "ids") == sorted(
        (ids,) for ids in subclusters if ids
    )


def test_convex_hulls_across_batches_and_partitions(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(6)
    point_clouds = {
        i: [[spot(rng) for _ in range(3)] for _ in range(rng.randint(1, 60))]
        for i in range(8)
    }
    point_clouds |= {None: [[(1, 1)], [(1, 1)]], 9: [[(0, 0), (2, 2)], [(1, 1)]]}
    df = create_dataframe(
        spark,
        [
            {"key": key, "points": points}
            for key, point_cloud in point_clouds.items()
            for points in point_cloud
        ],
        columns(key=INT, points=LINE),
    )
    hulls = {
        row["key"]: plain(row["hull"])
        for row in collect_rows(convex_hulls(df.repartition(3), ["key"], "points"))
    }
    assert {key: Shape([[hull]]).area for key, hull in hulls.items()} == {
        key: hull_area(sum(point_cloud, []))
        for key, point_cloud in point_clouds.items()
    }
    assert (hulls[None], hulls[9]) == ([(1, 1)], [(0, 0), (2, 2), (0, 0)])


@pytest.fixture(params=[10**9, 2000], ids=["plain", "salted"])
def globe(request, spark, monkeypatch):
    """Generate points worldwide, near the antimeridian and a pole, in a dense cluster and at identical coordinates."""
    monkeypatch.setattr(crowding, "PAIRS_PER_SALT", request.param)
    rng = random.Random(7)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(80)]
    points += [
        (rng.choice((-1, 1)) * rng.uniform(179.9, 180), rng.uniform(-0.1, 0.1))
        for _ in range(40)
    ]
    points += [(rng.uniform(-180, 180), rng.uniform(89.8, 90)) for _ in range(40)]
    points += [
        (10 + rng.gauss(0, 1e-3), 50 + rng.gauss(0, 1e-3)) for _ in range(300)
    ] + [(10.0, 50.0)] * 30
    rows = [
        {
            "id": i,
            "team": (None, 1)[i % 2] if i > 3 else 2 + i // 3,
            "lon": lon,
            "lat": lat,
        }
        for i, (lon, lat) in enumerate(points)
    ]
    return rows, create_dataframe(
        spark, rows, columns(id=LONG, team=INT, lon=DOUBLE, lat=DOUBLE)
    )


@pytest.mark.parametrize("metres", [100, 15_000, 5_000_000])
def test_pairs_and_counts_within_a_radius(globe, metres):
    rows, df = globe
    expected_pairs = find_matching_pairs(
        rows, rows, lambda a, b: great_circle(a, b) <= metres
    )
    df = df.selectExpr("id", "lon", "lat", "'all' AS team")
    assert (
        collect_sorted_pairs(
            pairs_within(df, df.withColumnRenamed("id", "other"), ["team"], metres),
            "id",
            "other",
        )
        == expected_pairs
    )
    expected_counts = [
        (row["id"], sum(great_circle(row, other) <= metres for other in rows) - 1)
        for row in rows
    ]
    assert (
        collect_sorted_pairs(count_within(df, ["team"], metres), "id", "n_neighbours")
        == expected_counts
    )


def test_k_nearest_has_no_distance_limit(globe):
    rows, df = globe
    expected = [
        {
            "id": row["id"],
            "peer_id": peer_id,
            "peer_rank": rank,
            "distance_m": distance_m,
        }
        for row in rows
        for neighbours in [
            sorted(
                (great_circle(row, other), other["id"])
                for other in rows
                if other is not row and other["team"] == row["team"]
            )
        ]
        for rank, (distance_m, peer_id) in enumerate(neighbours[:5], 1)
    ]
    assert max(row["distance_m"] for row in expected) > math.pi * 1e6
    assert_same_rows(k_nearest(df, ["team"], "id", 5), expected)


def test_nearest_target_by_great_circle_and_planar_distance(globe):
    rows, df = globe
    queries_df = df.where("team IS NULL").drop("team")
    targets_df = df.where("team = 1").selectExpr("id AS target", "lon", "lat")

    def find_expected_pairs(distance_fn, reach):
        nearest = {
            row["id"]: min(
                (distance_fn(row, other), other["id"])
                for other in rows
                if other["team"] == 1
            )
            for row in rows
            if row["team"] is None
        }
        return [
            (query, target)
            for query, (distance, target) in nearest.items()
            if distance <= reach
        ]

    assert collect_sorted_pairs(
        nearest_within(queries_df, targets_df, [], "id", "target", 10_000),
        "id",
        "target",
    ) == find_expected_pairs(great_circle, 10_000)
    planar_dfs = (
        points_df.withColumnsRenamed({"lon": "x", "lat": "y"})
        for points_df in (queries_df, targets_df)
    )
    planar_pairs = collect_sorted_pairs(
        nearest_point(*planar_dfs, "id", "target", 0.1), "id", "target"
    )
    assert planar_pairs == find_expected_pairs(
        lambda a, b: math.hypot(a["lon"] - b["lon"], a["lat"] - b["lat"]), 0.1
    )


def generate_spiral_road_with_houses(rng, n_segments):
    """Generate a spiral road of short segments within one grid cell, with houses scattered across it."""
    angles = (8 * math.pi * i / n_segments for i in range(n_segments + 1))
    road = [
        (500 + 15 * angle * math.cos(angle), 500 + 15 * angle * math.sin(angle))
        for angle in angles
    ]
    corners = [
        (rng.uniform(-300, 1300), rng.uniform(0, 990)) for _ in range(n_segments // 4)
    ]
    return road, [box(x, y, x + 10, y + 6) for x, y in corners]


def test_line_with_many_segments_in_one_cell_uses_tree_search(spark):
    road, houses = generate_spiral_road_with_houses(random.Random(0), 400)
    lines = [
        {"line": 1, "name": "A", "way": road},
        {"line": 2, "name": "A", "way": road[::100]},
    ]
    shapes = [
        {"id": i, "name": "A", "way": way}
        for i, way in enumerate([*houses, box(0, 0, 999, 999)])
    ]
    index = LineIndex.of(
        create_dataframe(spark, lines, columns(line=LONG, name=TEXT, way=LINE)), 400
    ).materialized()
    result_df = index.near(
        create_dataframe(spark, shapes, columns(id=LONG, name=TEXT, way=POLYGONS)),
        ["name"],
        "id != 3",
    )
    pairs = [
        shape
        | line
        | {"distance": Shape(shape["way"]).distance(Shape(lines=[line["way"]]))}
        for shape, line in product(shapes, lines)
    ]
    assert "distances_from" in get_executed_plan(result_df)
    assert_same_rows(
        result_df,
        [pair for pair in pairs if pair["distance"] <= 400 and pair["id"] != 3],
    )


def test_tree_search_distance_computations_scale_near_linearly(monkeypatch):
    def count_distance_computations(n_segments):
        road, houses = generate_spiral_road_with_houses(random.Random(1), n_segments)
        road_table = create_arrow_table([{"road": road}], columns(road=LINE))
        house_table = create_arrow_table(
            [{"house": house} for house in houses], columns(house=POLYGONS)
        )
        batch_sizes = []
        monkeypatch.setattr(
            segments,
            "gaps",
            lambda *endpoints: batch_sizes.append(len(endpoints[0]))
            or gaps(*endpoints),
        )
        segments._distances_by_tree(
            *(
                Segments.of(table[0].combine_chunks())
                for table in (house_table, road_table)
            ),
            400,
        )
        return sum(batch_sizes)

    assert count_distance_computations(16_000) < 5.5 * count_distance_computations(4000)


def test_neighbour_counts_in_dense_cells_use_tree_search(spark, monkeypatch):
    monkeypatch.setattr(crowding.in_blocks, "__defaults__", (300,))
    rng = random.Random(2)
    points = [
        (rng.gauss(180, 1e-3) % 360 - 180, rng.gauss(47, 5e-4)) for _ in range(1200)
    ]
    rows = [
        {"id": i, "side": "a", "lon": lon, "lat": lat}
        for i, (lon, lat) in enumerate(points + points[:50])
    ]
    counts_df = count_within(
        create_dataframe(
            spark, rows, columns(id=LONG, side=TEXT, lon=DOUBLE, lat=DOUBLE)
        ),
        ["side"],
        100,
    )
    assert "_count_by_tree" in get_executed_plan(counts_df)
    assert_same_rows(
        counts_df,
        [
            a | {"n_neighbours": sum(great_circle(a, b) <= 100 for b in rows) - 1}
            for a in rows
        ],
    )


def test_long_narrow_area_is_split_into_tiles_with_few_edges(spark):
    south, north = (
        [(1000 * i, y + 100 * (i % 2)) for i in range(4000)] for y in (0, 10_000)
    )
    shell = [*south, *north[::-1], south[0]]
    rows = [{"area": 1, "country_code": "DE", "way": [[shell]]}]
    index = AreaIndex.of(
        create_dataframe(
            spark, rows, columns(area=LONG, country_code=TEXT, way=POLYGONS)
        ),
        ["area"],
    )
    n_tiles, max_tile_bytes = index.tiles.selectExpr(
        "count(*)", "max(length(tile.segments))"
    ).first()
    assert n_tiles <= len(shell) and max_tile_bytes <= 16 * segments.SEGMENT_BYTES
    points_df = spark.range(3999).selectExpr(
        "'DE' AS country_code",
        "1000D * id + 500 AS x",
        "explode(array(49D, 50D, 51D, 10049D, 10051D)) AS y",
    )
    counts_df = index.covering_points(points_df).groupBy("y", "on_boundary").count()
    assert collect_sorted_pairs(counts_df, *counts_df.columns) == [
        (50, True, 3999),
        (51, False, 3999),
        (10049, False, 3999),
    ]
