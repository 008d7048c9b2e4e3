"""Tests for map index lookups: results against an exact-arithmetic full scan, and file pruning."""

import random
import re

import pytest

from placeloom.plans.search import queries
from placeloom.plans.search.map_index import BBOX_COLUMNS, MAP_INDEX_SCHEMA, MapIndex
from placeloom.schemas import DOUBLE, LONG, columns
from tests.brute.geometry import Shape, boxes_near
from tests.brute.hierarchy import Hierarchy
from tests.brute.rows import group_rows, where
from tests.compare import assert_same_rows, get_executed_plan
from tests.worlds import create_dataframe, box, make_rectangular_ring


def find_intersecting_objects(objects: list[dict], window: tuple) -> list[dict]:
    window_shape = Shape(box(*window))
    return [
        row | dict(zip(BBOX_COLUMNS, shape.box))
        for row in objects
        if boxes_near(window, (shape := row["shape"]).box)
        if any(
            window_shape.within(part, 0)
            for part in (shape, *(Shape([polygon]) for polygon in shape.polygons))
        )
    ]


def make_synthetic_objects() -> list[dict]:
    rng, rows = random.Random(0), []

    def add_object(
        object_type: str,
        street_id: int | None = None,
        code: str = "DE",
        **geometry: list,
    ) -> None:
        attrs = {
            "country_code": code,
            "object_type": object_type,
            "osm_id": len(rows),
            "street_osm_id": street_id,
        }
        rows.append(attrs | geometry | {"shape": Shape(**geometry)})

    add_object(
        "street", lines=[make_rectangular_ring(-40_000, -40_000, 40_000, 40_000)]
    )
    add_object(
        "street", lines=[[(-90_000, -90_000), (90_000, 90_000)], [(0, 500), (0, 900)]]
    )
    add_object(
        "building",
        1,
        polygons=[
            [
                make_rectangular_ring(0, 0, 900, 900),
                make_rectangular_ring(100, 100, 800, 800),
            ]
        ],
        points=[(2000, 0)],
    )
    add_object(
        "building", 1, polygons=[*box(5000, 0, 5900, 900), *box(5000, 0, 5800, 900)]
    )
    add_object("building", 1, "FR", points=[(50, 50)])
    for _ in range(150):
        x, y, street_id = (
            100 * rng.randint(-600, 600),
            100 * rng.randint(-600, 600),
            len(rows),
        )
        add_object("street", lines=[[(x, y), (x + 100 * rng.randint(-9, 9), y + 900)]])
        for step in range(rng.randint(0, 6)):
            add_object(
                "building",
                street_id,
                polygons=box(x + 100, y + 100 * step, x + 200, y + 100 * step + 50),
            )
    return rows


OBJECTS = make_synthetic_objects()
# Windows inside a polygon hole, on the hole's boundary, inside two overlapping footprints, at a member point,
# beside a diagonal road, and covering all objects.
WINDOWS = [
    (500, 200, 600, 300),
    (500, 100, 600, 300),
    (5100, 100, 5200, 200),
    (2000, 0, 2000, 0),
    (-9000, 5, -5, 9000),
    (-1e5, -1e5, 1e5, 1e5),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("map index"))
    MapIndex.write(
        create_dataframe(spark, OBJECTS, MAP_INDEX_SCHEMA), root, rows_per_file=20
    )
    return MapIndex.open(spark, root)


def test_windows_around_places_match_full_scan(spark, data_dir):
    hierarchy = Hierarchy.of(data_dir)
    buildings_by_street = group_rows(
        hierarchy.build_buildings, "country_code", "street_osm_id"
    )
    objects = [
        row | {"object_type": "building", "n_buildings": None}
        for row in hierarchy.build_buildings
    ] + [
        row
        | {
            "object_type": "street",
            "n_buildings": len(buildings_by_street[row["country_code"], row["osm_id"]]),
        }
        for row in hierarchy.build_streets
    ]
    expected = [
        row
        | {
            "window_country_code": place["country_code"],
            "window_osm_id": place["osm_id"],
        }
        for place in where(hierarchy.points, layer="place")
        for x, y in place["shape"].points
        for row in find_intersecting_objects(
            objects, (x - 500, y - 500, x + 500, y + 500)
        )
    ]
    assert_same_rows(queries.lookup_map_windows(spark, data_dir), expected)


def test_batch_lookup_with_mixed_window_sizes_matches_full_scan(spark, index):
    rng, windows = random.Random(1), list(WINDOWS)
    for _ in range(150):
        x = 100 * rng.randint(-600, 600)
        y = 100 * rng.randint(-600, 600)
        windows.append(
            (x, y, x + rng.choice([0, 300, 4000, 30_000]), y + rng.choice([100, 4000]))
        )
    window_rows = [
        dict(zip(("nth", *BBOX_COLUMNS), (i, *window)))
        for i, window in enumerate(windows)
    ]
    result = index.in_windows(
        create_dataframe(
            spark,
            [*window_rows, *window_rows[:3], {}],
            columns(nth=LONG, **dict.fromkeys(BBOX_COLUMNS, DOUBLE)),
        )
    )
    expected = [
        row | {"nth": i}
        for i, window in enumerate(windows)
        for row in find_intersecting_objects(OBJECTS, window)
    ]
    assert_same_rows(result.select("nth", "osm_id", *BBOX_COLUMNS), expected)


@pytest.mark.parametrize("window", WINDOWS)
def test_single_window_lookup_matches_full_scan(index, window):
    assert_same_rows(
        index.window(*window).select("osm_id", *BBOX_COLUMNS),
        find_intersecting_objects(OBJECTS, window),
    )


def test_single_window_lookup_prunes_files_and_pushes_down_bbox_filter(index, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    result = index.window(30_000, -30_000, 31_000, -29_000)
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", get_executed_plan(result))[
        1
    ]
    assert (
        "LessThanOrEqual(xmin,31000.0)" in pushed_filters
        and "GreaterThanOrEqual(ymax,-30000.0)" in pushed_filters
    )
    assert 0 < len(
        result.inputFiles()
    ) < index.objects.files.count() / 5 and "Exchange" not in get_executed_plan(result)


def test_building_lookup_by_street_avoids_full_country_scan(index):
    for street_id in (
        0,
        1,
        where(OBJECTS, object_type="building")[-1]["street_osm_id"],
    ):
        result = index.buildings_of("de", street_id)
        assert_same_rows(
            result.select("osm_id"),
            where(OBJECTS, country_code="DE", street_osm_id=street_id),
        )
        assert len(result.inputFiles()) < index.objects.files.count() / 3


def test_empty_index_returns_no_rows_and_incomplete_index_is_rejected(spark, tmp_path):
    index = MapIndex.write(create_dataframe(spark, [], MAP_INDEX_SCHEMA), str(tmp_path))
    windows = spark.createDataFrame([(0.0, 0.0, 9.0, 9.0)], BBOX_COLUMNS)
    assert index.window(0, 0, 9, 9).count() == index.in_windows(windows).count() == 0
    with pytest.raises(FileNotFoundError):
        MapIndex.open(spark, str(tmp_path / "elsewhere"))
