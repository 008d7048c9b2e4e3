"""Tests for polygon ring repair on individual cases and full extracts. The defects are synthetic."""

from dataclasses import replace

import pytest

from placeloom import schemas
from placeloom.operators.union import AREA_MEASURES, MAX_EDGES_PER_TASK
from placeloom.plans.importing import assembly
from placeloom.plans.importing.job import import_layers
from placeloom.plans.importing.mapping_file import ADDRESS_RULES
from placeloom.plans.importing.repair import candidate_lines, repair
from placeloom.sources.tables import Elements
from tests.brute.geometry import Shape, plain
from tests.brute.importing import Import
from tests.brute.overlay import repaired
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import create_dataframe, make_rectangular_ring, write_tables

LINES_SCHEMA = schemas.columns(
    osm_id=schemas.LONG, country_code=schemas.TEXT, way=schemas.LINE
)
# Each case pairs input lines with the expected (status, fault location, shell count, hole count, area).
CASES = [
    (
        [make_rectangular_ring(0, 0, 9, 9), make_rectangular_ring(1, 1, 2, 2)],
        ("sound", None, 1, 1, 80),
    ),
    ([[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]], ("repaired", (2, 2), 2, 0, 8)),
    (
        [[(0, 0), (4, 0), (3, 2), (5, 2), (4, 0), (8, 0), (8, 8), (0, 8), (0, 0)]],
        ("repaired", (4, 0), 1, 1, 62),
    ),
    (
        [
            make_rectangular_ring(2, 2, corner, corner)[i : i + 3]
            for corner in (0, 5)
            for i in (0, 2)
        ],
        ("repaired", (2, 2), 2, 0, 13),
    ),
    (
        [make_rectangular_ring(0, 0, 2, 2), make_rectangular_ring(2, 0, 4, 2)],
        ("repaired", (2, 0), 1, 0, 8),
    ),
    ([[(0, 0), (2, 0), (7, 0), (2, 0), (2, 2), (0, 0)]], ("repaired", (2, 0), 1, 0, 2)),
    ([[(0, 0), (5, 5), (0, 0)]], ("no_area", (0, 0), None, None, None)),
    (
        [make_rectangular_ring(0, 0, 9, 9), make_rectangular_ring(1, 1, 2, 2)[:-1]],
        ("open_ring", (1, 1), None, None, None),
    ),
    (
        [None, make_rectangular_ring(1, 1, 2, 2)[:-1]],
        ("missing_member", None, None, None, None),
    ),
]


@pytest.mark.parametrize("task_edges", [MAX_EDGES_PER_TASK, 2], ids=["whole", "tiled"])
def test_each_defect_is_repaired_or_reported_with_its_location(
    spark, tmp_path, task_edges
):
    rows = [
        {"osm_id": i, "country_code": "AT", "way": way}
        for i, (lines, _) in enumerate(CASES)
        for way in lines
    ]
    repairs = repair(create_dataframe(spark, rows, LINES_SCHEMA), task_edges)
    report = (
        repairs.report.orderBy("osm_id")
        .select("status", "fault", *AREA_MEASURES[:3])
        .collect()
    )
    assert [list(row) for row in report] == [
        list(map(pytest.approx, expected)) for _, expected in CASES
    ]
    repairs.save(str(tmp_path))
    areas_df, rejects_df = (
        spark.read.parquet(str(tmp_path / name / "country_code=AT"))
        for name in ("areas", "rejects")
    )
    assert sum(
        Shape(plain(row["way"])).area for row in collect_rows(areas_df)
    ) == pytest.approx(173)
    assert [row.reason for row in rejects_df.orderBy("osm_id").collect()] == [
        "no_area",
        "open_ring",
        "missing_member",
    ]


def test_repaired_extracts_match_exact_arithmetic_reference(spark, data_dir):
    elements = Elements.read(spark, data_dir).distinct()
    report_df = repair(
        candidate_lines(
            assembly.assemble_lines(elements.ways, elements.nodes), elements.relations
        )
    ).report
    expected = [
        row | repaired(row["lines"]) for row in Import.of(data_dir).area_candidates
    ]
    assert_same_rows(report_df.drop("fault"), expected, 1e-7)


def test_import_repairs_polygons_when_enabled(spark, tmp_path):
    vertices = [(0, 0), (1e-3, 1e-3), (1e-3, 0), (0, 1e-3)]
    nodes = [
        {"node_id": i, "country_code": "AT", "lon": x, "lat": y, "tags": {}}
        for i, (x, y) in enumerate(vertices)
    ]
    bow_tie = {
        "way_id": 1,
        "country_code": "AT",
        "refs": [0, 1, 2, 3, 0],
        "tags": {"building": "hall"},
    }
    elements = Elements.read(
        spark, write_tables(tmp_path, {"map_nodes": nodes, "map_ways": [bow_tie]})
    )
    (building,) = import_layers(
        elements, replace(ADDRESS_RULES, repair_polygons=True)
    ).buildings.collect()
    assert (building.kind, [len(shell) for (shell,) in building.way]) == (
        "hall",
        [4, 4],
    )
