"""Tests for the address build's staging, query plans and parameters."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from placeloom.plans.hierarchy import buildings, queries, streets
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.hierarchy.importance import Weights
from placeloom.session import run_concurrently
from placeloom.sources.tables import Layers
from placeloom.storage.scratch import (
    BUCKETED_STAGES,
    materialize,
    scratch_scope,
    stage_bucketed,
    stage_table,
)
from tests.brute import overlay
from tests.brute.geometry import geodesic_lengths, plain, to_degrees
from tests.brute.hierarchy import Hierarchy
from tests.brute.rows import where
from tests.compare import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def build(spark, traps_dir):
    return queries.start_build(spark, traps_dir)


def shuffled_columns(df) -> set[str]:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


def test_matches_are_joined_back_without_shuffling_geometry(spark, build, setting):
    matches = [
        materialize(df) for df in (build.name_matches, build.best_relation_matches)
    ]
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for joined in (
        streets.assign_roads(build.all_roads, build.road_holders, build.cities),
        buildings.choose_streets(build.addresses, *matches),
    ):
        assert "Bucketed: true" in get_executed_plan(joined) and {
            "osm_id",
            "way",
        } & shuffled_columns(joined) == {"osm_id"}
    assert not spark.catalog.listTables(pattern="placeloom*")


def test_staging_needs_no_catalog_when_bucketing_is_disabled(spark, setting):
    setting(BUCKETED_STAGES, "false")
    staged = stage_bucketed(
        spark.range(12).selectExpr("id % 3 AS id", "id % 2 AS source"),
        "rows",
        ["id"],
        ["source"],
    )
    assert staged.count() == 6 and "Bucketed" not in get_executed_plan(staged)


def test_unused_geometry_columns_are_pruned(build, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    for df in (
        build.street_relations,
        build.relation_matches,
        build.finished_buildings.select("postcode"),
    ):
        read_schemas = re.findall("ReadSchema: (.*)", get_executed_plan(df))
        assert (
            read_schemas
            and "ExistingRDD" not in get_executed_plan(df)
            and not re.search("x:double|segments", "".join(read_schemas))
        )


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    def create_staged_file() -> Path:
        return Path(
            stage_table(spark.range(1), "rows").inputFiles()[0].removeprefix("file://")
        )

    outer_path = create_staged_file()
    with scratch_scope(spark):
        scoped_paths = [
            create_staged_file(),
            *run_concurrently(spark, [create_staged_file]),
        ]
    assert (
        outer_path.exists()
        and create_staged_file().exists()
        and not any(path.exists() for path in scoped_paths)
    )


def test_ranking_weights_are_configurable(spark, traps_dir):
    weights = Weights(
        {"hamlet": 10_000}, 1000, {"residential": 0.25}, other_road=0, state_floor=0
    )
    build = AddressBuild(Layers.read(spark, traps_dir).only("DE"), weights=weights)
    cities = {row["osm_id"]: row for row in collect_rows(build.finished_cities)}
    assert (cities[30]["importance"], cities[-22]["importance"]) == pytest.approx(
        (4 / 7, 3 / 7)
    )
    ranked = collect_rows(build.ranked_streets)
    assert {row["class_weight"] for row in ranked} == {0, 0.25}
    assert all(
        row["base"] == cities[row["city_osm_id"]]["importance"] for row in ranked
    )


def test_oversized_clusters_produce_same_building_members(build):
    assert_same_rows(
        buildings.building_members(build.candidates, task_vertices=0),
        collect_rows(build.building_members),
    )


def test_dissolved_objects_are_written_with_attributes_and_geometry_in_degrees(
    spark, build, traps_dir, tmp_path
):
    reference = Hierarchy.of(traps_dir)
    expected = [
        row | overlay.dissolve_building(row["members"])
        for row in reference.build_buildings
    ]
    assert_same_rows(
        build.dissolved_buildings().save(str(tmp_path / "buildings")), expected
    )
    saved = build.dissolved_streets().save(str(tmp_path / "streets"))
    expected = [
        row | overlay.measure_network(row["shape"].lines)
        for row in reference.reassign_borough_streets
    ]
    expected = [
        row | {"length_m": length}
        for row, length in zip(
            expected, geodesic_lengths([row["shape"] for row in expected])
        )
    ]
    assert_same_rows(saved.drop("base", "class_weight", "importance"), expected)
    (saved_street,) = where(
        collect_rows(spark.read.parquet(str(tmp_path / "streets" / "country_code=DE"))),
        osm_id=104,
    )
    (source_line,) = where(reference.build_streets, country_code="DE", osm_id=104)[0][
        "shape"
    ].lines
    assert plain(saved_street["geometry"]["lines"]) == [
        [pytest.approx(point) for point in sorted(to_degrees(source_line))]
    ]


def test_dissolve_option_merges_overlaps_and_corrects_lengths(spark, traps_dir):
    layers = Layers.read(spark, traps_dir).only("DE")
    # Synthetic overlaps: duplicate the first half of a road and an entire footprint.
    midpoint_expr = (
        "named_struct('x', (way[0].x + way[1].x) / 2, 'y', (way[0].y + way[1].y) / 2)"
    )
    road = layers.lines.where("osm_id = 104").withColumn(
        "way", expr(f"array(way[0], {midpoint_expr})")
    )
    lines, footprints = (
        df.union(overlap_df.withColumn("osm_id", lit(9000)))
        for df, overlap_df in (
            (layers.lines, road),
            (layers.buildings, layers.buildings.where("osm_id = 4")),
        )
    )
    build = AddressBuild(
        replace(layers, lines=lines, buildings=footprints), dissolve=True
    )
    build.prepare("finished_streets", "finished_buildings")
    (street,) = build.finished_streets.where("osm_id = 104").collect()
    (building,) = build.finished_buildings.where("osm_id = 4").collect()
    (expected,) = where(
        Hierarchy.of(traps_dir).street_importance, country_code="DE", osm_id=104
    )
    assert (street.osm_ids, len(street.lines), street.length_m) == (
        [104, 9000],
        1,
        pytest.approx(expected["length_m"]),
    )
    assert (building.osm_ids, len(building.polygons)) == ([4, 9000], 1)
