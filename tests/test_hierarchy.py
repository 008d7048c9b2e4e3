"""Per-step and end-to-end tests for the address build."""

import logging
from datetime import UTC, datetime
from functools import cache

import pytest

from placeloom import schemas
from placeloom.plans.hierarchy import (
    buildings,
    ids,
    importance,
    postcodes,
    queries,
    streets,
)
from placeloom.plans.hierarchy.tables import summarize_objects
from placeloom.plans.publishing.store import Store
from placeloom.storage.scratch import materialize
from tests.brute.geometry import plain, to_degrees
from tests.brute.hierarchy import LAYERS, Country, Hierarchy
from tests.brute.objects import Objects
from tests.brute.rows import group_rows, table, where, words
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import create_dataframe, box

STEPS = words("""
    build_country build_states admin_cities place_area_cities backfill_point_cities link_counties
    city_importance postal_areas assign_roads_to_cities dropped_roads cluster_road_pieces build_streets
    reassign_borough_streets street_importance match_addresses_by_name match_buildings_by_relation
    building_candidates build_buildings street_postcodes synthetic_postcodes address_points_in_buildings
    address_match_report locate_natural_features score_natural_features merge_natural_features
    street_name_suggestions postcode_conflicts build_address_tables
""")

brute_force = cache(Hierarchy.of)
shared_build = cache(queries.start_build)


@pytest.fixture(autouse=True)
def one_build_per_folder(monkeypatch):
    monkeypatch.setattr(
        queries,
        "start_build",
        lambda spark, folder, codes=None: shared_build(spark, folder, codes),
    )


@pytest.fixture
def german(spark, traps_dir):
    """Return a function that runs a query on the edge-case tables and keys its DE rows by OSM ID."""
    return lambda query: {
        row["osm_id"]: row
        for row in where(collect_rows(query(spark, traps_dir)), country_code="DE")
    }


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_brute_force(spark, data_dir, step):
    expected = getattr(brute_force(data_dir), step)
    assert expected
    assert_same_rows(getattr(queries, step)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "step", words("assign_compact_ids assign_internal_ids reuse_internal_ids")
)
def test_id_assignment_matches_brute_force(spark, data_dir, step):
    assert_same_rows(
        getattr(queries, step)(spark, data_dir), getattr(Objects(data_dir), step)
    )


def test_city_can_be_its_own_state_but_cannot_span_two_states(german):
    state_by_city = {
        osm_id: city["state_osm_id"]
        for osm_id, city in german(queries.admin_cities).items()
    }
    assert state_by_city == {
        -12: -12,
        -20: -10,
        -21: -10,
        -22: -10,
        -23: -11,
        -26: -11,
        -27: -11,
        -28: -11,
    }


def test_backfills_point_cities_only_in_boundaries_without_cities(german):
    assert {
        osm_id: city["polygon_osm_id"]
        for osm_id, city in german(queries.backfill_point_cities).items()
    } == {200: -20, 201: -20}


def test_road_pieces_cluster_across_gaps_equal_to_distance_threshold(german):
    streets_by_id = german(queries.build_streets)
    assert (streets_by_id[101]["osm_ids"], streets_by_id[104]["osm_ids"]) == (
        [101, 102, 103, 105],
        [104],
    )
    assert (streets_by_id[101]["rel_osm_ids"], streets_by_id[108]["rel_osm_ids"]) == (
        [7],
        [],
    )
    assert (streets_by_id[111]["city_osm_id"], streets_by_id[112]["city_osm_id"]) == (
        30,
        -28,
    )


def test_dropped_roads_have_expected_reasons(german):
    reasons = {
        osm_id: road["reason"] for osm_id, road in german(queries.dropped_roads).items()
    }
    assert reasons == {
        107: "on_boundary",
        109: "on_boundary",
        110: "outside_cities",
        114: "excluded_kind",
        115: "on_boundary",
    }


def test_buildings_are_clustered_before_splitting_by_postcode(german):
    members = {
        osm_id: building["osm_ids"]
        for osm_id, building in german(queries.build_buildings).items()
    }
    assert [members[osm_id] for osm_id in (1, 2, 4, 5, 6, 24)] == [
        [1, 3, 300],
        [2],
        [4],
        [5],
        [6],
        [24, 25],
    ]
    assert not members.keys() & {7, 14, 15, 16, 17}


def test_oversized_clusters_merged_by_aggregation_produce_same_rows(spark, data_dir):
    build = queries.start_build(spark, data_dir)
    for merge, members in (
        (streets.merge_roads, build.roads),
        (buildings.merge_candidates, build.candidates),
    ):
        members = materialize(members)
        assert_same_rows(
            merge(members, task_vertices=0).drop("segments"),
            collect_rows(merge(members)),
        )


def test_country_query_pushes_down_admin_level_filter(spark, traps_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    assert (
        "EqualTo(admin_level,2)"
        in queries.build_country(spark, traps_dir)._jdf.queryExecution().toString()
    )


def test_street_own_postcode_precedes_frequency_ranked_postcodes(german):
    streets_by_id = german(queries.street_postcodes)
    assert [streets_by_id[osm_id]["postcodes"] for osm_id in (101, 112, 113)] == [
        ["D", "C", "LINE", "A", "B", "R"],
        ["N"],
        None,
    ]


@pytest.mark.parametrize(("well_mapped", "n_derived"), [(3, 0), (4, 2)])
def test_postcode_outlines_are_derived_only_below_mapped_area_count_threshold(
    spark, traps_dir, well_mapped, n_derived
):
    build = queries.start_build(spark, traps_dir)
    assert (
        postcodes.derive_outlines(
            build.buildings, build.postal_areas, build.state_index, well_mapped
        ).count()
        == n_derived
    )


def test_city_importance_falls_back_to_population_without_articles(
    spark, traps_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        scored_cities = collect_rows(
            importance.score_cities(
                queries.start_build(spark, traps_dir).cities,
                importance.max_article_importance(None),
            )
        )
    assert "no encyclopedia table" in caplog.text
    assert all(
        city["importance"] == city["population_score"] and not city["from_wiki"]
        for city in scored_cities
    )
    assert where(scored_cities, osm_id=30)[0]["importance"] == pytest.approx(
        0.353874, abs=1e-6
    )


def test_writes_tables_for_single_country_with_id_offset(spark, traps_dir, tmp_path):
    started_at = datetime.now(UTC)
    queries.build_address_tables(spark, traps_dir, str(tmp_path), "de", id_offset=50)
    store = Store(spark, str(tmp_path))
    expected = Country(
        "DE",
        {name: table(traps_dir, f"imp_{name}") for name in LAYERS},
        table(traps_dir, "wiki_articles"),
        50,
    ).build_address_tables
    assert_same_rows(summarize_objects(store.objects()), expected)

    objects = collect_rows(store.objects())
    street_ids = {
        row["osm_id"]: row["compact_id"] for row in where(objects, object_type="street")
    }
    assert all(
        row["street_id"] == street_ids[row["street_osm_id"]]
        for row in where(objects, object_type="building")
    )
    assert all(
        row["updated_at"] >= started_at and row["deleted_at"] is None for row in objects
    )
    assert all(
        row["geometry"].pop("srid") == 4326 and any(row["geometry"].values())
        for row in objects
    )
    # Road 105 duplicates road 101 with its vertices reversed.
    main_street = plain(
        where(objects, object_type="street", osm_id=101)[0]["geometry"]["lines"]
    )
    assert [len(line) for line in main_street] == [2, 2, 3]
    country_polygons = plain(
        where(objects, object_type="country")[0]["geometry"]["polygons"]
    )
    assert country_polygons[0][0][2] == pytest.approx(
        to_degrees(box(0, 0, 100_000, 100_000))[0][0][2]
    )

    osm_rows = [row for row in expected if row["osm_id"] is not None]
    assert_same_rows(
        store.registry(),
        [
            row | {"internal_id": row["drawn_id"], "deleted_at": None}
            for row in osm_rows
        ],
    )
    assert_same_rows(
        store.aliases(), [rows[0] for rows in group_rows(osm_rows, "osm_id").values()]
    )


def test_duplicate_compact_id_raises(spark):
    duplicates = [
        {
            "country_code": "DE",
            "object_type": "street",
            "compact_id": 1,
            "osm_id": osm_id,
        }
        for osm_id in (1, 2)
    ]
    with pytest.raises(ValueError, match="compact id 1"):
        ids.require_unique_compact_ids(
            create_dataframe(spark, duplicates, schemas.OBJECT_CORE)
        )


def test_empty_layers_build_empty_tables(spark, empty_dir):
    assert queries.build_address_tables(spark, empty_dir).count() == 0
