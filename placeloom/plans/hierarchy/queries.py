"""Queries for the address build and each of its steps, run on the imported layers in a data directory.

Queries that write output take an `out_dir`, which defaults to a new directory in shared scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries
from placeloom.functions.projection import lon_lat
from placeloom.functions.text import clean_housenumber, starts_with_digit
from placeloom.operators.clustering import Clustering
from placeloom.plans.hierarchy import (
    audits,
    buildings,
    ids,
    importance,
    postcodes,
    regions,
    streets,
)
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.hierarchy.tables import summarize_objects
from placeloom.plans.publishing.store import Store
from placeloom.session import run_concurrently
from placeloom.sources.tables import (
    Layers,
    read_optional_table,
    read_table,
    deduplicate_layer,
)
from placeloom.storage import partitioned
from placeloom.storage.scratch import materialize, new_output_path

_CITY_COLUMNS = (
    "country_code",
    "osm_id",
    "name",
    "place",
    "postal_code",
    "admin_level",
    "state_osm_id",
    *lon_lat(),
)


def start_build(
    spark: SparkSession, data_dir: str, codes: countries.CountryCodes | None = None
) -> AddressBuild:
    return AddressBuild(
        Layers.read(spark, data_dir).only(codes),
        read_optional_table(spark, data_dir, "wiki_articles"),
    )


def build_address_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: countries.CountryCodes | None = None,
    id_offset: int = 0,
) -> DataFrame:
    """Build the full ranked hierarchy with IDs, write its nine tables, and return a summary of the written objects."""
    store = Store(spark, out_dir or new_output_path(spark, "address-tables"))
    store.write(start_build(spark, data_dir, codes).tables(id_offset), codes)
    return summarize_objects(countries.only(store.objects(), codes))


def build_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the largest top-level boundary in each extract as its country."""
    boundaries_df = read_table(spark, data_dir, "imp_areas").where(regions.IS_TOP_LEVEL)
    countries_df = regions.pick_countries(regions.measure_areas(boundaries_df))
    return countries_df.selectExpr(
        "country_code", "osm_id", "name", "plane_area", *lon_lat()
    )


def build_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's states, falling back to all candidates if its boundary contains none."""
    return start_build(spark, data_dir).states.selectExpr(
        "country_code", "osm_id", "name", "country_osm_id", "fallback", *lon_lat()
    )


def admin_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities built from administrative boundaries that are covered by a state."""
    return start_build(spark, data_dir).boundary_cities.selectExpr(*_CITY_COLUMNS)


def place_area_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements that have a polygon but no administrative boundary."""
    return (
        start_build(spark, data_dir)
        .polygon_cities.where("origin = 'area'")
        .selectExpr(*_CITY_COLUMNS)
    )


def backfill_point_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements mapped only as a point, with the boundary polygon assigned to each."""
    return start_build(spark, data_dir).point_cities.selectExpr(
        *_CITY_COLUMNS, "polygon_osm_id"
    )


def link_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cities, with the smaller ones linked to their county."""
    return start_build(spark, data_dir).linked_cities.selectExpr(
        "country_code",
        "osm_id",
        "origin",
        "name",
        "place",
        "admin_level",
        "state_osm_id",
        "county_osm_id",
    )


def city_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city by population. Wikipedia importance takes precedence where available."""
    return start_build(spark, data_dir).scored_cities.selectExpr(
        "country_code",
        "osm_id",
        "population",
        "population_score",
        "importance",
        "from_wiki",
    )


def postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapped postcode boundaries with their assigned states."""
    return start_build(spark, data_dir).postal_areas.selectExpr(
        "country_code", "osm_id", "state_osm_id", "postal_code", *lon_lat()
    )


def synthetic_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive and write postcode outlines for countries with few mapped postcode boundaries."""
    build = start_build(spark, data_dir)
    outlines_df = postcodes.derive_outlines(
        build.buildings, build.postal_areas, build.state_index
    )
    return partitioned.save(
        outlines_df,
        f"{out_dir or new_output_path(spark, 'postcodes')}/postcode_outlines",
    ).drop("hull")


def assign_roads_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each street-class road to a single city that fully contains it."""
    return start_build(spark, data_dir).roads.selectExpr(
        "country_code", "osm_id", "name", "city_osm_id", "place_order"
    )


def dropped_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named roads that are not part of any street, with the reason each was dropped."""
    build = start_build(spark, data_dir)
    return streets.explain_dropped_roads(
        build.layers.lines, build.road_holders, build.city_index
    )


def cluster_road_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster roads, railways and rivers by name and proximity, ignoring city boundaries."""
    lines_df = materialize(
        deduplicate_layer(read_table(spark, data_dir, "imp_lines").drop("tags", "kind"))
    )
    clustered_df = Clustering(
        ["name", "country_code", "layer"], "osm_id", streets.PIECE_GAP
    ).label(lines_df)
    return clustered_df.selectExpr(
        "country_code", "layer", "osm_id", "cluster_id", "cluster_size"
    )


def build_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build streets by merging nearby roads that share a name and city."""
    build = start_build(spark, data_dir)
    return streets.enrich_streets(
        build.streets, build.street_relations, build.city_polygons
    ).selectExpr(
        "country_code",
        "osm_id",
        "name",
        "city_osm_id",
        "osm_ids",
        "rel_osm_ids",
        "city_area",
        *lon_lat(),
    )


def reassign_borough_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's final city, and its district if it is in a borough."""
    return start_build(spark, data_dir).moved_streets.selectExpr(
        "country_code", "osm_id", "name", "city_osm_id", "district_osm_id"
    )


def street_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each street by its city, state, road class and length."""
    scored_df = start_build(spark, data_dir).ranked_streets
    return scored_df.selectExpr(
        "country_code", "osm_id", "base", "class_weight", "length_m", "importance"
    )


def street_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's postcodes, most frequent first."""
    build = start_build(spark, data_dir)
    build.prepare("addresses", "streets")
    return postcodes.with_postcodes(build.streets, build.buildings).selectExpr(
        "country_code", "osm_id", "postcodes"
    )


def locate_natural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named peaks, water bodies, islands and rivers with their state and city."""
    return start_build(spark, data_dir).located_features.selectExpr(
        "country_code",
        "osm_id",
        "source",
        "name",
        "kind",
        "state_osm_id",
        "city_osm_id",
        *lon_lat(),
    )


def score_natural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score natural features by area, elevation or kind. Wikipedia importance takes precedence where available."""
    build = start_build(spark, data_dir)
    scored_df = importance.score_features(build.features, build.articles)
    return scored_df.selectExpr(
        "country_code", "osm_id", "kind", "own_score", "importance"
    )


def merge_natural_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the parts of each river, lake or other feature into one scored point per state."""
    return start_build(spark, data_dir).merged_features.selectExpr(
        "country_code",
        "osm_id",
        "name",
        "kind",
        "state_osm_id",
        "city_osm_id",
        "n_members",
        "importance",
        "lon",
        "lat",
    )


def match_addresses_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match footprints and address points to all nearby streets with the same street name."""
    return start_build(spark, data_dir).name_matches.selectExpr(
        "country_code", "source", "osm_id", "street_osm_id", "distance"
    )


def match_buildings_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match footprints to streets through street relations."""
    return start_build(spark, data_dir).relation_matches


def building_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street selected for each footprint and address point matched by any rule."""
    return start_build(spark, data_dir).candidates.drop("way")


def build_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge nearby footprints and points that share an address into buildings."""
    return start_build(spark, data_dir).buildings.selectExpr(
        "country_code",
        "osm_id",
        "osm_ids",
        "street_osm_id",
        "housenumber",
        "unit",
        "postcode",
        *lon_lat(),
    )


def clean_housenumbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each raw house number and flag whether it is usable."""
    addresses_df = buildings.union_addresses(
        read_table(spark, data_dir, "imp_buildings"),
        read_table(spark, data_dir, "imp_points"),
    )
    with_housenumber_df = addresses_df.where("housenumber IS NOT NULL")
    distinct_df = with_housenumber_df.selectExpr(
        "country_code", "source", "osm_id", "housenumber AS raw"
    ).distinct()
    return distinct_df.selectExpr(
        "*", f"{clean_housenumber('raw')} AS cleaned"
    ).selectExpr("*", f"{starts_with_digit('cleaned')} AS usable")


def address_points_in_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match address points to the footprints that cover them, including points on the boundary."""
    return buildings.points_in_footprints(
        read_table(spark, data_dir, "imp_points"),
        read_table(spark, data_dir, "imp_buildings"),
    )


def address_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per country how many footprints are included in the address table and why the rest are excluded."""
    build = start_build(spark, data_dir)
    build.prepare("addresses", "streets")
    return buildings.match_report(
        build.addresses, build.name_matches, build.best_relation_matches, build.streets
    )


def street_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely street for addresses whose street name has no match nearby."""
    build = start_build(spark, data_dir)
    build.prepare("addresses", "streets")
    return audits.suggest_streets(
        build.addresses, build.name_matches, build.streets
    ).selectExpr(
        "country_code",
        "source",
        "osm_id",
        "addr_street",
        "street_osm_id",
        "street_name",
        "divergence",
        "distance",
    )


def postcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprints whose postcode conflicts with the mapped postcode boundaries that contain them."""
    conflicts_df = audits.postcode_conflicts(
        read_table(spark, data_dir, "imp_buildings"),
        read_table(spark, data_dir, "imp_areas"),
    )
    return conflicts_df.selectExpr(
        "country_code", "osm_id", "addr_postcode", "mapped_postcodes"
    )


def assign_compact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense IDs in geohash order to the streets and buildings in the dumps."""
    offset = ids.max_internal_id(read_table(spark, data_dir, "store_objects"))
    return ids.renumber_compactly(read_table(spark, data_dir, "dump_objects"), offset)


def assign_internal_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Renumber the objects in the dumps from a single ID sequence, and write their registry and aliases."""
    key_columns = ("country_code", "object_type", "osm_id")
    objects_df = read_table(spark, data_dir, "dump_objects").selectExpr(
        *key_columns, "internal_id", "lon", "lat"
    )
    numbered_df = ids.renumber_internally(
        objects_df, ids.max_internal_id(read_table(spark, data_dir, "store_objects"))
    )
    numbered_df = materialize(
        numbered_df.selectExpr(*key_columns, "new_internal_id AS internal_id")
    )
    target_dir = out_dir or new_output_path(spark, "ids")
    _, aliases_df = run_concurrently(
        spark,
        [
            lambda: partitioned.write(
                ids.build_registry(numbered_df), f"{target_dir}/object_registry"
            ),
            lambda: partitioned.save(
                ids.build_aliases(numbered_df), f"{target_dir}/alias_osm"
            ),
        ],
    )
    return numbered_df.join(
        aliases_df.selectExpr("internal_id", "true AS aliased"), "internal_id", "left"
    ).selectExpr(
        *key_columns,
        "internal_id AS new_internal_id",
        "aliased IS NOT NULL AS owns_alias",
    )


def reuse_internal_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign IDs that are stable across reloads: existing objects keep theirs, and only new objects get new IDs."""
    stored_df = read_table(spark, data_dir, "store_objects")
    key_columns = ("country_code", "object_type", "osm_id")
    objects_df = read_table(spark, data_dir, "dump_objects").select(
        *key_columns, "internal_id", "lon", "lat"
    )
    stable_ids_df = ids.assign_stable_ids(
        objects_df, ids.KnownIds(stored_df, ids.max_internal_id(stored_df))
    )
    return stable_ids_df.select(*key_columns, "stable_id", "reused")
