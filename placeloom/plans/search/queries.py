"""Queries that build search tables and statistics from the tables in a data directory.

Queries that write output take an `out_dir`, which defaults to a new directory in shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.geohash import geohash_bits, geohash_to_base32
from placeloom.functions.sql import literal
from placeloom.operators.relational import summarize
from placeloom.plans.hierarchy.buildings import union_addresses
from placeloom.plans.hierarchy.queries import start_build
from placeloom.plans.search import addresses, statistics
from placeloom.plans.search.map_index import BBOX_COLUMNS, MapIndex
from placeloom.sources.tables import read_table
from placeloom.storage import partitioned
from placeloom.storage.scratch import new_output_path


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def full_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one complete address per building, for search indexes and export."""
    return partitioned.save(
        addresses.flatten(_store(spark, data_dir)),
        f"{out_dir or new_output_path(spark, 'search')}/addresses",
    )


def street_house_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate house numbers per street, for street-to-building lookups."""
    return addresses.aggregate_house_numbers(_store(spark, data_dir))


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stored address to each gazetteer entry."""
    return addresses.find_nearest_addresses(
        read_table(spark, data_dir, "gazetteer"), _store(spark, data_dir), "place_id"
    )


def autocomplete_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important streets for each prefix of up to three characters."""
    return addresses.build_autocomplete_suggestions(_store(spark, data_dir))


def geohash_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the store sorted by geohash, so that spatial reads skip most files, and return counts per cell."""
    sort_keys = ("country_code", "geohash", "osm_id")
    with_geohash = (
        _store(spark, data_dir)
        .selectExpr("*", f"{geohash_bits()} AS curve")
        .selectExpr("* EXCEPT (curve)", f"{geohash_to_base32('curve')} AS geohash")
    )
    clustered = with_geohash.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return summarize(
        partitioned.save(
            clustered,
            f"{out_dir or new_output_path(spark, 'search')}/objects_by_geohash",
            arranged=True,
        ),
        sort_keys[:2],
        n_objects="count(*)",
        n_streets="count_if(object_type = 'street')",
        n_buildings="count_if(object_type = 'building')",
        min_internal_id="min(internal_id)",
    )


def importance_tie_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streets in each city that tie on importance, which would make their ranking arbitrary."""
    return statistics.count_importance_ties(_store(spark, data_dir))


def approx_address_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct street names, postcodes and addresses per country."""
    all_addresses = union_addresses(
        read_table(spark, data_dir, "imp_buildings"),
        read_table(spark, data_dir, "imp_points"),
    )
    return statistics.estimate_address_cardinalities(all_addresses)


def approx_importance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate importance quantiles per country and object type."""
    return statistics.estimate_importance_quantiles(_store(spark, data_dir))


def frequent_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent street names in each country's addresses."""
    return statistics.find_frequent_street_names(
        read_table(spark, data_dir, "imp_buildings")
    )


def lookup_map_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    half_width: float = 500.0,
) -> DataFrame:
    """Index all streets and buildings, then query a square window of `half_width` centred on each place."""
    build = start_build(spark, data_dir)
    root = out_dir or new_output_path(spark, "map-index")
    build.prepare("streets", "finished_buildings")
    streets = build.streets.selectExpr("*", "'street' AS object_type")
    buildings = build.finished_buildings.selectExpr("*", "'building' AS object_type")
    index = MapIndex.write(
        streets.unionByName(buildings, allowMissingColumns=True), root
    )
    windows = (
        read_table(spark, data_dir, "imp_points")
        .where("layer = 'place'")
        .selectExpr(
            "country_code AS window_country_code",
            "osm_id AS window_osm_id",
            *(
                f"way.{bound[0]} {'-' if bound.endswith('min') else '+'} {literal(half_width)} AS {bound}"
                for bound in BBOX_COLUMNS
            ),
        )
    )
    return index.in_windows(windows).select(
        "window_country_code",
        "window_osm_id",
        "country_code",
        "object_type",
        "osm_id",
        *BBOX_COLUMNS,
        "n_buildings",
    )
