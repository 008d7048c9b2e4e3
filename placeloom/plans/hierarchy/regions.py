"""Identify countries and their states from administrative boundaries."""

from pyspark.sql import DataFrame

from placeloom.functions import planar
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import first_per_key, summarize
from placeloom.sources.tables import deduplicate_layer
from placeloom.storage.scratch import stage_table

OBJECT_KEY = ["osm_id", "country_code"]
IS_TOP_LEVEL = "layer = 'admin' AND admin_level = 2"


def measure_areas(areas_df: DataFrame) -> DataFrame:
    """Deduplicate areas and add their `plane_area` and centroid `x`, `y`."""
    measured_df = deduplicate_layer(areas_df).withColumn(
        "mass", planar.area_mass("way")
    )
    return measured_df.selectExpr(
        "* EXCEPT (mass)", "mass.weight AS plane_area", "mass.x", "mass.y"
    )


def pick_countries(areas_df: DataFrame) -> DataFrame:
    """Select the largest top-level boundary per extract, as extracts include slivers of neighbouring countries."""
    return first_per_key(
        areas_df.where(IS_TOP_LEVEL), ["country_code"], ["plane_area DESC", "osm_id"]
    )


def state_candidates(areas_df: DataFrame) -> DataFrame:
    return areas_df.where("layer = 'admin' AND (place = 'state' OR admin_level = 4)")


def find_states(candidates_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return the state candidates within their country's boundary.

    A boundary that contains none is assumed to be invalid, and all of that country's candidates are
    kept and flagged as `fallback`.
    """
    country_index = AreaIndex.of(countries_df, carry=["true AS inside"])
    contained_df = stage_table(
        country_index.covering_areas(
            candidates_df.select(*OBJECT_KEY, "plane_area", "way")
        ).drop("plane_area"),
        "states",
    )
    regions_df = countries_df.selectExpr(*OBJECT_KEY, "false AS inside").unionByName(
        contained_df
    )
    summary_df = summarize(
        regions_df,
        ["country_code"],
        country_osm_id="max(IF(inside, NULL, osm_id))",
        fallback="NOT bool_or(inside)",
    )
    # The summary has one row per country code, so it is small enough to broadcast.
    joined_df = candidates_df.join(contained_df, OBJECT_KEY, "left").join(
        summary_df.hint("broadcast"), "country_code"
    )
    return joined_df.where("inside OR fallback").drop("inside")
