"""Data quality reports for mappers: addresses that the build drops or that conflict with nearby map data."""

from pyspark.sql import DataFrame

from placeloom.functions import surface
from placeloom.functions.sql import literal
from placeloom.functions.text import divergence, divergence_prefilter
from placeloom.operators.containment import AreaIndex
from placeloom.operators.proximity import LineIndex
from placeloom.operators.relational import min_cost_per_key, summarize
from placeloom.plans.hierarchy.buildings import (
    ADDRESS_KEY,
    DISTANCE_TOLERANCE,
    STREET_SEARCH_RADIUS,
)
from placeloom.plans.hierarchy.postcodes import select_postal_areas
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.sources.tables import deduplicate_layer
from placeloom.storage.scratch import materialize

# Maximum fraction of a street name that may differ for it to count as a misspelling.
MAX_SPELLING_DISTANCE = 0.3


def suggest_streets(
    addresses: DataFrame, name_matches: DataFrame, streets: DataFrame
) -> DataFrame:
    """Fuzzy-match addresses with a house number but no name match to the most similarly named nearby street.

    Matching is case-insensitive and limited to `STREET_SEARCH_RADIUS`. Ties go to the nearest street.
    """
    unmatched_addresses = addresses.where(
        "housenumber != '' AND addr_street != ''"
    ).join(name_matches, ADDRESS_KEY, "left_anti")
    street_lines = streets.selectExpr(
        "country_code",
        "osm_id AS street_osm_id",
        "name AS street_name",
        "segments AS way",
    )
    name_exprs = "lower(addr_street)", "lower(street_name)"
    candidates = (
        LineIndex.of(street_lines, STREET_SEARCH_RADIUS)
        .materialized()
        .near(
            materialize(unmatched_addresses.select(*ADDRESS_KEY, "addr_street", "way")),
            ["country_code"],
            divergence_prefilter(*name_exprs, MAX_SPELLING_DISTANCE),
        )
    )
    scored_candidates = candidates.selectExpr(
        "*", f"{divergence(*name_exprs)} AS divergence"
    )
    fuzzy_matches = scored_candidates.where(
        f"divergence <= {literal(MAX_SPELLING_DISTANCE)}"
    )
    return min_cost_per_key(
        fuzzy_matches,
        ADDRESS_KEY,
        "distance",
        DISTANCE_TOLERANCE,
        ties=["street_osm_id"],
        tiers=["divergence"],
    )


def postcode_conflicts(footprints: DataFrame, areas: DataFrame) -> DataFrame:
    """Return footprints that lie inside mapped postcode boundaries but whose postcode matches none of them."""
    postcode_index = AreaIndex.of(
        select_postal_areas(deduplicate_layer(areas)), ["postal_code"]
    )
    footprint_points = deduplicate_layer(
        footprints.where("addr_postcode != ''")
    ).withColumn("spot", surface.on_polygons("way"))
    matches = postcode_index.containing_points(
        footprint_points.selectExpr(*OBJECT_KEY, "addr_postcode", "spot.x", "spot.y")
    )
    footprint_postcodes = summarize(
        matches,
        [*OBJECT_KEY, "addr_postcode"],
        mapped_postcodes="sort_array(collect_set(postal_code))",
    )
    return footprint_postcodes.where(
        "NOT array_contains(mapped_postcodes, addr_postcode)"
    )
