"""Postcodes: mapped boundaries, outlines derived from buildings, and postcode lists per street."""

from pyspark.sql import DataFrame

from placeloom.functions import planar, projection
from placeloom.functions.text import tag
from placeloom.operators.containment import AreaIndex
from placeloom.operators.hull import convex_hulls
from placeloom.operators.relational import summarize
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.storage.scratch import materialize

# Outlines are not derived for countries with at least this many mapped postcode boundaries.
WELL_MAPPED_THRESHOLD = 1000
# A postcode with fewer buildings than this in a state is treated as a typo.
MIN_BUILDINGS = 5


def select_postal_areas(areas: DataFrame) -> DataFrame:
    """Select mapped postcode boundaries that have a `postal_code`, falling back to the tag if the column is null."""
    postal_areas = areas.where("layer = 'postal'")
    with_postal_code = postal_areas.selectExpr(
        "* EXCEPT (postal_code)",
        f"coalesce(postal_code, {tag('postal_code')}) AS postal_code",
    )
    return with_postal_code.where("postal_code IS NOT NULL")


def locate_postal_areas(areas: DataFrame, state_index: AreaIndex) -> DataFrame:
    """Join each mapped postcode boundary to every state containing its centroid."""
    return state_index.containing_points(
        select_postal_areas(areas).select(*OBJECT_KEY, "postal_code", "x", "y", "way")
    )


def derive_outlines(
    buildings: DataFrame,
    postal_areas: DataFrame,
    state_index: AreaIndex,
    well_mapped_threshold: int = WELL_MAPPED_THRESHOLD,
) -> DataFrame:
    """Compute the convex hull, in degrees, of the buildings per postcode and state in poorly mapped countries.

    Its position is the centroid of the footprints or, if there are none, the mean of the address points.
    """
    well_mapped_countries = summarize(
        postal_areas, ["country_code"], n="count(*)"
    ).where(f"n >= {well_mapped_threshold}")
    # At most one row per country code, so small enough to broadcast.
    eligible_buildings = buildings.where("postcode != ''").join(
        well_mapped_countries.hint("broadcast"), "country_code", "left_anti"
    )
    with_centroids = eligible_buildings.withColumns(
        {
            "built": planar.area_mass(projection.polygons_in_degrees("polygons")),
            "dotted": planar.point_mass(projection.points_in_degrees("points")),
        }
    )
    vertices_expr = f"concat({planar.vertices('polygons')}, points) AS corners"
    hull_inputs = with_centroids.selectExpr(
        "country_code",
        "postcode AS postal_code",
        "x",
        "y",
        "built",
        "dotted",
        vertices_expr,
    )
    located = materialize(state_index.containing_points(hull_inputs))
    postcode_key = ["country_code", "postal_code", "state_osm_id"]

    def build_centroid_expr(axis: str) -> str:
        weighted_means = (
            f"try_divide(sum({column}.weight * {column}.{axis}), sum({column}.weight))"
            for column in ("built", "dotted")
        )
        return f"coalesce({', '.join(weighted_means)})"

    postcode_stats = summarize(
        located,
        postcode_key,
        n_buildings="count(*)",
        lon=build_centroid_expr("x"),
        lat=build_centroid_expr("y"),
    )
    outlines = postcode_stats.where(f"n_buildings >= {MIN_BUILDINGS}").join(
        convex_hulls(located, postcode_key, "corners"), postcode_key
    )
    with_area = outlines.withColumns(
        {
            "mass": planar.area_mass("array(array(hull))"),
            "hull": projection.points_in_degrees("hull"),
        }
    )
    return with_area.selectExpr(
        *postcode_key, "n_buildings", "mass.weight AS hull_area", "lon", "lat", "hull"
    )


def with_postcodes(streets: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add the `postcodes` of each street's buildings, most frequent first, or null if there are none.

    A postcode tagged on the street itself is prepended unless it is already in the list.
    """
    building_postcodes = buildings.where("postcode != ''").selectExpr(
        "country_code", "street_osm_id AS osm_id", "postcode"
    )
    counts = summarize(
        building_postcodes, [*OBJECT_KEY, "postcode"], rarity="-count(*)"
    )
    postcode_lists = summarize(
        counts,
        OBJECT_KEY,
        counted="sort_array(collect_list(struct(rarity, postcode))).postcode",
    )
    street_postcode = tag("addr:postcode")
    is_new_postcode = f"{street_postcode} != '' AND NOT coalesce(array_contains(counted, {street_postcode}), false)"
    return streets.join(postcode_lists, OBJECT_KEY, "left").selectExpr(
        *streets.columns,
        f"IF({is_new_postcode}, concat(array({street_postcode}), coalesce(counted, array())), counted) AS postcodes",
    )
