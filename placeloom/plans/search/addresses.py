"""Build denormalized addresses, autocomplete suggestions and geocoding lookups from the hierarchy."""

from pyspark.sql import DataFrame

from placeloom.functions import projection
from placeloom.functions.text import housenumber_sort_key
from placeloom.operators.proximity import nearest_point
from placeloom.operators.relational import (
    first_per_key,
    skew_join,
    summarize,
    top_per_key,
)

STREET_JOIN_KEY = ["street_id", "country_code"]
# Search radius for reverse geocoding, in projected plane units.
GEOCODING_RADIUS = 400.0
N_SUGGESTIONS = 10
MAX_PREFIX_LENGTH = 3


def _filter_by_type(objects: DataFrame, object_type: str) -> DataFrame:
    return objects.where(f"object_type = '{object_type}'")


def streets_by_compact_id(objects: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return a street lookup with one row per `street_id` and country, plus the columns in `extra_exprs`."""
    streets = _filter_by_type(objects, "street").where("compact_id IS NOT NULL")
    keyed = streets.selectExpr(
        "compact_id AS street_id", "country_code", "internal_id", *extra_exprs
    )
    return first_per_key(keyed, STREET_JOIN_KEY, ["internal_id"]).drop("internal_id")


def _with_parent(
    df: DataFrame, objects: DataFrame, role: str, object_type: str, *extra_exprs: str
) -> DataFrame:
    """Resolve `<role>_osm_id` to `<role>_name` across all countries, since border objects are stored only once."""
    join_key = [f"{role}_osm_id"]
    parents = _filter_by_type(objects, object_type).selectExpr(
        f"osm_id AS {join_key[0]}", f"name AS {role}_name", "internal_id", *extra_exprs
    )
    return skew_join(
        df,
        first_per_key(parents, join_key, ["internal_id"]).drop("internal_id"),
        join_key,
    ).drop(*join_key)


def flatten(objects: DataFrame) -> DataFrame:
    """Return one full address per building. Parents are joined to streets first, so buildings shuffle only once."""
    streets = streets_by_compact_id(
        objects, "name AS street_name", "importance", "city_osm_id", "district_osm_id"
    )
    streets = _with_parent(streets, objects, "district", "city")
    streets = _with_parent(streets, objects, "city", "city", "state_osm_id")
    streets = _with_parent(streets, objects, "state", "state", "country_osm_id")
    streets = _with_parent(streets, objects, "country", "country")
    buildings = _filter_by_type(objects, "building").select(
        "internal_id", *STREET_JOIN_KEY, "housenumber", "unit", "postcode", "lon", "lat"
    )
    return skew_join(buildings, streets, STREET_JOIN_KEY).selectExpr(
        "internal_id",
        "country_code",
        "country_name",
        "state_name",
        "city_name",
        "district_name",
        "street_name",
        "housenumber",
        "unit",
        "postcode",
        "importance",
        "lon",
        "lat",
    )


def aggregate_house_numbers(objects: DataFrame) -> DataFrame:
    """Return each street with its building count and distinct house numbers in natural sort order."""
    buildings = _filter_by_type(objects, "building").where("street_id IS NOT NULL")
    housenumber_counts = summarize(
        buildings, [*STREET_JOIN_KEY, "housenumber"], n="count(*)"
    )
    street_aggregates = summarize(
        housenumber_counts,
        STREET_JOIN_KEY,
        n="sum(n)",
        numbers=f"sort_array(collect_list(IF(housenumber IS NULL, NULL, {housenumber_sort_key('housenumber')}))).text",
    )
    streets = _filter_by_type(objects, "street").selectExpr(
        "internal_id", "country_code", "name", "compact_id AS street_id"
    )
    return skew_join(streets, street_aggregates, STREET_JOIN_KEY).selectExpr(
        "internal_id",
        "country_code",
        "name",
        "coalesce(n, 0) AS n_buildings",
        "coalesce(numbers, array()) AS housenumbers",
    )


def find_nearest_addresses(
    positions: DataFrame, objects: DataFrame, position_id: str
) -> DataFrame:
    """Reverse geocode each `lon`, `lat` to the nearest building within `GEOCODING_RADIUS`, or nulls if none."""
    projected_coords = (
        f"{projection.plane_x('lon')} AS x",
        f"{projection.plane_y('lat')} AS y",
    )
    buildings = _filter_by_type(objects, "building").withColumnRenamed(
        "internal_id", "building_internal_id"
    )
    nearest = nearest_point(
        positions.selectExpr(position_id, *projected_coords),
        buildings.selectExpr("building_internal_id", *projected_coords),
        position_id,
        "building_internal_id",
        GEOCODING_RADIUS,
    )
    with_building = skew_join(
        nearest,
        buildings.select(
            "building_internal_id", *STREET_JOIN_KEY, "housenumber", "postcode"
        ),
        ["building_internal_id"],
        "inner",
    )
    addresses = skew_join(
        with_building,
        streets_by_compact_id(objects, "name AS street_name"),
        STREET_JOIN_KEY,
    )
    return (
        positions.select(position_id)
        .join(addresses, position_id, "left")
        .selectExpr(
            position_id,
            "building_internal_id",
            "street_name",
            "housenumber",
            "postcode",
            "distance",
        )
    )


def geocode(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Geocode each request by its `country_code`, `city_name`, `street_name` and `housenumber`.

    Adds `match_level`: building, falling back to street, city or none. Matching is case-insensitive, and null
    or empty strings never match. `internal_id`, `lon` and `lat` come from the most important of the level's
    `n_candidates`, with ties broken by the lowest id. Candidates are aggregated to one row per join key before
    they are joined to requests, so common addresses cause no join fan-out.
    """
    streets = _filter_by_type(objects, "street").withColumnRenamed(
        "name", "street_name"
    )
    streets = _with_parent(streets, objects, "city", "city")
    buildings = _filter_by_type(objects, "building").select(
        "internal_id", *STREET_JOIN_KEY, "housenumber", "lon", "lat"
    )
    buildings = skew_join(
        buildings,
        streets_by_compact_id(streets, "street_name", "city_name", "importance"),
        STREET_JOIN_KEY,
    )
    levels = {
        "building": (buildings, ["city_name", "street_name", "housenumber"]),
        "street": (streets, ["city_name", "street_name"]),
        "city": (
            _filter_by_type(objects, "city").withColumnRenamed("name", "city_name"),
            ["city_name"],
        ),
    }
    best_candidate = "min(struct(importance IS NULL AS is_unranked, -importance AS rank, internal_id, lon, lat))"
    geocoded = requests
    for level, (candidates, match_columns) in levels.items():
        key_expr = f"array(country_code, {', '.join(f'lower({column})' for column in match_columns)}) AS _wording"
        keyed = candidates.where(
            " AND ".join(f"{column} != ''" for column in match_columns)
        ).selectExpr("*", key_expr)
        match_expr = (
            f"struct('{level}' AS level, count(*) AS n, {best_candidate} AS best)"
        )
        matches = summarize(keyed, ["_wording"], **{f"_{level}": match_expr})
        geocoded = skew_join(
            geocoded.selectExpr("*", key_expr), matches, ["_wording"]
        ).drop("_wording")
    return geocoded.selectExpr(
        "*", "coalesce(_building, _street, _city) AS _answer"
    ).selectExpr(
        *requests.columns,
        "coalesce(_answer.level, 'none') AS match_level",
        "coalesce(_answer.n, 0) AS n_candidates",
        *(f"_answer.best.{column}" for column in ("internal_id", "lon", "lat")),
    )


def build_autocomplete_suggestions(objects: DataFrame) -> DataFrame:
    """Return the top streets by importance for each country and short name prefix (`typed`)."""
    streets = (
        _filter_by_type(objects, "street")
        .where("name != ''")
        .selectExpr("*", "lower(name) AS lowered")
    )
    prefix_lengths = (
        f"explode(sequence(1, least(length(lowered), {MAX_PREFIX_LENGTH}))) AS n_typed"
    )
    prefixes = streets.selectExpr("*", prefix_lengths).selectExpr(
        "*", "substr(lowered, 1, n_typed) AS typed"
    )
    ranked = top_per_key(
        prefixes,
        ["country_code", "typed"],
        ["importance DESC NULLS LAST", "internal_id"],
        N_SUGGESTIONS,
        "suggestion_rank",
    )
    return ranked.selectExpr(
        "country_code",
        "typed",
        "suggestion_rank",
        "internal_id",
        "name",
        "city_osm_id",
        "importance",
    )
