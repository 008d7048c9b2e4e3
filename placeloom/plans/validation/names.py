"""Validation of names against simple rules, their stored version and two external sources."""

from pyspark.sql import DataFrame

from placeloom import countries
from placeloom.functions.sql import case_lookup, literal, one_of
from placeloom.functions.text import divergence, tag
from placeloom.operators.neighbours import nearest_within
from placeloom.operators.relational import skew_join
from placeloom.schemas import NAMED_TYPES

IS_NAMED_TYPE = one_of("object_type", NAMED_TYPES)
OBJECT_KEY = ["country_code", "object_type", "osm_id"]

FINE, SUSPECT, REJECTED = 0, 1, 2
VALIDATION_COLUMNS = ("validation_status", "validation_score")
MIN_NAME_LENGTH = 3
# The fraction of a name that may differ from an external source's before it is flagged.
MAX_WIKI_DIVERGENCE = 0.30
MAX_GAZETTEER_DIVERGENCE = 0.35
GAZETTEER_RADIUS_M = 10_000.0

# Values of the flags table's source column.
RELOAD_SOURCE = "reload"
WIKI_SOURCE = "wikidata"
GAZETTEER_SOURCE = "geonames"


def _filter_cities(objects: DataFrame) -> DataFrame:
    return objects.where("object_type = 'city'")


def compare_names(stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
    """Diff stored and incoming names using join type `how`: `full` also finds deleted objects, `left` does not."""
    before = stored.where(IS_NAMED_TYPE).selectExpr(
        *OBJECT_KEY, "internal_id AS stored_id", "name AS old_value"
    )
    after = incoming.where(IS_NAMED_TYPE).selectExpr(
        *OBJECT_KEY, "internal_id", "name AS new_value", "updated_at"
    )
    flag_type = """CASE WHEN old_value IS NULL THEN 'name_added'
        WHEN new_value IS NULL THEN 'name_deleted' ELSE 'name_changed' END"""
    return (
        after.join(before, OBJECT_KEY[::-1], how)
        .where("NOT old_value <=> new_value")
        .selectExpr(
            *OBJECT_KEY,
            "coalesce(internal_id, stored_id) AS internal_id",
            f"{flag_type} AS flag_type",
            "old_value",
            "new_value",
            f"'{RELOAD_SOURCE}' AS source",
            "updated_at",
        )
    )


def detect_reload_changes(stored: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return the names that restoring the dumps would change, delete or add."""
    return compare_names(
        countries.only(stored, countries.get_distinct_codes(dumps)), dumps, "full"
    ).drop("updated_at")


def detect_incremental_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return changed and added names in a batch or stream. Detecting deletions requires the complete input."""
    return compare_names(stored, incoming.where("name IS NOT NULL"), "left")


def with_validation_status(objects: DataFrame, status_expr: str) -> DataFrame:
    without_status = objects.drop(*VALIDATION_COLUMNS)
    return without_status.selectExpr(
        "*", f"{status_expr} AS validation_status"
    ).selectExpr("*", "1 - validation_status / 2 AS validation_score")


def apply_rules(objects: DataFrame) -> DataFrame:
    """Return the objects of the `NAMED_TYPES`, with `validation_status` and `validation_score`.

    A name without letters is rejected. Names that are very short or contain control characters are
    suspect, as are cities without streets.
    """
    cities_with_streets = objects.where("object_type = 'street'").selectExpr(
        "country_code",
        "'city' AS object_type",
        "city_osm_id AS osm_id",
        "true AS has_streets",
    )
    status_expr = rf"""CASE
        WHEN name IS NULL OR NOT name RLIKE r'\p{{L}}' THEN {REJECTED}
        WHEN length(name) < {MIN_NAME_LENGTH} OR name RLIKE r'\p{{Cc}}' THEN {SUSPECT}
        WHEN object_type = 'city' AND has_streets IS NULL THEN {SUSPECT}
        ELSE {FINE} END"""
    validated = with_validation_status(
        objects.where(IS_NAMED_TYPE).join(
            cities_with_streets.distinct(), OBJECT_KEY[::-1], "left"
        ),
        status_expr,
    )
    return validated.select(*dict.fromkeys([*objects.columns, *VALIDATION_COLUMNS]))


def _filter_divergent_pairs(
    pairs: DataFrame, source: str, max_divergence: float
) -> DataFrame:
    divergence_expr = divergence("old_value", "new_value")
    return pairs.where(f"{divergence_expr} > {literal(max_divergence)}").selectExpr(
        "*",
        f"'{source}' AS source",
        "'name_changed' AS flag_type",
        f"{divergence_expr} AS divergence",
    )


def wiki_mismatches(objects: DataFrame, wiki: DataFrame) -> DataFrame:
    """Return cities whose name diverges from a title of their Wikidata item in the country's primary language."""
    cities = (
        _filter_cities(objects)
        .where("name IS NOT NULL")
        .selectExpr(
            "internal_id",
            *OBJECT_KEY,
            "name AS new_value",
            f"{tag('wikidata')} AS wd_page_title",
            f"{case_lookup('country_code', countries.PRIMARY_LANGUAGE)} AS lang",
        )
    )
    titles = wiki.where(
        one_of("lang", sorted(set(countries.PRIMARY_LANGUAGE.values())))
    )
    join_keys = ["wd_page_title", "lang"]
    pairs = skew_join(
        cities,
        titles.selectExpr(*join_keys, "title AS old_value").distinct(),
        join_keys,
        "inner",
    )
    return _filter_divergent_pairs(
        pairs.drop(*join_keys), WIKI_SOURCE, MAX_WIKI_DIVERGENCE
    )


def find_nearest_places(objects: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each city to its country's nearest gazetteer place within `GAZETTEER_RADIUS_M`; drop unmatched cities."""
    cities = _filter_cities(objects).select(
        "internal_id", *OBJECT_KEY, "name", "lon", "lat"
    )
    places = gazetteer.where("feature_class IN ('P', 'A')").selectExpr(
        "country_code", "place_id", "name AS place_name", "lon", "lat"
    )
    return nearest_within(
        cities, places, ["country_code"], "internal_id", "place_id", GAZETTEER_RADIUS_M
    )


def gazetteer_mismatches(objects: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return cities whose name diverges from that of the nearest gazetteer place."""
    pairs = find_nearest_places(
        objects.where("name IS NOT NULL"), gazetteer
    ).selectExpr(
        "internal_id",
        *OBJECT_KEY,
        "place_id",
        "place_name AS old_value",
        "name AS new_value",
    )
    return _filter_divergent_pairs(pairs, GAZETTEER_SOURCE, MAX_GAZETTEER_DIVERGENCE)


def find_external_mismatches(
    objects: DataFrame, wiki: DataFrame | None, gazetteer: DataFrame | None
) -> list[DataFrame]:
    """Return the findings for each external source that is provided."""
    checks = (wiki_mismatches, wiki), (gazetteer_mismatches, gazetteer)
    return [check(objects, source) for check, source in checks if source is not None]
