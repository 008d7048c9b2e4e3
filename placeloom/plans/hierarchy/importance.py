"""Importance scores from 0 to 1 for ranking cities, streets and natural features in search results."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from placeloom.functions.geodesy import geodesic_area
from placeloom.functions.sql import case_lookup, literal, one_of
from placeloom.functions.text import parse_decimal, parse_digits, tag
from placeloom.operators.relational import skew_join, summarize
from placeloom.storage.scratch import stage_table

log = logging.getLogger(__name__)

# Default population by place tag, used when no population is mapped.
TYPICAL_POPULATION = {
    "state": 2_000_000,
    "city": 500_000,
    "town": 30_000,
    "village": 2_000,
    "hamlet": 300,
}
OTHER_POPULATION = 5_000
# Populations are clamped to this range for scoring.
POPULATION_RANGE = (100, 10_000_000)

# Multiplier applied to a street's base importance, by highway tag.
ROAD_CLASS_WEIGHT = {
    "motorway": 1.0,
    "trunk": 1.0,
    "primary": 0.92,
    "secondary": 0.85,
    "tertiary": 0.78,
    "residential": 0.66,
    "unclassified": 0.64,
    "living_street": 0.62,
    "pedestrian": 0.58,
    "service": 0.5,
    "track": 0.45,
    "path": 0.42,
    "footway": 0.4,
}
OTHER_ROAD_WEIGHT = 0.6
# Lower bound on a street's base importance, as a fraction of the highest city importance in its state.
STATE_FLOOR = 0.8

# Fixed scores for natural features that are not scored by size.
FEATURE_SCORE = {"volcano": 0.55, "glacier": 0.4}
OTHER_FEATURE_SCORE = 0.2
WATERWAYS = ("river", "canal")


class Weights(NamedTuple):
    """Lookup tables and defaults for ranking cities and streets."""

    typical_population: Mapping[str, int] = TYPICAL_POPULATION
    other_population: int = OTHER_POPULATION
    road_class: Mapping[str, float] = ROAD_CLASS_WEIGHT
    other_road: float = OTHER_ROAD_WEIGHT
    state_floor: float = STATE_FLOOR


def max_article_importance(wiki: DataFrame | None) -> DataFrame | None:
    """Return each Wikidata item's maximum article importance across all languages."""
    if wiki is None:
        log.warning(
            "no encyclopedia table given: importance rests on population and size alone"
        )
        return None
    scored_articles = wiki.where("wd_page_title IS NOT NULL AND importance IS NOT NULL")
    return summarize(
        scored_articles, ["wd_page_title"], wiki_importance="max(importance)"
    )


def stage_article_importance(wiki: DataFrame | None) -> DataFrame | None:
    """Stage `max_article_importance` for reuse. The result can be passed as `wiki` without being re-aggregated."""
    if wiki is not None and wiki.columns == ["wd_page_title", "wiki_importance"]:
        return wiki
    articles = max_article_importance(wiki)
    return None if articles is None else stage_table(articles, "articles")


def _with_importance(
    df: DataFrame, fallback_score: str, articles: DataFrame | None
) -> DataFrame:
    """Add `importance`, preferring the Wikipedia score where available, even if it is lower than the fallback."""
    if articles is None:
        return df.selectExpr(
            "*", f"{fallback_score} AS importance", "false AS from_wiki"
        )
    joined = skew_join(
        df.selectExpr("*", f"{tag('wikidata')} AS wd_page_title"),
        articles,
        ["wd_page_title"],
    )
    return joined.selectExpr(
        *df.columns,
        f"coalesce(wiki_importance, {fallback_score}) AS importance",
        "wiki_importance IS NOT NULL AS from_wiki",
    )


def score_cities(
    cities: DataFrame, articles: DataFrame | None, weights: Weights = Weights()
) -> DataFrame:
    """Add `population`, its logarithmic `population_score`, and the final `importance`."""
    min_population, max_population = POPULATION_RANGE
    default_population = case_lookup(
        "place", weights.typical_population, weights.other_population
    )
    population = f"coalesce({parse_digits(tag('population'))}, {default_population})"
    scored = cities.selectExpr("*", f"{population} AS population").selectExpr(
        "*",
        f"least(1D, ln(greatest({min_population}, population)) / ln({max_population})) AS population_score",
    )
    return _with_importance(scored, "population_score", articles)


def score_streets(
    streets: DataFrame, cities: DataFrame, weights: Weights = Weights()
) -> DataFrame:
    """Add `importance`: the greater of the city's score and the state floor, weighted by road class and `length_m`.

    Weighting is applied last so that streets in the same city do not all tie.
    """
    state_key = ["state_osm_id", "country_code"]
    floor_ratio = literal(float(weights.state_floor))
    base_scores = skew_join(
        cities, summarize(cities, state_key, state_best="max(importance)"), state_key
    ).selectExpr(
        "country_code",
        "osm_id AS city_osm_id",
        f"greatest(importance, {floor_ratio} * state_best) AS base",
    )
    class_weight = case_lookup(
        f"lower({tag('highway')})", weights.road_class, float(weights.other_road)
    )
    length_bonus = (
        "least(0.1D, greatest(0D, ln(greatest(length_m, 50) / 100) / ln(50) * 0.1D))"
    )
    weighted_streets = streets.selectExpr("*", f"{class_weight} AS class_weight")
    return skew_join(
        weighted_streets, base_scores, ["city_osm_id", "country_code"]
    ).selectExpr("*", f"base * least(1D, class_weight + {length_bonus}) AS importance")


def score_features(features: DataFrame, articles: DataFrame | None) -> DataFrame:
    """Add `own_score`, based on area, elevation or kind, and the final `importance`.

    Waterways get a null `own_score` because their total length is only known once their segments are merged.
    """
    area_score = "0.25D + ln(greatest(1D, sqrt(area_m2 / 1e6))) / 15"
    fallback_score = f"""CASE
        WHEN kind = 'water' THEN least(1D, {area_score})
        WHEN kind = 'island' THEN least(0.9D, {area_score})
        WHEN kind = 'peak' THEN least(0.9D, 0.2D + coalesce({parse_decimal(tag('ele'))}, 500) / 10000)
        WHEN NOT {one_of('kind', WATERWAYS)} THEN {case_lookup('kind', FEATURE_SCORE, OTHER_FEATURE_SCORE)} END"""
    with_area = features.withColumn("area_m2", geodesic_area("polygons"))
    return _with_importance(
        with_area.selectExpr(*features.columns, f"{fallback_score} AS own_score"),
        "own_score",
        articles,
    )


def waterway_score(length_m: str) -> str:
    """Return a length-based score expression, capped so that a long river does not outrank streets named after it."""
    return f"least(0.55D, 0.25D + ln(greatest(1D, {length_m} / 1000)) / 20)"
