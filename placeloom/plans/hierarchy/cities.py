"""Cities, broadly defined: counties, municipalities, boroughs and all settlement types.

A city has a position `x`, `y` and references its boundary by `polygon_osm_id`. This is its own id,
except for a settlement mapped only as a point, which uses the enclosing boundary.
"""

from pyspark.sql import DataFrame

from placeloom.functions.sql import one_of
from placeloom.functions.text import as_integer, tag
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import Names, first_per_key, summarize
from placeloom.plans.hierarchy.regions import OBJECT_KEY

# Values of the place tag that identify a settlement.
SETTLEMENTS = ("city", "town", "village", "hamlet")
COUNTY_LEVEL = 6

STATE_KEY = ["state_osm_id", "country_code"]
POLYGON_KEY = ["polygon_osm_id", "country_code"]

_TAG_ATTRIBUTES = (
    "kind AS place",
    f"{tag('postal_code')} AS postal_code",
    f"{as_integer(tag('admin_level'))} AS admin_level",
)
_OUTLINE_COLUMNS = ("osm_id AS polygon_osm_id", "plane_area AS polygon_area", "way")
_IS_NAMED_SETTLEMENT = (
    f"layer = 'place' AND {one_of('kind', SETTLEMENTS)} AND name IS NOT NULL"
)


def _as_cities(
    df: DataFrame, origin: str, attribute_columns: Names, outline_columns: Names
) -> DataFrame:
    return df.selectExpr(
        *OBJECT_KEY,
        f"'{origin}' AS origin",
        "name",
        *attribute_columns,
        "state_osm_id",
        "tags",
        "x",
        "y",
        *outline_columns,
    )


def covered_boundaries(areas: DataFrame, candidate_state_index: AreaIndex) -> DataFrame:
    """Join settlement boundaries and those at county level or below to the candidate states that cover or equal them."""
    candidates = areas.where(
        f"layer = 'admin' AND (admin_level >= {COUNTY_LEVEL} OR {one_of('place', SETTLEMENTS)})"
    )
    return candidate_state_index.covering_areas(
        candidates.select(*OBJECT_KEY, "plane_area", "way")
    ).drop("plane_area")


def cities_from_boundaries(
    areas: DataFrame, state_matches: DataFrame, states: DataFrame
) -> DataFrame:
    """Build cities from boundaries covered by a confirmed state, using the lowest state id if states overlap."""
    valid_matches = state_matches.join(
        states.selectExpr("osm_id AS state_osm_id", "country_code"),
        STATE_KEY,
        "left_semi",
    )
    located = areas.where("layer = 'admin'").join(
        summarize(valid_matches, OBJECT_KEY, state_osm_id="min(state_osm_id)"),
        OBJECT_KEY,
    )
    return _as_cities(
        located, "admin", ["place", "postal_code", "admin_level"], _OUTLINE_COLUMNS
    )


def add_place_areas(
    cities: DataFrame, areas: DataFrame, state_index: AreaIndex
) -> DataFrame:
    """Add settlement polygons not already in `cities`, assigning each to the state containing its centroid."""
    located = _as_cities(
        state_index.containing_points(areas.where(_IS_NAMED_SETTLEMENT)),
        "area",
        _TAG_ATTRIBUTES,
        _OUTLINE_COLUMNS,
    )
    return first_per_key(
        cities.unionByName(located), OBJECT_KEY, ["origin = 'area'", "state_osm_id"]
    )


def cities_from_points(
    points: DataFrame,
    cities: DataFrame,
    polygon_index: AreaIndex,
    state_index: AreaIndex,
) -> DataFrame:
    """Build cities from settlements mapped only as a point, each with its smallest enclosing boundary.

    A point inside a city that is itself a settlement is treated as that city's label and excluded.
    """
    candidates = points.where(_IS_NAMED_SETTLEMENT).selectExpr(
        *OBJECT_KEY, "name", "kind", "tags", "way.x", "way.y"
    )
    polygon_matches = polygon_index.containing_points(
        state_index.containing_points(candidates)
    )
    best_matches = first_per_key(
        polygon_matches,
        OBJECT_KEY,
        ["polygon_place IS NULL", "polygon_area", "polygon_osm_id", "state_osm_id"],
    )
    new_cities = best_matches.where("polygon_place IS NULL").join(
        cities, OBJECT_KEY, "left_anti"
    )
    return _as_cities(
        new_cities, "point", _TAG_ATTRIBUTES, ["polygon_osm_id", "polygon_area"]
    )


def index_by_city(
    polygon_index: AreaIndex, cities: DataFrame, labels: Names, order_by: Names
) -> AreaIndex:
    """Index the polygons of `cities`, labelling each with the first city by `order_by` among those sharing it."""
    candidates = cities.selectExpr(*POLYGON_KEY, *labels)
    return polygon_index.labelled(
        first_per_key(candidates, POLYGON_KEY, order_by), POLYGON_KEY
    )


def with_counties(cities: DataFrame, polygon_index: AreaIndex) -> DataFrame:
    """Add the smallest enclosing county as `county_osm_id` to municipalities, boroughs and villages."""
    county_index = index_by_city(
        polygon_index,
        cities.where(f"admin_level = {COUNTY_LEVEL}"),
        ["osm_id AS county_osm_id"],
        ["county_osm_id"],
    )
    localities = cities.where(
        "admin_level > 7 OR (admin_level IS NULL AND place IN ('village', 'hamlet'))"
    )
    county_matches = county_index.containing_points(
        localities.select(*OBJECT_KEY, "x", "y")
    )
    county_ids = summarize(
        county_matches,
        OBJECT_KEY,
        county_osm_id="min(struct(polygon_area, county_osm_id)).county_osm_id",
    )
    return cities.join(county_ids, OBJECT_KEY, "left")
