"""Natural features: named peaks, water bodies, islands and rivers.

Before merging, a feature's geometry is stored in `polygons` or, for a point or a line, in `vertices`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, inline, when

from placeloom.functions import planar, projection, surface
from placeloom.functions.geodesy import geodesic_length
from placeloom.functions.sql import case_lookup, literal, one_of, named_struct
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import (
    min_cost_per_key,
    first_per_key,
    skew_join,
    summarize,
)
from placeloom.plans.hierarchy.cities import index_by_city
from placeloom.plans.hierarchy.importance import WATERWAYS, waterway_score
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.storage.scratch import materialize

# Values of the natural tag that identify searchable point and area features.
POINT_KINDS = (
    "peak",
    "volcano",
    "glacier",
    "cliff",
    "cave_entrance",
    "hot_spring",
    "geyser",
    "saddle",
    "rock",
    "stone",
    "sinkhole",
)
AREA_KINDS = (
    "water",
    "bay",
    "strait",
    "lake",
    "reservoir",
    "island",
    "islet",
    "glacier",
    "beach",
    "peninsula",
    "cape",
)
SOURCE_PREFERENCE = {"point": 1, "area": 2, "line": 3}
# Minimum importance for a city or town to be used as a feature's location.
MIN_TOWN_IMPORTANCE = 0.5


def collect_features(
    points: DataFrame, areas: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one named feature per `osm_id`, with its centroid `x`, `y`."""

    def select_features(
        df: DataFrame,
        source: str,
        layer: str,
        kinds: tuple[str, ...],
        geometry_expr: str,
    ) -> DataFrame:
        filtered = df.where(
            f"layer = '{layer}' AND {one_of('kind', kinds)} AND name != ''"
        )
        return filtered.selectExpr(
            *OBJECT_KEY, f"'{source}' AS source", "name", "kind", "tags", geometry_expr
        )

    combined = (
        select_features(
            points, "point", "natural", POINT_KINDS, "array(way) AS vertices"
        )
        .unionByName(
            select_features(areas, "area", "natural", AREA_KINDS, "way AS polygons"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_features(lines, "line", "waterway", WATERWAYS, "way AS vertices"),
            allowMissingColumns=True,
        )
    )
    features = first_per_key(
        combined, OBJECT_KEY, [case_lookup("source", SOURCE_PREFERENCE)]
    )
    return _with_centroid_weight(features).selectExpr(
        *features.columns, "mass.x", "mass.y"
    )


def _with_centroid_weight(features: DataFrame) -> DataFrame:
    weighted_centroid = (
        when(col("source") == "area", planar.area_mass("polygons"))
        .when(col("source") == "line", planar.line_mass("vertices"))
        .otherwise(planar.point_mass("vertices"))
    )
    return features.withColumn("mass", weighted_centroid)


def locate_features(
    features: DataFrame,
    state_index: AreaIndex,
    cities: DataFrame,
    polygon_index: AreaIndex,
) -> DataFrame:
    """Add the state and the most important eligible town containing each centroid, or null if there is none."""
    eligible_towns = cities.where(
        f"place IN ('city', 'town') AND importance >= {literal(MIN_TOWN_IMPORTANCE)}"
    )
    order_by = ["city_importance DESC", "city_osm_id"]
    town_index = index_by_city(
        polygon_index,
        eligible_towns,
        ["osm_id AS city_osm_id", "importance AS city_importance"],
        order_by,
    )
    centroids = features.select(*OBJECT_KEY, "x", "y")
    state_ids = summarize(
        state_index.containing_points(centroids),
        OBJECT_KEY,
        state_osm_id="min(state_osm_id)",
    )
    best_towns = first_per_key(
        town_index.containing_points(centroids), OBJECT_KEY, order_by
    )
    town_ids = best_towns.select(*OBJECT_KEY, "city_osm_id")
    return features.join(state_ids, OBJECT_KEY, "left").join(
        town_ids, OBJECT_KEY, "left"
    )


def merge_pieces(features: DataFrame) -> DataFrame:
    """Merge scored features with the same name, kind and state into a single point at `lon`, `lat`.

    Member geometries are never collected: one aggregation computes the group's centroid, and a
    second selects the surface point from the members' candidate points.
    """
    reprojected = features.withColumns(
        {
            "length_m": geodesic_length("vertices"),
            "vertices": projection.points_in_degrees("vertices"),
            "polygons": projection.polygons_in_degrees("polygons"),
        }
    )
    members = materialize(
        reprojected.selectExpr(
            "struct(name, kind, state_osm_id, country_code) AS feature",
            "osm_id",
            "source",
            "city_osm_id",
            "tags",
            "importance",
            "length_m",
            "vertices",
            "polygons",
        )
    )
    centroid_expr = named_struct(
        **{
            axis: f"try_divide(sum(mass.weight * mass.{axis}), sum(mass.weight))"
            for axis in "xy"
        }
    )
    groups = summarize(
        _with_centroid_weight(members),
        ["feature"],
        leader="min_by(struct(osm_id, city_osm_id, tags), osm_id)",
        n_members="count(*)",
        best="max(importance)",
        total_length="sum(length_m)",
        centre=centroid_expr,
    )
    eligible_vertices = (
        "IF(size(vertices) > 2, slice(vertices, 2, size(vertices) - 2), vertices)"
    )
    candidate_array = concat(
        surface.polygon_candidates("polygons", tolerance=surface.DEGREE_TOLERANCE),
        surface.vertex_candidates(
            eligible_vertices, "centre", tolerance=surface.DEGREE_TOLERANCE
        ),
    )
    tier = expr(
        "CASE WHEN source = 'area' THEN 1 WHEN size(vertices) > 2 THEN 2 ELSE 3 END AS tier"
    )
    candidate_points = skew_join(members, groups, ["feature"], "inner").select(
        *groups.columns, tier, inline(candidate_array)
    )
    return min_cost_per_key(
        candidate_points,
        ["feature"],
        "cost",
        surface.DEGREE_TOLERANCE,
        ["x", "y"],
        ["tier"],
    ).selectExpr(
        "feature.*",
        "leader.*",
        "n_members",
        "x AS lon",
        "y AS lat",
        f"IF({one_of('feature.kind', WATERWAYS)}, {waterway_score('total_length')}, best) AS importance",
    )
