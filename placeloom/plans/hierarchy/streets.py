"""Build streets by assigning roads to cities and merging them by name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from placeloom.functions import planar, projection, surface
from placeloom.functions.segments import chained, distinct_segments, drawn_once
from placeloom.functions.sql import case_lookup, one_of, named_struct
from placeloom.functions.text import as_integer, tag
from placeloom.operators.clustering import MAX_VERTICES_PER_TASK, Clustering
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import (
    min_cost_per_key,
    first_per_key,
    skew_join,
    summarize,
)
from placeloom.plans.hierarchy.cities import POLYGON_KEY
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.sources.tables import deduplicate_layer
from placeloom.storage.scratch import materialize

# Values of the highway tag that can be part of a street.
STREET_KINDS = (
    "motorway",
    "trunk",
    "primary",
    "secondary",
    "tertiary",
    "trunk_link",
    "primary_link",
    "secondary_link",
    "tertiary_link",
    "residential",
    "living_street",
    "unclassified",
    "road",
    "pedestrian",
    "footway",
    "steps",
    "track",
    "construction",
    "proposed",
    "unknown",
)
# Priority by place tag when several cities contain a road. Lower values take precedence.
PLACE_ORDER = {"state": 1, "city": 2, "hamlet": 3, "town": 4, "village": 5}
OTHER_PLACE_ORDER = 6
# Maximum gap, in projected units, across which same-name roads are clustered.
PIECE_GAP = 1000.0
BOROUGH_LEVEL = 9

_IS_STREET_KIND = one_of("kind", STREET_KINDS)
_STREET_KEYS = ["city_osm_id", "name", "country_code"]
_FIRST_ROAD_COLUMNS = ["osm_id", "polygon_osm_id", "tags"]


def filter_street_roads(lines_df: DataFrame) -> DataFrame:
    """Return the roads that can be part of a street. The result is not deduplicated."""
    return lines_df.where(f"layer = 'highway' AND {_IS_STREET_KIND}").drop("layer")


def assign_roads(
    roads: DataFrame, containment_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Return roads fully contained by a polygon in `containment_df`, with `city_osm_id` and its `place_order`."""
    candidates_df = cities_df.selectExpr(
        *POLYGON_KEY,
        "osm_id AS city_osm_id",
        f"{case_lookup('place', PLACE_ORDER, OTHER_PLACE_ORDER)} AS place_order",
        f"{as_integer(tag('admin_level'))} AS tagged_level",
    )
    order_by = ["place_order", "tagged_level DESC NULLS FIRST"]
    best_city_df = first_per_key(candidates_df, POLYGON_KEY, [*order_by, "city_osm_id"])
    assignments_df = first_per_key(
        skew_join(containment_df, best_city_df, POLYGON_KEY, "inner"),
        OBJECT_KEY,
        [*order_by, "polygon_area", "city_osm_id"],
    )
    return roads.join(
        assignments_df.select(
            *OBJECT_KEY, "city_osm_id", "place_order", "polygon_osm_id"
        ),
        OBJECT_KEY,
    )


def explain_dropped_roads(
    lines_df: DataFrame, containment_df: DataFrame, city_index: AreaIndex
) -> DataFrame:
    """Return the highways excluded by `assign_roads`, each with a `reason`."""
    highways_df = deduplicate_layer(
        lines_df.where("layer = 'highway'").drop("layer", "tags")
    )
    dropped_df = materialize(highways_df.join(containment_df, OBJECT_KEY, "left_anti"))
    touching_df = city_index.touching_lines(
        dropped_df.where(_IS_STREET_KIND).select(*OBJECT_KEY, "way")
    )
    reason_expr = f"""CASE WHEN NOT {_IS_STREET_KIND} THEN 'excluded_kind'
        WHEN touches THEN 'on_boundary' ELSE 'outside_cities' END"""
    return dropped_df.join(
        touching_df.selectExpr("*", "true AS touches"), OBJECT_KEY, "left"
    ).selectExpr("country_code", "osm_id", "name", "kind", f"{reason_expr} AS reason")


def merge_roads(
    roads: DataFrame, task_vertices: int = MAX_VERTICES_PER_TASK
) -> DataFrame:
    """Merge each cluster of same-name roads in a city into one street, with a representative point `x`, `y` on it.

    The street inherits the ID and tags of its first road. `lines` holds its deduplicated segments,
    and `segments` is their packed form.
    """
    clustering = Clustering(
        _STREET_KEYS, "osm_id", PIECE_GAP, task_vertices=task_vertices
    )
    return clustering.merge(
        roads.select(*_STREET_KEYS, *_FIRST_ROAD_COLUMNS, "way"),
        _merge_collected,
        _merge_distributed,
    )


def street_members(roads: DataFrame) -> DataFrame:
    """Map each road (`member_osm_id`) to the street (`osm_id`) that `merge_roads` merges it into."""
    clustered_df = Clustering(_STREET_KEYS, "osm_id", PIECE_GAP).label(
        roads.select(*_STREET_KEYS, "osm_id", "tags", "way")
    )
    return clustered_df.selectExpr(
        *_STREET_KEYS, "cluster_id AS osm_id", "osm_id AS member_osm_id", "tags", "way"
    )


def _merge_collected(runs: DataFrame) -> DataFrame:
    merged_df = runs.selectExpr(
        *_STREET_KEYS,
        *(f"members[0].{column} AS {column}" for column in _FIRST_ROAD_COLUMNS),
        "members.osm_id AS osm_ids",
        "members.way AS roads",
    )
    return merged_df.withColumns(
        {
            "lines": drawn_once("roads"),
            "segments": distinct_segments("roads"),
            "spot": surface.on_network("roads"),
        }
    ).selectExpr("* EXCEPT (roads, spot)", "spot.x", "spot.y")


def _merge_distributed(roads: DataFrame) -> DataFrame:
    """Compute each street's distinct segments and representative point with distributed aggregations.

    Only its IDs and final lines are collected into a single row.
    """
    segments_df = roads.selectExpr(
        "cluster",
        "osm_id",
        "posexplode(transform(slice(way, 2, size(way)), (head, i) -> array(way[i], head))) AS (nth, leg)",
    ).selectExpr("*", "sort_array(leg) AS ends")
    deduplicated_df = first_per_key(segments_df, ["cluster", "ends"], ["osm_id", "nth"])
    per_road_df = summarize(
        deduplicated_df,
        ["cluster", "osm_id"],
        legs="sort_array(collect_list(struct(nth, leg))).leg",
    )
    per_road_df = materialize(
        per_road_df.select(
            "cluster",
            "osm_id",
            chained("legs").alias("lines"),
            planar.line_mass("legs").alias("mass"),
        )
    )
    centroid = named_struct(
        **{
            axis: f"try_divide(sum(mass.weight * mass.{axis}), sum(mass.weight))"
            for axis in "xy"
        }
    )
    eligible_vertices = "IF(size(way) > 2, slice(way, 2, size(way) - 2), way)"
    candidates_df = skew_join(
        roads, summarize(per_road_df, ["cluster"], centre=centroid), ["cluster"]
    ).select(
        "cluster",
        expr("size(way) = 2 AS is_end"),
        inline(
            surface.vertex_candidates(
                eligible_vertices, "centre", tolerance=surface.PLANE_TOLERANCE
            )
        ),
    )
    points_df = min_cost_per_key(
        candidates_df,
        ["cluster"],
        "cost",
        surface.PLANE_TOLERANCE,
        ["x", "y"],
        ["is_end"],
    )
    ids_df = summarize(roads, ["cluster"], osm_ids="sort_array(collect_list(osm_id))")
    lines_df = summarize(
        per_road_df,
        ["cluster"],
        lines="flatten(sort_array(collect_list(struct(osm_id, lines))).lines)",
    )
    first_roads_df = roads.where("osm_id = cluster.cluster_id")
    return (
        first_roads_df.join(points_df, "cluster")
        .join(ids_df, "cluster")
        .join(lines_df, "cluster")
        .select(
            *_STREET_KEYS,
            *_FIRST_ROAD_COLUMNS,
            "osm_ids",
            "lines",
            distinct_segments("lines").alias("segments"),
            "x",
            "y",
        )
    )


def street_relations(streets_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Match each street to same-name relations that include one of its roads with the `street` role."""
    roads_df = streets_df.selectExpr(
        "country_code",
        "name",
        "osm_id AS street_osm_id",
        "explode(osm_ids) AS member_osm_id",
    )
    matched_df = roads_df.join(
        members_df.where("member_role = 'street'"),
        ["member_osm_id", "country_code", "name"],
    )
    return matched_df.select("country_code", "street_osm_id", "rel_osm_id").distinct()


def enrich_streets(
    streets_df: DataFrame, relations_df: DataFrame, city_polygons_df: DataFrame
) -> DataFrame:
    """Add `rel_osm_ids` and `city_area` (in square degrees) to each street."""
    relation_ids_df = summarize(
        relations_df.withColumnRenamed("street_osm_id", "osm_id"),
        OBJECT_KEY,
        rels="sort_array(collect_list(rel_osm_id))",
    )
    areas_df = city_polygons_df.select(
        *POLYGON_KEY,
        planar.area_mass(projection.polygons_in_degrees("way")).alias("city_mass"),
    )
    return skew_join(
        streets_df.join(relation_ids_df, OBJECT_KEY, "left"), areas_df, POLYGON_KEY
    ).selectExpr(
        *streets_df.columns,
        "coalesce(rels, array()) AS rel_osm_ids",
        "city_mass.weight AS city_area",
    )


def reassign_borough_streets(streets_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Reassign borough streets to the parent city that users search for, keeping the borough as their district."""
    boroughs_df = cities_df.where(
        f"admin_level >= {BOROUGH_LEVEL} AND county_osm_id IS NOT NULL"
    ).selectExpr(
        "country_code",
        "osm_id AS city_osm_id",
        "osm_id AS district_osm_id",
        "county_osm_id AS parent",
    )
    return skew_join(
        streets_df, boroughs_df, ["city_osm_id", "country_code"]
    ).selectExpr(
        "* EXCEPT (city_osm_id, parent)", "coalesce(parent, city_osm_id) AS city_osm_id"
    )
