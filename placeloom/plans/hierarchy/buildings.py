"""Buildings: footprints and address points, matched to a street and merged by address."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, inline

from placeloom.functions import planar, surface
from placeloom.functions.sql import case_lookup, one_of, named_struct
from placeloom.functions.text import clean_housenumber, starts_with_digit
from placeloom.operators.clustering import MAX_VERTICES_PER_TASK, Clustering
from placeloom.operators.containment import AreaIndex
from placeloom.operators.proximity import LineIndex
from placeloom.operators.relational import min_cost_per_key, skew_join, summarize
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.sources.tables import deduplicate_layer

# Maximum distances, in projected units, from an address to its street and to the rest of its building.
STREET_SEARCH_RADIUS = 400.0
BUILDING_GAP = 100.0
DISTANCE_TOLERANCE = 1e-6
# Member roles that identify houses in a street relation.
HOUSE_ROLES = ("house", "address", "building", "")
METHOD_PREFERENCE = {"name": 1, "relation": 2, "point": 3}
FOOTPRINT_CELL_SIZE = 128.0

ADDRESS_KEY = [*OBJECT_KEY, "source"]
_ADDRESS_COLUMNS = ["street_osm_id", "housenumber", "unit", "country_code"]
_RELATION_KEY = ["rel_osm_id", "country_code"]
_HAS_VALID_HOUSENUMBER = starts_with_digit(clean_housenumber("housenumber"))


def union_addresses(footprints: DataFrame, points: DataFrame) -> DataFrame:
    """Union footprints and address points into one schema with a `source` column, without deduplicating.

    A footprint with no house number never becomes a building, so its geometry is set to null.
    """
    common_columns = (
        *OBJECT_KEY,
        "addr_street",
        "addr_unit AS unit",
        "addr_postcode AS postcode",
    )
    address_points = points.where("layer = 'housenumber'").selectExpr(
        *common_columns,
        "'point' AS source",
        "kind AS housenumber",
        f"{planar.point_to_polygons('way')} AS way",
    )
    geometry_expr = "IF(housenumber != '', way, NULL) AS way"
    return footprints.selectExpr(
        *common_columns, "'building' AS source", "housenumber", geometry_expr
    ).unionByName(address_points)


def match_by_name(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Match addresses that have a house number to every street named `addr_street` within the search radius."""
    eligible_addresses = addresses.where(
        "housenumber != '' AND addr_street IS NOT NULL AND (source = 'building' OR addr_street != '')"
    )
    street_lines = streets.selectExpr(
        "country_code",
        "name AS addr_street",
        "osm_id AS street_osm_id",
        "segments AS way",
    )
    address_geometries = eligible_addresses.select(*ADDRESS_KEY, "addr_street", "way")
    index = LineIndex.of(street_lines, STREET_SEARCH_RADIUS).materialized()
    return index.near(address_geometries, ["addr_street", "country_code"]).drop(
        "addr_street"
    )


def match_by_relation(
    addresses: DataFrame, members: DataFrame, street_relations: DataFrame
) -> DataFrame:
    """Match footprints to streets by relation membership, regardless of their tags."""
    houses = summarize(
        members.where(one_of("member_role", HOUSE_ROLES)).withColumnRenamed(
            "member_osm_id", "osm_id"
        ),
        ["osm_id", *_RELATION_KEY],
        relation_postcode="min(addr_postcode)",
    )
    footprints = addresses.where("source = 'building'").select(
        *OBJECT_KEY, "housenumber", "unit", "postcode"
    )
    return skew_join(
        skew_join(houses, footprints, OBJECT_KEY, "inner"),
        street_relations,
        _RELATION_KEY,
        "inner",
    ).selectExpr(
        "country_code",
        "osm_id",
        "rel_osm_id",
        "street_osm_id",
        "housenumber",
        "unit",
        "coalesce(postcode, relation_postcode) AS postcode",
    )


def first_street_per_relation(street_relations: DataFrame) -> DataFrame:
    """Keep each relation's lowest street id, which wins the tie-break, to avoid joining every house to every street."""
    return summarize(
        street_relations, _RELATION_KEY, street_osm_id="min(street_osm_id)"
    )


def choose_streets(
    addresses: DataFrame, name_matches: DataFrame, relation_matches: DataFrame
) -> DataFrame:
    """Return one row per matched `osm_id`, with the nearest street from the highest-priority `method`."""
    candidates = name_matches.selectExpr(
        "*", "IF(source = 'building', 'name', 'point') AS method"
    ).unionByName(
        relation_matches.selectExpr(
            *OBJECT_KEY,
            "street_osm_id",
            "rel_osm_id",
            "postcode AS offered_postcode",
            "'building' AS source",
            "'relation' AS method",
            "0D AS distance",
        ),
        allowMissingColumns=True,
    )
    best_matches = min_cost_per_key(
        candidates.selectExpr(
            "*", f"{case_lookup('method', METHOD_PREFERENCE)} AS preference"
        ),
        OBJECT_KEY,
        "distance",
        DISTANCE_TOLERANCE,
        ties=["street_osm_id", "rel_osm_id"],
        tiers=["preference"],
    )
    # Filter on source instead of adding it to the join key, which would reshuffle addresses bucketed by id.
    source_matches_method = (
        "IF(method = 'point', source = 'point', source = 'building')"
    )
    return (
        addresses.join(best_matches.drop("source"), OBJECT_KEY)
        .where(source_matches_method)
        .selectExpr(
            "country_code",
            "osm_id",
            "method",
            "street_osm_id",
            "housenumber",
            "unit",
            "coalesce(postcode, offered_postcode) AS postcode",
            "way",
        )
    )


def merge_candidates(
    candidates: DataFrame, task_vertices: int = MAX_VERTICES_PER_TASK
) -> DataFrame:
    """Cluster nearby candidates with the same address and return one building per cluster and postcode.

    Clustering compares raw house numbers; they are normalized afterwards.
    """
    clustering = Clustering(
        _ADDRESS_COLUMNS,
        "osm_id",
        BUILDING_GAP,
        areas=True,
        task_vertices=task_vertices,
    )
    merged = clustering.merge(
        candidates.where(_HAS_VALID_HOUSENUMBER),
        _merge_collected,
        _merge_distributed,
        split_by="postcode",
    )
    return merged.withColumn("housenumber", expr(clean_housenumber("housenumber")))


def building_members(
    candidates: DataFrame, task_vertices: int = MAX_VERTICES_PER_TASK
) -> DataFrame:
    """Map each candidate (`member_osm_id`) to the building (`osm_id`) that `merge_candidates` assigns it to."""

    def label_collected(clusters: DataFrame) -> DataFrame:
        return clusters.selectExpr(
            *_ADDRESS_COLUMNS, "members[0].osm_id AS first", "inline(members)"
        )

    def label_distributed(members: DataFrame) -> DataFrame:
        return skew_join(
            members, summarize(members, ["cluster"], first="min(osm_id)"), ["cluster"]
        ).drop("cluster")

    clustering = Clustering(
        _ADDRESS_COLUMNS,
        "osm_id",
        BUILDING_GAP,
        areas=True,
        task_vertices=task_vertices,
    )
    return clustering.merge(
        candidates.where(_HAS_VALID_HOUSENUMBER),
        label_collected,
        label_distributed,
        split_by="postcode",
    ).selectExpr(
        "country_code",
        "first AS osm_id",
        "osm_id AS member_osm_id",
        "method",
        "street_osm_id",
        f"{clean_housenumber('housenumber')} AS housenumber",
        "unit",
        "postcode",
        "way",
    )


def _merge_collected(clusters: DataFrame) -> DataFrame:
    merged = clusters.selectExpr(
        *_ADDRESS_COLUMNS,
        "members[0].postcode AS postcode",
        "members[0].osm_id AS osm_id",
        "members.osm_id AS osm_ids",
        "flatten(filter(members, member -> member.method != 'point').way) AS polygons",
        "transform(filter(members, member -> member.method = 'point'), member -> member.way[0][0][0]) AS points",
    )
    surface_points = {
        "on_area": surface.on_polygons("polygons"),
        "on_dot": surface.among_points("points"),
    }
    position_exprs = (
        f"coalesce(on_area.{axis}, on_dot.{axis}) AS {axis}" for axis in "xy"
    )
    return merged.withColumns(surface_points).selectExpr(
        *merged.columns, *position_exprs
    )


def _merge_distributed(candidates: DataFrame) -> DataFrame:
    """Compute each building's position by aggregation, collecting only its ids and geometry."""
    members = candidates.selectExpr(
        "cluster",
        "osm_id",
        "method = 'point' AS is_point",
        "IF(is_point, array(), way) AS polygons",
        "IF(is_point, array(way[0][0][0]), array()) AS points",
    )
    centroids = summarize(
        members,
        ["cluster"],
        mean=named_struct(x="avg(get(points, 0).x)", y="avg(get(points, 0).y)"),
    )
    candidate_array = concat(
        surface.polygon_candidates("polygons", tolerance=surface.PLANE_TOLERANCE),
        surface.vertex_candidates("points", "mean", tolerance=surface.PLANE_TOLERANCE),
    )
    candidate_points = skew_join(members, centroids, ["cluster"]).select(
        "cluster", "is_point", inline(candidate_array)
    )
    surface_points = min_cost_per_key(
        candidate_points,
        ["cluster"],
        "cost",
        surface.PLANE_TOLERANCE,
        ["x", "y"],
        ["is_point"],
    )
    geometries = summarize(
        members,
        ["cluster"],
        parts="sort_array(collect_list(struct(osm_id, polygons, points)))",
    )
    return geometries.join(surface_points, "cluster").selectExpr(
        *(f"cluster.{column}" for column in (*_ADDRESS_COLUMNS, "postcode")),
        "parts[0].osm_id AS osm_id",
        "parts.osm_id AS osm_ids",
        "flatten(parts.polygons) AS polygons",
        "flatten(parts.points) AS points",
        "x",
        "y",
    )


def points_in_footprints(points: DataFrame, footprints: DataFrame) -> DataFrame:
    """Join address points to the footprints that cover them and compare their house numbers.

    Duplicate footprints are removed from the narrow result to avoid shuffling all the geometries.
    """
    index = AreaIndex.of(
        footprints,
        ["osm_id AS building_osm_id", "housenumber AS building_number"],
        FOOTPRINT_CELL_SIZE,
    )
    address_points = deduplicate_layer(
        points.where("layer = 'housenumber'")
    ).selectExpr(
        "country_code",
        "osm_id AS point_osm_id",
        "kind AS housenumber",
        "way.x",
        "way.y",
    )
    agreement_expr = """CASE WHEN coalesce(building_number, '') = '' THEN 'fills'
        WHEN building_number = housenumber THEN 'same' ELSE 'differs' END"""
    return (
        index.covering_points(address_points)
        .selectExpr(
            "country_code",
            "point_osm_id",
            "building_osm_id",
            "housenumber",
            f"{agreement_expr} AS agreement",
        )
        .distinct()
    )


def match_report(
    addresses: DataFrame,
    name_matches: DataFrame,
    relation_matches: DataFrame,
    streets: DataFrame,
) -> DataFrame:
    """Count footprints per country by match method, or by the reason they are excluded from the address table."""
    matches = (
        name_matches.where("source = 'building'")
        .selectExpr(*OBJECT_KEY, "true AS named")
        .unionByName(relation_matches.selectExpr(*OBJECT_KEY, "false AS named"))
    )
    match_flags = summarize(matches, OBJECT_KEY, named="bool_or(named)")
    street_names = streets.selectExpr(
        "country_code", "name AS addr_street", "true AS street_exists"
    ).distinct()
    footprints = addresses.where("source = 'building'").select(
        *OBJECT_KEY, "housenumber", "addr_street"
    )
    outcome_expr = f"""CASE
        WHEN coalesce(housenumber, '') = '' THEN 'no_number'
        WHEN NOT {_HAS_VALID_HOUSENUMBER} THEN 'bad_number'
        WHEN named THEN 'by_name'
        WHEN NOT named THEN 'by_relation'
        WHEN coalesce(addr_street, '') = '' THEN 'no_street_name'
        WHEN street_exists THEN 'too_far'
        ELSE 'unknown_street' END"""
    flagged_footprints = skew_join(
        footprints.join(match_flags, OBJECT_KEY, "left"),
        street_names,
        ["addr_street", "country_code"],
    )
    counts = summarize(
        flagged_footprints.selectExpr("country_code", f"{outcome_expr} AS outcome"),
        ["country_code", "outcome"],
        n_buildings="count(*)",
    )
    return counts.selectExpr(
        "*", "n_buildings / sum(n_buildings) OVER (PARTITION BY country_code) AS share"
    )
