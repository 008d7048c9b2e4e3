"""Assemble geometries from OSM references: lines from nodes, polygons from closed ways and relations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from placeloom.functions import planar, projection
from placeloom.functions.rings import MIN_RING_POINTS, polygons_from_lines
from placeloom.operators.relational import compute_once, skew_join, summarize
from placeloom.plans.importing.rules import POLYGON_RELATION
from placeloom.session import limit_arrow_batch_bytes

WAY_MEMBERS = (
    "sort_array(array_distinct(filter(members, member -> member.kind = 'way').ref_id))"
)


def project_nodes(nodes: DataFrame) -> DataFrame:
    """Project nodes to planar points, returning `country_code`, `osm_id`, any `tags`, and the geometry as `way`."""
    return nodes.selectExpr(
        "* EXCEPT (node_id, lon, lat)",
        "node_id AS osm_id",
        f"{projection.plane_point()} AS way",
    )


def _resolve_refs(parents: DataFrame, parts: DataFrame) -> DataFrame:
    """Replace each parent's `refs` with an ordered `parts` array of the referenced `way` geometries.

    Parents with an unresolved reference are dropped. Tags are kept on the first reference only, which
    avoids joining them back. Parts are deduplicated after aggregation to avoid shuffling them all twice.
    """
    exploded_refs = parents.selectExpr(
        "country_code",
        "osm_id",
        "tags",
        "size(refs) AS n_refs",
        "posexplode(refs) AS (nth, ref_id)",
    )
    matched_refs = skew_join(
        exploded_refs.selectExpr("* EXCEPT (tags)", "IF(nth = 0, tags, NULL) AS tags"),
        parts.selectExpr("country_code", "osm_id AS ref_id", "way AS part"),
        ["ref_id", "country_code"],
        "inner",
    )
    # Repartition first: a parent's parts are spread across partitions, so partial aggregation would only add a sort.
    aggregated = summarize(
        matched_refs.repartition("osm_id", "country_code"),
        ["osm_id", "country_code", "n_refs"],
        tags="any_value(tags, true)",
        found="sort_array(collect_list(struct(nth, part)))",
    )
    deduplicated_parts = expr(
        "filter(found, (one, i) -> i = 0 OR one.nth != found[i - 1].nth).part"
    )
    return (
        compute_once(aggregated, "parts", deduplicated_parts)
        .where("size(parts) = n_refs")
        .drop("n_refs", "found")
    )


def assemble_lines(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build lines from already deduplicated ways, dropping those with a missing node or zero length."""
    resolved = _resolve_refs(
        ways.withColumnRenamed("way_id", "osm_id"), project_nodes(nodes)
    )
    lines = compute_once(
        resolved,
        "way",
        expr("filter(parts, (vertex, nth) -> nth = 0 OR vertex != parts[nth - 1])"),
    )
    return lines.where("size(way) >= 2").drop("parts")


def assemble_polygons(lines: DataFrame, relations: DataFrame) -> DataFrame:
    """Build polygons from closed lines and already deduplicated polygon relations.

    Relations use their negated ID as `osm_id`. Each row includes `plane_area` and the centroid `x`, `y`.
    Member roles are unreliable, so rings are classified as shells or holes by nesting alone. Zero-area
    geometries are dropped because downstream operations are undefined for them.
    """
    limit_arrow_batch_bytes(lines.sparkSession)
    closed_lines = lines.where(
        f"size(way) >= {MIN_RING_POINTS} AND way[0] = element_at(way, -1)"
    )
    relation_refs = relations.where(POLYGON_RELATION.condition()).selectExpr(
        "country_code",
        "-relation_id AS osm_id",
        "tags",
        f"{WAY_MEMBERS} AS refs",
    )
    relation_polygons = (
        _resolve_refs(relation_refs, lines)
        .withColumn("way", polygons_from_lines("parts"))
        .drop("parts")
    )
    polygons = closed_lines.selectExpr(
        "* EXCEPT (way)", "array(array(way)) AS way"
    ).unionByName(relation_polygons)
    polygons_with_area = compute_once(polygons, "mass", planar.area_mass("way")).where(
        "mass.weight > 0"
    )
    return polygons_with_area.selectExpr(
        *polygons.columns, "mass.weight AS plane_area", "mass.x", "mass.y"
    )
