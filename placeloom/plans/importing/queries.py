"""Queries that run the import, or one of its steps, on the raw elements in a data directory.

Queries that write output accept an `out_dir`, which defaults to a new directory in shared scratch space.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions import planar
from placeloom.functions.text import tag_list
from placeloom.operators.relational import union_all
from placeloom.plans.importing import assembly, filtering, mapping
from placeloom.plans.importing.job import import_layers
from placeloom.plans.importing.mapping_file import ADDRESS_RULES
from placeloom.plans.importing.rules import Layer, Table
from placeloom.sources.tables import Elements, read_table
from placeloom.storage.scratch import new_output_path


def _get_table_spec(name: str, layers: Sequence[Layer] = ()) -> Table:
    spec = ADDRESS_RULES.tables[name]
    return replace(spec, layers=tuple(layers) or spec.layers)


def _read_distinct_elements(
    spark: SparkSession, data_dir: str, kind: str, condition: str = "true"
) -> DataFrame:
    return (
        read_table(spark, data_dir, f"map_{kind}s")
        .where(condition)
        .dropDuplicates([f"{kind}_id", "country_code"])
    )


def _load_lines(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return assembly.assemble_lines(
        _read_distinct_elements(spark, data_dir, "way", condition),
        read_table(spark, data_dir, "map_nodes"),
    )


def _load_polygons(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return assembly.assemble_polygons(
        _load_lines(spark, data_dir),
        _read_distinct_elements(spark, data_dir, "relation", condition),
    )


def import_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five import tables and return row, vertex and tag counts for each written element."""
    layers = import_layers(Elements.read(spark, data_dir)).write(
        out_dir or new_output_path(spark, "import")
    )
    return mapping.summarize_import(vars(layers), ADDRESS_RULES.tables)


def filter_elements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the elements needed to build addresses and report whether each matched on its own tags."""
    filtered = filtering.filter_elements(Elements.read(spark, data_dir)).write(
        out_dir or new_output_path(spark, "filtered")
    )
    return union_all(
        df.selectExpr(
            "country_code",
            f"'{kind}' AS kind",
            f"{kind}_id AS element_id",
            f"{filtering.matches(kind)} AS matched",
        )
        for kind, df in filtered.by_kind().items()
    )


def reject_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged element's tags after dropping editor notes and import metadata."""
    tagged_df = union_all(
        df.where("size(tags) > 0").selectExpr(
            "country_code", f"'{kind}' AS kind", f"{kind}_id AS element_id", "tags"
        )
        for kind, df in Elements.read(spark, data_dir).by_kind().items()
    )
    key_columns = ["country_code", "kind", "element_id"]
    return (
        tagged_df.dropDuplicates(key_columns)
        .selectExpr("*", f"{filtering.remaining_tags()} AS remaining")
        .selectExpr(
            *key_columns,
            f"{tag_list('remaining')} AS tag_list",
            "size(tags) - size(remaining) AS n_dropped",
        )
    )


def assemble_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete way into a projected line and return its point count, length and endpoints."""
    lines_df = _load_lines(spark, data_dir).withColumn("mass", planar.line_mass("way"))
    return lines_df.selectExpr(
        "*", "way[0] AS head", "element_at(way, -1) AS tail"
    ).selectExpr(
        "country_code",
        "osm_id AS way_id",
        "size(way) AS n_points",
        "head = tail AS closed",
        "mass.weight AS plane_length",
        "head.x AS start_x",
        "head.y AS start_y",
        "tail.x AS end_x",
        "tail.y AS end_y",
    )


def assemble_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble polygons from closed ways and relations and return their ring counts, areas and centroids."""
    return _load_polygons(spark, data_dir).selectExpr(
        "country_code",
        "osm_id",
        "size(way) AS n_shells",
        "size(flatten(way)) - size(way) AS n_holes",
        f"size({planar.vertices('way')}) AS n_points",
        "plane_area",
        "x",
        "y",
    )


def map_street_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of street relations, which link houses to roads."""
    spec = _get_table_spec("street_members")
    members_df = mapping.relation_members(
        _read_distinct_elements(spark, data_dir, "relation", spec.condition())
    )
    return mapping.map_table(members_df, spec, "member_index").select(
        "country_code",
        "rel_osm_id",
        "member_index",
        "member_osm_id",
        "member_role",
        "name",
        "addr_postcode",
    )


def map_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buildings with their address tags and footprint areas."""
    spec = _get_table_spec("buildings")
    return mapping.map_table(
        _load_polygons(spark, data_dir, spec.condition()), spec, "plane_area"
    ).selectExpr(
        "country_code",
        "osm_id",
        "kind",
        "name",
        "housenumber",
        "addr_street",
        "addr_postcode",
        "addr_unit",
        "plane_area",
    )


def map_point_layers(
    spark: SparkSession, data_dir: str, layers: Sequence[Layer] = ()
) -> DataFrame:
    """Map tagged nodes to `layers`, which default to the place, natural and house number layers."""
    spec = _get_table_spec("points", layers)
    points_df = assembly.project_nodes(
        _read_distinct_elements(spark, data_dir, "node", spec.condition())
    )
    return mapping.map_table(points_df, spec).selectExpr(
        "country_code",
        "layer",
        "osm_id",
        "kind",
        "name",
        "addr_street",
        "addr_postcode",
        "addr_city",
        "addr_unit",
        "way.x",
        "way.y",
    )


def map_area_layers(
    spark: SparkSession, data_dir: str, layers: Sequence[Layer] = ()
) -> DataFrame:
    """Map polygons to `layers`, which default to the administrative, place, postal and natural layers."""
    spec = _get_table_spec("areas", layers)
    return mapping.map_table(
        _load_polygons(spark, data_dir, spec.condition()), spec, "plane_area"
    ).selectExpr(
        "country_code",
        "layer",
        "osm_id",
        "kind",
        "name",
        "place",
        "postal_code",
        "admin_level",
        "plane_area",
    )


def map_line_layers(
    spark: SparkSession, data_dir: str, layers: Sequence[Layer] = ()
) -> DataFrame:
    """Map named ways to `layers`, which default to the road, rail, pier and waterway layers."""
    spec = _get_table_spec("lines", layers)
    lines_df = mapping.map_table(_load_lines(spark, data_dir, spec.condition()), spec)
    return lines_df.withColumn("mass", planar.line_mass("way")).selectExpr(
        "country_code", "layer", "osm_id", "kind", "name", "mass.weight AS plane_length"
    )
