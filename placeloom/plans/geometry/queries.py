"""Queries that apply the geometry functions and spatial joins to the imported layers in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from placeloom.functions import planar, projection, surface
from placeloom.functions.geodesy import geodesic_area, geodesic_length
from placeloom.operators.containment import AreaIndex
from placeloom.operators.relational import skew_join, summarize
from placeloom.plans.geometry.exchange import (
    SHAPE_KEY,
    export_wkb,
    select_shapes,
    verify_wkb,
)
from placeloom.sources.tables import Layers, read_table, deduplicate_layer
from placeloom.storage.scratch import materialize, new_output_path


def _read_polygons_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read polygons and lines with duplicates. Deduplicating after measuring avoids shuffling the geometry."""
    layers = Layers.read(spark, data_dir)
    return select_shapes(layers, "areas").unionByName(
        select_shapes(layers, "buildings")
    ), select_shapes(layers, "lines")


def reproject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject every line vertex from planar coordinates to longitude and latitude in degrees."""
    lines = deduplicate_layer(read_table(spark, data_dir, "imp_lines"))
    return lines.selectExpr(
        *SHAPE_KEY, "posexplode(way) AS (vertex_index, vertex)"
    ).selectExpr(
        *SHAPE_KEY, "vertex_index", *projection.lon_lat("vertex.x", "vertex.y")
    )


def planar_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, length, centroid and bounding box of every polygon and line, in planar units."""

    def compute_measures(
        shapes: DataFrame, mass: Column, vertices: str, area: str, length: str
    ) -> DataFrame:
        return shapes.withColumns(
            {"mass": mass, "box": expr(planar.bounds(vertices))}
        ).selectExpr(
            *SHAPE_KEY,
            f"{area} AS plane_area",
            f"{length} AS plane_length",
            "mass.x AS centroid_x",
            "mass.y AS centroid_y",
            "box.*",
        )

    polygons, lines = _read_polygons_and_lines(spark, data_dir)
    polygon_measures = compute_measures(
        polygons, planar.area_mass("way"), planar.vertices("way"), "mass.weight", "0D"
    )
    return deduplicate_layer(
        polygon_measures.unionByName(
            compute_measures(lines, planar.line_mass("way"), "way", "0D", "mass.weight")
        )
    )


def geodesic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute geodesic line lengths and polygon areas on the WGS84 ellipsoid."""
    areas, lines = (
        read_table(spark, data_dir, name) for name in ("imp_areas", "imp_lines")
    )
    area_measures = areas.select(
        *SHAPE_KEY, lit(0.0).alias("length_m"), geodesic_area("way").alias("area_m2")
    )
    line_measures = lines.select(
        *SHAPE_KEY, geodesic_length("way").alias("length_m"), lit(0.0).alias("area_m2")
    )
    return deduplicate_layer(area_measures.unionByName(line_measures))


def surface_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative point on every polygon and line."""
    polygons, lines = _read_polygons_and_lines(spark, data_dir)
    polygon_points = polygons.withColumn("way", surface.on_polygons("way"))
    line_points = lines.withColumn("way", surface.on_lines("array(way)"))
    return deduplicate_layer(
        polygon_points.unionByName(line_points).selectExpr(*SHAPE_KEY, "way.*")
    )


def points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each point to every area in the same country that covers it, boundary included."""
    areas, points = (
        deduplicate_layer(read_table(spark, data_dir, name))
        for name in ("imp_areas", "imp_points")
    )
    index = AreaIndex.of(areas, ["layer AS area_layer", "osm_id AS area_osm_id"])
    positions = points.selectExpr(
        "country_code",
        "layer AS point_layer",
        "osm_id AS point_osm_id",
        "way.x",
        "way.y",
    )
    return index.covering_points(positions).drop("x", "y")


def area_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all administrative area pairs where one covers the other, flagging the smallest covering area as parent."""
    boundaries = deduplicate_layer(
        read_table(spark, data_dir, "imp_areas").where("layer = 'admin'")
    )
    areas = materialize(
        boundaries.select(
            "country_code",
            "osm_id",
            planar.area_mass("way")["weight"].alias("plane_area"),
            "way",
        )
    )
    index = AreaIndex.of(areas, ["osm_id AS outer_osm_id", "plane_area AS outer_area"])
    covered_areas = index.covering_areas(
        areas.withColumnRenamed("osm_id", "inner_osm_id")
    )
    pairs = covered_areas.where("inner_osm_id != outer_osm_id")
    inner_keys = ["country_code", "inner_osm_id"]
    parents = summarize(
        pairs, inner_keys, parent="min(struct(outer_area, outer_osm_id)).outer_osm_id"
    )
    return skew_join(pairs, parents, inner_keys, "inner").selectExpr(
        *inner_keys, "outer_osm_id", "outer_osm_id = parent AS is_parent"
    )


def export_geometry_wkb(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all geometry as well-known binary, verify that it decodes to the input, and return it hex-encoded."""
    layers = Layers.read(spark, data_dir)
    exported = export_wkb(
        layers, f"{out_dir or new_output_path(spark, 'geometry')}/geometry_wkb"
    )
    verify_wkb(exported, layers)
    return exported.selectExpr(
        "country_code", "source", "layer", "osm_id", "hex(wkb) AS wkb_hex"
    )
