"""Conform build results to the common output schema for objects, with coordinates in degrees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, struct

from placeloom import schemas
from placeloom.functions import projection
from placeloom.functions.sql import named_struct
from placeloom.operators.relational import conform_to_schema, union_all

# Columns required for id assignment.
POSITION_SCHEMA = schemas.columns(
    **{
        name: schemas.OBJECTS[name].dataType
        for name in (
            "country_code",
            "object_type",
            "osm_id",
            "state_osm_id",
            "street_osm_id",
            "lon",
            "lat",
        )
    }
)

_DEGREE_CONVERTERS = {
    "points": projection.points_in_degrees,
    "lines": projection.lines_in_degrees,
    "polygons": projection.polygons_in_degrees,
}


def _with_object_type(df: DataFrame, object_type: str, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(
        "*", f"'{object_type}' AS object_type", *extra_exprs
    ).withColumnRenamed("postal_code", "postcode")


def geometry_in_degrees(**projected_columns: str) -> Column:
    """Build a geometry struct in degrees from the projected `points`, `lines` or `polygons` in the named columns."""
    fields = (
        (
            convert(projected_columns[kind]) if kind in projected_columns else array()
        ).alias(kind)
        for kind, convert in _DEGREE_CONVERTERS.items()
    )
    return struct(*fields, lit(schemas.DEGREES_SRID)).cast(schemas.GEOMETRY)


def to_plane(objects: DataFrame) -> DataFrame:
    """Replace the `geometry` of output objects with projected `points`, `lines` and `polygons` columns."""
    return objects.withColumn(
        "geometry", projection.geometry_in_plane("geometry")
    ).selectExpr("* EXCEPT (geometry)", "geometry.*")


def _with_geometry(df: DataFrame, **projected_columns: str) -> DataFrame:
    return conform_to_schema(
        df.withColumn("geometry", geometry_in_degrees(**projected_columns)),
        schemas.OBJECTS,
    )


def positions(df: DataFrame, object_type: str) -> DataFrame:
    return conform_to_schema(
        _with_object_type(df, object_type, *projection.lon_lat()), POSITION_SCHEMA
    )


def from_plane(df: DataFrame, object_type: str, **projected_columns: str) -> DataFrame:
    """Build output objects from projected `x`, `y` and the `points`, `lines` or `polygons` in the named columns."""
    return _with_geometry(
        _with_object_type(df, object_type, *projection.lon_lat()), **projected_columns
    )


def from_areas(**areas_by_type: DataFrame) -> DataFrame:
    """Union areas of several types into output objects. Each input has `x`, `y` and polygons in `way`."""
    area_schema = schemas.columns(schemas.OBJECT_CORE, way=schemas.POLYGONS)
    combined = union_all(
        conform_to_schema(
            _with_object_type(df, object_type, *projection.lon_lat()), area_schema
        )
        for object_type, df in areas_by_type.items()
    )
    return _with_geometry(combined, polygons="way")


def from_features(features: DataFrame) -> DataFrame:
    points_expr = f"array({named_struct(x='lon', y='lat')})"
    geometry_expr = named_struct(
        points=points_expr,
        lines="array()",
        polygons="array()",
        srid=str(schemas.DEGREES_SRID),
    )
    return conform_to_schema(
        _with_object_type(features, "natural_feature", f"{geometry_expr} AS geometry"),
        schemas.OBJECTS,
    )


def from_postcode_outlines(outlines: DataFrame) -> DataFrame:
    """Build output objects from derived postcode outlines. A degenerate hull becomes a line or a point."""
    geometry_expr = named_struct(
        points="IF(size(hull) = 1, hull, array())",
        lines="IF(size(hull) = 3, array(slice(hull, 1, 2)), array())",
        polygons="IF(size(hull) > 3, array(array(hull)), array())",
        srid=str(schemas.DEGREES_SRID),
    )
    return conform_to_schema(
        _with_object_type(outlines, "postcode", f"{geometry_expr} AS geometry"),
        schemas.OBJECTS,
    )
