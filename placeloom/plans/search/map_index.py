"""Spatial index of streets and buildings, laid out so that lookups by position or street skip most data.

    <root>/objects  projected geometries and their bounding boxes, sorted by geohash
    <root>/streets  the bounding box of each street's buildings, sorted by street key

Nearby objects share files and row groups, so min/max statistics on the four bounding box columns prune the rest.
Large objects are clustered separately from small ones, as they would otherwise widen their neighbours' min/max ranges.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr
from pyspark.sql.types import ArrayType

from placeloom import schemas
from placeloom.functions import planar, projection
from placeloom.functions.geohash import geohash_bits
from placeloom.functions.sql import literal, named_struct
from placeloom.operators.boxes import meets_box, join_overlapping_boxes
from placeloom.operators.relational import conform_to_schema, skew_join, summarize
from placeloom.session import run_concurrently
from placeloom.storage.clustered import ROWS_PER_FILE, ClusteredTable
from placeloom.storage.scratch import stage_table

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
MAP_INDEX_SCHEMA = schemas.columns(
    country_code=schemas.TEXT,
    object_type=schemas.TEXT,
    osm_id=schemas.LONG,
    internal_id=schemas.LONG,
    name=schemas.TEXT,
    housenumber=schemas.TEXT,
    street_osm_id=schemas.LONG,
    points=schemas.LINE,
    lines=ArrayType(schemas.LINE),
    polygons=schemas.POLYGONS,
)

_GEOMETRY_COLUMNS = ("points", "lines", "polygons")
_STREET_KEY = ["country_code", "street_osm_id"]
# The maximum extent of the smallest size class, in projected units, and the ratio between consecutive classes.
_SMALL_EXTENT, _CLASS_RATIO = 2048, 16


def _box(*bounds: str) -> str:
    return named_struct(**dict(zip(("min_x", "min_y", "max_x", "max_y"), bounds)))


@dataclass(frozen=True)
class MapIndex:
    """A persisted spatial index.

    Objects have the `MAP_INDEX_SCHEMA` columns, the `BBOX_COLUMNS` and, for streets, `n_buildings`.
    """

    objects: ClusteredTable
    streets: ClusteredTable

    @classmethod
    def write(
        cls, features: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE
    ) -> "MapIndex":
        """Overwrite the index. Expects distinct streets and buildings with any of the `MAP_INDEX_SCHEMA` columns."""
        vertices = f"(points || flatten(lines) || {planar.vertices('polygons')})"
        conformed = conform_to_schema(features, MAP_INDEX_SCHEMA).withColumns(
            {name: coalesce(name, array()) for name in _GEOMETRY_COLUMNS}
        )
        bbox_exprs = (
            f"array_{name[1:]}({vertices}.{name[0]}) AS {name}" for name in BBOX_COLUMNS
        )
        with_bbox = stage_table(conformed.selectExpr("*", *bbox_exprs), "boxed-objects")
        bbox_aggs = {name: f"{name[1:]}({name})" for name in BBOX_COLUMNS}
        by_street = summarize(
            with_bbox.where("object_type = 'building'"),
            _STREET_KEY,
            n_buildings="count(*)",
            **bbox_aggs,
        )
        by_street = stage_table(by_street, "street-boxes")
        counts = by_street.selectExpr(
            "country_code", "street_osm_id AS osm_id", "n_buildings"
        )
        streets = skew_join(
            with_bbox.where("object_type = 'street'"),
            counts,
            ["osm_id", "country_code"],
        )
        objects = with_bbox.where("object_type = 'building'").unionByName(
            streets.fillna(0, ["n_buildings"]), True
        )

        extent = (
            f"greatest(xmax - xmin, ymax - ymin, {_SMALL_EXTENT}) / {_SMALL_EXTENT}"
        )
        geohash = geohash_bits(
            projection.longitude("(xmin + xmax) / 2"),
            projection.latitude("(ymin + ymax) / 2"),
            9,
        )
        sort_keys = [f"ceil(log({_CLASS_RATIO}, {extent}))", geohash, "osm_id"]
        return cls(
            *run_concurrently(
                features.sparkSession,
                [
                    lambda: ClusteredTable.write(
                        objects,
                        f"{root}/objects",
                        sort_keys,
                        BBOX_COLUMNS,
                        rows_per_file,
                    ),
                    lambda: ClusteredTable.write(
                        by_street,
                        f"{root}/streets",
                        _STREET_KEY,
                        _STREET_KEY,
                        rows_per_file,
                    ),
                ],
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "MapIndex":
        return cls(
            *(
                ClusteredTable.open(spark, f"{root}/{name}")
                for name in cls.__dataclass_fields__
            )
        )

    def window(self, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
        """Return the objects in any country whose geometry intersects a bounding box, without a shuffle."""
        bbox = _box(*(literal(float(bound)) for bound in (xmin, ymin, xmax, ymax)))
        linestrings = "lines || transform(points, point -> array(point, point))"
        candidates = self._near(xmin, ymin, xmax, ymax)
        return candidates.where(
            meets_box(f"array({linestrings})", bbox, "false")
            | meets_box("polygons", bbox, "true")
        )

    def buildings_of(self, country_code: str, street_osm_id: int) -> DataFrame:
        """Return all buildings assigned to a street, regardless of their location."""
        code = country_code.upper()
        street_row = self.streets.scan(
            country_code=(code, code), street_osm_id=(street_osm_id, street_osm_id)
        ).first()
        candidates = (
            self._near(*(street_row[name] for name in BBOX_COLUMNS))
            if street_row
            else self.objects.read(self.objects.files.limit(0))
        )
        return candidates.where(
            f"country_code = {literal(code)} AND street_osm_id = {literal(street_osm_id)}"
        )

    def in_windows(self, windows: DataFrame) -> DataFrame:
        """Run a batch of `window` queries of any size, given by `BBOX_COLUMNS`, skipping files that none overlaps.

        Returns one row per distinct (window, object) pair, with the window's other columns and the object's
        non-geometry columns; their names must not collide. Lines and polygons are exploded before the join,
        so a long street is not copied in full to every window along it, and only parts on a window's edge
        need an exact intersection test.
        """
        query_windows = stage_table(
            windows.selectExpr("*", f"{_box(*BBOX_COLUMNS)} AS _window").drop(
                *BBOX_COLUMNS
            ),
            "windows",
        )
        file_bbox_expr = _box("xmin_low", "ymin_low", "xmax_high", "ymax_high")
        file_bounds = self.objects.files.selectExpr("file", f"{file_bbox_expr} AS span")
        objects = self.objects.read(
            join_overlapping_boxes(
                query_windows.select("_window"), file_bounds, "_window", "span"
            )
        )
        attribute_columns = objects.drop(*_GEOMETRY_COLUMNS).columns
        linestrings = "transform(lines, line -> array(line)) || transform(points, point -> array(array(point, point)))"
        parts = objects.selectExpr(
            "*", "size(polygons) AS _n_areas", f"posexplode(polygons || {linestrings})"
        ).selectExpr(
            *attribute_columns,
            "col AS _part",
            "pos < _n_areas AS _is_area",
            f"{planar.bounds('flatten(col)')} AS _bounds",
        )
        is_within = planar.box_within("_bounds", "_window")
        intersects = expr(is_within) | meets_box(
            f"IF({is_within}, NULL, array(_part))", "_window", "_is_area"
        )
        pairs = join_overlapping_boxes(
            query_windows, parts, "_window", "_bounds"
        ).where(intersects)
        return pairs.select(
            *query_windows.drop("_window").columns, *attribute_columns
        ).distinct()

    def _near(self, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
        """Return the objects whose bounding box overlaps the given one."""
        xmin, ymin, xmax, ymax = map(float, (xmin, ymin, xmax, ymax))
        return self.objects.scan(
            xmin=(None, xmax), ymin=(None, ymax), xmax=(xmin, None), ymax=(ymin, None)
        )
