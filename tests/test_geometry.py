"""Tests for the geometry functions and the queries that apply them to entire tables."""

import math
from functools import cache

import pytest
from pyspark.errors import PythonException

from placeloom import schemas
from placeloom.functions import planar, projection, wkb
from placeloom.functions.geodesy import geodesic_area, geodesic_length
from placeloom.functions.geohash import geohash_bits, geohash_to_base32
from placeloom.plans.geometry import exchange, queries
from placeloom.sources.tables import Layers
from tests.brute import shapes
from tests.brute.geometry import Shape, geohash, plain, to_mercator
from tests.brute.rows import words
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import create_dataframe, box, make_rectangular_ring

brute_force = cache(shapes.Shapes.of)


def apply_geometry_function(spark, function, kind, values):
    df = create_dataframe(
        spark, [{"way": value} for value in values], schemas.columns(way=kind)
    ).coalesce(1)
    return [
        row["result"]
        for row in collect_rows(df.select(function("way").alias("result")))
    ]


@pytest.mark.parametrize(
    "query",
    words(
        "planar_measures geodesic_measures surface_points points_in_areas area_containment export_geometry_wkb"
    ),
)
def test_query_matches_brute_force(spark, data_dir, query):
    # Brute-force geodesic areas lose precision: they are small differences of large sums measured from the equator.
    tolerance = 1e-7 if query == "geodesic_measures" else 1e-9
    assert_same_rows(
        getattr(queries, query)(spark, data_dir),
        getattr(brute_force(data_dir), query),
        tolerance,
    )


def test_projection_matches_known_values_and_round_trips(spark):
    projected_df = spark.sql("SELECT 30.5234D AS lon, 50.4501D AS lat").selectExpr(
        f"inline(array({projection.plane_point()}))"
    )
    assert tuple(projected_df.first()) == pytest.approx(
        (3397849.345279, 6524593.221532), abs=1e-6
    )
    assert tuple(
        projected_df.selectExpr(*projection.lon_lat()).first()
    ) == pytest.approx((30.5234, 50.4501), abs=1e-12)


@pytest.mark.parametrize("precision", [1, 6, 7, 12])
def test_geohash_at_and_just_below_cell_boundaries(spark, precision):
    edges = [0.0, 45.0, -45.0, 12345 * 360 / 2**18, -54321 * 360 / 2**18]
    points = [
        (value, value) for edge in edges for value in (edge, math.nextafter(edge, -90))
    ] + [(180.0, 90.0), (-180.0, -90.0), (-5.6, 42.6)]
    df = spark.createDataFrame(points, "lon DOUBLE, lat DOUBLE").selectExpr(
        f"{geohash_bits(precision=precision)} AS curve"
    )
    assert [
        row[0] for row in df.selectExpr(geohash_to_base32("curve", precision)).collect()
    ] == [geohash(*point, precision) for point in points]
    assert geohash(-5.6, 42.6, 5) == "ezs42"


def test_geodesic_measures_match_known_values(spark):
    quarter_of_equator = [(0, 0), (90, 0)]
    reference_line = [(144.424867889, -37.951033417), (143.926495528, -37.652821139)]
    antimeridian_line = [(179.5, 0), (-179.5, 0)]
    lines = [
        [to_mercator(*endpoint) for endpoint in line]
        for line in (quarter_of_equator, reference_line, antimeridian_line)
    ]
    assert apply_geometry_function(
        spark, geodesic_length, schemas.LINE, [*lines, None]
    ) == pytest.approx([10018754.171, 54972.271, 111319.491, 0], abs=2e-3)
    square = [[[to_mercator(*vertex) for vertex in make_rectangular_ring(0, 0, 1, 1)]]]
    assert apply_geometry_function(
        spark, geodesic_area, schemas.POLYGONS, [square, None]
    ) == pytest.approx([12308778361.469, 0], abs=0.01)


def test_small_footprints_far_from_origin_preserve_precision(spark):
    footprints = box(19_999_999.1, 19_999_999.3, 19_999_999.2, 19_999_999.4) + box(
        -1e7, -1e7, -1e7 + 0.1, -1e7 + 0.1
    )
    (mass,) = apply_geometry_function(
        spark, planar.area_mass, schemas.POLYGONS, [footprints]
    )
    assert (mass["weight"], mass["x"], mass["y"]) == pytest.approx(
        (Shape(footprints).area, *Shape(footprints).centroid), rel=1e-12
    )


@pytest.mark.parametrize(
    ("source", "kind", "way"),
    [
        ("points", schemas.POINT, (1.5, -0.0)),
        ("lines", schemas.LINE, [(1e-300, 2.0), (3.0, 4.0)]),
        (
            "areas",
            schemas.POLYGONS,
            [
                [make_rectangular_ring(0, 0, 9, 9), make_rectangular_ring(1, 1, 2, 2)],
                [make_rectangular_ring(10, 0, 11, 1)],
            ],
        ),
    ],
)
def test_wkb_preserves_nulls_and_decodes_both_byte_orders(spark, source, kind, way):
    encode, decode = exchange.CODECS[source]
    shape = Shape(way) if source == "areas" else Shape(**{source: [way]})
    assert apply_geometry_function(spark, encode, kind, [None, way]) == [
        None,
        shapes.wkb(shape),
    ]
    decoded = apply_geometry_function(
        spark,
        decode,
        wkb.BinaryType(),
        [shapes.wkb(shape, ">"), None, shapes.wkb(shape)],
    )
    assert [value and plain(value) for value in decoded] == [way, None, way]


def test_wkb_with_wrong_geometry_type_raises(spark):
    with pytest.raises(PythonException, match="type 1"):
        apply_geometry_function(
            spark,
            wkb.line_from_wkb,
            wkb.BinaryType(),
            [shapes.wkb(Shape(points=[(0, 0)]))],
        )


def test_export_with_missing_row_fails_verification(spark, traps_dir, tmp_path):
    layers = Layers.read(spark, traps_dir)
    with pytest.raises(ValueError, match="1 exported geometries differ"):
        exchange.verify_wkb(
            exchange.export_wkb(layers, str(tmp_path / "wkb")).where("osm_id != 115"),
            layers,
        )
