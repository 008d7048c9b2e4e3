"""Round-trip and brute-force tests for SQL dumps with EWKB geometry. The edge-case strings are synthetic."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import unhex

from placeloom import schemas
from placeloom.functions import wkb
from placeloom.functions.geodesy import measure_geometry
from placeloom.plans.hierarchy.tables import AddressTables
from placeloom.plans.publishing import database, queries
from placeloom.plans.publishing.standalone import StandaloneDump
from tests.brute.geometry import Shape, geodesic_areas, geodesic_lengths
from tests.brute.hierarchy import Hierarchy
from tests.brute.objects import Objects
from tests.brute.rows import group_rows, where
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.test_publishing import list_files, read_sql_statement
from tests.worlds import create_dataframe, make_rectangular_ring

EDGE_CASE_STRINGS = [
    'a"b',
    "c,d",
    "{e}",
    "back\\slash\\",
    '"=>"',
    "",
    "\\N",
    "NULL",
    "tab\tline\nend\r",
    "\\.",
    "🏠 $1",
]


def geometry(points=(), lines=(), polygons=(), srid=4326):
    return {
        "points": list(points),
        "lines": list(lines),
        "polygons": list(polygons),
        "srid": srid,
    }


def test_decoded_dump_matches_brute_force(spark, data_dir):
    def build_expected_row(row):
        is_point = row["object_type"] == "natural_feature"
        is_street = row["object_type"] == "street"
        vertices = (
            [(row["lon"], row["lat"])]
            if is_point
            else row["shape"].in_degrees().vertices
        )
        return row | {
            "n_tags": (
                0
                if row["object_type"] in ("building", "postcode")
                else len(row["tags"] or {})
            ),
            "postcodes": row.get("postcodes"),
            "min_lon": min(lon for lon, _ in vertices),
            "min_lat": min(lat for _, lat in vertices),
            "length_m": next(lengths) if is_street else 0.0,
            "area_m2": next(areas) if row["shape"].polygons and not is_point else 0.0,
        }

    reference_rows = Hierarchy.of(data_dir).build_address_tables
    osm_rows = [row for row in reference_rows if row["osm_id"] is not None]
    lengths = iter(
        geodesic_lengths(
            [row["shape"] for row in where(osm_rows, object_type="street")]
        )
    )
    polygon_shapes = [
        row["shape"]
        for row in osm_rows
        if row["shape"].polygons and row["object_type"] != "natural_feature"
    ]
    areas = iter(geodesic_areas([Shape(shape.polygons) for shape in polygon_shapes]))
    rows = collect_rows(queries.export_database_dump(spark, data_dir))
    assert_same_rows(
        [row for row in rows if row["osm_id"] is not None],
        list(map(build_expected_row, osm_rows)),
        1e-4,
    )
    assert len(rows) == len(reference_rows) and all(
        row["area_m2"] > 0 for row in where(rows, osm_id=None, label="A")
    )


def test_edge_case_values_round_trip_and_reexport_overwrites_only_its_country(
    spark, tmp_path
):
    line = [(0.1, 0.2), (1e-300, -85.0)]
    polygon_with_hole = [
        make_rectangular_ring(0, 0, 3, 3),
        make_rectangular_ring(1, 1, 2, 2),
    ]
    shapes = [
        None,
        geometry(),
        geometry(line[:1]),
        geometry(line),
        geometry(lines=[line]),
        geometry(lines=[line, line]),
        geometry(polygons=[polygon_with_hole]),
        geometry(polygons=[polygon_with_hole, polygon_with_hole[:1]]),
        geometry(line, [line], [polygon_with_hole]),
    ]
    rows = [
        dict.fromkeys(schemas.OBJECTS.names)
        | {
            "internal_id": i,
            "osm_id": -i,
            "country_code": ("AT", "BE")[i % 2],
            "object_type": "building",
            "name": [None, *EDGE_CASE_STRINGS, ""][i],
            "geometry": shape,
            "importance": i / 7,
            "updated_at": datetime(2025, 1, 2, 3, 4, 5, i, UTC),
            **(
                {
                    "tags": dict(
                        zip(EDGE_CASE_STRINGS[: i - 1], EDGE_CASE_STRINGS[::-1])
                    ),
                    "postcodes": EDGE_CASE_STRINGS[: i - 1],
                }
                if i
                else {}
            ),
            "osm_ids": list(range(-1, i - 2)) if i else None,
        }
        for i, shape in enumerate(shapes + shapes[:4])
    ]
    tables = AddressTables.of(create_dataframe(spark, rows, schemas.OBJECTS))
    root = str(tmp_path)
    decoded = database.export(tables, root)
    assert_same_rows(decoded.objects, collect_rows(tables.objects), 0)
    database.verify(decoded, tables)
    text = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("country_code=AT/*.gz")
    ).decode()
    assert r'"a\\"b"=>"🏠 $1"' in text and r'{"a\\"b"}' + "\t0101000020E6100000" in text
    statements = (tmp_path / "_schema.sql").read_text()
    assert (
        "geometry geometry(Geometry, 4326)" in statements
        and "EXTENSION IF NOT EXISTS postgis" in statements
    )
    assert "alias_osm ADD PRIMARY KEY (osm_id)" in statements

    reexported = database.export(
        AddressTables.of(tables.objects.where("internal_id = 0")), root
    )
    assert sorted(row.internal_id for row in reexported.registry.collect()) == [
        0,
        *range(1, len(rows), 2),
    ]
    with pytest.raises(ValueError, match="18 exported rows differ"):
        database.verify(reexported, tables)


def test_exported_store_matches_brute_force(spark, data_dir):
    result = queries.export_store_database(spark, data_dir)
    primary_keys = {"street": "id", "building": "id", "postcode": None}
    expected = []
    for table_name, rows in group_rows(
        Objects(data_dir).restore_dumps, "object_type"
    ).items():
        key = primary_keys.get(table_name, "osm_id")
        for value, key_group in group_rows(
            rows, "compact_id" if key == "id" else key or "internal_id"
        ).items():
            export_fields = {
                "table_name": table_name,
                "key_column": key,
                "rejected": value is None or len(key_group) > 1,
            }
            expected += [row | export_fields for row in key_group]
    lookup_tables = ("object_registry", "internal_id", "merge_registry"), (
        "alias_osm",
        "osm_id",
        "upsert_aliases",
    )
    for table_name, key, query in lookup_tables:
        export_fields = dict.fromkeys(result.columns) | {
            "table_name": table_name,
            "key_column": key,
            "rejected": False,
        }
        expected += [
            export_fields | row for row in run_sql(read_sql_statement(query), data_dir)
        ]
    assert_same_rows(result, expected)


def test_primary_key_violations_are_rejected_and_reexport_removes_stale_files(
    spark, tmp_path
):
    object_keys = [
        ("street", 1, 7),
        ("street", 2, 7),
        ("building", 3, 7),
        ("building", 4, None),
    ]
    object_keys += 2 * [("postcode", 5, None)]
    rows = [
        {
            "internal_id": i,
            "country_code": "AT",
            "object_type": object_type,
            "osm_id": osm_id,
            "compact_id": compact_id,
        }
        for i, (object_type, osm_id, compact_id) in enumerate(object_keys)
    ]
    objects = create_dataframe(spark, rows, schemas.OBJECTS)
    dump = StandaloneDump.write(AddressTables.of(objects), str(tmp_path))
    assert dict(dump.rejected.objects.select("osm_id", "reason").collect()) == {
        1: "shared_key",
        2: "shared_key",
        4: "null_key",
    }
    assert [df.count() for df in vars(dump.accepted).values()] == [3, 6, 5]
    tables_ddl, keys_ddl = (
        (tmp_path / name).read_text() for name in ("1_tables.sql", "3_keys.sql")
    )
    assert (
        tables_ddl.count("CREATE EXTENSION"),
        tables_ddl.count("CREATE TABLE"),
        keys_ddl.count("PRIMARY KEY"),
    ) == (2, 9, 8)
    assert all(
        clause in keys_ddl
        for clause in (
            "REFERENCES object_registry",
            "building (street_id)",
            "building USING gist",
        )
    )

    previous_files = list_files(tmp_path, "*.gz")
    assert (
        StandaloneDump.write(
            AddressTables.of(objects.limit(0)), str(tmp_path)
        ).accepted.objects.count()
        == 0
    )
    assert not previous_files & list_files(tmp_path, "*.gz")


def test_external_ewkb_is_decoded_but_measurement_requires_srid_4326(spark):
    mercator_hex = "002000000100000F113FF00000000000004000000000000000"
    no_srid_hex = "0101000000" + "0" * 32
    decoded = spark.createDataFrame([(mercator_hex,), (no_srid_hex,)], ["hex"]).select(
        wkb.geometry_from_ewkb(unhex("hex")).alias("geometry")
    )
    assert [row["geometry"] for row in collect_rows(decoded)] == [
        geometry([{"x": 1, "y": 2}], srid=3857),
        geometry([{"x": 0, "y": 0}], srid=0),
    ]
    with pytest.raises(Exception, match="only reference system 4326"):
        decoded.select(measure_geometry("geometry")).collect()


def test_digests_distinguish_geometries_by_low_order_bits_and_part_boundaries(spark):
    a, b, c, d = ((i / 7, 1.0) for i in range(4))
    shell = make_rectangular_ring(0, 0, 3, 3)
    hole = make_rectangular_ring(1, 1, 2, 2)
    shapes = [
        None,
        geometry(),
        geometry(srid=3857),
        geometry([a]),
        geometry([(0.0, 1 + 2**-52)]),
        geometry([a, b, c, d]),
        geometry([b, a, c, d]),
        geometry(lines=[[a, b, c, d]]),
        geometry(lines=[[a, b], [c, d]]),
        geometry([a, b], [[c, d]]),
        geometry(lines=[shell, hole]),
        geometry(polygons=[[shell, hole]]),
        geometry(polygons=[[shell], [hole]]),
        geometry(polygons=[[shell + hole]]),
    ]
    schema = schemas.columns(geometry=schemas.GEOMETRY)
    duplicated_df = create_dataframe(
        spark, [{"geometry": shape} for shape in shapes * 2], schema
    )
    assert duplicated_df.selectExpr(database._digest(schema)).distinct().count() == len(
        shapes
    )
