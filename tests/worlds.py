"""Small handwritten test tables. All names, IDs and coordinates are synthetic, including the vandalism examples."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom.sources.tables import SCHEMAS


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_rectangular_ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def box(*bounds):
    return [[make_rectangular_ring(*bounds)]]


def _make_feature_row(
    osm_id, layer, kind, way, name="Name", code="DE", tags=None, **columns
):
    return {
        "osm_id": osm_id,
        "country_code": code,
        "layer": layer,
        "kind": kind,
        "name": name,
        "way": way,
        "tags": tags or {},
        **columns,
    }


def _make_admin_row(osm_id, level, way, code="DE", place=None, **tags):
    tags = ({"admin_level": str(level)} if level else {}) | tags
    return _make_feature_row(
        osm_id,
        "admin",
        "administrative",
        way,
        f"Area {osm_id}",
        code,
        tags,
        admin_level=level,
        place=place,
    )


def _make_road_row(osm_id, name, *way, kind="residential", code="DE", **tags):
    return _make_feature_row(
        osm_id, "highway", kind, list(way), name, code, {"highway": kind} | tags
    )


def _make_building_row(
    osm_id, housenumber, x, y, street="Main", postcode=None, unit=None, size=10
):
    return _make_feature_row(
        osm_id,
        None,
        "yes",
        box(x, y, x + size, y + size),
        housenumber=housenumber,
        addr_street=street,
        addr_postcode=postcode,
        addr_unit=unit,
    )


def _make_address_row(osm_id, housenumber, x, y, street="Main", postcode=None):
    return _make_feature_row(
        osm_id,
        "housenumber",
        housenumber,
        (x, y),
        None,
        addr_street=street,
        addr_postcode=postcode,
    ) | {"tags": None}


def _build_layer_tables() -> dict[str, list[dict]]:
    areas = [
        _make_admin_row(-1, 2, box(0, 0, 100_000, 100_000)),
        _make_admin_row(-2, 2, box(100_000, 0, 101_000, 1000)),
        _make_admin_row(
            -10,
            4,
            [
                [
                    make_rectangular_ring(0, 0, 50_000, 100_000),
                    make_rectangular_ring(40_000, 90_000, 45_000, 95_000)[::-1],
                ]
            ],
        ),
        _make_admin_row(-11, None, box(48_000, 0, 100_000, 100_000), place="state"),
        _make_admin_row(
            -12,
            4,
            box(40_000, 90_000, 45_000, 95_000),
            place="city",
            population="2 884 000 (2021)",
        ),
        _make_admin_row(-13, 4, box(99_000, 0, 120_000, 9000)),
        _make_admin_row(
            -20, 6, box(0, 0, 20_000, 20_000), wikidata="Q1", population="ca. 900"
        ),
        _make_admin_row(-21, 9, box(0, 0, 10_000, 10_000)),
        _make_admin_row(
            -22, 9, box(30_000, 30_000, 32_000, 32_000), population="unknown"
        ),
        _make_admin_row(-23, 8, box(48_500, 0, 49_500, 1000)),
        _make_admin_row(-24, 8, box(47_000, 5000, 51_000, 6000)),
        _make_admin_row(-25, 8, box(39_000, 89_000, 46_000, 96_000)),
        _make_admin_row(
            -26,
            8,
            [
                [
                    make_rectangular_ring(60_000, 0, 70_000, 10_000),
                    make_rectangular_ring(64_000, 4000, 66_000, 6000),
                ],
                [make_rectangular_ring(72_000, 0, 73_000, 1000)],
            ],
            place="town",
        ),
        _make_admin_row(-27, 8, box(80_000, 0, 84_000, 4000)),
        _make_admin_row(-28, 7, box(79_000, 0, 85_000, 5000), admin_level="8;9"),
        _make_feature_row(-26, "place", "village", box(60_000, 0, 70_000, 10_000)),
        _make_feature_row(
            -24,
            "place",
            "village",
            box(47_000, 5000, 51_000, 6000),
            tags={"postal_code": "77", "admin_level": "8"},
        ),
        _make_feature_row(30, "place", "hamlet", box(60_000, 0, 62_000, 2000), ""),
        _make_feature_row(31, "place", "hamlet", box(-1000, 50_000, 1000, 52_000)),
        _make_feature_row(
            32, "place", "village", box(14_000, 14_000, 16_000, 16_000), None
        ),
        _make_feature_row(
            40,
            "postal",
            None,
            box(48_500, 0, 49_500, 1000),
            None,
            tags={"postal_code": " 01"},
        ),
        _make_feature_row(
            41, "postal", None, box(0, 0, 500, 500), None, postal_code=""
        ),
        _make_feature_row(42, "postal", None, box(0, 0, 600, 600), None),
        _make_feature_row(
            50, "natural", "water", box(61_000, 7000, 65_000, 9000), "Lake"
        ),
        _make_feature_row(
            51,
            "natural",
            "water",
            box(90_000, 7000, 94_000, 9000),
            "Lake",
            tags={"wikidata": "Q2"},
        ),
        _make_feature_row(
            52, "natural", "water", box(1000, 70_000, 2000, 71_000), "Lake"
        ),
        _make_feature_row(
            53, "natural", "glacier", box(1000, 80_000, 1100, 80_100), "Ice"
        ),
        _make_feature_row(
            54, "natural", "island", box(0, 0, 9000, 9000), "Isle", code="PL"
        ),
        _make_admin_row(-1, 2, box(0, 0, 10, 10), "FR"),
        _make_admin_row(-10, 4, box(0, 0, 50_000, 100_000), "FR"),
        _make_admin_row(-20, 8, box(0, 0, 20_000, 20_000), "FR"),
        _make_admin_row(-10, 4, box(0, 0, 50_000, 100_000), "PL"),
    ]
    lines = [
        _make_road_row(
            103, "Main", (1000, 1000), (1500, 1000), (2000, 1000), highway="PRIMARY"
        ),
        _make_road_row(
            101,
            "Main",
            (2900, 1000),
            (3000, 1000),
            highway="Secondary",
            **{"addr:postcode": "D"},
        ),
        _make_road_row(102, "Main", (4000, 1000), (4100, 1000)),
        _make_road_row(
            104, "Main", (5101, 1000), (5200, 1000), **{"addr:postcode": ""}
        ),
        _make_road_row(105, "Main", (3000, 1000), (2900, 1000)),
        _make_road_row(106, "Main", (9900, 1000), (10_100, 1000)),
        _make_road_row(107, "Edge", (0, 12_000), (0, 13_000)),
        _make_road_row(108, "Touch", (0, 14_000), (0, 15_000), (100, 15_000)),
        _make_road_row(109, "Across the hole", (63_000, 5000), (67_000, 5000)),
        _make_road_row(110, "In the hole", (64_500, 5000), (65_000, 5000)),
        _make_road_row(111, "", (60_500, 500), (61_000, 500)),
        _make_road_row(
            112, "Nested", (81_000, 1000), (82_000, 1000), **{"addr:postcode": "N"}
        ),
        _make_road_row(113, "Orphan borough", (30_500, 31_000), (31_000, 31_000)),
        _make_road_row(114, "Service", (1000, 3000), (2000, 3000), kind="service"),
        _make_road_row(115, "Corner", (32_000, 32_000), (33_000, 33_000)),
        _make_road_row(101, "Main", (2900, 1000), (3000, 1000), code="FR"),
        _make_feature_row(101, "railway", "tram", [(2900, 1000), (3000, 1000)], "Main"),
        _make_feature_row(
            120,
            "waterway",
            "river",
            [(1000, 60_000), (9000, 60_000)],
            "Flow",
            tags={"wikidata": "Q1"},
        ),
        _make_feature_row(
            121,
            "waterway",
            "river",
            [(9000, 60_000), (9000, 65_000), (20_000, 66_000)],
            "Flow",
        ),
        _make_feature_row(122, "waterway", "canal", [(-9000, 0), (-8000, 0)], "Ditch"),
        _make_feature_row(123, "waterway", "canal", [(-7000, 0), (-6000, 0)], "Ditch"),
    ]
    points = [
        _make_feature_row(
            200, "place", "village", (15_000, 5000), tags={"admin_level": "x"}
        ),
        _make_feature_row(201, "place", "town", (16_000, 5000)) | {"tags": None},
        _make_feature_row(202, "place", "village", (68_000, 8000)),
        _make_feature_row(203, "place", "village", (25_000, 60_000)),
        _make_feature_row(204, "place", "village", (20_000, 15_000)),
        _make_feature_row(205, "place", "village", (65_000, 5000)),
        _make_feature_row(30, "place", "village", (17_000, 17_000)),
        _make_feature_row(
            210, "natural", "peak", (68_000, 8000), "High", tags={"ele": "8848 m"}
        ),
        _make_feature_row(
            211, "natural", "peak", (0, 500), "Odd", tags={"ele": "1.2.3"}
        ),
        _make_feature_row(212, "natural", "peak", (5, 5), ""),
        _make_feature_row(213, "natural", "glacier", (3000, 80_000), "Ice"),
        _make_feature_row(52, "natural", "volcano", (1500, 70_500), "Cone"),
        *(
            _make_feature_row(214 + i, "natural", "rock", (x, 40_000), "Rocks")
            for i, x in enumerate((100, 900, 5000))
        ),
        _make_address_row(300, "1", 1005, 1015, postcode="C"),
        _make_address_row(1, "99", 1010, 1010),
        _make_address_row(301, "", 1200, 1100),
        _make_address_row(302, "8", 60_600, 510, street=""),
        _make_address_row(303, "50", 2505, 2505, street=None),
        *(
            _make_address_row(
                310 + i, f"{60 + i}", 1000 + 150 * i, 800, postcode="LINE"
            )
            for i in range(5)
        ),
    ]
    buildings = [
        _make_building_row(1, "1", 1000, 1010, postcode="C"),
        _make_building_row(2, "1", 1110, 1010, postcode="A"),
        _make_building_row(3, "1", 1220, 1010, postcode="C"),
        _make_building_row(4, "1", 1331, 1010, postcode="C"),
        _make_building_row(5, "1", 1000, 1030, postcode="B", unit=""),
        _make_building_row(6, "2", 1000, 1400, postcode="A"),
        _make_building_row(7, "2", 1000, 1401),
        *(
            _make_building_row(10 + i, housenumber, 1500, 1100, postcode="C")
            for i, housenumber in enumerate(
                ['"#12 "', "12", "№7", "'5a'", "# 12", "bldg 3", "", None]
            )
        ),
        _make_building_row(20, "3", 7000, 7000, street="Elsewhere"),
        _make_building_row(21, "4", 7000, 7100, street=None, postcode=""),
        _make_building_row(22, "5", 7000, 7200, street="main"),
        _make_building_row(23, "6", 7000, 7300, street=""),
        _make_building_row(24, "9", 4800, 700, size=600, postcode="B"),
        _make_building_row(25, "9", 5090, 990, postcode="B"),
        _make_building_row(26, "7", 60_600, 520, street=""),
        _make_building_row(27, None, 2500, 2500),
        _make_building_row(30, "11", 4800, 1100, street="MAINE"),
        _make_building_row(31, "11", 4800, 1100, street="Mine"),
        _make_building_row(28, None, 49_000, 500, postcode="01"),
        _make_building_row(29, None, 49_000, 600, postcode=" 01"),
    ]
    memberships = [
        (7, "Main", 102, "street"),
        (7, "Main", 20, "house"),
        (7, "Main", 20, ""),
        (7, "Main", 21, "address"),
        (7, "Main", 1, "house"),
    ]
    memberships += [
        (7, "Main", 999, "house"),
        (7, "Main", 22, "sidewalk"),
        (7, "Main", 104, "street"),
        (8, None, 103, "street"),
        (8, None, 23, "house"),
    ]
    members = [
        {
            "rel_osm_id": relation_id,
            "country_code": "DE",
            "name": name,
            "addr_postcode": "R",
            "member_osm_id": member_id,
            "member_role": role,
            "tags": {},
        }
        for relation_id, name, member_id, role in memberships
    ]
    tables = {
        "imp_areas": areas,
        "imp_lines": lines,
        "imp_points": points,
        "imp_buildings": buildings,
        "imp_street_members": members,
    }
    return {name: rows + rows[::3] for name, rows in tables.items()}


def _build_element_tables() -> dict[str, list[dict]]:
    """Build the node, way and relation tables. The node at grid column x and row y has ID 100 * x + y + 1."""

    def get_node_ids(*coords):
        return [100 * x + y + 1 for x, y in coords]

    def make_members(**ids_by_kind):
        return [
            {"kind": kind, "ref_id": ref, "member_role": "street" if ref == 20 else ""}
            for kind, refs in ids_by_kind.items()
            for ref in refs
        ]

    node_tags = {
        get_node_ids((2, 2))[0]: {
            "addr:housenumber": "007",
            "addr:street": "Lane",
            "place": "village",
            "name": ' "A"\t<b>&\n🏠 ',
            "source:geometry": "x",
        },
        get_node_ids((1, 1))[0]: {"natural": "cliff", "name": "On a road"},
        get_node_ids((7, 8))[0]: {"natural": "cliff", "name": "Alone"},
        get_node_ids((8, 8))[0]: {
            "source": "x",
            "Fixme": "",
            "note:de": "y",
            "is_in": "z",
            "tiger:a": "b",
        },
    }
    nodes = [
        {
            "node_id": node_id,
            "lon": -0.001 + x / 2000,
            "lat": 47 + y / 2000,
            "tags": node_tags.get(node_id, {}),
        }
        for x in range(10)
        for y in range(10)
        for node_id in get_node_ids((x, y))
    ]
    boundary_tags = {"type": "boundary", "boundary": "administrative", "name": "Land"}
    ways = {
        1: (get_node_ids((0, 0), (9, 0), (9, 9)), {}),
        2: (get_node_ids((0, 0), (0, 9)), {}),
        3: (get_node_ids((0, 9), (0, 9), (9, 9)), {}),
        4: (
            get_node_ids(*make_rectangular_ring(3, 3, 8, 8)),
            {"natural": "beach", "name": "Sand"},
        ),
        5: (
            get_node_ids(*make_rectangular_ring(4, 4, 6, 6)),
            {
                "building": "no",
                "addr:housenumber": "2",
                "addr:street": "Lane",
                "addr:unit": "",
            },
        ),
        6: (get_node_ids((0, 0), (2, 1), (1, 2), (0, 0)), {}),
        7: (get_node_ids((1, 5), (2, 5), (2, 6)), {"building": "yes"}),
        8: (get_node_ids((1, 7), (2, 7), (1, 7)), {"building": "yes"}),
        9: (
            [*get_node_ids((1, 8), (2, 8)), 99_999],
            {"highway": "path", "name": "Broken"},
        ),
        10: (get_node_ids((1, 8), (1, 8)), {"highway": "path", "name": "Dot"}),
        11: ([], {"highway": "path", "name": "Void"}),
        20: (
            get_node_ids((1, 1), (8, 1)),
            {
                "highway": "primary",
                "railway": "tram",
                "name": "Lane",
                "created_by": "x",
            },
        ),
        21: (
            get_node_ids((1, 3), (2, 3)),
            {"highway": "pedestrian", "waterway": "canal", "area": "yes", "name": ""},
        ),
    }
    relations = {
        1: (make_members(way=[3, 1, 2, 1]), boundary_tags | {"admin_level": "2"}),
        2: (
            make_members(way=[1, 2, 3], relation=[10]),
            boundary_tags | {"admin_level": "4", "place": "city"},
        ),
        3: (
            make_members(way=[5, 4, 6, 2, 1, 3], node=[1]),
            {"type": "multipolygon", "natural": "water", "name": "Nested"},
        ),
        4: (make_members(way=[1, 2]), boundary_tags),
        5: (make_members(way=[4, 9]), boundary_tags),
        6: ([], boundary_tags),
        7: (
            make_members(way=[20, 5, 5], node=[404_404]),
            {"type": "associatedStreet", "name": "Lane", "note": "x"},
        ),
        8: (
            make_members(way=[4]),
            {
                "type": "boundary",
                "boundary": "postal_code",
                "postal_code": "1010",
                "name": "Dropped",
            },
        ),
        10: (make_members(relation=[11, 404]), {}),
        11: (make_members(relation=[10, 12]), {}),
        12: (make_members(node=get_node_ids((8, 8))), {}),
        13: (make_members(relation=[13], way=[7]), {"type": "site", "building": "yes"}),
    }
    tables = {
        "map_nodes": nodes,
        "map_ways": [
            {"way_id": way_id, "refs": refs, "tags": tags}
            for way_id, (refs, tags) in ways.items()
        ],
        "map_relations": [
            {"relation_id": relation_id, "members": members, "tags": tags}
            for relation_id, (members, tags) in relations.items()
        ],
    }
    return {
        name: [
            row | {"country_code": code}
            for code, step in (("AT", 1), ("AT", 4), ("BE", 1), ("ZZ", 2))
            for row in rows[::step]
        ]
        for name, rows in tables.items()
    }


def _build_object_tables() -> dict[str, list[dict]]:
    id_sequence = count(1)

    def make_row(code, kind, osm_id, name=None, lon=8.0, lat=47.0, **columns):
        internal_id = next(id_sequence)
        updated_at = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
            minutes=5 * internal_id
        )
        return {
            "internal_id": internal_id,
            "country_code": code,
            "object_type": kind,
            "osm_id": osm_id,
            "name": name,
            "lon": lon,
            "lat": lat,
            "updated_at": updated_at,
            **columns,
        }

    translations = {
        "name:en": "Westfield",
        "name:ru": "Вестфилд",
        "name:de": "West\nfeld",
        "name:DE": "Westfeld",
        "name:fr": "Oues",
        "name:xx": "Westfeld",
    }
    housenumbers = ["10a", "2", "10", "010", "a", "", None, "2", "1" + "0" * 30, "0"]
    store_rows = [
        make_row("CH", "country", -1, "Confederation"),
        make_row("CH", "state", -2, "Canton", country_osm_id=-1, tags=translations),
        make_row("CH", "city", -3, "Bordertown", state_osm_id=-2, tags=translations),
        make_row("CH", "city", -4, "Gone"),
        make_row(
            "CH",
            "street",
            5,
            "Old Street",
            compact_id=1,
            city_osm_id=-3,
            importance=0.5,
        ),
        make_row("CH", "street", 6, None, compact_id=None),
        make_row("CH", "building", 5, street_id=1, housenumber="1"),
        make_row("GB", "city", -7, "Held Abroad", state_osm_id=-2),
        make_row(
            "GB", "natural_feature", 8, "Shared Lake", state_osm_id=-2, city_osm_id=-3
        ),
        make_row(
            "GB", "natural_feature", 9, "Dangling", state_osm_id=-404, city_osm_id=-7
        ),
        make_row(
            "GB",
            "street",
            10,
            "ÉÉ",
            compact_id=1,
            city_osm_id=-3,
            district_osm_id=-7,
            importance=0.25,
        ),
        make_row("GB", "street", 11, "", compact_id=1, importance=0.25),
        *(
            make_row(
                "GB",
                "street",
                20 + i,
                "éa Road",
                importance=None if i == 0 else i % 2 / 2,
            )
            for i in range(12)
        ),
        *(
            make_row(
                "GB",
                "building",
                40 + i,
                lon=0.0,
                lat=-1e-20,
                street_id=1,
                housenumber=housenumber,
            )
            for i, housenumber in enumerate(housenumbers)
        ),
        make_row("GB", "building", 60, lon=180.0, lat=85.0),
        make_row("LU", "state", -9, "Moves Away"),
        make_row("LU", "building", 61),
    ]
    dump_rows = [
        make_row("CH", "country", -1, "Confederation"),
        make_row("CH", "state", -2, "canton", country_osm_id=-1),
        make_row("CH", "state", -9, "Moves Away", country_osm_id=-404),
        make_row(
            "CH",
            "city",
            -3,
            "Xxxxxxtown",
            state_osm_id=-2,
            tags={"wikidata": "Q1"},
            importance=0.5,
        ),
        make_row(
            "CH", "city", -7, "Held\tAbroad", lon=8.05, county_osm_id=-2, importance=0.5
        ),
        make_row(
            "CH",
            "city",
            -8,
            "Datelin",
            lon=179.99,
            lat=-60.0,
            admin_level=8,
            tags={"wikidata": "Q2"},
        ),
        make_row("CH", "city", -10, None, lon=-179.99, lat=-60.0, admin_level=8),
        make_row("CH", "street", 5, None, compact_id=7, city_osm_id=-3),
        make_row(
            "CH",
            "street",
            6,
            "🏠🏠🏠",
            lon=8.001,
            compact_id=7,
            city_osm_id=-8,
            district_osm_id=-404,
        ),
        make_row("CH", "street", 7, "Ab", compact_id=None),
        make_row("CH", "natural_feature", 8, "Shared Lake"),
        make_row("CH", "natural_feature", 12, "Hill", state_osm_id=-9),
        make_row("CH", "postcode", -3, postcode=None),
        *(
            make_row(
                "CH",
                "building",
                5 + i,
                lat=47 + i // 2 * 0.0006,
                compact_id=i,
                street_id=(7, None, 404)[i % 3],
                housenumber=housenumber,
            )
            for i, housenumber in enumerate(["12b/3", None, "", "٣Ж"] + ["1"] * 4)
        ),
        make_row("ES", "city", -3, "Bordertown", tags={"wikidata": "Q1"}),
        make_row("ES", "postcode", -30, postcode=""),
        make_row("LU", "state", -9, "Moves Away") | {"internal_id": 1},
    ]
    articles = [
        ("Q1", "de", "Bordertown", 0.1),
        ("Q1", "de", "Bordertown", 0.2),
        ("Q1", "de", "Xxxxxxtown", None),
        ("Q2", "de", "Datelinexy", None),
    ]
    articles += [
        (None, "en", "Back\\slash\\N\ttab\r\n", 0.9),
        ("", "en", "\\N", 1e-7),
        ("Q3", "ru", "Вестфилдово", 0.3),
        ("Q3", "en", "\\.", 0.3),
    ]
    places = [
        ("Bordertown", 8.0, 47.001, "P"),
        ("Xxxxxxtown", 8.0, 47.001, "A"),
        (' "Peak"\t', 8.0, 47.0, "T"),
        ("", -179.999, -60.0, "P"),
        ("Null\nIsland", 0.001, 0.0, "P"),
    ]
    return {
        "store_objects": store_rows,
        "dump_objects": dump_rows,
        "wiki_articles": [
            dict(zip(SCHEMAS["wiki_articles"].names, article))
            for article in articles + articles[:1]
        ],
        "gazetteer": [
            {
                "place_id": i,
                "name": name,
                "lon": lon,
                "lat": lat,
                "feature_class": feature_class,
                "feature_code": "",
                "country_code": "CH",
                "population": i or None,
            }
            for i, (name, lon, lat, feature_class) in enumerate(places)
        ],
    }


def build_edge_case_tables() -> dict[str, list[dict]]:
    return _build_layer_tables() | _build_element_tables() | _build_object_tables()
