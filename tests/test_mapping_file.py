"""Tests for imports configured entirely by a mapping file."""

import pytest

from placeloom.plans.importing import mapping_file
from placeloom.plans.importing.job import import_files
from placeloom.plans.importing.mapping_file import ADDRESS_RULES, MappingError
from placeloom.sources.tables import SCHEMAS
from tests.worlds import write_tables

SHOPS_MAPPING = """
drop_tags = ["note:*"]
keep = [{ kinds = ["node"], tags = { shop = "*", "it's" = ["a\\\\b"] } }, { kinds = ["relation"], tags.route = "*" }]

[tables.shops]
geometry = "point"
columns.id = "id"
columns.layer = "layer"
columns.select = "value"
columns.levels = { type = "integer", tag = "building:levels" }
columns.ele = "number"
columns.open = "boolean"
columns.way = "tags"
layers = [
    { accept.shop = "*", reject.disused = "*" },
    { name = "odd", accept."it's" = "*", require.ele = "*", omit = ["ele"] },
]

[tables.stops]
geometry = "member"
columns = { route = "id", nth = "member_index", kind = "member_kind", stop = "member_id" }
layers = [{ accept.route = ["bus"] }]
"""


def test_bundled_mapping_matches_build_input_schemas():
    for name, table in ADDRESS_RULES.tables.items():
        assert set(table.schema) == set(SCHEMAS[f"imp_{name}"])


def test_import_creates_typed_tables_and_rerun_overwrites_them(spark, tmp_path):
    tags = [
        {
            "shop": "bakery",
            "building:levels": "2",
            "ele": "-1.5",
            "open": "yes",
            "note:x": "",
            "it's": "a\\b",
        },
        {"shop": "", "building:levels": "2;3", "ele": "840 m", "open": "maybe"},
        {"shop": "toys", "disused": ""},
        {"it's": "filtered out", "ele": "1"},
    ]
    nodes = [
        {"node_id": n, "country_code": "AT", "lon": 0, "lat": 0, "tags": node_tags}
        for n, node_tags in enumerate(tags)
    ]
    members = [
        {"kind": "node", "ref_id": 2, "member_role": ""},
        {"kind": "way", "ref_id": 5, "member_role": ""},
    ]
    route = {
        "relation_id": 9,
        "country_code": "AT",
        "members": members,
        "tags": {"route": "bus"},
    }
    source_dir = write_tables(
        tmp_path / "source", {"map_nodes": nodes * 2, "map_relations": [route]}
    )

    def run_import(mapping_toml: str) -> dict:
        (tmp_path / "mapping.toml").write_text(mapping_toml)
        return import_files(
            spark,
            source_dir,
            str(tmp_path / "mapping.toml"),
            str(tmp_path / "out"),
            None,
            "parquet",
        )

    tables = run_import(SHOPS_MAPPING)
    assert sorted(
        tables["shops"].selectExpr("* EXCEPT (way)", "size(way)").collect()
    ) == [
        ("AT", 0, "odd", "a\\b", 2, None, True, 5),
        ("AT", 0, "shop", "bakery", 2, -1.5, True, 5),
        ("AT", 1, "shop", "", None, None, None, 4),
    ]
    assert sorted(tables["stops"].collect()) == [
        ("AT", 9, 0, "node", 2),
        ("AT", 9, 1, "way", 5),
    ]
    assert (tmp_path / "out" / "imp_shops.parquet" / "country_code=AT").is_dir()
    assert (
        run_import(SHOPS_MAPPING.replace('["bus"]', '["tram"]'))["stops"].count() == 0
    )


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [
        ('"point"', '"dot"', "tables.shops.geometry: 'dot' is none of point, line"),
        ('"number"', '"float"', "tables.shops.columns.ele: 'float'"),
        ('"number"', '"member_id"', "'member_id' is none of"),
        ('"member_id"', '"geometry"', "tables.stops.columns.stop"),
        ('type = "integer"', 'type = "tags"', "'tags' is none of text"),
        ("reject.", "rejects.", r"layers\[0\]: 'rejects'"),
        ('["ele"]', '["height"]', "omit: 'height'"),
        ('["bus"]', '"bus"', "accept.route must be"),
        ('["node"]', '["nodes"]', "kinds: 'nodes'"),
        ("tables.stops", 'tables."../stops"', "lower-case letters"),
        ('layers = [{ accept.route = ["bus"] }]', "", "tables.stops needs layers"),
        ("[tables.stops]", "[tables.stops", "not TOML"),
    ],
)
def test_mapping_errors_report_cause_and_location(old, new, message):
    with pytest.raises(MappingError, match=message):
        mapping_file.parse_mapping(SHOPS_MAPPING.replace(old, new))


def test_invalid_mapping_writes_no_output(spark, traps_dir, tmp_path):
    (tmp_path / "mapping.toml").write_text(
        SHOPS_MAPPING.replace('"member_id"', '"id_of_member"')
    )
    with pytest.raises(MappingError):
        import_files(
            spark,
            traps_dir,
            str(tmp_path / "mapping.toml"),
            str(tmp_path / "out"),
            None,
            "parquet",
        )
    assert not (tmp_path / "out").exists()
