"""End-to-end CLI tests that run the commands in pipeline order, from source files to a validated store."""

import gzip
import re
import zipfile

import pytest

from placeloom.cli import main
from placeloom.plans.publishing import database
from placeloom.plans.publishing.standalone import StandaloneDump
from placeloom.plans.publishing.store import Store
from placeloom.plans.search.addresses import flatten
from placeloom.plans.search.map_index import BBOX_COLUMNS
from placeloom.plans.validation.flags import FlagTable

# A synthetic country that shares its boundary with its only state and city, with one road and one address.
EXTRACT = """<osm>
  <node id="1" lon="10" lat="47"/><node id="2" lon="10.1" lat="47"/>
  <node id="3" lon="10.1" lat="47.1"/><node id="4" lon="10" lat="47.1"/>
  <node id="5" lon="10.04" lat="47.05"/><node id="6" lon="10.06" lat="47.05"/>
  <node id="7" lon="10.05" lat="47.0501"><tag k="addr:housenumber" v="#7"/><tag k="addr:street" v="Lindenweg"/></node>
  <way id="1"><nd ref="1"/><nd ref="2"/><nd ref="3"/><nd ref="4"/><nd ref="1"/></way>
  <way id="2"><nd ref="5"/><nd ref="6"/><tag k="highway" v="residential"/><tag k="name" v="Lindenweg"/></way>
  {}
</osm>"""
BOUNDARY = """<relation id="{0}"><member type="way" ref="1" role="outer"/><tag k="type" v="boundary"/>
  <tag k="boundary" v="administrative"/><tag k="admin_level" v="{0}"/>
  <tag k="name" v="{1}"/><tag k="name:ru" v="{2}"/></relation>"""
ARTICLES = "COPY wikipedia_article FROM stdin;\nQ1\tde\tLindenhausen\t0.5\nQ1\tru\tВерхний край\t0.5\n\\.\n"


@pytest.fixture
def run(spark, tmp_path):
    """Write the source files, load the external sources and return a CLI runner that adds directory options."""
    source_dir = tmp_path / "source"
    (source_dir / "AT").mkdir(parents=True)
    boundaries = [
        (2, "Testland", "Тест"),
        (4, "Oberland", "Верхний край"),
        (8, "Lindenhausen", "Lindenhausen"),
    ]
    (source_dir / "AT" / "map.osm").write_text(
        EXTRACT.format("".join(BOUNDARY.format(*boundary) for boundary in boundaries)),
        "utf-8",
    )
    (source_dir / "articles.sql.gz").write_bytes(gzip.compress(ARTICLES.encode()))
    with zipfile.ZipFile(source_dir / "AT.zip", "w") as archive:
        archive.writestr("AT.txt", "1\tOrtsburg\t47.05\t10.05\tP\tPPL\tAT\t100\n")

    def run_command(command, *dir_names):
        main([*command.split(), *(f"--{name}={tmp_path / name}" for name in dir_names)])

    run_command(f"load-wiki --target {tmp_path / 'wiki'}", "source")
    run_command(
        f"load-gazetteer --layout plain --target {tmp_path / 'gazetteer'}", "source"
    )
    return run_command


def test_pipeline_from_source_files_to_validated_store(spark, tmp_path, run):
    run("extract at --format xml --id-offset 100", "source", "dumps")
    run("validate at", "dumps", "wiki", "gazetteer", "checks")
    run("flag-changes at", "dumps", "store", "checks")
    run("restore-dumps at", "dumps", "store")
    run("check-languages at", "store", "wiki", "checks")

    store = Store(spark, str(tmp_path / "store"))
    (address,) = (
        flatten(store.objects())
        .select(
            "internal_id",
            "country_name",
            "state_name",
            "city_name",
            "street_name",
            "housenumber",
        )
        .collect()
    )
    assert address == (102, "Testland", "Oberland", "Lindenhausen", "Lindenweg", "7")
    assert store.next_offset() == 105
    flags = FlagTable(spark, str(tmp_path / "checks" / "flags")).read()
    assert dict(flags.groupBy("flag_type").count().collect()) == {
        "name_changed": 1,
        "name_added": 3,
        "name_lang_mismatch": 1,
    }

    request_rows = [("AT", "LINDENHAUSEN", "lindenweg", "7")]
    requests = spark.createDataFrame(
        request_rows, ["country_code", "city_name", "street_name", "housenumber"]
    )
    requests.write.parquet(str(tmp_path / "requests"))
    run("geocode", "requests", "store", "target")
    assert spark.read.parquet(str(tmp_path / "target")).select(
        "internal_id"
    ).collect() == [(102,)]
    run(f"export-sql at --target {tmp_path / 'sql'}", "store")
    assert database.read(spark, str(tmp_path / "sql")).objects.count() == 5
    spark.createDataFrame(
        [(101, "confirmed")], ["internal_id", "verdict"]
    ).write.parquet(str(tmp_path / "verdicts"))
    run("flag-outliers at", "dumps", "checks", "verdicts")
    assert (tmp_path / "checks" / "name_model" / "thresholds").is_dir()


def test_run_command_validates_publishes_and_preserves_ids_on_rerun(
    spark, tmp_path, run
):
    def publish(options):
        run(
            f"run at --format xml {options}",
            "source",
            "dumps",
            "store",
            "wiki",
            "gazetteer",
            "checks",
        )
        objects = Store(spark, str(tmp_path / "store")).objects()
        return {
            row.internal_id: (row.name or row.housenumber, row.validation_status)
            for row in objects.collect()
        }

    first_run = publish("")
    assert first_run == {
        2: ("Lindenweg", 0),
        3: ("7", None),
        4: ("Lindenhausen", 0),
        5: ("Oberland", 0),
        6: ("Testland", None),
    }
    extract_path = tmp_path / "source" / "AT" / "map.osm"
    extract_path.write_bytes(
        extract_path.read_bytes()
        .replace(b'node id="7"', b'node id="8"')
        .replace(b"Oberland", b"123")
    )
    del first_run[3]
    assert publish("--keep-ids") == first_run | {5: ("123", 2), 7: ("7", None)}
    flags = FlagTable(spark, str(tmp_path / "checks" / "flags")).read()
    assert sorted(flags.groupBy("source", "flag_type").count().collect()) == [
        ("geonames", "name_changed", 2),
        ("reload", "name_added", 3),
        ("reload", "name_changed", 1),
    ]


def test_renumbered_street_keeps_internal_id_and_store_exports_to_all_formats(
    spark, tmp_path, run
):
    def read_output(*path_parts):
        return spark.read.parquet(str(tmp_path.joinpath(*path_parts)))

    (tmp_path / "weights").write_text("road_class.residential = 0\nstate_floor = 0")
    run("run at --format xml", "source", "dumps", "store")
    extract_path = tmp_path / "source" / "AT" / "map.osm"
    road_xml = re.search('<way id="2">.*', extract_path.read_text("utf-8"))[0]
    extract_path.write_text(
        extract_path.read_text("utf-8").replace(
            road_xml, road_xml + road_xml.replace('"2"', '"0"')
        ),
        "utf-8",
    )
    run("run at --format xml --follow-members", "source", "dumps", "store", "weights")
    (street,) = Store(spark, str(tmp_path / "store")).objects(["street"]).collect()
    assert (street.internal_id, street.osm_ids) == (
        2,
        [0, 2],
    ) and street.importance < 0.1

    run("dissolve at", "store", "target")
    assert (
        read_output("target", "streets").first().n_ends
        == 2 * read_output("target", "buildings").first().n_loose_points
        == 2
    )
    spark.createDataFrame([(1.1e6, 5.9e6, 1.2e6, 6e6)], BBOX_COLUMNS).write.parquet(
        str(tmp_path / "windows")
    )
    run("index-map", "store", "index")
    run(f"search-windows --target {tmp_path / 'found'}", "index", "windows")
    assert sorted(row.internal_id for row in read_output("found").collect()) == [2, 3]
    run(f"export-database --target {tmp_path / 'sql'}", "store")
    assert (
        StandaloneDump.read(spark, str(tmp_path / "sql")).accepted.objects.count() == 5
    )
    run(f"import-map at --format xml --target {tmp_path / 'layers'}", "source")
    run(f"repair-areas at --format xml --target {tmp_path / 'repairs'}", "source")
    assert (
        read_output("layers", "imp_lines.parquet").count(),
        read_output("repairs", "areas").count(),
    ) == (2, 4)
