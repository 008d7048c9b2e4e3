"""Tests for dump export, restore, crash recovery, and the pipeline from raw elements to the store."""

from pathlib import Path

import pytest

from placeloom import schemas
from placeloom.plans.hierarchy import ids
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.hierarchy.tables import TABLE_NAMES, AddressTables
from placeloom.plans.publishing import dumps, extraction, queries, restore
from placeloom.plans.publishing.checks import Checks, DumpRejectedError
from placeloom.plans.publishing.store import Store
from placeloom.plans.validation.flags import FlagTable
from placeloom.sources.tables import Layers, read_table
from placeloom.storage.lease import LeaseError
from tests.brute.objects import Objects
from tests.brute.rows import group_rows, where
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.worlds import create_dataframe


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def list_files(directory, pattern="*.parquet"):
    return {path for path in Path(directory).rglob(pattern) if path.is_file()}


def read_sql_statement(name):
    return (Path(queries.__file__).parent / "sql" / f"{name}.sql").read_text()


def assert_fully_restored(store, data_dir):
    assert_same_rows(
        store.objects().select(*schemas.OBJECT_CORE.names),
        Objects(data_dir).restore_dumps,
    )
    assert_same_rows(
        store.registry().select("internal_id", "object_type"),
        run_sql(read_sql_statement("merge_registry"), data_dir),
    )
    stored_aliases = store.spark.read.parquet(store.path("alias_osm")).select(
        "osm_id", "internal_id"
    )
    assert_same_rows(
        stored_aliases, run_sql(read_sql_statement("upsert_aliases"), data_dir)
    )


def test_restore_matches_brute_force(spark, data_dir, tmp_path):
    assert_same_rows(
        queries.restore_dumps(spark, data_dir, str(tmp_path)),
        Objects(data_dir).restore_dumps,
    )
    assert_fully_restored(Store(spark, str(tmp_path / "store")), data_dir)
    assert not list_files(tmp_path / "store" / "_restores")


def test_restore_resumes_after_crash_at_every_step(spark, traps_dir, tmp_path):
    store, root, codes = queries.prepare_restore(spark, traps_dir, str(tmp_path))
    gb_files = list_files(store.path("building"), "country_code=GB/*")
    crashed_steps = []

    def crash_once_per_step(code, step):
        if (code, step) not in crashed_steps:
            crashed_steps.append((code, step))
            raise SimulatedCrash

    for _ in range(3 * len(codes)):
        with pytest.raises(SimulatedCrash):
            restore.restore(spark, root, store.root, codes, crash_once_per_step)
    counts = restore.restore(
        spark, root, store.root, [code.lower() for code in codes], crash_once_per_step
    )
    assert_fully_restored(store, traps_dir)
    assert counts[codes[-1]] == {
        object_type: len(rows)
        for object_type, rows in group_rows(
            Objects(traps_dir).restore_dumps, "object_type"
        ).items()
    }
    assert (
        gb_files and list_files(store.path("building"), "country_code=GB/*") == gb_files
    )


def test_partial_restore_completes_from_newer_dump(spark, traps_dir, tmp_path):
    store, root, _ = queries.prepare_restore(spark, traps_dir, str(tmp_path))

    def crash(code, step):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        restore.restore(spark, root, store.root, "CH", crash)
    newer_objects = read_table(spark, traps_dir, "dump_objects").where(
        "country_code = 'CH' AND osm_id IN (-1, 5)"
    )
    dumps.export(AddressTables.of(newer_objects), root, "CH")
    restore.restore(spark, root, store.root, [])
    assert_same_rows(
        store.objects().where("country_code = 'CH'").select(*newer_objects.columns),
        collect_rows(newer_objects),
    )


def test_partial_restore_completes_from_another_directory_when_original_dump_is_missing(
    spark, traps_dir, tmp_path
):
    store, root, codes = queries.prepare_restore(spark, traps_dir, str(tmp_path))

    def crash(code, step):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        restore.restore(spark, root, store.root, "CH", crash)
    store.files.write_text(f"{root}/dump=CH/_seal")
    with pytest.raises(dumps.MissingDumpError, match="CH is half restored"):
        restore.restore(spark, root, store.root, "ES")
    dumps.export(
        AddressTables.of(read_table(spark, traps_dir, "dump_objects")),
        str(tmp_path / "elsewhere"),
        codes,
    )
    restore.restore(spark, str(tmp_path / "elsewhere"), store.root, codes)
    assert_fully_restored(store, traps_dir)


def test_restore_does_not_rewrite_or_rescan_other_countries(spark, traps_dir, tmp_path):
    store, root, _ = queries.prepare_restore(spark, traps_dir, str(tmp_path))
    store.upsert_aliases(spark.createDataFrame([(1 << 28, 1, "GB")], schemas.ALIASES))
    n_buildings = store.row_counts()["building"]
    alias_files = list_files(store.path("alias_osm"), "*=GB/bucket=1/*")
    for file in list_files(store.path("building"), "country_code=GB/*.parquet"):
        file.write_text("made-up damage, which any scan would trip over")
    assert (
        restore.restore(spark, root, store.root, "CH")["CH"]["building"]
        == n_buildings - 1 + 8
    )
    assert (
        alias_files
        and list_files(store.path("alias_osm"), "*=GB/bucket=1/*") == alias_files
    )
    assert store.aliases().where("osm_id = -7").select("country_code").collect() == [
        ("CH",)
    ]


def test_publish_writes_statuses_to_store_and_flags_to_single_table(
    spark, data_dir, tmp_path
):
    result = queries.publish_validated_dumps(spark, data_dir, str(tmp_path))
    assert_same_rows(result, Objects(data_dir).publish_validated_dumps)
    assert_fully_restored(Store(spark, str(tmp_path / "store")), data_dir)


def test_only_name_comparison_runs_when_validation_is_disabled(spark, traps_dir):
    rows = collect_rows(
        queries.publish_validated_dumps(spark, traps_dir, validate=False)
    )
    assert group_rows(
        where(rows, stored=True), "validation_status", "validation_score"
    ).keys() == {(0, 1.0)}
    assert group_rows(rows, "n_wiki_flags", "n_gazetteer_flags").keys() == {(0, 0)}
    assert len(group_rows(rows, "name_flag")) == 4


def test_resumed_restore_still_validates_and_writes_flags_once(
    spark, traps_dir, tmp_path
):
    store, root, _ = queries.prepare_restore(spark, traps_dir, str(tmp_path))
    flags = FlagTable(spark, str(tmp_path / "flags"))

    def crash(code, step):
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        restore.restore(
            spark, root, store.root, "CH", crash, Checks(validate=True, flags=flags)
        )
    restore.restore(spark, root, store.root, "CH", checks=Checks(flags=flags))
    expected = where(Objects(traps_dir).publish_validated_dumps, country_code="CH")
    name_flags = flags.read().selectExpr(
        "object_type", "osm_id", "flag_type AS name_flag"
    )
    assert_same_rows(name_flags, [row for row in expected if row["name_flag"]])
    stored = store.objects(schemas.NAMED_TYPES).where("country_code = 'CH'")
    assert_same_rows(
        stored.select("internal_id", "validation_status"), where(expected, stored=True)
    )


def test_dump_with_id_collisions_is_rejected_without_blocking_other_countries(
    spark, tmp_path
):
    column_names = (
        "country_code",
        "object_type",
        "internal_id",
        "compact_id",
        "osm_id",
    )
    rows = [
        ("AT", "street", 2, 1, 1),
        ("BE", "street", 2, 1, 1),
        ("BE", "street", 3, None, 2),
        ("BE", "building", 4, 1, 3),
        ("CH", "street", 5, 2, 1),
    ]
    objects = create_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schemas.OBJECT_CORE
    )
    root = str(tmp_path / "dumps")
    store = Store(spark, str(tmp_path / "store"))
    codes = ["AT", "BE", "CH"]
    dumps.export(AddressTables.of(objects), root, codes)
    with pytest.raises(DumpRejectedError, match="refused BE") as exc_info:
        restore.restore(spark, root, store.root, codes, checks=Checks(keys=True))
    assert exc_info.value.clashes == {"BE": (1, 2)}
    assert (
        not list_files(store.root, "country_code=BE/*")
        and store.row_counts()["street"] == 2
    )


def test_restore_rejects_missing_or_uncommitted_dump_and_leased_store_without_writing(
    spark, traps_dir, tmp_path
):
    store, root, _ = queries.prepare_restore(spark, traps_dir, str(tmp_path))
    files_before = list_files(store.root)
    store.files.write_text(f"{root}/dump=ES/_seal")
    for code in ("FR", "ES"):
        with pytest.raises(dumps.MissingDumpError, match=code):
            restore.restore(spark, root, store.root, ["CH", code])
    with store.lease(), pytest.raises(LeaseError):
        restore.restore(spark, root, store.root, "CH")
    assert list_files(store.root) == files_before


def test_export_overwrites_only_target_dump_and_keeps_empty_tables_readable(
    spark, traps_dir, tmp_path
):
    objects = read_table(spark, traps_dir, "dump_objects")
    root = str(tmp_path)
    old_dump, _ = dumps.export(AddressTables.of(objects), root, ["CH", "ES"])
    old_ch_files = list_files(tmp_path / "dump=CH")
    es_files = list_files(tmp_path / "dump=ES")
    (new_dump,) = dumps.export(
        AddressTables.of(objects.where("object_type = 'city'")), root, "ch"
    )
    assert (
        new_dump.seal != old_dump.seal
        and not old_ch_files & list_files(tmp_path)
        and es_files == list_files(tmp_path / "dump=ES")
    )
    assert {
        path.name for path in (tmp_path / "dump=CH").iterdir() if path.is_dir()
    } == {f"table_name={name}" for name in TABLE_NAMES}
    streets = spark.read.parquet(new_dump.path("street"))
    assert streets.columns == schemas.OBJECTS.names and streets.isEmpty()


def test_restore_steps_are_idempotent(spark, traps_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    incoming = read_table(spark, traps_dir, "dump_objects")
    assert store.next_offset() == 0
    store.load(read_table(spark, traps_dir, "store_objects"))

    def apply_steps():
        store.replace_objects(incoming, ["street", "building"], ["CH", "ES", "LU"])
        store.register(ids.build_registry(incoming))
        store.upsert_aliases(ids.build_aliases(incoming))
        return store.insert_absent(incoming).count(), [
            collect_rows(df)
            for df in (store.objects(), store.registry(), store.aliases())
        ]

    (n_inserted_first, first_snapshot), (n_inserted_second, second_snapshot) = (
        apply_steps(),
        apply_steps(),
    )
    assert n_inserted_first > 0 and n_inserted_second == 0
    for before, after in zip(first_snapshot, second_snapshot):
        assert_same_rows(after, before)


def test_extraction_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        queries.extract_countries(spark, sample_dir),
        Objects(sample_dir).extract_countries,
    )


def test_id_assignment_continues_from_store_offset(spark, traps_dir, caplog):
    assert_same_rows(
        queries.run_countries(spark, traps_dir), Objects(traps_dir).run_countries
    )
    assert "skipping ZZ" in caplog.text


def test_failure_keeps_completed_countries_published_and_restart_continues_id_sequence(
    spark, tmp_path, monkeypatch
):
    failing_codes = {"BE"}
    store_dir = str(tmp_path / "store")

    def extract_one_street(spark, source_dir, dumps_dir, code, offset, *options):
        if code in failing_codes:
            raise SimulatedCrash
        street = {
            "internal_id": offset + 10,
            "country_code": code,
            "object_type": "street",
            "osm_id": 1,
        }
        return dumps.export(
            AddressTables.of(create_dataframe(spark, [street], schemas.OBJECT_CORE)),
            dumps_dir,
            code,
        )

    monkeypatch.setattr(extraction, "extract", extract_one_street)
    with pytest.raises(SimulatedCrash):
        extraction.extract_and_publish(
            spark, "unused", str(tmp_path / "dumps"), store_dir, ["at", "be", "de"]
        )
    failing_codes.clear()
    assert extraction.extract_and_publish(
        spark, "unused", str(tmp_path / "dumps"), store_dir, "be"
    ) == {"BE": 10}
    stored = Store(spark, store_dir).objects().select("country_code", "internal_id")
    assert sorted(stored.collect()) == [("AT", 10), ("BE", 20)]


def test_country_without_elements_raises_and_writes_no_dump(spark, traps_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="FR"):
        extraction.extract_and_publish(
            spark,
            traps_dir,
            str(tmp_path / "dumps"),
            str(tmp_path / "store"),
            ["atlantis", "fr"],
        )
    assert not list_files(tmp_path)


def test_article_ranking_is_reused_across_countries_in_a_run(
    spark, empty_dir, tmp_path, monkeypatch
):
    wiki = spark.range(4).selectExpr(
        "concat('Q', id % 2) AS wd_page_title", "id / 4 AS importance"
    )
    ranking_files = []

    def fake_extract(spark, source_dir, dumps_dir, code, offset, wiki, *options):
        articles = AddressBuild(Layers.read(spark, source_dir), wiki).articles
        assert dict(articles.collect()) == {"Q0": 0.5, "Q1": 0.75}
        ranking_files.append(sorted(articles.inputFiles()))
        street = {
            "internal_id": offset + 10,
            "country_code": code,
            "object_type": "street",
            "osm_id": 1,
        }
        return dumps.export(
            AddressTables.of(create_dataframe(spark, [street], schemas.OBJECT_CORE)),
            dumps_dir,
            code,
        )

    monkeypatch.setattr(extraction, "extract", fake_extract)
    dumps_dir = str(tmp_path / "dumps")
    store_dir = str(tmp_path / "store")
    extraction.extract_and_publish(
        spark, empty_dir, dumps_dir, store_dir, ["at", "be"], wiki
    )
    first, second = ranking_files
    assert first and first == second
