"""Tests that jobs distribute work across tasks and avoid recomputation."""

import re
from pathlib import Path

import pytest

from placeloom import schemas
from placeloom.operators import containment
from placeloom.operators.relational import conform_to_schema
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.importing.assembly import assemble_lines
from placeloom.plans.publishing import extraction
from placeloom.plans.publishing.store import Store
from placeloom.sources.tables import SCHEMAS, Layers
from tests.compare import get_executed_plan


class StopAfterImport(Exception):
    """Raised to stop an extraction after its import stage."""


def n_files(directory: str) -> int:
    return len(list(Path(directory).rglob("*.parquet")))


def make_line_sql(*vertices: tuple[object, object]) -> str:
    return (
        "array("
        + ", ".join(
            f"named_struct('x', DOUBLE({x}), 'y', DOUBLE({y}))" for x, y in vertices
        )
        + ")"
    )


def test_store_writes_large_country_in_parallel_and_small_country_to_one_file(
    spark, tmp_path
):
    n = 200_000
    buildings_df = spark.range(0, n, 1, 8).selectExpr(
        "id AS internal_id",
        "id AS osm_id",
        "IF(id < 100, 'LI', 'DE') AS country_code",
        "'building' AS object_type",
    )
    store = Store(spark, str(tmp_path)).load(
        conform_to_schema(buildings_df, schemas.OBJECT_CORE)
    )
    for table in ("building", "object_registry", "alias_osm"):
        n_files_li, n_files_de = (
            n_files(f"{store.path(table)}/country_code={code}") for code in ("LI", "DE")
        )
        assert n_files_li == 1 and 1 < n_files_de <= 4, table
    for df in vars(store.tables()).values():
        assert tuple(df.selectExpr("count(*)", "sum(internal_id)").first()) == (
            n,
            n * (n - 1) // 2,
        )


def test_single_country_layers_are_written_by_multiple_tasks(
    spark, traps_dir, tmp_path, monkeypatch
):
    df = spark.range(0, 40, 1, 4).selectExpr("'AT' AS country_code")
    layer_stats = []
    imported_layers = Layers(
        *(
            conform_to_schema(df, SCHEMAS[f"imp_{name}"])
            for name in Layers.__dataclass_fields__
        )
    )

    def record_stats_and_stop(layers: Layers, *options: object) -> None:
        layer_stats.extend(
            (len(layer.inputFiles()), layer.count()) for layer in vars(layers).values()
        )
        raise StopAfterImport

    monkeypatch.setattr(extraction, "import_layers", lambda *_: imported_layers)
    monkeypatch.setattr(extraction, "AddressBuild", record_stats_and_stop)
    with pytest.raises(StopAfterImport):
        extraction.extract(spark, traps_dir, str(tmp_path), "AT")
    assert layer_stats == [(4, 40)] * 5


def test_address_build_ranks_articles_once(spark, empty_dir):
    wiki_df = spark.range(4).selectExpr(
        "concat('Q', id % 2) AS wd_page_title", "id / 4 AS importance"
    )
    articles_df = AddressBuild(Layers.read(spark, empty_dir), wiki_df).articles
    assert "Aggregate" not in get_executed_plan(articles_df) and dict(
        articles_df.collect()
    ) == {"Q0": 0.5, "Q1": 0.75}


@pytest.mark.parametrize(("n_cells", "most_per_cell"), [(600, 1), (2, 300)])
def test_area_index_distinguishes_many_sparse_cells_from_dense_cells(
    spark, monkeypatch, n_cells, most_per_cell
):
    monkeypatch.setattr(containment, "_COUNTERS", 1)
    min_x = f"512 * (id % {n_cells}) + 100"
    ring = make_line_sql(
        (min_x, 100), (f"{min_x} + 90", 100), (min_x, 190), (min_x, 100)
    )
    areas_df = spark.range(600).selectExpr(
        "'AT' AS country_code", "id", f"array(array({ring})) AS way"
    )
    index = containment.AreaIndex.of(areas_df, ["id"])
    result_df = index.containing_points(
        spark.sql("SELECT 'AT' AS country_code, 110D AS x, 110D AS y")
    )
    assert index.most_per_cell == most_per_cell
    assert sorted(row.id for row in result_df.collect()) == list(range(0, 600, n_cells))
