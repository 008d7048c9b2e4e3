"""Tests for the Arrow batch size limit on geometry sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, arrow_udf

from placeloom.operators.clustering import Clustering
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.importing.assembly import assemble_polygons
from placeloom.plans.importing.repair import repaired_polygons
from placeloom.sources.tables import Elements, Layers

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plain_session(spark, setting):
    """Return the session with Spark's default Arrow batch size limit."""
    setting(BATCH_BYTES_KEY, "64m")
    spark.conf.unset(BATCH_BYTES_KEY)
    return spark


def measure_max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest batch sent to a worker for 3,000 rows of 8 kB each."""

    @arrow_udf("long")
    def get_batch_bytes(lists: pa.Array) -> pa.Array:
        return pa.array([lists.nbytes] * len(lists), pa.int64())

    batch_sizes = (
        spark.range(0, 3000, 1, 1)
        .select(get_batch_bytes(array_repeat("id", 1000)))
        .collect()
    )
    assert len(batch_sizes) == 3000
    return max(batch_sizes)[0]


def test_build_limits_batch_size_for_wide_rows(plain_session, empty_dir):
    AddressBuild(Layers.read(plain_session, empty_dir))
    assert measure_max_batch_bytes(plain_session) < 3 << 20


def test_build_preserves_configured_batch_size(spark, setting, empty_dir):
    setting(BATCH_BYTES_KEY, "8m")
    AddressBuild(Layers.read(spark, empty_dir))
    assert 7 << 20 < measure_max_batch_bytes(spark) < 9 << 20


def test_clustering_limits_batch_size(plain_session):
    way_expr = "array(named_struct('x', 10D * id, 'y', 0D), named_struct('x', 10D * id + 5, 'y', 0D)) AS way"
    lines = plain_session.range(4).selectExpr("id", "id DIV 2 AS name", way_expr)
    labelled = Clustering(["name"], "id", 6.0).label(lines)
    assert dict(labelled.select("id", "cluster_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
    }
    assert measure_max_batch_bytes(plain_session) < 3 << 20


@pytest.mark.parametrize("assemble", [assemble_polygons, repaired_polygons])
def test_polygon_import_limits_batch_size(plain_session, empty_dir, assemble):
    vertices_sql = ", ".join(
        f"named_struct('x', {x}D, 'y', {y}D)"
        for x, y in [(0, 0), (4, 0), (0, 3), (0, 0)]
    )
    lines = plain_session.range(1, 3).selectExpr(
        "'AT' AS country_code",
        "id AS osm_id",
        "map('building', 'yes') AS tags",
        f"array({vertices_sql}) AS way",
    )
    polygons = assemble(lines, Elements.read(plain_session, empty_dir).relations)
    assert sorted((row.osm_id, len(row.way[0][0])) for row in polygons.collect()) == [
        (1, 4),
        (2, 4),
    ]
    assert measure_max_batch_bytes(plain_session) < 3 << 20
