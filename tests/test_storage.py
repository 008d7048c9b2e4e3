"""Tests for scratch storage, partition overwrites and the single-writer lease."""

import time
from types import SimpleNamespace

import pytest

from placeloom import countries
from placeloom.storage import partitioned, scratch
from placeloom.storage.lease import Lease, LeaseError


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1234"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_output_path(session, "job").startswith(
        "hdfs:///shared/placeloom/job-"
    )


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_overwrite_clears_listed_country_partitions_and_preserves_others(
    spark, tmp_path
):
    existing_df = spark.createDataFrame(
        [(1, "AT"), (2, "BE"), (3, "NO")], ["n", "country_code"]
    )
    partitioned.write(existing_df, str(tmp_path))
    original_files = set((tmp_path / "country_code=NO").iterdir())
    partitioned.write(
        spark.createDataFrame([(4, "AT"), (5, "NO")], existing_df.schema),
        str(tmp_path),
        ["at", "be"],
    )
    assert sorted(
        partitioned.read(spark, str(tmp_path), existing_df.schema).collect()
    ) == [(3, "NO"), (4, "AT")]
    assert set((tmp_path / "country_code=NO").iterdir()) == original_files


def test_country_code_normalization_rejects_path_traversal():
    assert countries.normalize(["de", "Fr", "DE"]) == ["DE", "FR"]
    with pytest.raises(ValueError, match="country codes"):
        countries.normalize([".."])


def test_lease_rejects_second_writer_until_released(spark, tmp_path):
    with Lease(spark, str(tmp_path), lifetime=6):
        with pytest.raises(LeaseError, match="another run"), Lease(
            spark, str(tmp_path), lifetime=6
        ):
            pass
    with Lease(spark, str(tmp_path), lifetime=6):
        pass
    assert not list(tmp_path.iterdir())


def test_stale_lease_delays_next_writer_and_its_files_are_preserved(spark, tmp_path):
    heartbeat = tmp_path / "holder-killed" / "heartbeat"
    heartbeat.parent.mkdir()
    heartbeat.write_text("alive")
    start_time = time.monotonic()
    with Lease(spark, str(tmp_path), lifetime=3):
        assert time.monotonic() - start_time > 2.5
    assert heartbeat.exists()


def test_only_large_tables_use_all_shuffle_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "5000")
    small_df = spark.range(10)
    large_df = spark.range(10**15)
    assert (
        scratch.choose_partition_count(small_df)
        == spark.sparkContext.defaultParallelism
    )
    assert (
        scratch.choose_partition_count(large_df)
        == scratch.choose_partition_count(large_df.join(large_df, "id"))
        == 5000
    )
