"""Test each streaming job with two input batches and a forced replay of the first."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from placeloom import schemas
from placeloom.plans.publishing.store import Store
from placeloom.plans.validation.flags import FlagTable
from placeloom.sources.tables import SCHEMAS, read_table
from placeloom.storage import partitioned
from placeloom.streaming import address_matching, name_changes, progress, publishing
from placeloom.streaming.arrivals import run_available_now, read_parquet_stream
from tests.brute.hierarchy import Hierarchy
from tests.brute.objects import NAMED_TYPES, Objects
from tests.brute.rows import group_rows, table, where
from tests.compare import assert_same_rows
from tests.worlds import create_arrow_table


@pytest.fixture
def stream(spark, traps_dir, tmp_path):
    def run_with_replay(table_name, job):
        input_dir = tmp_path / "inbox"
        checkpoint = tmp_path / "checkpoint"
        rows = table(traps_dir, table_name)
        input_dir.mkdir()
        for batch_id, batch_rows in enumerate((rows[::-2], rows[-2::-2])):
            pq.write_table(
                create_arrow_table(batch_rows, SCHEMAS[table_name]),
                input_dir / f"{batch_id}.parquet",
            )
            run_available_now(
                job(
                    read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name]),
                    str(checkpoint),
                )
            )
            if batch_id == 0:
                # Simulate a crash after the batch is written but before it is committed to the checkpoint.
                for commit_file in (checkpoint / "commits").iterdir():
                    commit_file.unlink()

    return run_with_replay


def test_publishing_replaces_each_country_once_without_duplicates(
    spark, traps_dir, tmp_path, stream
):
    store = Store(spark, str(tmp_path / "store")).load(
        read_table(spark, traps_dir, "store_objects")
    )
    reference = Objects(traps_dir)
    stream(
        "dump_objects",
        lambda df, checkpoint: publishing.publish_stream(df, store, checkpoint),
    )
    expected = where(
        reference.dumps + where(reference.store, country_code="GB"),
        object_type=publishing.STREAMED_TYPES,
    )
    assert_same_rows(
        store.objects(publishing.STREAMED_TYPES).select(*schemas.OBJECT_CORE.names),
        expected,
    )


def test_each_name_change_is_flagged_once(spark, traps_dir, tmp_path, stream):
    stored_df = read_table(spark, traps_dir, "store_objects")
    reference = Objects(traps_dir)
    flags = FlagTable(spark, str(tmp_path / "flags"))
    stream(
        "dump_objects",
        lambda df, checkpoint: name_changes.flag_streaming_name_changes(
            df, stored_df, flags, checkpoint
        ),
    )
    expected = [
        row
        | {
            "old_value": old_name,
            "new_value": row["name"],
            "flag_type": "name_added" if old_name is None else "name_changed",
        }
        for row in where(reference.dumps, object_type=NAMED_TYPES)
        if row["name"] not in (None, old_name := reference.before(row).get("name"))
    ]
    assert_same_rows(
        flags.read().drop("id", "run_id", "source", "detected_at"), expected
    )
    assert flags.read().dropna(subset=["id", "detected_at"]).select(
        "id"
    ).distinct().count() == len(expected)


def test_address_matching_deduplicates_redelivered_points(
    spark, traps_dir, tmp_path, stream
):
    road_index = address_matching.index_roads(read_table(spark, traps_dir, "imp_lines"))
    output_path = str(tmp_path / "out")
    stream(
        "imp_points",
        lambda df, checkpoint: address_matching.match_address_stream(
            df, road_index, output_path, checkpoint
        ),
    )
    expected = Hierarchy.of(traps_dir).stream_address_matching
    assert group_rows(expected, "outcome").keys() == set(address_matching.OUTCOMES)
    assert_same_rows(
        address_matching.read_address_matches(spark, output_path), expected
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "1").read_text()


def test_late_rows_are_counted_in_their_event_time_window(
    spark, traps_dir, tmp_path, stream
):
    stream(
        "dump_objects",
        lambda df, checkpoint: progress.write_windowed_counts(
            df, str(tmp_path / "counts"), checkpoint
        ),
    )
    expected_counts = Counter(
        (
            row["country_code"],
            row["object_type"],
            row["updated_at"].replace(minute=row["updated_at"].minute // 10 * 10),
        )
        for row in table(traps_dir, "dump_objects")
    )
    counts_df = partitioned.read(
        spark, str(tmp_path / "counts"), progress.PROGRESS_SCHEMA
    ).drop("max_internal_id")
    assert_same_rows(
        counts_df,
        [
            dict(zip(counts_df.columns, (*group_key, n)))
            for group_key, n in expected_counts.items()
        ],
    )
