"""Tests for token store round trips and the store's minimal perfect hash."""

import zlib
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.kernels.perfect_hash import bucket_index, find_pilots, slot_index
from placeloom.llm.token_store import TokenStore
from placeloom.llm.tokens import Vocabulary, id_array
from placeloom.sources.extracts import UnreadableFileError
from tests.brute.rows import table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
)


def read_token_ids(store_dir, dtype="<u2"):
    return np.frombuffer(
        b"".join(file.read_bytes() for file in sorted(store_dir.glob("shards/*.bin"))),
        dtype,
    ).tolist()


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 1000, 100_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    bucket_hashes, slot_hashes = np.random.default_rng(n_keys).integers(
        0, 2**64, (2, n_keys), np.uint64
    )
    pilots = find_pilots(bucket_hashes, slot_hashes)
    assert sorted(
        slot_index(slot_hashes, pilots[bucket_index(bucket_hashes, n_keys)], n_keys)
    ) == list(range(n_keys))


def test_query_matches_per_document_encoding(spark, sample_dir, tmp_path, plain_ids):
    rows = sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = [plain_ids(row["text"]) for row in rows]
    expected = [
        row
        | {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes()),
        }
        for row, ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    result = queries.store_token_ids(spark, sample_dir, str(tmp_path))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_same_rows(result, expected)
    assert read_token_ids(tmp_path) == [token for ids in encoded for token in ids]


def test_edge_case_rows_round_trip_and_unknown_keys_are_not_found(
    spark, tmp_path, vocabulary, plain_ids
):
    rows = documents(make_edge_case_texts()) + make_edge_case_rows()
    store_dir = tmp_path / "with space"
    store = TokenStore.write(
        make_documents_df(spark, rows),
        str(store_dir),
        vocabulary,
        shard_tokens=100,
        keys_per_part=2,
    )
    assert len(read_token_ids(store_dir)) == sum(
        len(plain_ids(row["text"])) for row in rows
    )
    assert store.keys(spark).count() == len(rows)

    keys_df = (
        spark.range(-50, 400)
        .toDF("key")
        .union(spark.createDataFrame([(None,), (1,)], "key long"))
    )
    fetched = collect_rows(store.fetch(keys_df).withColumn("ids", id_array("ids")))
    assert sorted(row["key"] for row in fetched) == sorted(
        [1, *{row["doc_id"] for row in rows} - {None}]
    )
    reopened = TokenStore.open(str(store_dir))
    stream = read_token_ids(store_dir)
    for record in fetched:
        assert record["ids"] in [
            plain_ids(row["text"]) for row in rows if row["doc_id"] == record["key"]
        ]
        assert (
            record["ids"]
            == reopened.get(record["key"]).tolist()
            == stream[record["start"] :][: record["n_tokens"]]
        )
    assert all(reopened.get(key) is None for key in range(1000, 1300))


def test_query_preserves_duplicate_rows_and_duplicate_or_null_ids(
    spark, tmp_path, plain_ids
):
    rows = make_edge_case_rows() + [
        row | {"doc_id": 5} for row in documents([f"text {i % 40}" for i in range(300)])
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_rows(
        queries.store_token_ids(spark, str(tmp_path), str(tmp_path / "out"))
    )
    report.sort(key=itemgetter("start"))
    assert [row["start"] for row in report] == list(
        accumulate((row["n_tokens"] for row in report[:-1]), initial=0)
    )
    stream = read_token_ids(tmp_path / "out")
    store = TokenStore.open(str(tmp_path / "out"))
    stored = [
        (row["doc_id"], stream[row["start"] :][: row["n_tokens"]]) for row in report
    ]
    assert sorted(stored, key=repr) == sorted(
        ((row["doc_id"], plain_ids(row["text"])) for row in rows), key=repr
    )
    assert [row["ids_crc32"] for row in report] == [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for _, ids in stored
    ]
    for key in (None, 2):
        assert [store.get(key, i).tolist() for i in (0, 1)] == [
            ids for doc_id, ids in stored if doc_id == key
        ]
        assert store.get(key, 2) is None


def test_supports_string_keys_and_32_bit_ids_and_detects_truncated_shard(
    spark, tmp_path
):
    docs = spark.createDataFrame([("b/é", "world"), ("a", "hello")], ["name", "body"])
    store = TokenStore.write(
        docs, str(tmp_path), Vocabulary.load(end_id=70_000), "name", "body"
    )
    assert (
        read_token_ids(tmp_path, "<u4")
        == [*store.get("a"), *store.get("b/é")]
        == [31373, 70_000, 6894, 70_000]
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(tmp_path), Vocabulary.load(), "name", "body")
    # Simulate corruption by truncating the last shard.
    last_shard = max(tmp_path.glob("shards/*.bin"))
    last_shard.write_bytes(last_shard.read_bytes()[:-1])
    with pytest.raises(UnreadableFileError):
        store.get("b/é")


def test_empty_input_creates_empty_store(spark, tmp_path, vocabulary):
    store = TokenStore.write(make_documents_df(spark, []), str(tmp_path), vocabulary)
    assert (
        store.get(1) is None
        and store.keys(spark).count()
        == store.fetch(spark.range(9).toDF("key")).count()
        == 0
    )
