"""Tests for sequence packing round trips and the Karmarkar-Karp differencing method."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeloom.llm import queries
from placeloom.llm.kernels.differencing import partition_into_windows
from placeloom.llm.packing import SequencePacker
from placeloom.llm.tokens import id_array
from tests.brute.rows import group_rows, table
from tests.compare import get_executed_plan, collect_rows
from tests.llm.corpora import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
)


def reference_window_loads(lengths, n_windows):
    partitions = [
        (item, [length] + [0] * (n_windows - 1)) for item, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        (tiebreaker, first), (_, second), *partitions = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions.append(
            (tiebreaker, sorted(map(sum, zip(first, second[::-1])), reverse=True))
        )
    return [load for load in partitions[0][1] if load]


def sort_pieces(pieces, position_col):
    """Return the pieces sorted by `position_col`, asserting that they are contiguous from zero."""
    ordered = sorted(pieces, key=lambda piece: piece[position_col])
    assert [piece[position_col] for piece in ordered] == [
        0,
        *accumulate(piece["length"] for piece in ordered[:-1]),
    ]
    return ordered


def padding_ratio(pieces, capacity):
    sequences = group_rows(pieces, "sequence_id").values()
    loads = [
        sum(piece["length"] for piece in sort_pieces(sequence, "offset"))
        for sequence in sequences
    ]
    assert max(loads) <= capacity and min(piece["length"] for piece in pieces) > 0
    return 1 - sum(loads) / capacity / len(loads)


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40), st.integers(1, 12))
def test_sparse_differencing_matches_reference(lengths, n_windows):
    windows = partition_into_windows(lengths, n_windows)
    assert [load for load, _ in windows] == reference_window_loads(lengths, n_windows)
    assert all(load == sum(lengths[item] for item in items) for load, items in windows)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )


def test_differencing_balances_better_than_greedy_packing():
    assert [load for load, _ in partition_into_windows([8, 7, 6, 5, 4], 2)] == [16, 14]


def test_query_packs_every_token_once_with_low_padding_and_no_shuffle(
    spark, sample_dir, plain_ids
):
    result = queries.report_packed_pieces(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert "Exchange" not in get_executed_plan(result)
    pieces = collect_rows(result)
    rows = table(sample_dir, "documents")
    assert padding_ratio(pieces, 1024) < 0.02
    by_document = group_rows(pieces, "doc_id")
    assert len(by_document) == len(rows)
    for row in rows:
        ids, doc_pieces = np.array(plain_ids(row["text"]), "<u4"), sort_pieces(
            by_document[row["doc_id"]], "start"
        )
        assert (
            {sum(piece["length"] for piece in doc_pieces)}
            == {piece["doc_tokens"] for piece in doc_pieces}
            == {len(ids)}
        )
        assert all(
            piece["ids_crc32"] == zlib.crc32(ids[piece["start"] :][: piece["length"]])
            for piece in doc_pieces
        )


def test_edge_case_rows_round_trip_through_pieces_and_sequences(
    spark, vocabulary, plain_ids
):
    rows = documents(make_edge_case_texts()) + make_edge_case_rows()
    packer = SequencePacker(vocabulary, capacity=256, block_documents=4)
    packed_df = packer.pieces(make_documents_df(spark, rows))
    pieces = collect_rows(packed_df.withColumn("ids", id_array("ids")))
    rebuilt = [
        (
            doc_pieces[0]["doc_id"],
            [
                token
                for piece in sort_pieces(doc_pieces, "start")
                for token in piece["ids"]
            ],
        )
        for doc_pieces in group_rows(pieces, "row_id").values()
    ]
    assert sorted(rebuilt, key=repr) == sorted(
        ((row["doc_id"], plain_ids(row["text"])) for row in rows), key=repr
    )
    by_sequence = group_rows(pieces, "sequence_id")
    for sequence in collect_rows(packer.sequences(packed_df, pad_id=-1)):
        sequence_pieces = sort_pieces(
            by_sequence.pop(sequence["sequence_id"]), "offset"
        )
        ids = [token for piece in sequence_pieces for token in piece["ids"]]
        assert sequence["ids"] == ids + [-1] * (
            0 if len(ids).bit_count() == 1 else 256 - len(ids)
        )
        assert sequence["lengths"] == [piece["length"] for piece in sequence_pieces]
    assert not by_sequence


@pytest.mark.parametrize(
    ("max_padding", "n_sequences", "is_cut"),
    [(0.5, 100, False), (0.02, 61, True), (0, 60, True)],
)
def test_window_count_increases_up_to_padding_limit(
    spark, vocabulary, max_padding, n_sequences, is_cut
):
    docs = make_documents_df(spark, documents([" a" * 59] * 100), 1)
    pieces = collect_rows(
        SequencePacker(vocabulary, capacity=100, max_padding=max_padding).pieces(docs)
    )
    assert padding_ratio(pieces, 100) <= max_padding
    assert (len(group_rows(pieces, "sequence_id")), len(pieces) > 100) == (
        n_sequences,
        is_cut,
    )


def test_packing_is_independent_of_row_order(spark, vocabulary):
    rng = random.Random(1)
    packer = SequencePacker(vocabulary, capacity=64)
    rows = documents([" a" * rng.randint(0, 90) for _ in range(200)])
    assert collect_rows(
        packer.pieces(make_documents_df(spark, rows, 1))
    ) == collect_rows(packer.pieces(make_documents_df(spark, rows[::-1], 1)))


def test_empty_input_returns_no_rows(spark, vocabulary):
    packer = SequencePacker(vocabulary)
    assert packer.sequences(packer.pieces(make_documents_df(spark, []))).count() == 0
