"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from placeloom.storage.scratch import materialize
from tests.brute.rows import group_rows
from tests.compare import collect_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_preserves_columns,
    documents,
    make_documents_df,
    junk,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.worlds import create_arrow_table


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, plain_ids, monkeypatch
):
    rng = random.Random(1)
    clean = [prose(rng, rng.randint(150, 900)) for _ in range(89)] + [
        prose(rng, 30_000)
    ]
    exact_dups = [text.lower() for text in clean[:10]]
    near_dups = [text + " And a new end." for text in clean[10:20]]
    low_quality = [junk(rng, 120) for _ in range(15)] + [None, "", "too short"]
    rows, (*_, second, third) = (
        documents(clean + exact_dups + near_dups + low_quality, ("a", "b", None)),
        make_edge_case_rows(),
    )
    docs = make_documents_df(spark, rows + make_edge_case_rows())
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = {}

    def capture_output(name, stage):
        return name, lambda *args: stage_outputs.setdefault(
            name, materialize(stage(*args))
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [capture_output(*stage) for stage in corpus_pipeline.STAGES],
    )
    pieces = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert list(stage_outputs) == [
        "quality_rules",
        "exact_dedup",
        "near_dedup",
        "mixing",
        "packing",
    ]
    filtered, exact_deduped, near_deduped, mixed = (
        assert_preserves_columns(output_df, docs).to_pylist()
        for output_df in list(stage_outputs.values())[:4]
    )

    def count_texts(*datasets):
        return Counter(row["text"] for dataset in datasets for row in dataset)

    deduped_edge_rows = [make_edge_case_rows()[1], second, third]
    assert count_texts(filtered) == count_texts(rows[:110], make_edge_case_rows()[1:])
    assert count_texts(exact_deduped) == count_texts(rows[10:110], deduped_edge_rows)
    assert count_texts(near_deduped) == count_texts(rows[10:100], deduped_edge_rows)
    assert set(count_texts(mixed)) <= set(count_texts(near_deduped)) and set(
        count_texts(mixed).values()
    ) == {1, 2}
    n_before, n_after = (
        sum(len(split_words(row["text"])) for row in dataset)
        for dataset in (near_deduped, mixed)
    )
    assert n_after == pytest.approx(1.5 * n_before, abs=15_000)
    packed = [
        (group[0]["doc_id"], sum(piece["length"] for piece in group))
        for group in group_rows(pieces, "row_id").values()
    ]
    assert Counter(packed) == Counter(
        (row["doc_id"], len(plain_ids(row["text"]))) for row in mixed
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
