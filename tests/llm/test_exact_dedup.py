"""Tests for exact deduplication against SQL and brute-force references, and for its Bloom filter's selectivity."""

import hashlib
import re
from pathlib import Path

import duckdb
import pytest

from placeloom.llm import exact_dedup, queries
from tests.brute.rows import group_rows
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    assert_preserves_columns,
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
)


def brute_force(rows):
    hashed = [
        row
        | {"text_sha256": hashlib.sha256(ascii_lower(row["text"]).encode()).hexdigest()}
        for row in rows
    ]
    return [
        row
        | {
            "keep_id": keep_id,
            "group_size": len(group),
            "kept": row["doc_id"] == keep_id,
        }
        for group in group_rows(hashed, "text_sha256").values()
        for keep_id in [max({row["doc_id"] for row in group} - {None}, default=None)]
        for row in group
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    sql = (Path(queries.__file__).parent / "sql" / "exact_copy_groups.sql").read_text()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(sql).to_arrow_table()
    result_df = queries.exact_copy_groups(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())


@pytest.mark.parametrize(
    "max_words",
    [exact_dedup.MAX_FILTER_WORDS, 1],
    ids=["roomy filter", "saturated filter"],
)
def test_edge_cases_match_brute_force_without_python_udfs(
    spark, max_words, written_plans
):
    rows = (
        documents(2 * make_edge_case_texts() + [f"text {i % 150}" for i in range(200)])
        + make_edge_case_rows()
    )
    docs_df = make_documents_df(spark, rows)
    expected = brute_force(rows)
    labelled_df = exact_dedup.label_duplicates(docs_df, max_filter_words=max_words)
    assert_same_rows(labelled_df, expected)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df, max_filter_words=max_words)
    expected_deduped = [
        group[0]
        for group in group_rows(
            [row for row in expected if row["kept"]], "text_sha256"
        ).values()
    ]
    assert_same_rows(
        assert_preserves_columns(deduped_df, docs_df)
        .select(["doc_id", "text"])
        .to_pylist(),
        expected_deduped,
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join(
            [
                *written_plans,
                get_executed_plan(labelled_df),
                get_executed_plan(deduped_df),
            ]
        ),
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives_and_no_shuffle(
    spark,
):
    text_expr = "STRING(IF(id < 10000, 0, IF(id < 12000, id DIV 2, id)))"
    hashed_df = spark.range(30_000).selectExpr(
        "id", f"sha2({text_expr}, 256) AS text_sha256"
    )
    unique_df, candidates_df = exact_dedup.RepeatFilter.of(hashed_df).split(hashed_df)
    candidate_ids = {row["id"] for row in collect_rows(candidates_df)}
    assert candidate_ids >= set(range(12_000)) and len(candidate_ids) < 12_050
    assert unique_df.count() == 30_000 - len(candidate_ids)
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def count_shuffled_rows(spark, action) -> int:
    sc = spark.sparkContext
    status_store = spark.sparkContext._jsc.sc().statusStore()
    sc.setJobGroup("counted", "")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup("counted")
    )
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    )


def test_bloom_filter_build_shuffles_small_fraction_of_rows(spark):
    hashed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "STRING(IF(id % 3 = 0, id % 600, id)) AS text_sha256"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: exact_dedup.RepeatFilter.of(hashed_df))
        < 2000
    )


def test_bloom_filter_too_large_to_broadcast_stays_selective_when_sliced(spark):
    hashed_df = spark.range(120_000).selectExpr(
        "id", "STRING(IF(id < 80000, id % 40000, id)) AS text_sha256"
    )
    unique_df, candidates_df = exact_dedup.RepeatFilter.of(hashed_df).split(
        hashed_df, slice_words=1 << 13
    )
    assert (
        candidates_df.where("id < 80000").count() == 80_000
        and unique_df.count() == 120_000 - candidates_df.count() > 39_900
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        exact_dedup.label_duplicates(docs_df).count()
        == exact_dedup.drop_exact_duplicates(docs_df).count()
        == 0
    )
