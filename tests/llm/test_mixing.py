"""Tests for source mixing: targets against a brute-force reference, sampling rates and rounding."""

import math
import random
import re
from collections import Counter

import pytest

from placeloom.llm import queries
from placeloom.llm.frames import BROADCAST_BYTES_KEY
from placeloom.llm.mixing import Mixture
from tests.brute.rows import group_rows, table
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    split_words,
)


def brute_force(rows):
    sized_rows = [row | {"size": len(split_words(row["text"]))} for row in rows]
    totals = {
        source: sum(row["size"] for row in group)
        for source, group in group_rows(sized_rows, "source").items()
    }
    sources = sorted(totals, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)
    }, {}
    while weights:
        scale = (1.5 * sum(totals.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * totals[source]
            for source in weights
            if weights[source] * scale > 2 * totals[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return [
        row | {"source_size": totals[row["source"]], "target": targets[row["source"]]}
        for row in sized_rows
    ]


def assert_balanced(report, max_copies=2):
    assert all(
        row["taken"] == row["copies"] * row["size"]
        and abs(row["copies"] - row["rate"]) < 1
        for row in report
    )
    for rows in group_rows(report, "source").values():
        target = rows[0]["target"]
        assert all(0 <= row["rate"] <= max_copies for row in rows)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-4, abs=0.02
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) * 1.5 + 1
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if 1e-200 < row["rate"] < max_copies
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    result = queries.report_source_mixture(spark, sample_dir)
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert_same_rows(
        result.select(result.columns[:4]), brute_force(table(sample_dir, "documents"))
    )
    assert_balanced(report := collect_rows(result))
    for rows in group_rows(report, "source").values():
        assert sum(row["taken"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.005
        )


def test_handles_edge_case_rows_and_sources_without_python_udfs(spark, written_plans):
    rows = (
        documents(3 * make_edge_case_texts(), ("Z", "a", "é", "￿", "🙂", "", None))
        + make_edge_case_rows()
    )
    rows.append(rows[0] | {"doc_id": 5, "source": "wordless"})
    docs = make_documents_df(spark, rows)
    mixture = queries.build_default_mixture(docs)
    assert_same_rows(
        mixture.report().select("doc_id", "size", "source_size", "target"),
        brute_force(rows),
    )
    assert_balanced(report := collect_rows(mixture.report()))
    mixed_ids = assert_preserves_columns(mixture.documents(), docs)[
        "doc_id"
    ].to_pylist()
    assert Counter(mixed_ids) == Counter(
        row["doc_id"] for row in report for _ in range(row["copies"])
    )
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join([*written_plans, get_executed_plan(mixture.documents())]),
    )


def test_skewed_source_rounding_is_unbiased_and_independent_of_partitioning(
    spark, setting
):
    rng = random.Random(1)
    texts = ["w " * int(rng.lognormvariate(4, 1)) for _ in range(6000)]
    rows = documents(texts, ("hot", "hot", "hot", "small", "unweighted"))
    weights = spark.createDataFrame(
        [("hot", 0.5), ("hot", 0.5), ("small", 1.5), ("absent", 9.0)],
        ["source", "weight"],
    )
    report = collect_rows(
        Mixture.of(
            make_documents_df(spark, rows, 1), weights, budget=0.8, max_copies=4
        ).report()
    )
    assert_balanced(report, max_copies=4)
    by_source = group_rows(report, "source")
    assert by_source["small"][0]["target"] == pytest.approx(
        1.5 * by_source["hot"][0]["target"]
    )
    assert not any(row["copies"] for row in by_source["unweighted"])
    by_size = sorted(by_source["hot"], key=lambda row: row["size"])
    for tercile in (by_size[:1200], by_size[1200:2400], by_size[2400:]):
        assert sum(row["copies"] for row in tercile) == pytest.approx(
            sum(row["rate"] for row in tercile), rel=0.05
        )
    setting(BROADCAST_BYTES_KEY, "0")
    assert_same_rows(
        Mixture.of(
            make_documents_df(spark, rows[::-1], 5), weights, budget=0.8, max_copies=4
        ).report(),
        report,
        0,
    )


def test_empty_input_returns_no_rows(spark):
    mixture = queries.build_default_mixture(make_documents_df(spark, []))
    assert mixture.report().count() == mixture.documents().count() == 0
