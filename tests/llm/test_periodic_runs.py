"""Tests for periodic run detection and its text indexes against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.llm.kernels.text_index import SuffixArray, WaveletTree
from placeloom.llm.periodic_runs import PeriodicRunDetector
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    split_words,
)

SYMBOL_SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def reference_runs(words: list[str], min_words: int = 6, min_repeats: int = 4) -> dict:
    """Compute the expected detector output by checking every period at every position."""
    symbols = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = edges[0::2]
        lengths = edges[1::2] - edges[0::2] + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            periods.setdefault(span, period)
    runs = [
        {"start": start, "length": length, "period": period}
        for (start, length), period in periods.items()
    ]
    runs.sort(key=lambda run: (run["start"], run["period"]))
    dropped = {
        run["start"] + i for run in runs for i in range(run["period"], run["length"])
    }
    return {
        "n_words": len(words),
        "runs": runs,
        "strongest": max(
            runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
        ),
        "collapsed": " ".join(word for i, word in enumerate(words) if i not in dropped),
    }


def loops(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repetitions over a small vocabulary, truncated at random positions."""
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    words = []
    for _ in range(rng.randint(1, 2)):
        unit = loops(rng, depth - 1)
        words += (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]
    return words


@settings(deadline=None)
@given(SYMBOL_SEQUENCES)
def test_suffixes_are_sorted(symbols):
    assert SuffixArray.of(np.array(symbols)).suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 16), min_size=1, max_size=12))
def test_range_successors(values):
    n = len(values)
    queries = [
        (a, b, lower_bound)
        for a in range(n)
        for b in range(a, n + 1)
        for lower_bound in range(max(values) + 2)
    ]
    expected = [
        min((value for value in values[a:b] if value >= lower_bound), default=-1)
        for a, b, lower_bound in queries
    ]
    assert (
        WaveletTree(np.array(values)).successor(*np.array(queries).T).tolist()
        == expected
    )


@pytest.mark.parametrize("limits", [(6, 4), (1, 4), (20, 5)])
def test_runs_match_brute_force(spark, limits):
    rng = random.Random(2)
    texts = [" ".join(loops(rng, rng.randint(1, 3))) for _ in range(400)]
    # Add minimum-length runs and runs one word too short, at every offset from the block boundaries.
    for period in range(1, 19):
        for offset in range(2 * period + 1):
            words = [f"x{i}" for i in range(offset)] + [
                f"w{i % period}" for i in range(max(6, 4 * period))
            ]
            texts += [" ".join(words), " ".join(words[:-1])]
    rows = documents(texts)
    expected = [row | reference_runs(split_words(row["text"]), *limits) for row in rows]
    assert_same_rows(
        PeriodicRunDetector(*limits).find(make_documents_df(spark, rows)), expected
    )


def test_returns_one_result_per_edge_case_row(spark):
    rows = (
        documents(
            [*make_edge_case_texts(), "a\ta\na\x0ba\x0ca\ra", "a\xa0a " * 5, "é É " * 4]
        )
        + make_edge_case_rows()
    )
    expected = [row | reference_runs(split_words(row["text"])) for row in rows]
    assert_same_rows(
        PeriodicRunDetector().find(make_documents_df(spark, rows)), expected
    )
    assert PeriodicRunDetector().find(make_documents_df(spark, [])).count() == 0


def test_detects_long_repetition_as_single_run_without_shuffle(spark):
    result = PeriodicRunDetector().find(
        spark.range(1).selectExpr(
            "id AS doc_id", "'so ' || repeat('on and ', 200000) AS text"
        )
    )
    (row,) = collect_rows(result)
    assert (row["runs"], row["collapsed"]) == (
        [{"start": 1, "length": 400_000, "period": 2}],
        "so on and",
    )
    assert "Exchange" not in get_executed_plan(result)


def test_collapse_preserves_clean_texts_and_other_columns(spark):
    docs = make_documents_df(
        spark, documents([None, "two\n lines", "well " + "ha " * 9 + "\nthen"])
    )
    table = assert_preserves_columns(
        PeriodicRunDetector().collapse(docs), docs
    ).sort_by("doc_id")
    assert table["text"].to_pylist() == [None, "two\n lines", "well ha then"]


def test_rejects_too_low_min_repeats():
    with pytest.raises(ValueError):
        PeriodicRunDetector(min_repeats=3)
