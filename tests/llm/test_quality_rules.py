"""Tests for quality rules: metrics against a brute-force reference and verdicts against held-out labels."""

import random
import re
from collections import Counter
from math import prod
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from placeloom.llm import quality_rules, queries
from placeloom.llm.label_model import LabelerAccuracy, LabelModel
from placeloom.llm.quality_rules import RULES, QualityRule, RuleVerdicts
from tests.brute.rows import group_rows, table
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    assert_preserves_columns,
    documents,
    make_documents_df,
    junk,
    make_edge_case_rows,
    make_edge_case_texts,
    prose,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(row):
    text = row["text"] or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    values = [
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    ]
    return dict(zip(BASE_COLUMNS, values))


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    result = queries.report_quality_verdicts(spark, sample_dir)
    assert result.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert_same_rows(
        result.select(BASE_COLUMNS),
        [compute_base_metrics(row) for row in table(sample_dir, "documents")],
    )
    verdicts = group_rows(collect_rows(result), "doc_id")
    labelled = [
        label | verdicts[label["doc_id"]][0] for label in table(sample_dir, "labels")
    ]
    assert not any(row["kept"] and row["base_failed"] for row in labelled)
    assert (
        fmean(
            row["kept"] == row["quality"] for row in labelled if not row["base_failed"]
        )
        > 0.99
    )


def test_edge_case_rows_match_brute_force_without_python_udfs(spark, written_plans):
    rng = random.Random(1)
    fuzzed = [
        "".join(
            rng.choices(["a", "b", "A", " ", " ", "\n", "\r\n"], k=rng.randint(1, 300))
        )
        for _ in range(80)
    ]
    at_threshold = " ".join(["a b c d e"] * 2 + [f"w{i}" for i in range(40)])
    rows = (
        documents([*make_edge_case_texts(), *fuzzed, at_threshold, "a " * 5, "a " * 6])
        + make_edge_case_rows()
    )
    docs = make_documents_df(spark, rows)
    verdicts = RuleVerdicts.of(docs)
    assert_same_rows(
        verdicts.report().select(BASE_COLUMNS),
        [compute_base_metrics(row) for row in rows],
    )
    kept_ids = assert_preserves_columns(verdicts.kept(), docs)["doc_id"].to_pylist()
    assert Counter(kept_ids) == Counter(
        row["doc_id"] for row in collect_rows(verdicts.report().where("kept"))
    )
    assert (kept_ids.count(None), kept_ids.count(1), kept_ids.count(2)) == (1, 3, 2)
    assert not re.search(
        "Python|Pandas|InArrow",
        "".join([*written_plans, get_executed_plan(verdicts.kept())]),
    )


def test_splits_only_on_ascii_whitespace_and_counts_punctuation_in_code_points(spark):
    text = "a\tb\nc\vd\fe\rf  g\u00a0h\u2028i\x1fj 🙂 e\u0301 ½ <!#!>"
    metrics = quality_rules.compute_text_metrics(
        spark.createDataFrame(pa.table({"text": [text]}))
    ).first()
    assert (
        metrics.n_words,
        metrics.n_punctuation,
        metrics.n_symbols,
        metrics.n_exclamations,
    ) == (11, 9, 3, 2)


@pytest.mark.parametrize("n_junk", [0, 60, 900])
def test_keeps_clean_documents_despite_noisy_rule_at_any_junk_ratio(spark, n_junk):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(12, 400)) for _ in range(400)]
    texts += [junk(rng, rng.randint(30, 200)) for _ in range(n_junk)]
    verdicts = RuleVerdicts.of(
        make_documents_df(spark, documents(texts)),
        RULES | {"noise": QualityRule("true", "word_chars % 3 = 0")},
    )
    report = sorted(collect_rows(verdicts.report()), key=lambda row: row["doc_id"])
    assert [row["kept"] for row in report] == [True] * 400 + [False] * n_junk
    assert sum("noise" in row["against"] for row in report[:400]) > 100
    assert verdicts.model.accuracies["noise"].on_yes == pytest.approx(2 / 3, abs=0.08)


# Synthetic paragraphs in languages not covered by the function-word list.
OTHER_LANGUAGES = [
    """Утром мы вышли из дома и пошли к реке, где уже собирались рыбаки. Вода была тихой, а над полем стоял лёгкий
    туман. Старый мост давно требовал ремонта, поэтому жители деревни решили построить новый своими силами. Работа
    заняла почти всё лето, но осенью по нему проехала первая машина. Теперь дети ходят в школу короткой дорогой, и
    никто больше не опаздывает на уроки.""",
    """Rano wyszliśmy z domu i poszliśmy nad rzekę, gdzie zbierali się już rybacy. Woda była spokojna, nad polem
    unosiła się lekka mgła. Stary most od dawna wymagał remontu, więc mieszkańcy wsi postanowili zbudować nowy własnymi
    siłami. Praca zajęła prawie całe lato, ale jesienią przejechał po nim pierwszy samochód. Teraz dzieci chodzą do
    szkoły krótszą drogą i nikt się już nie spóźnia.""",
    """Stamattina siamo usciti di casa e siamo andati verso il fiume, dove si radunavano già i pescatori. L'acqua era
    calma e sui campi c'era ancora nebbia. Il vecchio ponte aveva bisogno di lavori da anni, così gli abitanti hanno
    deciso di costruirne uno nuovo. Ci è voluta quasi tutta l'estate, ma d'autunno è passato il primo carro. Adesso i
    bambini arrivano presto alla scuola e nessuno fa più tardi.""",
    "\n".join(
        f"第{day}天早上，我们从家里出发走到河边，看见渔民已经聚在一起，水面十分平静。"
        for day in range(12)
    ),
]


def reference_posteriors(pattern_counts):
    """Return each vote pattern's posterior probability of good quality, using pure-Python expectation-maximisation."""
    families = sorted(set(rule_families := [rule.family for rule in RULES.values()]))
    prior_rates = [[0.98] * len(RULES)] + [
        [0.3 if rule_family == family else 0.9 for rule_family in rule_families]
        for family in families
    ]
    positive_rates, weights = prior_rates, (
        class_priors := [0.8] + [0.2 / len(families)] * len(families)
    )
    for _ in range(300):
        soft_counts = {}
        for votes, count in pattern_counts.items():
            joint = [
                weight
                * prod({1: p, 0: 1, -1: 1 - p}[vote] for vote, p in zip(votes, rates))
                for weight, rates in zip(weights, positive_rates)
            ]
            soft_counts[votes] = [count * score / sum(joint) for score in joint]
        weights = [
            sum(n[c] for n in soft_counts.values()) + 20 * len(weights) * prior
            for c, prior in enumerate(class_priors)
        ]
        positive_rates = [
            [
                (
                    sum(
                        n[c]
                        for votes, n in soft_counts.items()
                        if votes[rule_index] > 0
                    )
                    + 20 * p
                )
                / (
                    sum(n[c] for votes, n in soft_counts.items() if votes[rule_index])
                    + 20
                )
                for rule_index, p in enumerate(rates)
            ]
            for c, rates in enumerate(prior_rates)
        ]
        positive_rates = [
            list(map(min, rates, positive_rates[0])) for rates in positive_rates
        ]
    return {votes: n[0] / sum(n) for votes, n in soft_counts.items()}


def test_keeps_other_languages_and_posteriors_match_reference(spark, sample_dir):
    sample = table(sample_dir, "documents")
    rows = documents(3 * OTHER_LANGUAGES + [row["text"] for row in sample])
    votes = ", ".join(
        f"IF({rule.bad}, -1, INT({rule.good}))" for rule in RULES.values()
    )
    report = (
        RuleVerdicts.of(make_documents_df(spark, rows))
        .report()
        .selectExpr("*", f"array({votes}) AS votes")
    )
    report = sorted(collect_rows(report), key=lambda row: row["doc_id"])
    assert all(row["kept"] and not row["against"] for row in report[: -len(sample)])
    assert sum(
        not row["kept"] and not row["base_failed"] for row in report
    ) > 0.05 * len(sample)
    expected = reference_posteriors(Counter(tuple(row["votes"]) for row in report))
    assert all(
        row["quality_probability"]
        == pytest.approx(expected[tuple(row["votes"])], abs=1e-6)
        for row in report
    )


def test_expectation_maximisation_recovers_true_accuracies(spark):
    rng = np.random.default_rng(3)
    true_accuracies = np.array(
        [(0.95, 0.9), (0.8, 0.6), (0.6, 0.9), (0.9, 0.4), (0.7, 0.7)]
    )
    true_labels = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        true_labels, true_accuracies[:, 0], true_accuracies[:, 1]
    )
    votes = np.where(is_correct == true_labels, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        pa.table({"votes": pa.array(list(votes), pa.list_(pa.int32()))})
    )
    model = LabelModel.fit(votes_df, list("abcde"), LabelerAccuracy(0.7, 0.7), 0.5)
    assert model.yes_share == pytest.approx(0.7, abs=0.02)
    assert np.array(list(model.accuracies.values())) == pytest.approx(
        true_accuracies, abs=0.03
    )


def test_empty_input_returns_no_rows(spark):
    verdicts = RuleVerdicts.of(make_documents_df(spark, []))
    assert verdicts.report().count() == verdicts.kept().count() == 0
