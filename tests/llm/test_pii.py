"""Tests for PII detection. All names, numbers, addresses and secrets here are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from placeloom.llm import queries
from placeloom.llm.kernels.pii_labelers import find_deterministic_spans
from placeloom.llm.pii import ASSUMED_ACCURACY, N_FEATURES, PiiDetector
from tests.brute.rows import group_rows, table
from tests.compare import collect_rows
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


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def planted(rng):
    """Return a text containing one PII span or a hard negative, and the expected (kind, start, end) or None."""
    surname, unknown_name = (
        rng.choice(["Ber", "Col", "Hal", "Ven"]) + rng.choice(["gor", "tan", "wit"])
        for _ in range(2)
    )
    phone = f"555-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    hex_string = f"a1b2c3{rng.getrandbits(128):032x}"
    kind, context, span = rng.choice(
        [
            ("name", "with", f"{rng.choice(['Mary', 'Pierre', 'Hans'])} {surname}"),
            ("name", "signed", f"{rng.choice(['Sarah', unknown_name])} {surname}"),
            ("address", "lives at", f"{rng.randint(1, 99)} {surname} Street"),
            ("masked_email", "write to", f"{surname.lower()} [at] example [dot] com"),
            ("local_phone", rng.choice(["call", "or"]), phone),
            ("national_id", "ssn", f"123-45-{rng.randint(1000, 9999)}"),
            ("account", "to", "GB82 WEST 1234 5698 7654 32"),
            ("birth_date", "born", f"{rng.randint(1, 28)}.3.1984"),
            ("secret", "token =", hex_string),
            (None, "commit", hex_string),
            (None, "released", f"{rng.randint(1, 28)}.3.2019"),
            (None, "under", "General Public License"),
            (None, "near", f"{unknown_name} {surname}"),
            (None, "page", f"{rng.randint(10, 50)}-{rng.randint(51, 99)}"),
        ]
    )
    prefix = f"{prose(rng, 30)} {context} "
    return f"{prefix}{span} and {prose(rng, 20).lower()}", kind and (
        kind,
        len(prefix),
        len(prefix) + len(span),
    )


@pytest.fixture(scope="module")
def detector(spark):
    rng = random.Random(1)
    texts = (
        [planted(rng)[0] for _ in range(1500)]
        + [junk(rng, 60) for _ in range(100)]
        + make_edge_case_texts()
    )
    return PiiDetector.fit(
        make_documents_df(spark, documents(texts) + make_edge_case_rows())
    )


def test_query_matches_reference_patterns_and_adds_only_secrets(spark, sample_dir):
    result = queries.report_pii_spans(spark, sample_dir)
    assert result.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    by_document = group_rows(collect_rows(result), "doc_id")
    for row in table(sample_dir, "documents"):
        (report,), spans = by_document.pop(row["doc_id"]), reference_spans(row["text"])
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer('token = "([0-9a-f]{40})"', row["text"])
        ]
        serialized = [":".join(map(str, span)) for span in spans + secrets]
        assert all(
            report[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            report["base_sha256"]
            == hashlib.sha256(",".join(serialized[: len(spans)]).encode()).hexdigest()
        )
        assert report["spans"] == ",".join(serialized)
    assert not by_document


def test_deterministic_spans_match_reference_patterns_on_fuzzed_text():
    rng = random.Random(2)
    fragments = [
        "a",
        "@",
        "@b.c",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (",
        ")",
        "1",
        "25",
        "256",
        "0001",
        "1.2.",
        "٣",
        "🙂",
    ]
    fragments.append("4111111111111111")
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 20)))
        assert find_deterministic_spans(text) == reference_spans(text)


def test_classifier_finds_held_out_spans_and_ignores_hard_negatives(detector):
    rng = random.Random(3)
    cases = [
        {"kind": span and span[0], "text": text, "span": span}
        for text, span in map(planted, [rng] * 700)
    ]
    for kind, kind_cases in group_rows(cases, "kind").items():
        results = [
            (case["span"], [span for span, _ in detector.find(case["text"])])
            for case in kind_cases
        ]
        assert (
            np.mean(
                [
                    expected in spans if kind else not spans
                    for expected, spans in results
                ]
            )
            > 0.9
        ), kind
    # The gazetteer incorrectly votes against every masked email because of its domain.
    regex, gazetteer, context = (
        accuracy.on_yes for accuracy in detector.labelers.accuracies.values()
    )
    assert gazetteer < 0.8 and min(regex, context) > 0.95
    assert (
        sum(
            bool(detector.find(make_text(rng, 200)))
            for make_text in (prose, junk)
            for _ in range(100)
        )
        == 0
    )


def test_redaction_masks_overlaps_once_and_preserves_edge_case_rows(spark, detector):
    text = "🙂 mail 10.0.0.1@a.example, call +4111111111111111 or +1 555 010 0199, with Mary Colgor."
    rows = documents([text, *make_edge_case_texts()]) + make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    redacted = assert_preserves_columns(detector.redact(docs), docs)["text"].to_pylist()
    replacements = {
        text: "🙂 mail [EMAIL], call +[CARD] or [PHONE], with [NAME].",
        "🙂 a@b.example 🙂": "🙂 [EMAIL] 🙂",
    }
    assert sorted(redacted, key=repr) == sorted(
        (replacements.get(row["text"], row["text"]) for row in rows), key=repr
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "a@", "1.", "1 ", "+1(", "Aa ", "Aa-", "A1", "a_", "x [at] "]
)
def test_long_runs_take_linear_time(unit):
    start_time = time.process_time()
    PiiDetector(None, np.zeros(N_FEATURES)).find(unit * 100_000 + " 1@")
    assert time.process_time() - start_time < 10


def test_detector_fit_on_empty_input_reports_only_deterministic_kinds(spark):
    docs = make_documents_df(spark, [])
    detector = PiiDetector.fit(docs)
    assert docs.select(detector.spans()).count() == 0
    assert [
        span.kind for span, _ in detector.find("signed Mary Colgor, a@b.example")
    ] == ["email"]


def test_detects_unseen_names_from_labeler_votes(spark, sample_dir):
    gazetteer_df = spark.createDataFrame(
        [("name", "Zofia"), ("name", None)], ["kind", "word"]
    )
    fitted = PiiDetector.fit(
        queries.read_documents(spark, sample_dir), gazetteer=gazetteer_df
    )
    assert fitted.labelers.accuracies["context"].on_yes > ASSUMED_ACCURACY.on_yes + 0.03
    cases = {
        "signed Mary Brown": "Mary Brown",
        "Dear Xavier Kowalski": "Xavier Kowalski",
        "Mr Kowalski": "Kowalski",
        "Dear Dr. Nowak, or Dr. Nowak": "Nowak",
        "with Zofia Nowak": "Zofia Nowak",
    }
    for text, name in cases.items():
        assert {text[span.start : span.end] for span, _ in fitted.find(text)} == {name}
    assert not fitted.find("with Xavier Kowalski under the General Public License")
    assert not fitted.find(
        " ".join(
            f"{word} {day}.3.2019,"
            for day, word in enumerate(split_words(make_edge_case_texts()[13]))
        )
    )
