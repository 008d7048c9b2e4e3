"""Tests for the license scan against brute-force search and longest common subsequence. Notice edits are synthetic."""

import random
import re

from placeloom.llm.frames import BROADCAST_BYTES_KEY
from placeloom.llm.license_texts import (
    BASE_PHRASES,
    NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from placeloom.llm.licenses import LicenseScanner, read_templates
from placeloom.llm.queries import report_license_labels
from tests.brute.rows import table
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_documents_df,
    make_edge_case_rows,
    make_edge_case_texts,
    prose,
)


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def places(text: str | None, templates: tuple[LicenseTemplate, ...]) -> list[dict]:
    words, matches = split_normalized_words(text), []
    for template_index, (label, phrase, _) in enumerate(templates):
        phrase = split_normalized_words(phrase)
        matches += [
            (i, i + len(phrase), template_index, label, 1.0)
            for i, word in enumerate(words)
            if word == phrase[0] and words[i : i + len(phrase)] == phrase
        ]
    return [
        dict(zip(("start", "end", "template", "label", "similarity"), match))
        for match in sorted(matches)
    ]


def n_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def test_sample_documents_match_brute_force_without_python_workers(
    spark, sample_dir, written_plans
):
    def summarize_matches(text: str) -> dict:
        base_matches = places(text, BASE_PHRASES)
        all_matches = places(text, BASE_PHRASES + NAMES)
        starts = [match["start"] for match in base_matches]
        return {
            "n_words": len(split_normalized_words(text)),
            "n_base": len(base_matches),
            "score": float(bool(all_matches)),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({match["label"] for match in base_matches})),
            "labels": ",".join(sorted({match["label"] for match in all_matches})),
        }

    result_df = report_license_labels(spark, sample_dir)
    assert_same_rows(
        result_df,
        [
            row | summarize_matches(row["text"])
            for row in table(sample_dir, "documents")
        ],
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        "".join([*written_plans, get_executed_plan(result_df)]),
    )


def test_finds_every_phrase_occurrence_in_edge_case_rows(spark):
    phrases = (
        *BASE_PHRASES,
        LicenseTemplate("echo", "la la la la"),
        LicenseTemplate("one", "Copyleft"),
    )
    texts = [
        "CC BY",
        "cc-by cc_by CC\nBY cc",
        "cc cc by by",
        "ccby, çc by, cc byé",
        "ALL RIGHTS",
        "la " * 7,
        "copyleft",
        "general\x00public\x7flicense all rights reserved",
        "general public licenſe",
        "cc\xa0by",
        "cc by " * 5000,
    ]
    rows = (
        documents(texts + make_edge_case_texts())
        + make_edge_case_rows()
        + 2 * documents(["cc by"])
    )
    expected = [
        row
        | {
            "n_words": len(split_normalized_words(row["text"])),
            "matches": places(row["text"], phrases),
        }
        for row in rows
    ]
    assert_same_rows(
        LicenseScanner(phrases)
        .scan(make_documents_df(spark, rows))
        .drop("labels", "score"),
        expected,
    )
    assert LicenseScanner().scan(make_documents_df(spark, [])).count() == 0


def test_matches_edited_notices_across_diagonals_and_rejects_reordered_ones(
    spark, setting
):
    setting(BROADCAST_BYTES_KEY, "0")
    rng, texts = random.Random(3), []
    for notice in NOTICES:
        words = split_normalized_words(notice.text)
        third = len(words) // 3
        edited = [
            *words[:5],
            "as",
            "amended",
            *words[5:11],
            *words[12:17],
            "other",
            *words[18:],
        ]
        reordered = words[2 * third :] + words[third : 2 * third] + words[:third]
        for variant in (edited, words + words, reordered, words[:third]):
            texts.append(" ".join([prose(rng, 30), *variant, prose(rng, 30)]))
    results = sorted(
        collect_rows(LicenseScanner().scan(make_documents_df(spark, documents(texts)))),
        key=lambda row: row["doc_id"],
    )
    for i, notice in enumerate(NOTICES):
        (edited,), repeated, reordered, truncated = (
            [
                match
                for match in row["matches"]
                if TEMPLATES[match["template"]] == notice
            ]
            for row in results[4 * i : 4 * i + 4]
        )
        words = split_normalized_words(notice.text)
        span = split_normalized_words(texts[4 * i])[edited["start"] : edited["end"]]
        assert (edited["start"], len(span)) == (30, len(words) + 1)
        assert edited["similarity"] == n_common(words, span) / len(span)
        assert [(match["start"], match["similarity"]) for match in repeated] == [
            (30, 1.0),
            (30 + len(words), 1.0),
        ]
        assert reordered == truncated == []


def test_matches_notices_surrounded_by_repeated_fragments(spark):
    texts, expected = [], []
    for template_index, notice in enumerate(NOTICES):
        words = split_normalized_words(notice.text)
        for fragment in (words[:4], words[9:13], words[-4:]):
            padding, starts = 60 * fragment, (240, 480 + len(words))
            texts.append(" ".join([*padding, *words, *padding, *words, *padding]))
            expected.append(
                [
                    (start, start + len(words), template_index, notice.label, 1.0)
                    for start in starts
                ]
            )
    results = (
        LicenseScanner(NOTICES)
        .scan(make_documents_df(spark, documents(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in results] == expected


def test_full_licenses_load_from_directory_and_match_despite_many_edits(
    spark, tmp_path
):
    # These licenses are synthetic and have the same first half.
    rng = random.Random(4)
    preamble, lax, strict = (
        [f"w{rng.randrange(300)}" for _ in range(1000)] for _ in range(3)
    )
    files = {
        "lax.txt": preamble + lax,
        "strict-1.0.txt": preamble + strict,
        "void.txt": [],
        "notes.md": preamble,
    }
    for name, words in files.items():
        (tmp_path / name).write_text("\n".join(words))
    full_license = preamble + strict
    edited = [
        word
        for i in range(0, len(full_license), 50)
        for word in ["inserted", "here", *full_license[i : i + 50]]
    ]
    docs_df = make_documents_df(
        spark,
        documents([" ".join(words) for words in (preamble + lax, edited, preamble)]),
    )
    results = (
        LicenseScanner(read_templates(spark, str(tmp_path)), gram_words=5)
        .scan(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in results] == [
        [(0, 2000, 0, "lax", 1)],
        [(2, 2080, 1, "strict-1.0", 2000 / 2078)],
        [],
    ]
    assert [row.matches for row in LicenseScanner(()).scan(docs_df).collect()] == [
        [],
        [],
        [],
    ]
