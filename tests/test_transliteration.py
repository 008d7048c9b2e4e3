"""Test letter alignment against reference expectation maximization and check its shuffles. Names are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from placeloom.models import transliteration
from tests.compare import get_executed_plan

LATIN_TO_CYRILLIC = str.maketrans(
    {**dict(zip("adiklmo", "адиклмо")), "x": "кс", "h": ""}
)


@pytest.fixture
def pairs(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(5)
    names = {
        rng.choice("adx") + "".join(rng.choices("adhiklmox", k=rng.randrange(14)))
        for _ in range(150)
    }
    rows = [
        ("en", "ru", name, name.translate(LATIN_TO_CYRILLIC)) for name in sorted(names)
    ]
    return spark.createDataFrame(
        rows, [*transliteration.LANGUAGE_COLUMNS, "source", "target"]
    )


def compute_reference_alignment(names):
    position_priors = {}
    band = transliteration.ALIGNMENT_BAND
    for source, target in names:
        for target_pos in range(1, len(target) + 1):
            diagonal = (target_pos - 0.5) * len(source) / len(target) + 0.5
            position_priors[source, target, target_pos] = {
                (source_pos, source_char, target[target_pos - 1]): math.exp(
                    -abs(source_pos - diagonal) / 2
                )
                for source_pos, source_char in enumerate(source, 1)
                if math.floor(diagonal) - band
                <= source_pos
                <= math.ceil(diagonal) + band
            }
    weights = position_priors
    for _ in range(transliteration.ALIGNMENT_PASSES):
        expected_counts, source_totals = Counter(), Counter()
        for candidates in weights.values():
            for (_, source_char, target_char), weight in candidates.items():
                expected_counts[source_char, target_char] += weight / sum(
                    candidates.values()
                )
                source_totals[source_char] += weight / sum(candidates.values())
        weights = {
            key: {
                link: prior * expected_counts[link[1:]] / (1 + source_totals[link[1]])
                for link, prior in candidates.items()
            }
            for key, candidates in position_priors.items()
        }
    return sorted(
        (*key, max(candidates, key=lambda link: np.float32(candidates[link]))[0])
        for key, candidates in weights.items()
    )


@pytest.mark.parametrize("most_rows", [0, 10_000])
def test_alignment_matches_reference_with_shuffled_or_broadcast_probabilities(
    pairs, monkeypatch, most_rows
):
    monkeypatch.setattr(transliteration, "MAX_BROADCAST_ROWS", most_rows)
    aligned_df = transliteration._align_letters(pairs).select(
        "source", "target", "target_place", "place"
    )
    assert sorted(map(tuple, aligned_df.collect())) == compute_reference_alignment(
        pairs.select("source", "target").collect()
    )


def test_alignment_and_transliteration_avoid_per_letter_shuffles(pairs):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        transliteration._align_letters(pairs)
    )
    transliterated_df = transliteration.transliterate(
        pairs, transliteration.learn_rules(pairs)
    )
    assert not re.search(
        r"Exchange hashpartitioning\(.*(context|place)#",
        get_executed_plan(transliterated_df),
    )
