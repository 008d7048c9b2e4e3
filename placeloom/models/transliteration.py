"""Transliterate place names using spelling rules learned from name pairs.

Place names are transliterated far more often than translated. Source and target letters are aligned
by expectation maximization with a diagonal prior (IBM model 2). The alignments are then aggregated
into rules that map a source letter and its neighbours to a sequence of target letters.
"""

from pyspark.sql import DataFrame

from placeloom.functions.sql import named_struct
from placeloom.operators.relational import (
    Names,
    first_per_key,
    listed,
    skew_join,
    summarize,
)
from placeloom.storage.scratch import choose_partition_count, materialize

LANGUAGE_COLUMNS = ["source_lang", "target_lang"]
ALIGNMENT_PASSES = 3
# Maximum distance of an alignment from the diagonal, in letters.
ALIGNMENT_BAND = 3
# Minimum number of examples per rule, so that a name is not validated by rules learned only from itself.
MIN_RULE_SUPPORT = 2
# Probability and rule tables scale with alphabet size, not name count. Tables up to this size are
# broadcast; larger ones are shuffled.
MAX_BROADCAST_ROWS = 500_000

_PAIR_KEY = [*LANGUAGE_COLUMNS, "source", "target"]
_LETTER_KEY = [*LANGUAGE_COLUMNS, "letter"]


def _context_expressions() -> list[str]:
    """Return SQL expressions for the rule contexts of the source letter at `place`, most specific first."""
    letter = "substr(source, place, 1)"
    trigram = "substr(concat('^', source, '$'), place, 3)"
    lang_pair = "concat(source_lang, '>', target_lang, ':')"
    return [
        f"concat({lang_pair}, {trigram})",
        f"concat({lang_pair}, {letter})",
        f"concat(target_lang, ':', {letter})",
    ]


def _explode_letters(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("*", "explode(sequence(1, length(source))) AS place")


def _with_join_hint(table: DataFrame) -> DataFrame:
    """Choose a join hint by row count, since Spark would estimate a learned table's size from its training data."""
    return table.hint("broadcast" if table.count() <= MAX_BROADCAST_ROWS else "merge")


def _deduplicate(df: DataFrame, names: Names) -> DataFrame:
    """Deduplicate with an explicit partition count, since the rows are small but per-letter processing is expensive."""
    return df.select(*names).repartition(choose_partition_count(df), *names).distinct()


def _align_letters(pairs: DataFrame) -> DataFrame:
    """Align each target letter to its most likely source position, `place`.

    Each target letter is one row with a weight column per candidate position in its band, so
    comparing candidates does not require a shuffle.
    """
    band = range(2 * ALIGNMENT_BAND + 2)
    target_letters = pairs.selectExpr(
        "*", "explode(sequence(1, length(target))) AS target_place"
    ).selectExpr(
        "*",
        "substr(target, target_place, 1) AS output",
        "(target_place - 0.5D) * length(source) / length(target) + 0.5D AS diagonal",
        f"INT(greatest(floor(diagonal) - {ALIGNMENT_BAND}, 1)) AS low",
        f"least(ceil(diagonal) + {ALIGNMENT_BAND}, length(source)) AS high",
    )
    diagonal_priors = [
        f"IF(low + {i} <= high, exp(-abs(low + {i} - diagonal) / 2), NULL)"
        for i in band
    ]
    source_letters = [f"substr(source, low + {i}, 1)" for i in band]
    weighted = target_letters.selectExpr(
        "*", *(f"{diagonal_priors[i]} AS weight_{i}" for i in band)
    )
    total_weight = " + ".join(f"coalesce(weight_{i}, 0)" for i in band)
    candidates = listed(
        named_struct(letter=source_letters[i], share=f"weight_{i} / total")
        for i in band
    )
    for _ in range(ALIGNMENT_PASSES):
        posteriors = weighted.selectExpr("*", f"{total_weight} AS total").selectExpr(
            *LANGUAGE_COLUMNS, "output", f"inline(array({candidates}))"
        )
        probs = summarize(
            posteriors.where("share IS NOT NULL"),
            [*_LETTER_KEY, "output"],
            expected="sum(share)",
        ).selectExpr(
            *_LETTER_KEY,
            "output",
            f"expected / (1 + sum(expected) OVER (PARTITION BY {listed(_LETTER_KEY)})) AS odds",
        )
        weighted = target_letters
        probs = _with_join_hint(materialize(probs))
        for i in band:
            joined = skew_join(
                weighted.selectExpr("*", f"{source_letters[i]} AS letter"),
                probs,
                [*_LETTER_KEY, "output"],
            )
            weighted = joined.selectExpr(
                "* EXCEPT (letter, odds)", f"{diagonal_priors[i]} * odds AS weight_{i}"
            )
    sort_keys = listed(
        named_struct(weight=f"FLOAT(weight_{i})", earliness=f"-(low + {i})")
        for i in band
    )
    return weighted.selectExpr(
        *_PAIR_KEY,
        "target_place",
        "output",
        f"-greatest({sort_keys}).earliness AS place",
    )


def learn_rules(pairs: DataFrame) -> DataFrame:
    """Learn the `spelling` for each `context` from non-empty `source` and `target` texts and their languages."""
    alignments = summarize(
        _align_letters(_deduplicate(pairs, _PAIR_KEY)),
        _PAIR_KEY,
        links="sort_array(collect_list(struct(target_place, place, output)))",
    )
    examples = _explode_letters(alignments).selectExpr(
        "array_join(filter(links, link -> link.place = place).output, '') AS spelling",
        f"explode(array({listed(_context_expressions())})) AS context",
    )
    supported_rules = summarize(examples, ["context", "spelling"], n="count(*)").where(
        f"n >= {MIN_RULE_SUPPORT}"
    )
    return materialize(
        first_per_key(supported_rules, ["context"], ["n DESC", "spelling"]).drop("n")
    )


def transliterate(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rendering`, the transliteration of `source` into `target_lang`. Letters without a rule are unchanged."""
    text_key = [*LANGUAGE_COLUMNS, "source"]
    letters = _explode_letters(_deduplicate(df, text_key)).selectExpr(
        "*", "STRING(NULL) AS spelling"
    )
    rules = _with_join_hint(rules)
    for context in _context_expressions():
        with_context = letters.selectExpr(
            *text_key, "place", "spelling AS closer", f"{context} AS context"
        )
        letters = skew_join(with_context, rules, ["context"]).selectExpr(
            *text_key, "place", "coalesce(closer, spelling) AS spelling"
        )
    parts = "sort_array(collect_list(struct(place, coalesce(spelling, substr(source, place, 1)) AS letters))).letters"
    transliterations = summarize(
        letters, text_key, rendering=f"array_join({parts}, '')"
    )
    return skew_join(df, transliterations, text_key).selectExpr(
        *df.columns, "rendering"
    )
