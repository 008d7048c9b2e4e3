"""Quality filtering with weak supervision, using only DataFrame functions.

Each rule votes for a document, votes against it, or abstains. Rule accuracies are learned from the
unlabeled corpus, and documents are filtered on the posterior probability of good quality. A rule
that often flags documents that pass all other rules is outvoted, while one that rarely does can
reject a document on its own. Rules abstain on languages and scripts they do not support.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    length,
    octet_length,
    size,
    split,
)

from placeloom.functions.sql import literal
from placeloom.llm.frames import row_key, exclude_rows
from placeloom.llm.label_model import ABSTAIN, NO, YES, LabelerAccuracy, LabelModel
from placeloom.llm.text import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    words,
)
from placeloom.storage.scratch import stage_table

WINDOW_WORDS = 5
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to in a is that it for on was with be as by are this at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un une du que est pour qui dans par sur au pas avec
    el y los del se las por con no para es al lo
""".split()
# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
    "Tibetan",
)


class QualityRule(NamedTuple):
    """A pair of SQL predicates on a document's metrics. The rule abstains if neither is true.

    Rules in the same `family` detect the same quality issue, so their negative votes are expected to correlate.
    """

    good: str
    bad: str
    family: str | None = None


RULES = {
    "symbols": QualityRule(
        "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words", "markup"
    ),
    "punctuation": QualityRule(
        "n_punctuation <= 0.08 * word_chars",
        "n_punctuation > IF(is_unspaced, 0.3, 0.12) * word_chars + 5",
        "markup",
    ),
    "letterless_words": QualityRule(
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words + 3",
        "markup",
    ),
    "shouting": QualityRule(
        "n_shouts <= 0.1 * n_words",
        "n_shouts > 0.4 * n_words AND NOT is_unspaced",
        "tone",
    ),
    "exclamations": QualityRule(
        "n_exclamations <= 0.05 * n_words", "n_exclamations > 0.3 * n_words", "tone"
    ),
    "word_length": QualityRule(
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words AND NOT is_unspaced",
        "word_salad",
    ),
    # Text without listed function words may be in another language, but any prose has punctuation or repeated words.
    "function_words": QualityRule(
        "n_function_words >= 2",
        "n_function_words < 2 AND n_words >= 50 AND n_punctuation = 0 AND n_distinct_words > 0.95 * n_words"
        " AND NOT is_unspaced",
        "word_salad",
    ),
    "vocabulary": QualityRule(
        "n_distinct_words > 3 * sqrt(n_words)",
        "n_distinct_words < 1.5 * sqrt(n_words) - 1",
        "loops",
    ),
    "stuttering": QualityRule(
        "n_stutters <= 0.05 * n_words", "n_stutters > 0.2 * n_words + 2", "loops"
    ),
    "repeated_lines": QualityRule(
        "n_dup_lines <= 0.1 * n_lines AND n_lines >= 3",
        "n_dup_lines > 0.3 * n_lines + 1",
        "loops",
    ),
    "repeated_passages": QualityRule(
        "n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.2 * n_words", "loops"
    ),
}

# Assume good documents pass nearly every rule, and each rule catches most of the bad documents its family targets.
ASSUMED_ACCURACY = LabelerAccuracy(on_yes=0.98, on_no=0.7)
ASSUMED_GOOD_SHARE = 0.8


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with its metrics. All metrics are computed per row, without a shuffle."""
    text = col("text")
    other_columns = [name for name in texts.columns if name != "text"]
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = _with_repeat_word_count(
        texts.withColumns({"words": words(text), "lines": lines})
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_stutters": expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
        "n_function_words": expr(
            f"size(array_intersect(words, array({', '.join(map(literal, FUNCTION_WORDS))})))"
        ),
        "n_letterless_words": size(
            F.filter("words", lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_punctuation": count_matches(
            text, rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}\p{{N}}]"
        ),
        "n_shouts": count_matches(text, r"\p{Lu}\p{Lu}+"),
        "n_exclamations": count_matches(text, "!"),
    }
    script_classes = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    is_unspaced = (
        (octet_length(text) > 2 * length(text)) & text.rlike(f"[{script_classes}]")
    ).alias("is_unspaced")
    return tokenized.select(
        *other_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
        is_unspaced,
    )


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by an n-gram that occurs more than once.

    Sorting a text's n-grams makes duplicates adjacent. They are sorted by hash first, unless all
    hashes are distinct, and only those with a shared hash are built as strings and sorted again.
    Each duplicate n-gram counts its words up to the start of the next, so overlaps are counted once.
    """

    def find_duplicate_starts(sorted_column: str) -> str:
        neighbours = (
            f"get({sorted_column}, i - 1).passage, get({sorted_column}, i + 1).passage"
        )
        return (
            f"filter({sorted_column}, (one, i) -> one.passage IN ({neighbours})).start"
        )

    ngram_words = ", ".join(
        f"words[start + {offset}]" for offset in range(WINDOW_WORDS)
    )
    start_words = f"slice(words, 1, greatest(size(words) - {WINDOW_WORDS - 1}, 0))"
    column_exprs = {
        "hashes": f"transform({start_words}, (word, start) -> xxhash64({ngram_words}))",
        "by_hash": """IF(size(array_distinct(hashes)) < size(hashes),
            sort_array(transform(hashes, (passage, start) -> struct(passage, start))), array())""",
        "by_text": f"""sort_array(
            transform({find_duplicate_starts("by_hash")}, start -> struct(concat_ws(' ', {ngram_words}) AS passage, start)))""",
        "starts": f"sort_array({find_duplicate_starts('by_text')})",
        "n_repeat_words": f"""aggregate(
            transform(starts, (start, i) -> least({WINDOW_WORDS}, get(starts, i + 1) - start)), 0L, (a, b) -> a + b)""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df


@dataclass(frozen=True)
class RuleVerdicts:
    """Quality rule results for a corpus, with the fitted `model` of rule accuracies.

    Null or empty texts have no words and fail the base check; long texts are not truncated. Each row
    is evaluated on its text regardless of its id, and duplicate rows are counted separately.
    The probability threshold is inclusive. Other columns have no effect, and empty input gives
    empty output.
    """

    model: LabelModel
    _docs: DataFrame
    _judged: DataFrame
    _id_column: str
    _text_column: str

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        rules: Mapping[str, QualityRule] = RULES,
        min_probability: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "RuleVerdicts":
        """Compute metrics for all documents in one scan, and fit rule accuracies on all resulting votes."""
        texts = docs.select(
            row_key(id_column, text_column).alias("key"),
            text_or_empty(text_column).alias("text"),
        )
        vote_exprs = (
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {fail_expr} THEN {NO} WHEN {pass_expr} THEN {YES} ELSE {ABSTAIN} END"
            for pass_expr, fail_expr, _ in rules.values()
        )
        votes = stage_table(compute_text_metrics(texts), "text-measures").selectExpr(
            "*", f"array({', '.join(vote_exprs)}) AS votes"
        )
        families = [
            [name for name in rules if rules[name].family == family]
            for family in sorted({rule.family for rule in rules.values()} - {None})
        ]
        model = LabelModel.fit(
            votes, list(rules), ASSUMED_ACCURACY, ASSUMED_GOOD_SHARE, families
        )
        rule_names = ", ".join(map(literal, rules))
        scored = votes.withColumn(
            "quality_probability", model.probability("votes")
        ).selectExpr(
            "* EXCEPT (votes)",
            f"array_join(filter(array({rule_names}), (rule, i) -> votes[i] = {NO}), ',') AS against",
            f"{BASE_FAILURE_CONDITION} AS base_failed",
            f"NOT base_failed AND quality_probability >= {literal(min_probability)} AS kept",
        )
        return cls(model, docs, scored, id_column, text_column)

    def report(self) -> DataFrame:
        """Return each row's id, metrics, `quality_probability`, failed rules (`against`), `base_failed` and `kept`.

        Documents that are too short or too repetitive are flagged as `base_failed` and always rejected.
        """
        return self._judged.select(
            col("key.id").alias(self._id_column), *self._judged.drop("key").columns
        )

    def kept(self) -> DataFrame:
        """Return the documents that pass the quality filter, with all their columns."""
        return exclude_rows(
            self._docs,
            self._judged.where("NOT kept"),
            self._id_column,
            self._text_column,
        )
