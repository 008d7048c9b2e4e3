"""Detect license names and notices by diagonal voting, using only DataFrame functions.

1. Each word k-gram in a document is joined by hash to its occurrences in the templates.
2. Each hit votes for its *diagonal*: its document position minus its template position. An exact
   copy puts all its votes on one diagonal.
3. Inserting or deleting a word shifts the votes to an adjacent diagonal, so diagonals are merged
   around each *peak*, a local maximum of the vote count.
4. Each merged span is verified: it must contain enough of the template's words, in order.

Document text is read once and never shuffled. Only the hits and one row of counts per document are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from placeloom.llm.frames import size_aware_join
from placeloom.llm.license_texts import TEMPLATES, LicenseTemplate
from placeloom.llm.text import ascii_lower, text_or_empty
from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import listed, summarize
from placeloom.storage.scratch import stage_table

# Runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATE_COLUMNS = ["template", "label", "min_similarity", "template_words", "k"]


@dataclass(frozen=True)
class LicenseScanner:
    """Matches documents against `templates` using k-grams of `gram_words` words, or the whole template if shorter.

    Fuzzy matching tolerates up to `max_drift` consecutive inserted or deleted words.
    Pass a catalog of full license texts as a DataFrame, e.g. from `read_templates`. Use longer
    k-grams in that case, since ordinary prose shares many short ones with license text.
    """

    templates: Sequence[LicenseTemplate] | DataFrame = TEMPLATES
    gram_words: int = 3
    max_drift: int = 6

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_words`, `matches`, sorted distinct `labels` and highest similarity as `score`.

        Each match has a `start` word offset, an exclusive `end`, a `template` id, a `label` and a
        `similarity`: the number of words shared by span and template, divided by the longer length.
        Matches are sorted by those fields, and matches of different templates may overlap.

        Matching ignores ASCII case and punctuation. Texts are never truncated. Null or empty text
        has no words, no matches and score 0. Rows are processed independently, even if their ids are
        null or duplicated. Other columns are ignored, and empty input produces empty output.
        """
        hits = stage_table(self._hits(docs, id_column, text_column), "license-hits")
        matches = summarize(
            self._verified(self._spans(self._bands(hits.where("is_hit")))),
            ["row"],
            matches="sort_array(collect_list(struct(start, end, template, label, similarity)))",
        )
        doc_matches = (
            hits.where("is_first")
            .select("row", "id", "n_words")
            .join(matches, "row", "left")
        )
        return doc_matches.withColumn(
            "matches", expr("coalesce(matches, array())")
        ).select(
            col("id").alias(id_column),
            "n_words",
            "matches",
            expr("sort_array(array_distinct(matches.label)) AS labels"),
            expr("coalesce(array_max(matches.similarity), 0D) AS score"),
        )

    def _template_grams(self, spark: SparkSession) -> DataFrame:
        """Return every template k-gram with its word offset as `place`. `is_leading` flags one row per hash."""
        templates = (
            self.templates
            if isinstance(self.templates, DataFrame)
            else create_template_table(spark, self.templates)
        )
        tokenized = templates.select(
            "template",
            "label",
            "min_similarity",
            _extract_words(col("text")).alias("words"),
        )
        grams = (
            tokenized.selectExpr(
                "*",
                "size(words) AS template_words",
                f"least(size(words), {self.gram_words}) AS k",
            )
            .selectExpr("*", "posexplode(words) AS (place, word)")
            .where("place + k <= template_words")
        )
        hashes = listed(_hash("place", k) for k in range(1, self.gram_words + 1))
        hashed = grams.selectExpr(
            *_TEMPLATE_COLUMNS,
            "place",
            "slice(words, place + 1, k) AS spelled",
            f"array({hashes})[k - 1] AS gram",
        )
        is_leading_expr = "row_number() OVER (PARTITION BY gram ORDER BY template, place) = 1 AS is_leading"
        return stage_table(
            hashed.selectExpr("*", is_leading_expr).hint("rebalance"), "license-grams"
        )

    def _hits(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return the k-grams that exactly match a template k-gram, and one row per document flagged `is_first`."""
        template_grams = self._template_grams(docs.sparkSession)
        gram_sizes = sorted(
            {self.gram_words, *template_grams.agg(collect_set("k")).first()[0]}
        )
        tokenized = docs.select(
            monotonically_increasing_id().alias("row"),
            col(id_column).alias("id"),
            _extract_words(text_or_empty(text_column)).alias("words"),
        )
        doc_grams = tokenized.selectExpr(
            "*", "posexplode_outer(words) AS (position, word)"
        ).selectExpr(
            "row",
            "id",
            "BIGINT(size(words)) AS n_words",
            "position",
            *(
                f"get(words, position + {i}) AS word_{i}"
                for i in range(self.gram_words)
            ),
            f"posexplode(array({listed(_hash('position', k) for k in gram_sizes)})) AS (nth_size, gram)",
        )
        words_match = " AND ".join(
            f"(k <= {i} OR word_{i} = get(spelled, {i}))"
            for i in range(self.gram_words)
        )
        return (
            size_aware_join(doc_grams, template_grams, ["gram"])
            .selectExpr(
                "row",
                "id",
                "n_words",
                "position",
                "place",
                *_TEMPLATE_COLUMNS,
                f"k IS NOT NULL AND {words_match} AS is_hit",
                "coalesce(position, 0) + nth_size = 0 AND coalesce(is_leading, true) AS is_first",
            )
            .where("is_hit OR is_first")
        )

    def _bands(self, hits: DataFrame) -> DataFrame:
        """Aggregate `votes` and `hits` per diagonal, and assign nearby diagonals to the same `band`.

        A diagonal needs at least two votes, unless its template has only one k-gram. Drift is capped
        well below the template length so that consecutive copies are not merged.
        """
        diagonals = summarize(
            hits.selectExpr("*", "position - place AS diagonal"),
            ["row", *_TEMPLATE_COLUMNS, "diagonal"],
            votes="count(*)",
            hits="collect_list(struct(place, position))",
        ).where("votes >= least(2, template_words - k + 1)")
        window = "OVER (PARTITION BY row, template ORDER BY diagonal)"
        max_gap = (
            f"IF(min_similarity < 1, least({self.max_drift}, template_words DIV 3), 0)"
        )
        with_gap_flags = diagonals.selectExpr(
            "*", f"diagonal - lag(diagonal) {window} > {max_gap} AS is_apart"
        )
        return with_gap_flags.selectExpr("*", f"count_if(is_apart) {window} AS band")

    def _spans(self, diagonals: DataFrame) -> DataFrame:
        """For each peak in a band, collect the top-voted hit per template position into `hits`, in template order.

        Text that repeats a template fragment can produce an arbitrarily wide band. Each peak is
        therefore limited to the diagonals a sufficiently similar copy could drift to, and a span
        never has more hits than its template has k-grams.
        """
        tolerance = "greatest(least(try_divide(template_words, min_similarity) - template_words, template_words - 1), 1)"
        band_partition = "PARTITION BY row, template, band"
        peak_expr = "IF(strength = strongest, diagonal, NULL)"
        peak_window = f"{band_partition} ORDER BY diagonal / leeway RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"
        scored = diagonals.selectExpr(
            "*", f"{tolerance} AS leeway", "struct(votes, -diagonal) AS strength"
        )
        with_nearest_peaks = scored.selectExpr(
            "*", f"max(strength) OVER ({peak_window}) AS strongest"
        ).selectExpr(
            "*",
            f"max({peak_expr}) OVER ({band_partition} ORDER BY diagonal) AS below",
            f"min({peak_expr}) OVER ({band_partition} ORDER BY diagonal DESC) AS above",
        )
        peak_hits = with_nearest_peaks.selectExpr(
            "*",
            "IF(above - diagonal < diagonal - below, above, coalesce(below, above)) AS peak",
            "inline(hits)",
        ).where("abs(diagonal - peak) <= leeway")
        span_keys = ["row", *_TEMPLATE_COLUMNS, "peak"]
        best_hits = summarize(
            peak_hits, [*span_keys, "place"], position="max_by(position, strength)"
        )
        return summarize(
            best_hits,
            span_keys,
            hits="sort_array(collect_list(struct(place, position)))",
        )

    def _verified(self, spans: DataFrame) -> DataFrame:
        """Keep the spans that meet `min_similarity`.

        Shared words are counted by chaining the hits that advance in both the document and the template.
        """
        n_new_words = (
            "least(k, hit.place + k - chain.place, hit.position + k - chain.end)"
        )
        chained = spans.selectExpr(
            "*",
            f"""inline(array(aggregate(
            hits,
            named_struct('n_common', 0, 'place', 0, 'end', 0),
            (chain, hit) -> IF(
                {n_new_words} > 0,
                named_struct('n_common', chain.n_common + {n_new_words}, 'place', hit.place + k, 'end', hit.position + k),
                chain
            )
        )))""",
        )
        return chained.selectExpr(
            "row",
            "template",
            "label",
            "min_similarity",
            "BIGINT(hits[0].position) AS start",
            "BIGINT(end) AS end",
            "n_common / greatest(template_words, end - hits[0].position) AS similarity",
        ).where("similarity >= min_similarity")


def create_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Create a DataFrame with columns `template` (a zero-based id), `label`, `min_similarity` and `text`."""
    entries = array(
        *(
            struct(lit(template_id), lit(label), lit(float(min_similarity)), lit(text))
            for template_id, (label, text, min_similarity) in enumerate(templates)
        )
    )
    typed_entries = entries.cast(
        "ARRAY<STRUCT<template: INT, label: STRING, min_similarity: DOUBLE, text: STRING>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_entries))


def read_templates(
    spark: SparkSession, directory: str, min_similarity: float = 0.8
) -> DataFrame:
    """Read each `<label>.txt` in `directory` into the `create_template_table` schema, with ids in label order.

    A file with no words never matches.
    """
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt").select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("label"),
        lit(float(min_similarity)).alias("min_similarity"),
        col("value").alias("text"),
    )
    return with_row_number(files, [], ["label"]).selectExpr(
        "INT(position - 1) AS template", *files.columns
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)


def _hash(start: str, k: int) -> str:
    """Return SQL that hashes the k `words` beginning at `start`, extending the hash of the first k - 1."""
    return f"xxhash64({listed(f'get(words, {start} + {i})' for i in range(k))})"
