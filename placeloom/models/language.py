"""Language detection for short names: naive Bayes over character n-grams.

Training is a single aggregation and inference is a join against the resulting table, so neither
the training data nor the model has to fit on one machine.
"""

import json
import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeloom.functions.sql import literal
from placeloom.operators.relational import skew_join, summarize
from placeloom.storage.files import Files
from placeloom.storage.scratch import materialize

log = logging.getLogger(__name__)

# Shorter texts carry too little signal to identify their language.
MIN_TEXT_LENGTH = 5
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.5
# Overlapping n-grams are correlated, so log likelihoods are divided by this to avoid overconfidence.
TEMPERATURE = 5.0


def build_labeled_examples(articles: DataFrame) -> DataFrame:
    """Return distinct (`title`, `lang`) pairs, flagging a deterministic 20% of titles as `held_out`."""
    pairs = (
        articles.where(f"length(title) >= {MIN_TEXT_LENGTH}")
        .select("title", "lang")
        .distinct()
    )
    return pairs.selectExpr("*", "pmod(xxhash64(title), 5) = 0 AS held_out")


def _explode_ngrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col` into one row per `gram`, after padding it with start and end markers."""
    return (
        df.selectExpr(
            "*",
            f"concat('^', lower({text_col}), '$') AS _padded",
            f"explode(sequence(1, {MAX_NGRAM_LENGTH})) AS _n",
        )
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(_padded) - _n + 1, 1))) AS _at"
        )
        .selectExpr(*df.columns, "substr(_padded, _at, _n) AS gram")
    )


@dataclass(frozen=True)
class LanguageDetector:
    """Naive Bayes model with a log prior per language and a table of per-language n-gram log likelihoods."""

    priors: dict[str, float]
    grams: DataFrame

    name = "ngram_bayes"

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> "LanguageDetector":
        """Train a model to predict `lang` from `title` and save it to `path`."""
        ngrams = _explode_ngrams(examples.select("title", "lang"), "title")
        counts = materialize(
            summarize(
                summarize(ngrams, ["gram", "lang"], n="count(*)"),
                ["gram"],
                counts="map_from_entries(collect_list(struct(lang, n)))",
            )
        )
        # Every example has a start marker, so counting '^' counts examples. Each n-gram adds to the
        # vocabulary size only once, under its first language.
        per_language = summarize(
            counts.selectExpr("gram", "posexplode(counts) AS (nth, lang, n)"),
            ["lang"],
            n_grams="sum(n)",
            n_examples="sum(IF(gram = '^', n, 0))",
            n_distinct="count_if(nth = 0)",
        )
        totals = sorted(per_language.collect())
        if not totals:
            log.warning(
                "there are no examples to learn languages from, so none will be detected"
            )
            return cls({}, counts)
        smoothing_mass = SMOOTHING * sum(row.n_distinct for row in totals)
        likelihoods = ", ".join(
            f"ln((coalesce(counts[{literal(row.lang)}], 0) + {literal(SMOOTHING)}) / {literal(row.n_grams + smoothing_mass)})"
            for row in totals
        )
        files = Files(examples.sparkSession, path)
        files.write_text(f"{path}/priors.json")
        counts.selectExpr("gram", f"array({likelihoods}) AS likelihoods").write.parquet(
            f"{path}/grams", "overwrite"
        )
        files.write_text(
            f"{path}/priors.json",
            json.dumps({row.lang: math.log(row.n_examples) for row in totals}),
        )
        return cls.load(examples.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageDetector | None":
        """Load the model from `path`, or return None if it is missing or only partially written."""
        priors = Files(spark, path).read_text(f"{path}/priors.json")
        if not priors:
            return None
        return cls(
            json.loads(priors),
            spark.read.schema("gram STRING, likelihoods ARRAY<DOUBLE>").parquet(
                f"{path}/grams"
            ),
        )

    def detect(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the `detected` language of `text_col` and a `confidence` between 0 and 1."""
        if not self.priors:
            return df.selectExpr(
                "*", "CAST(NULL AS STRING) AS detected", "0D AS confidence"
            )
        return skew_join(df, self.answers(df, text_col), [text_col]).selectExpr(
            *df.columns, "detected", "confidence"
        )

    def answers(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return `detected`, `confidence` and goodness-of-fit statistics for each distinct text.

        `n_grams` counts all n-grams, `n_unseen` counts the out-of-vocabulary ones, and
        `log_likelihood` scores the remainder under the detected language.
        """
        ngram_likelihoods = skew_join(
            _explode_ngrams(df.select(text_col).dropna().distinct(), text_col),
            self.grams,
            ["gram"],
        )
        sum_exprs = ", ".join(f"sum(likelihoods[{i}])" for i in range(len(self.priors)))
        score_exprs = ", ".join(
            f"{literal(prior)} + sums[{i}] / {literal(TEMPERATURE)}"
            for i, prior in enumerate(self.priors.values())
        )
        summed = summarize(
            ngram_likelihoods,
            [text_col],
            sums=f"array({sum_exprs})",
            n_grams="count(*)",
            n_unseen="count_if(likelihoods IS NULL)",
        )
        scored = summed.selectExpr(
            "*",
            f"array({score_exprs}) AS scores",
            "array_max(scores) AS best",
            "INT(array_position(scores, best)) AS nth",
        )
        return scored.selectExpr(
            text_col,
            f"element_at(array({', '.join(map(literal, self.priors))}), nth) AS detected",
            "round(1 / aggregate(scores, 0D, (odds, score) -> odds + exp(score - best)), 9) AS confidence",
            "n_grams",
            "n_unseen",
            "element_at(sums, nth) AS log_likelihood",
        )


def load_or_train(path: str, articles: DataFrame) -> LanguageDetector:
    """Load the detector from `path`, or train one on all article titles if none is saved."""
    return LanguageDetector.load(articles.sparkSession, path) or LanguageDetector.train(
        build_labeled_examples(articles), path
    )
