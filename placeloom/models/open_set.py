"""Open-set language detection, which rejects texts in languages the model was not trained on.

A closed-set classifier assigns all probability to its training languages, so it can confidently
misclassify Ukrainian as Russian. However, such a text is much less likely under the Russian model
than real Russian texts are. Its `surprise` is the mean negative log likelihood of its n-grams in
the top-scoring language. Held-out titles determine a surprise threshold per language, and texts
above it are treated as unknown. This is split conformal calibration: it needs no examples of
unknown languages and gives distribution-free coverage of each known language at a chosen level.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from placeloom.functions.sql import case_lookup, literal, one_of
from placeloom.models.language import LanguageDetector, build_labeled_examples
from placeloom.operators.relational import skew_join, summarize
from placeloom.storage.files import Files
from placeloom.storage.scratch import materialize

# Target fraction of texts in each training language that are accepted as known.
TARGET_COVERAGE = 0.93
# Languages with fewer titles use all of them for training. Those with fewer calibration titles use the pooled threshold.
MIN_TEXTS = 20


@dataclass(frozen=True)
class OpenSetDetector:
    """Wraps a `closed` detector with per-language `unseen` n-gram log likelihoods and surprise thresholds (`limits`)."""

    closed: LanguageDetector
    unseen: dict[str, float]
    limits: dict[str, float]

    name = "open_set_ngram_bayes"

    @classmethod
    def train(
        cls,
        articles: DataFrame,
        path: str,
        excluded_languages: Collection[str] = (),
        coverage: float = TARGET_COVERAGE,
    ) -> "OpenSetDetector":
        """Train on 80% of the titles, calibrate on the rest, and save the model to `path`.

        `excluded_languages` are left out of both steps. No threshold applies if the calibration set is empty.
        """
        files = Files(articles.sparkSession, path)
        files.write_text(f"{path}/calibration.json")
        examples = build_labeled_examples(
            articles.where(f"NOT {one_of('lang', excluded_languages)}")
        )
        with_counts = skew_join(
            examples, summarize(examples, ["lang"], n="count(*)"), ["lang"]
        )
        examples = materialize(
            with_counts.selectExpr(
                "title", "lang", f"held_out AND n >= {MIN_TEXTS} AS held_out"
            )
        )
        detector = LanguageDetector.train(examples.where("NOT held_out"), path)
        if not detector.priors:
            return cls(detector, {}, {})
        min_likelihoods = detector.grams.selectExpr(
            *(f"min(likelihoods[{i}])" for i in range(len(detector.priors)))
        ).first()
        uncalibrated = cls(detector, dict(zip(detector.priors, min_likelihoods)), {})

        # Labels are noisy, so calibrate only on titles whose detected language matches their label.
        held_out = examples.where("held_out")
        calibration_set = skew_join(
            held_out, uncalibrated._answers(held_out, "title"), ["title"]
        ).where("detected = lang")
        # Rounding bounds the exact percentile's state to a few thousand values, regardless of the number of titles.
        threshold_expr = (
            f"percentile(round(surprise, 3), {literal(coverage)}) AS highest"
        )
        percentiles = {
            row.lang: row.highest
            for row in calibration_set.rollup("lang")
            .agg(expr(threshold_expr), expr("count(*) AS n"))
            .collect()
            if row.lang is None or row.n >= MIN_TEXTS
        }
        thresholds = {
            lang: percentiles.get(lang, percentiles.get(None))
            for lang in detector.priors
        }
        files.write_text(
            f"{path}/calibration.json",
            json.dumps({"unseen": uncalibrated.unseen, "limits": thresholds}),
        )
        return cls.load(articles.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OpenSetDetector | None":
        """Load the model from `path`, or return None if it is missing or only partially written."""
        calibration = Files(spark, path).read_text(f"{path}/calibration.json")
        return (
            cls(LanguageDetector.load(spark, path), **json.loads(calibration))
            if calibration
            else None
        )

    @property
    def priors(self) -> dict[str, float]:
        return self.closed.priors

    def detect(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the `detected` language of `text_col` and its `confidence`. Both are null for unknown languages."""
        if not self.priors:
            return df.selectExpr(
                "*", "STRING(NULL) AS detected", "DOUBLE(NULL) AS confidence"
            )
        accepted = self._answers(df, text_col).where(
            f"coalesce(surprise <= {case_lookup('detected', self.limits)}, true)"
        )
        return skew_join(df, accepted, [text_col]).selectExpr(
            *df.columns, "detected", "confidence"
        )

    def _answers(self, df: DataFrame, text_col: str) -> DataFrame:
        total_log_likelihood = (
            f"log_likelihood + n_unseen * {case_lookup('detected', self.unseen)}"
        )
        return self.closed.answers(df, text_col).selectExpr(
            "*", f"round(-({total_log_likelihood}) / n_grams, 9) AS surprise"
        )
