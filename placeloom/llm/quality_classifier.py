"""Document quality scoring with hierarchical empirical Bayes over hosts and paths.

A text classifier gives each document a likelihood ratio. Its prior is the mean quality of the other
documents on its path, shrunk towards the mean for the rest of its host, which is in turn shrunk
towards the corpus mean. Shrinkage at each level is estimated from the between-group variance. An
ambiguous text therefore falls back on its site when the site has enough data, and on the corpus otherwise.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    expr,
    lit,
    nullif,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from placeloom.functions.arrays import nest, run_start_mask, vectorized
from placeloom.functions.sql import literal
from placeloom.llm.frames import size_aware_join
from placeloom.llm.kernels.batches import (
    splitmix64,
    text_bytes,
    iter_text_slices,
    hash_words,
)
from placeloom.llm.logistic import fit_logistic, logit, sigmoid_column
from placeloom.llm.text import host_labels, path_segments, text_or_empty
from placeloom.operators.relational import Names, first_per_key, summarize
from placeloom.schemas import DOUBLE
from placeloom.storage.scratch import stage_table

MAX_EXAMPLES = 10_000
WORD_BUCKETS = 256

# Bounds on prior strength: the number of documents a group needs to be weighted equally with its parent.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clamp site priors this far from 0 and 1, so strong text evidence can always override them.
MIN_EXCEPTION_RATE = 0.01

_N_FEATURES = 256 + WORD_BUCKETS + 5
_L2_PENALTY = 0.1


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text: square roots of byte and hashed word frequencies, repetition and length."""
    n_texts, (byte_values, offsets), (word_hashes, text_indices) = (
        len(texts),
        text_bytes(texts),
        hash_words(texts),
    )
    n_words = np.bincount(text_indices, minlength=n_texts)

    def compute_sqrt_frequencies(
        row_indices: np.ndarray, values: np.ndarray, n_values: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_indices * n_values + values, minlength=n_texts * n_values
        ).reshape(n_texts, n_values)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_duplicate_ratio(
        hashes: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(row_indices << 40 | (hashes >> 24).astype(np.int64))
        return np.bincount(
            keys[~run_start_mask(keys)] >> 40, minlength=n_texts
        ) / np.maximum(n_words, 1)

    same_text_mask = text_indices[2:] == text_indices[:-2]
    trigram_hashes = (
        splitmix64(splitmix64(word_hashes[:-2]) ^ word_hashes[1:-1]) ^ word_hashes[2:]
    )
    return np.column_stack(
        [
            compute_sqrt_frequencies(
                np.repeat(np.arange(n_texts), np.diff(offsets)), byte_values, 256
            ),
            compute_sqrt_frequencies(
                text_indices,
                (word_hashes % WORD_BUCKETS).astype(np.int64),
                WORD_BUCKETS,
            ),
            compute_duplicate_ratio(word_hashes, text_indices),
            compute_duplicate_ratio(
                trigram_hashes[same_text_mask], text_indices[2:][same_text_mask]
            ),
            np.log1p(n_words) / 10,
            1 / np.sqrt(1 + n_words),
            np.ones(n_texts),
        ]
    ).astype(np.float32)


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """Logistic regression on `extract_text_features`, with the positive class rate of its training data."""

    weights: np.ndarray
    good_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> "TextClassifier":
        """Train on a hash-based sample of at most `max_examples` documents labeled 1 (good) or 0 (bad).

        Null labels and ids are dropped. Multiple labels for an id are averaged, and texts are
        deduplicated by id. With no training examples, the classifier returns zero evidence for every text.
        """
        texts = docs.select(
            col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        valid_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("double").alias("label")
        ).dropna()
        matched_labels = summarize(valid_labels, ["id"], label="avg(label)").join(
            texts.select("id").distinct(), "id"
        )
        sample = broadcast(
            matched_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
        )
        examples = first_per_key(texts.join(sample, "id"), ["id"], ["xxhash64(text)"])
        table = (
            examples.select("id", "label", _features("text").alias("features"))
            .toArrow()
            .sort_by("id")
        )
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        targets = table["label"].to_numpy()
        return cls(
            fit_logistic(features, targets, _L2_PENALTY),
            float(targets.sum() + 1) / (len(targets) + 2),
        )

    def evidence(self, text_column: str = "text") -> Column:
        """Return the log-likelihood ratio of good to bad quality, corrected for the training class balance."""
        return _log_odds(text_or_empty(text_column), classifier=self) - logit(
            self.good_share
        )


@vectorized(ArrayType(FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [extract_text_features(batch) for batch in iter_text_slices(texts)]
    )
    return nest(features.ravel(), np.full(len(texts), _N_FEATURES))


@vectorized(DOUBLE)
def _log_odds(texts: pa.Array, classifier: TextClassifier) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                extract_text_features(batch) @ classifier.weights
                for batch in iter_text_slices(texts)
            ]
        )
    )


def extract_host_and_path(
    url_column: str = "url", path_depth: int = 1
) -> tuple[Column, Column]:
    """Return a URL's host (null if missing) and the first `path_depth` segments of its path."""
    url = col(url_column)
    host = nullif(array_join(host_labels(url), "."), lit(""))
    return host, array_join(F.slice(path_segments(url), 1, path_depth), "/")


def score_quality(
    docs: DataFrame,
    evidence: Column,
    host: Column,
    path: Column,
    good_share: float = 0.5,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
) -> DataFrame:
    """Score each document by combining its text evidence with a prior from its host and path.

    Returns each row's id, `host`, `path`, `text_probability`, the posteriors `host_quality` and
    `path_quality`, `prior`, `quality_probability` and `kept`.

    `evidence` is a log-likelihood ratio, such as `TextClassifier.evidence`; null is treated as zero.
    Together with `good_share`, it gives the text-only probability. Priors are leave-one-out to avoid
    double-counting evidence. If the host is null, `host_quality`, `path_quality` and `prior` fall back
    to the corpus quality. A null path is treated as the root. Every row is scored and counted
    regardless of its id, including duplicates. `min_probability` is inclusive. Other columns are
    ignored, and empty input gives empty output. Sites use map-side aggregation, so hot keys add no cost.
    """
    scored = docs.select(
        col(id_column),
        host.cast("string"),
        path.cast("string"),
        evidence.cast("double"),
    )
    scored = scored.toDF("id", "host", "path", "evidence").fillna(
        {"path": "", "evidence": 0.0}
    )
    text_probability = sigmoid_column(col("evidence") + logit(good_share))
    scored = stage_table(scored, "evidence").withColumn(
        "text_probability", text_probability
    )
    path_stats = summarize(
        scored,
        ["host", "path"],
        n="count(*)",
        good="sum(text_probability)",
        squares="sum(pow(text_probability, 2))",
    )
    path_stats = stage_table(path_stats, "paths")
    corpus_mean, sharpness = map(literal, _estimate_corpus_moments(path_stats))
    path_stats = path_stats.where("host IS NOT NULL")
    host_stats = stage_table(
        summarize(
            path_stats, ["host"], n="sum(n)", good="sum(good)", squares="sum(squares)"
        ),
        "hosts",
    )
    host_strength = _estimate_prior_strength(host_stats, [])
    path_strength = _estimate_prior_strength(path_stats, ["host"])

    def shrink_mean(total: str, n: str, prior_mean: str, strength: float) -> str:
        return f"(greatest({total}, 0) + {literal(strength)} * {prior_mean}) / ({n} + {literal(strength)})"

    def calibrate_mean(mean: str) -> str:
        rate = f"{corpus_mean} + ({mean} - {corpus_mean}) / {sharpness}"
        return f"least(greatest(coalesce({rate}, {corpus_mean}), {literal(MIN_EXCEPTION_RATE)}), {literal(1 - MIN_EXCEPTION_RATE)})"

    site_stats = size_aware_join(
        path_stats,
        host_stats.selectExpr("host", "n AS host_n", "good AS host_good"),
        ["host"],
    ).selectExpr(
        "host",
        "path",
        "n",
        "good",
        f"{shrink_mean('host_good', 'host_n', corpus_mean, host_strength)} AS host_mean",
        f"{shrink_mean('host_good - good', 'host_n - n', corpus_mean, host_strength)} AS elsewhere",
    )
    docs_with_priors = size_aware_join(
        scored, stage_table(site_stats, "sites"), ["host", "path"]
    ).selectExpr(
        "*",
        f"{calibrate_mean('host_mean')} AS host_quality",
        f"{calibrate_mean(shrink_mean('good', 'n', 'elsewhere', path_strength))} AS path_quality",
        f"{calibrate_mean(shrink_mean('good - text_probability', 'n - 1', 'elsewhere', path_strength))} AS prior",
    )
    posterior = sigmoid_column(expr("evidence + ln(prior / (1 - prior))"))
    return docs_with_priors.select(
        col("id").alias(id_column),
        "host",
        "path",
        "text_probability",
        "host_quality",
        "path_quality",
        "prior",
        posterior.alias("quality_probability"),
        (posterior >= min_probability).alias("kept"),
    )


def _estimate_corpus_moments(path_stats: DataFrame) -> tuple[float, float]:
    """Estimate the fraction of good documents and the classifier's sharpness.

    Sharpness is 1 if all predictions are fully confident, and lower otherwise. Uncertain predictions
    attenuate the differences between sites by exactly this factor.
    """
    n, sum_probabilities, sum_squares = (
        total or 0
        for total in path_stats.selectExpr(
            "sum(n)", "sum(good)", "sum(squares)"
        ).first()
    )
    # Laplace smoothing: one pseudo-observation per class keeps both estimates above 0.
    mean = (sum_probabilities + 1) / (n + 2)
    return mean, ((sum_squares + 1) / (n + 2) - mean**2) / (mean * (1 - mean))


def _estimate_prior_strength(group_stats: DataFrame, parent_keys: Names) -> float:
    """Estimate the ratio of within-group to between-group variance under a parent, by the method of moments.

    The ratio is the effective sample size of the parent's mean. Groups are pooled if their differences
    are explained by sampling noise, or if there is too little data to estimate them.
    """
    parent_stats = summarize(
        group_stats,
        parent_keys,
        n_groups="count(*)",
        n_documents="sum(n)",
        within="sum(squares - good * good / n)",
        between="sum(good * good / n) - pow(sum(good), 2) / sum(n)",
        leverage="sum(n) - sum(pow(n, 2)) / sum(n)",
    )
    within_variance = "try_divide(sum(within), sum(n_documents - n_groups))"
    between_variance = f"try_divide(sum(between) - sum(n_groups - 1) * {within_variance}, sum(leverage))"
    within_variance, between_variance = parent_stats.selectExpr(
        within_variance, between_variance
    ).first()
    if between_variance is None or between_variance <= 1e-12:
        return MAX_STRENGTH
    return min(max(within_variance / between_variance, MIN_STRENGTH), MAX_STRENGTH)
