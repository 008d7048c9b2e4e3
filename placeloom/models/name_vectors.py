"""Encode names as unit vectors of frequency-weighted character n-grams.

N-grams are hashed into a fixed number of buckets, so the model is half a megabyte regardless of
data size. Names are shuffled as strings and only vectorized inside a task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except
from pyspark.sql.types import ArrayType

from placeloom.functions.arrays import nest, vectorized
from placeloom.operators.relational import summarize
from placeloom.schemas import DOUBLE, LONG

NUM_BUCKETS = 1 << 16
DIMENSIONS = 256
MAX_NGRAM_LENGTH = 3
# Maximum change feedback can make to an n-gram's log weight, and the label count needed to reach half of it.
FEEDBACK_STRENGTH = 1.0
FEEDBACK_INERTIA = 20.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_ngrams(names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram in `names`."""
    lowered = pc.utf8_lower(names).fill_null("")
    code_points = np.frombuffer(
        "".join(lowered.to_pylist()).encode("utf-32-le"), dtype="<u4"
    ).astype(np.uint64)
    row = np.repeat(np.arange(len(names)), pc.utf8_length(lowered).to_numpy())
    hashes = np.zeros(len(code_points), dtype=np.uint64)
    rows = []
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        last_code_points = code_points[offset:]
        hashes = (hashes[: len(last_code_points)] ^ last_code_points) * _HASH_MULTIPLIER
        within_name = row[: len(last_code_points)] == row[offset:]
        rows.append(row[offset:][within_name])
        buckets.append(((hashes[within_name] >> 40) % NUM_BUCKETS).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


@vectorized(ArrayType(LONG))
def _distinct_buckets(names: pa.Array) -> pa.Array:
    row, bucket = _hash_ngrams(names)
    row, bucket = np.divmod(np.unique(row * NUM_BUCKETS + bucket), NUM_BUCKETS)
    return nest(bucket, np.bincount(row, minlength=len(names)))


def _aggregate_per_bucket(df: DataFrame, **aggregations: str) -> list[np.ndarray]:
    """Return one array per aggregation, indexed by bucket, with the aggregate over all rows appended."""
    exploded = df.selectExpr(
        "*", f"explode(array_append(buckets, {NUM_BUCKETS}L)) AS bucket"
    )
    totals = summarize(exploded, ["bucket"], **aggregations).toArrow()
    return [
        np.bincount(
            totals["bucket"].to_numpy(), totals[name].to_numpy(), NUM_BUCKETS + 1
        )
        for name in aggregations
    ]


@dataclass(frozen=True, eq=False)
class NameEncoder:
    """Feature-hashing encoder with one weight per bucket. To use another model, subclass and override `encode`."""

    weights: np.ndarray

    @classmethod
    def fit(cls, names: DataFrame) -> "NameEncoder":
        """Weight n-grams by their document frequency over the distinct values of `name`.

        Common n-grams show that a name is similar to its peers, while rare ones seldom match a peer
        and mostly add noise. So, unlike IDF, the weight increases slowly with frequency.
        """
        (counts,) = _aggregate_per_bucket(
            names.select("name")
            .distinct()
            .select(_distinct_buckets("name").alias("buckets")),
            n="count(*)",
        )
        return cls(np.sqrt(np.log(2 + counts[:-1])))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameEncoder":
        return cls(
            spark.read.parquet(path).toArrow().sort_by("bucket")["weight"].to_numpy()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        table = pa.table({"bucket": np.arange(NUM_BUCKETS), "weight": self.weights})
        spark.createDataFrame(table).write.parquet(path, "overwrite")

    def encode(self, names: pa.Array) -> np.ndarray:
        """Return one L2-normalized row per name, or a zero vector for an empty name."""
        row, bucket = _hash_ngrams(names)
        signed_weights = np.where(bucket & DIMENSIONS, -1, 1) * self.weights[bucket]
        flat_index = row * DIMENSIONS + bucket % DIMENSIONS
        vectors = np.bincount(
            flat_index, signed_weights, len(names) * DIMENSIONS
        ).reshape(-1, DIMENSIONS)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    def similarity(self, left_col: str, right_col: str) -> Column:
        """Return the cosine similarity between the names in two columns."""

        @vectorized(DOUBLE)
        def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(
                np.clip((self.encode(a) * self.encode(b)).sum(axis=1), -1, 1)
            )

        return cosine(left_col, right_col)

    def refined(self, pairs: DataFrame) -> "NameEncoder":
        """Return a new encoder after a contrastive update from (`name`, `peer_name`) pairs labeled by `apart`.

        N-grams that distinguish true anomalies from their peers gain weight; those that only
        distinguish normal names lose weight. Both classes are balanced to the same total weight.
        """
        distinguishing_buckets = array_except(
            _distinct_buckets("name"), _distinct_buckets("peer_name")
        )
        anomaly_counts, normal_counts = _aggregate_per_bucket(
            pairs.select("apart", distinguishing_buckets.alias("buckets")),
            odd="count_if(apart)",
            harmless="count_if(NOT apart)",
        )
        mean_class_size = (anomaly_counts[-1] + normal_counts[-1]) / 2
        positive, negative = (
            counts[:-1] * mean_class_size / max(counts[-1], 1)
            for counts in (anomaly_counts, normal_counts)
        )
        return NameEncoder(
            self.weights
            * np.exp(
                FEEDBACK_STRENGTH
                * (positive - negative)
                / (positive + negative + FEEDBACK_INERTIA)
            )
        )
