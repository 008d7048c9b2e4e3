"""Use review verdicts on flags to refine the name model and fit thresholds per country and region."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placeloom import schemas
from placeloom.functions.sql import literal
from placeloom.models.name_vectors import NameEncoder
from placeloom.operators.relational import (
    Names,
    first_per_key,
    listed,
    skew_join,
    summarize,
)
from placeloom.plans.validation import anomalies
from placeloom.session import run_concurrently
from placeloom.storage import partitioned
from placeloom.storage.scratch import materialize

CONFIRMED = "confirmed"
FALSE_POSITIVE = "false_positive"
UNCLEAR = "unclear"
DEFAULT_THRESHOLD = 0.95
# Prior weight: with this many conclusive verdicts, a region's best threshold and its country's are weighted equally.
PRIOR_VERDICTS = 10

THRESHOLDS_SCHEMA = schemas.columns(
    country_code=schemas.TEXT,
    object_type=schemas.TEXT,
    basis=schemas.TEXT,
    state_osm_id=schemas.LONG,
    n_verdicts=schemas.LONG,
    threshold=schemas.DOUBLE,
)

_SCORE_BINS = 1000
_COUNTRY_KEYS = ["country_code", "object_type"]
_REGION_EXPR = "struct(state_osm_id) AS region"


@dataclass(frozen=True)
class ReviewedModel:
    """A name `encoder` and the `thresholds` above which its scores are flagged."""

    encoder: NameEncoder
    thresholds: DataFrame

    @classmethod
    def fit(
        cls, objects: DataFrame, peers: DataFrame, verdicts: DataFrame
    ) -> "ReviewedModel":
        """Fit the model on `verdicts` (internal_id, verdict), with `peers` from `anomalies.build_peer_name_pairs`.

        A region's threshold maximizes F1 on its verdicts and is smoothed towards its country's, weighted
        by verdict count. The country's is smoothed towards the default in the same way. Thresholds depend
        only on verdicts, not on how many objects they flag, so a mass edit is flagged in full.
        """
        votes = materialize(_compute_majority_votes(verdicts))
        examples = peers.join(
            votes.where("vote != 0").selectExpr("internal_id", "vote > 0 AS apart"),
            "internal_id",
        )
        encoder = NameEncoder.fit(anomalies.select_comparable_names(objects)).refined(
            examples
        )
        scored = _score_objects(objects, peers, encoder).join(
            votes, "internal_id", "left"
        )
        # Each bin holds the scores in (step / _SCORE_BINS, (step + 1) / _SCORE_BINS].
        histogram = materialize(
            summarize(
                scored.selectExpr(
                    "*",
                    _REGION_EXPR,
                    f"ceil(anomaly_score * {_SCORE_BINS}) - 1 AS step",
                ),
                [*_COUNTRY_KEYS, "region", "step"],
                hits="count_if(vote > 0)",
                misses="count_if(vote < 0)",
            )
        )
        defaults = (
            histogram.select(*_COUNTRY_KEYS)
            .distinct()
            .selectExpr("*", f"{literal(DEFAULT_THRESHOLD)} AS threshold")
        )
        national = materialize(
            _fit_smoothed_thresholds(histogram, _COUNTRY_KEYS, defaults)
        )
        regional = _fit_smoothed_thresholds(
            histogram, [*_COUNTRY_KEYS, "region"], national
        ).where("n_verdicts > 0")
        thresholds = national.selectExpr("*", "'country' AS basis").unionByName(
            regional.selectExpr("*", "'region' AS basis", "region.state_osm_id"),
            allowMissingColumns=True,
        )
        return cls(encoder, thresholds.select(*THRESHOLDS_SCHEMA.names))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewedModel":
        thresholds = partitioned.read(spark, f"{path}/thresholds", THRESHOLDS_SCHEMA)
        return cls(NameEncoder.load(spark, f"{path}/encoder"), thresholds)

    def save(self, path: str) -> "ReviewedModel":
        """Write the model to `path` and return the reloaded copy."""
        spark = self.thresholds.sparkSession
        run_concurrently(
            spark,
            [
                lambda: self.encoder.save(spark, f"{path}/encoder"),
                lambda: partitioned.write(self.thresholds, f"{path}/thresholds"),
            ],
        )
        return self.load(spark, path)

    def judge(self, objects: DataFrame, peers: DataFrame) -> DataFrame:
        """Return each object's `state_osm_id`, `anomaly_score`, `threshold` and whether it is `flagged`.

        `basis` indicates whether the region, country or default threshold was applied.
        """
        regional = self.thresholds.where("basis = 'region'").selectExpr(
            *_COUNTRY_KEYS, _REGION_EXPR, "threshold AS regional"
        )
        national = self.thresholds.where("basis = 'country'").selectExpr(
            *_COUNTRY_KEYS, "threshold AS national"
        )
        scored = _score_objects(objects, peers, self.encoder).selectExpr(
            "*", _REGION_EXPR
        )
        return skew_join(
            skew_join(scored, regional, [*_COUNTRY_KEYS, "region"]),
            national,
            _COUNTRY_KEYS,
        ).selectExpr(
            "internal_id",
            *_COUNTRY_KEYS,
            "state_osm_id",
            "anomaly_score",
            f"coalesce(regional, national, {literal(DEFAULT_THRESHOLD)}) AS threshold",
            "anomaly_score > threshold AS flagged",
            "nvl2(regional, 'region', nvl2(national, 'country', 'default')) AS basis",
        )


def build_regional_report(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Report flag counts and their agreement with `verdicts` per country, type and state."""
    return summarize(
        predictions.join(_compute_majority_votes(verdicts), "internal_id", "left"),
        [*_COUNTRY_KEYS, "state_osm_id", "threshold", "basis"],
        n_objects="count(*)",
        n_flagged="count_if(flagged)",
        n_confirmed="count_if(vote > 0)",
        n_confirmed_flagged="count_if(vote > 0 AND flagged)",
        n_false_positives="count_if(vote < 0)",
        n_false_positives_flagged="count_if(vote < 0 AND flagged)",
    )


def _compute_majority_votes(verdicts: DataFrame) -> DataFrame:
    """Return each object's majority vote: confirmed (1), false positive (-1) or neither (0)."""
    margin = (
        f"count_if(verdict = '{CONFIRMED}') - count_if(verdict = '{FALSE_POSITIVE}')"
    )
    return summarize(verdicts, ["internal_id"], vote=f"signum({margin})")


def _score_objects(
    objects: DataFrame, peers: DataFrame, encoder: NameEncoder
) -> DataFrame:
    """Run `anomalies.compute_anomaly_scores` and add `state_osm_id`, which a street inherits from its city."""
    city_key = ["city_osm_id", "country_code"]
    cities = (
        objects.where("object_type = 'city'")
        .drop("city_osm_id")
        .withColumnRenamed("osm_id", "city_osm_id")
    )
    states = summarize(cities, city_key, city_state="min_by(state_osm_id, internal_id)")
    regions = skew_join(
        objects.where(anomalies.IS_CITY_OR_STREET), states, city_key
    ).selectExpr(
        "internal_id",
        "IF(object_type = 'city', state_osm_id, city_state) AS state_osm_id",
    )
    return anomalies.compute_anomaly_scores(peers, encoder).join(regions, "internal_id")


def _fit_smoothed_thresholds(
    histogram: DataFrame, group_keys: Names, priors: DataFrame
) -> DataFrame:
    """Fit each group's best-F1 threshold and shrink it towards its prior, more strongly with fewer verdicts.

    False positives alone can only raise a threshold. Confirmed anomalies alone cannot lower one either,
    since they do not show how high valid names score. The support for a lower threshold is therefore
    limited to its true negatives, plus at most as many other verdicts.
    """
    bin_counts = summarize(
        histogram, [*group_keys, "step"], hits="sum(hits)", misses="sum(misses)"
    )
    partition_by = f"PARTITION BY {listed(group_keys)}"
    candidates = bin_counts.selectExpr(
        *group_keys,
        f"step / {_SCORE_BINS} AS cut",
        f"sum(hits) OVER ({partition_by} ORDER BY step DESC) AS caught",
        f"sum(misses) OVER ({partition_by} ORDER BY step DESC) AS false_alarms",
        f"sum(hits) OVER ({partition_by}) AS all_hits",
        f"sum(hits + misses) OVER ({partition_by}) AS n_verdicts",
    )
    best = first_per_key(
        candidates,
        group_keys,
        ["try_divide(caught, caught + false_alarms + all_hits) DESC", "cut DESC"],
    )
    empirical_threshold = (
        f"IF(all_hits > 0, cut, greatest(cut + 1 / {_SCORE_BINS}, threshold))"
    )
    support = f"IF({empirical_threshold} < threshold, least(n_verdicts, 2 * (n_verdicts - all_hits - false_alarms)), n_verdicts)"
    smoothed_threshold = f"threshold + ({empirical_threshold} - threshold) * {support} / ({support} + {PRIOR_VERDICTS})"
    return skew_join(
        best, priors.select(*_COUNTRY_KEYS, "threshold"), _COUNTRY_KEYS
    ).selectExpr(*group_keys, "n_verdicts", f"{smoothed_threshold} AS threshold")
