"""Validation queries over the final objects and external sources in a data directory.

Queries that write output take an `out_dir`, which defaults to a new directory in shared scratch space.
Flags are appended to `<out_dir>/flags`, so reusing an `out_dir` collects all findings in one table.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries
from placeloom.models import autoencoder, language
from placeloom.models.language import LanguageDetector
from placeloom.models.name_vectors import NameEncoder
from placeloom.models.open_set import OpenSetDetector
from placeloom.operators.numbering import flag_top_percent
from placeloom.operators.relational import summarize
from placeloom.plans.validation import (
    anomalies,
    integrity,
    languages,
    names,
    phase,
    review,
)
from placeloom.plans.validation.feedback import ReviewedModel
from placeloom.plans.validation.flags import FlagTable
from placeloom.session import run_concurrently
from placeloom.sources.tables import read_table
from placeloom.storage import partitioned
from placeloom.storage.scratch import materialize, new_output_path

log = logging.getLogger(__name__)


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_output_path(spark, "validation")


def _flags(spark: SparkSession, out_dir: str | None) -> FlagTable:
    return FlagTable(spark, f"{_folder(spark, out_dir)}/flags")


def _read_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_objects")


def _load_flagged_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    table_names = ("store_objects", "dump_objects", "wiki_articles", "gazetteer")
    return review.find_flagged_objects(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _load_flagged_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _load_flagged_objects(spark, data_dir).where(anomalies.IS_CITY_OR_STREET)
    return materialize(
        flagged.selectExpr(
            "internal_id", "country_code", "object_type", "name", "lon", "lat"
        )
    )


def check_dump_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key, not-null and referential integrity violations in the dumps."""
    return integrity.find_violations(_read_dumps(spark, data_dir))


def name_change_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag names that a reload changes, deletes or adds as possible vandalism."""
    changes = materialize(
        names.detect_reload_changes(
            read_table(spark, data_dir, "store_objects"), _read_dumps(spark, data_dir)
        )
    )
    _flags(spark, out_dir).append(changes)
    return changes.drop("source")


def name_rule_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each named object as fine, suspect or rejected using rule-based checks."""
    return names.apply_rules(_read_dumps(spark, data_dir)).selectExpr(
        "internal_id",
        "country_code",
        "object_type",
        "validation_status",
        "validation_score",
    )


def wiki_name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose name diverges from their wiki article title."""
    return names.wiki_mismatches(
        _read_dumps(spark, data_dir), read_table(spark, data_dir, "wiki_articles")
    ).selectExpr(
        "internal_id",
        "old_value",
        "country_code",
        "source",
        "flag_type",
        "new_value",
        "divergence",
    )


def nearest_gazetteer_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each city to its nearest gazetteer place within 10 km."""
    cities = _read_dumps(spark, data_dir).where("object_type = 'city'")
    nearest_places = names.find_nearest_places(
        cities, read_table(spark, data_dir, "gazetteer")
    )
    return cities.select("internal_id", "country_code").join(
        nearest_places.select("internal_id", "place_id", "place_name", "distance_m"),
        "internal_id",
        "left",
    )


def gazetteer_name_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities whose name diverges from that of the nearest gazetteer place."""
    return names.gazetteer_mismatches(
        _read_dumps(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    ).selectExpr(
        "internal_id",
        "country_code",
        "place_id",
        "source",
        "flag_type",
        "old_value",
        "new_value",
        "divergence",
    )


def validate_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, skip: bool = False
) -> DataFrame:
    """Run the validation phase and return each written object with its status and flag counts."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("dump_objects", "wiki_articles", "gazetteer")
    )
    objects, flags = phase.validate(*sources, _folder(spark, out_dir), skip)
    flag_counts = summarize(
        flags,
        ["internal_id"],
        wiki=f"count_if(source = '{names.WIKI_SOURCE}')",
        gazetteer=f"count_if(source = '{names.GAZETTEER_SOURCE}')",
    )
    return objects.join(flag_counts, "internal_id", "left").selectExpr(
        "internal_id",
        "country_code",
        "object_type",
        "validation_status",
        "validation_score",
        "coalesce(wiki, 0) AS n_wiki_flags",
        "coalesce(gazetteer, 0) AS n_gazetteer_flags",
    )


def review_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each country's review queue of flagged objects, ranked by descending importance."""
    return partitioned.save(
        review.build_review_queue(_load_flagged_objects(spark, data_dir)),
        f"{_folder(spark, out_dir)}/review_queue",
    )


def name_language_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translated city and state names used as input to language detection."""
    return languages.extract_translated_names(
        read_table(spark, data_dir, "store_objects")
    )


def train_language_detector(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a language detector on 80% of the article titles, save it, and return predictions for all titles."""
    examples = language.build_labeled_examples(
        read_table(spark, data_dir, "wiki_articles")
    )
    detector = LanguageDetector.train(
        examples.where("NOT held_out"), f"{_folder(spark, out_dir)}/language_detector"
    )
    predictions = materialize(detector.detect(examples, "title"))
    log.info(
        "held-out accuracy: %s",
        predictions.where("held_out")
        .selectExpr("avg(CAST(detected = lang AS INT))")
        .first()[0],
    )
    return predictions


def validate_name_languages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: countries.CountryCodes | None = None,
) -> DataFrame:
    """Flag translated names in the wrong language, loading the detector from `out_dir` or training a new one."""
    out_dir = _folder(spark, out_dir)
    detector = language.load_or_train(
        f"{out_dir}/language_detector", read_table(spark, data_dir, "wiki_articles")
    )
    objects = countries.only(read_table(spark, data_dir, "store_objects"), codes)
    return languages.flag_wrong_languages(
        objects, detector, _flags(spark, out_dir)
    ).drop("source")


def detect_unknown_languages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_languages: Collection[str] = ("uk",),
) -> DataFrame:
    """Classify all translated names with a detector trained without `held_out_languages`, and flag mismatches.

    Names in an unrecognized language are labeled unknown and are not flagged.
    """
    out_dir = _folder(spark, out_dir)
    articles, objects = (
        read_table(spark, data_dir, name) for name in ("wiki_articles", "store_objects")
    )
    detector = OpenSetDetector.train(
        articles, f"{out_dir}/open_set_detector", held_out_languages
    )
    predictions = materialize(
        languages.classify_name_languages(objects, detector).drop("tag_value")
    )
    languages.flag_mismatches(predictions, detector, _flags(spark, out_dir))
    return predictions


def translation_consistency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each city's names across languages and flag inconsistent translations."""
    comparisons = languages.compare_translations(
        read_table(spark, data_dir, "store_objects")
    )
    _flags(spark, out_dir).append(
        comparisons.where("flagged").selectExpr(
            "internal_id",
            "country_code",
            "'transliteration' AS source",
            "'name_translation_mismatch' AS flag_type",
            "concat('name:', source_lang) AS old_value",
            "concat('name:', target_lang) AS new_value",
        )
    )
    return comparisons


def nearest_peer_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest peers of each city and street."""
    return anomalies.find_nearest_peers(_read_dumps(spark, data_dir))


def name_embedding_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each city and street name by its dissimilarity to peer names, and flag the top 1% as outliers.

    Uses the encoder of the `ReviewedModel` in `model_dir` if given; otherwise fits one on these names.
    """
    objects = _read_dumps(spark, data_dir)

    def load_or_fit_encoder() -> NameEncoder:
        if model_dir:
            return ReviewedModel.load(spark, model_dir).encoder
        return NameEncoder.fit(anomalies.select_comparable_names(objects))

    scored = anomalies.detect_name_outliers(
        *run_concurrently(
            spark,
            [lambda: anomalies.build_peer_name_pairs(objects), load_or_fit_encoder],
        )
    )
    _flags(spark, out_dir).append(anomalies.build_outlier_findings(scored))
    return scored


def spatial_neighbour_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the neighbour edges of flagged cities and streets, and return neighbourhood statistics for each."""
    centres = _load_flagged_centres(spark, data_dir)
    edges = partitioned.save(
        anomalies.neighbour_edges(centres, _read_dumps(spark, data_dir)),
        f"{_folder(spark, out_dir)}/neighbour_edges",
    )
    neighbour_stats = summarize(
        edges,
        ["internal_id"],
        n="count(*)",
        n_centres="count_if(to_centre)",
        mean_distance_m="avg(distance_m)",
    )
    return centres.join(neighbour_stats, "internal_id", "left").selectExpr(
        "internal_id",
        "object_type",
        "coalesce(n, 0) AS n_neighbours",
        "coalesce(n_centres, 0) AS n_flagged_neighbours",
        "mean_distance_m",
    )


def regional_graph_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the name embedding of each flagged city and street from its neighbours; large errors are anomalies."""
    objects = _read_dumps(spark, data_dir)
    centres, encoder = run_concurrently(
        spark,
        [
            lambda: _load_flagged_centres(spark, data_dir),
            lambda: NameEncoder.fit(anomalies.select_comparable_names(objects)),
        ],
    )
    return anomalies.detect_regional_anomalies(centres, objects, encoder)


def address_format_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's house number format, distance to its street, street name length and neighbour count."""
    return anomalies.build_address_features(_read_dumps(spark, data_dir))


def address_format_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an autoencoder per country, and flag the top 1% of its buildings by reconstruction error."""
    features = materialize(address_format_features(spark, data_dir))
    models = partitioned.save(
        autoencoder.fit(features), f"{_folder(spark, out_dir)}/address_models"
    )
    errors = autoencoder.with_reconstruction_error(features, models).select(
        "internal_id", "country_code", "reconstruction_error"
    )
    return flag_top_percent(
        materialize(errors), ["country_code"], "reconstruction_error", "internal_id"
    )
