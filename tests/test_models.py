"""Tests for model-based validation using held-out accuracy and injected anomalies. Injected names are synthetic."""

import math
import random
from collections import Counter
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest

from placeloom import schemas
from placeloom.models import autoencoder
from placeloom.models.language import LanguageDetector
from placeloom.models.name_vectors import NameEncoder
from placeloom.models.open_set import OpenSetDetector
from placeloom.plans.validation import anomalies, feedback, languages, queries
from placeloom.plans.validation.flags import FlagTable
from placeloom.sources.tables import read_table
from placeloom.storage.scratch import materialize
from tests.brute.objects import Objects
from tests.brute.rows import group_rows, table, where
from tests.compare import assert_same_rows, collect_rows
from tests.worlds import create_dataframe, write_tables

CYRILLIC = str.maketrans("abdeiklmnorstu", "абдеиклмнорсту")
INJECTED_ANOMALY_IDS = range(0, 300, 12)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write cities with similar names and consistent translations, except for the injected anomalies."""
    rng = random.Random(1)

    def generate_name():
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(3)
        ) + rng.choice(("stadt", "bad"))

    def make_city(city_id):
        name = generate_name()
        is_anomaly = city_id in INJECTED_ANOMALY_IDS
        return {
            "internal_id": city_id,
            "osm_id": city_id,
            "country_code": "CH",
            "object_type": "city",
            "state_osm_id": city_id // 280,
            "name": (
                "".join(rng.choices("жщюяфц", k=9))
                if is_anomaly
                else None if city_id == 1 else "" if city_id == 2 else name
            ),
            "tags": {
                "name:en": name,
                "name:ru": (generate_name()[::-1] if is_anomaly else name).translate(
                    CYRILLIC
                ),
            },
            "lon": rng.uniform(8, 9),
            "lat": rng.uniform(47, 48),
        }

    cities = [make_city(city_id) for city_id in range(300)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        {"dump_objects": cities, "store_objects": cities},
    )


def assert_top_percent_flagged(rows, score_column, *group_columns):
    for members in group_rows(rows, *group_columns).values():
        ranked = sorted(
            members, key=lambda row: (-row[score_column], row["internal_id"])
        )
        assert [row["flagged"] for row in ranked] == [
            rank < math.ceil(len(ranked) / 100) for rank in range(len(ranked))
        ]


def test_detector_is_accurate_on_held_out_titles_and_is_reused(
    spark, sample_dir, tmp_path, monkeypatch
):
    predictions = collect_rows(
        queries.train_language_detector(spark, sample_dir, str(tmp_path))
    )
    examples = {
        (row["title"], row["lang"])
        for row in table(sample_dir, "wiki_articles")
        if len(row["title"]) >= 5
    }
    held_out = where(predictions, held_out=True)
    assert sorted((row["title"], row["lang"]) for row in predictions) == sorted(
        examples
    )
    assert 0.15 < len(held_out) / len(predictions) < 0.25
    assert fmean(row["detected"] == row["lang"] for row in held_out) > 0.85

    monkeypatch.delattr(LanguageDetector, "train")
    candidates = queries.name_language_candidates(spark, sample_dir).where(
        "country_code IN ('CH', 'GB')"
    )
    detected = collect_rows(
        LanguageDetector.load(spark, str(tmp_path / "language_detector")).detect(
            candidates, "tag_value"
        )
    )
    expected = [
        row
        | {
            "old_value": row["tag_key"],
            "flag_type": "name_lang_mismatch",
            "new_value": "{detected} ({confidence:.2f})".format(**row),
        }
        for row in detected
        if row["confidence"] >= 0.7 and row["detected"] != row["lang"]
    ]
    assert 0 < len(expected) < len(detected) / 4
    assert_same_rows(
        queries.validate_name_languages(spark, sample_dir, str(tmp_path), ["ch", "Gb"]),
        expected,
    )
    assert FlagTable(spark, str(tmp_path / "flags")).read().where(
        f"source = '{LanguageDetector.name}'"
    ).count() == len(expected)


def test_outlier_scores_are_mean_cosine_distances_and_higher_for_foreign_names(
    spark, planted_dir
):
    scored = collect_rows(queries.name_embedding_outliers(spark, planted_dir))
    encoder = NameEncoder.fit(
        anomalies.select_comparable_names(
            read_table(spark, planted_dir, "dump_objects")
        )
    )
    names = [row["name"] for row in table(planted_dir, "dump_objects")]
    vectors = encoder.encode(pa.array(names))
    peers = group_rows(Objects(planted_dir).nearest_peer_objects, "internal_id")
    assert len(scored) == len(names) - 1
    for row in scored:
        named_peer_ids = [
            peer["peer_internal_id"]
            for peer in peers[row["internal_id"]]
            if names[peer["peer_internal_id"]] is not None
        ]
        assert (row["n_peers"], row["anomaly_score"]) == pytest.approx(
            (
                len(named_peer_ids),
                1
                - (vectors[named_peer_ids] * vectors[row["internal_id"]])
                .sum(axis=1)
                .mean(),
            )
        )
    injected_scores, normal_scores = (
        [
            row["anomaly_score"]
            for row in scored
            if (row["internal_id"] in INJECTED_ANOMALY_IDS) == is_injected
        ]
        for is_injected in (True, False)
    )
    assert fmean(injected_scores) > fmean(normal_scores) + 0.1
    assert_top_percent_flagged(scored, "anomaly_score", "country_code", "object_type")


def test_neighbours_predict_typical_names_better_than_foreign_names(spark, planted_dir):
    rows = collect_rows(queries.regional_graph_anomalies(spark, planted_dir))
    anomaly_ids = {row["internal_id"] for row in where(rows, is_anomaly=True)} - {2}
    assert anomaly_ids <= set(INJECTED_ANOMALY_IDS) and len(anomaly_ids) > 0.8 * len(
        INJECTED_ANOMALY_IDS
    )


def test_detects_anomaly_among_three_centres_and_keeps_null_name_row(
    spark, planted_dir
):
    objects = read_table(spark, planted_dir, "dump_objects").where(
        "internal_id % 12 != 0 OR internal_id = 12"
    )
    encoder = NameEncoder.fit(anomalies.select_comparable_names(objects))
    result = anomalies.detect_regional_anomalies(
        objects.where("internal_id IN (1, 12, 13)"), objects, encoder
    )
    assert sorted(
        result.selectExpr(
            "internal_id", "prediction_error IS NULL", "is_anomaly"
        ).collect()
    ) == [(1, True, False), (12, False, True), (13, False, False)]


def test_translation_check_covers_short_names_and_rare_languages(spark, planted_dir):
    cases = [
        ({"name:en": "Bern", "name:ru": "Владивосток"}, True),
        ({"name:en": "Dortmund", "name:ru": "ЖЖЖ"}, True),
        ({"name:en": "Dortmund", "name:fr": "Zzzzzzzzzz"}, True),
        (
            {
                "name:en": "Ulm",
                "name:ru": "Улм",
                "name:etymology": "a marsh",
                "name:it": "",
            },
            False,
        ),
        ({"name:gsw": "Basel", "name:sr-Latn": "Bazel"}, False),
    ]
    cities = [
        {
            "internal_id": 1000 + i,
            "country_code": "CH",
            "object_type": "city",
            "tags": tags,
        }
        for i, (tags, _) in enumerate(cases)
    ]
    objects = read_table(spark, planted_dir, "store_objects").union(
        create_dataframe(spark, cities, schemas.OBJECT_CORE)
    )
    result = (
        languages.compare_translations(objects)
        .where("internal_id >= 1000")
        .orderBy("internal_id")
    )
    assert [row.flagged for row in result.collect()] == [
        should_flag for _, should_flag in cases
    ]


def test_learns_translations_and_flags_unrelated_names(spark, planted_dir):
    rows = collect_rows(queries.translation_consistency(spark, planted_dir))
    assert {row["internal_id"] for row in where(rows, flagged=True)} == set(
        INJECTED_ANOMALY_IDS
    )
    assert (
        fmean(row["rendering"] == row["target"] for row in where(rows, flagged=False))
        > 0.9
    )


def test_feedback_improves_name_model_and_thresholds_generalize_to_unseen_names(
    spark, planted_dir, tmp_path
):
    objects = read_table(spark, planted_dir, "dump_objects")
    path = str(tmp_path / "model")
    labels = [
        (
            city_id,
            (
                feedback.CONFIRMED
                if city_id in INJECTED_ANOMALY_IDS
                else feedback.FALSE_POSITIVE
            ),
        )
        for city_id in range(3, 150)
    ]
    verdicts = spark.createDataFrame(
        [*labels, (290, feedback.UNCLEAR)], ["internal_id", "verdict"]
    )
    peers = materialize(anomalies.build_peer_name_pairs(objects))
    fitted = feedback.ReviewedModel.fit(objects, peers, verdicts)
    model = fitted.save(path)
    assert np.array_equal(model.encoder.weights, fitted.encoder.weights)

    scored = materialize(model.judge(objects, peers))
    report = collect_rows(feedback.build_regional_report(scored, verdicts))
    reviewed, unreviewed = sorted(report, key=lambda row: row["state_osm_id"])
    assert (reviewed["basis"], unreviewed["basis"], reviewed["n_confirmed"]) == (
        "region",
        "country",
        12,
    )
    assert (
        reviewed["n_confirmed_flagged"] >= 9
        and reviewed["n_false_positives_flagged"] <= 3
    )
    flagged_unseen_ids = {
        row["internal_id"]
        for row in collect_rows(scored.where("flagged AND internal_id >= 150"))
    }
    assert (
        len(flagged_unseen_ids & set(INJECTED_ANOMALY_IDS)) >= 8
        and len(flagged_unseen_ids - set(INJECTED_ANOMALY_IDS)) <= 3
    )

    vandalized = pa.array(["kalemubad жщю"])
    clean = pa.array(["tarosibad"])
    encoders = (
        NameEncoder.fit(anomalies.select_comparable_names(objects)),
        model.encoder,
    )
    similarity_before, similarity_after = (
        (encoder.encode(vandalized) * encoder.encode(clean)).sum()
        for encoder in encoders
    )
    assert similarity_after < similarity_before
    rescored = queries.name_embedding_outliers(spark, planted_dir, model_dir=path)
    assert_same_rows(
        rescored.select("internal_id", "anomaly_score"), collect_rows(scored)
    )


def test_confirmed_verdicts_alone_do_not_lower_threshold(spark, planted_dir):
    objects = read_table(spark, planted_dir, "dump_objects")
    verdicts = spark.range(3, 60).selectExpr(
        "id AS internal_id", f"'{feedback.CONFIRMED}' AS verdict"
    )
    model = feedback.ReviewedModel.fit(
        objects, materialize(anomalies.build_peer_name_pairs(objects)), verdicts
    )
    assert {row.threshold for row in model.thresholds.collect()} == {
        feedback.DEFAULT_THRESHOLD
    }


@pytest.mark.parametrize("withheld", ["uk", "es"])
def test_withheld_language_is_classified_as_unknown(
    spark, sample_dir, tmp_path, withheld
):
    rows = collect_rows(
        queries.detect_unknown_languages(spark, sample_dir, str(tmp_path), [withheld])
    )
    detector = OpenSetDetector.load(spark, str(tmp_path / "open_set_detector"))
    assert (
        fmean(row["outcome"] == "unknown" for row in where(rows, lang=withheld)) > 0.85
    )
    assert (
        fmean(
            row["outcome"] == "match"
            for row in where(rows, lang=tuple(detector.priors))
        )
        > 0.85
    )
    assert (
        where(rows, detected=None)
        == where(rows, confidence=None)
        == where(rows, outcome="unknown")
    )
    flags = (
        FlagTable(spark, str(tmp_path / "flags"))
        .read()
        .selectExpr("internal_id", "old_value AS tag_key")
    )
    assert_same_rows(flags, where(rows, outcome="mismatch"))
    unknown_names = spark.createDataFrame(
        [("Θεσσαλονίκη",), ("東京都千代田区",), ("თბილისი",), ("",), (None,)], ["name"]
    )
    assert (
        withheld not in detector.priors
        and detector.detect(unknown_names, "name").where("detected IS NULL").count()
        == 5
    )


def test_detector_without_training_titles_returns_unknown(spark, empty_dir, tmp_path):
    detector = OpenSetDetector.train(
        read_table(spark, empty_dir, "wiki_articles"), str(tmp_path)
    )
    assert detector.detect(
        spark.sql("SELECT 'Lindenau' AS name"), "name"
    ).collect() == [("Lindenau", None, None)]


def test_flags_every_row_of_mass_edit(spark, planted_dir):
    # Simulate vandalism by blanking the name of every city without a verdict.
    cities = read_table(spark, planted_dir, "dump_objects").where("internal_id < 170")
    objects = cities.selectExpr(
        "* EXCEPT (name)", "IF(internal_id < 150, name, '') AS name"
    )
    labels = [
        (
            city_id,
            (
                feedback.CONFIRMED
                if city_id in INJECTED_ANOMALY_IDS
                else feedback.FALSE_POSITIVE
            ),
        )
        for city_id in range(150)
    ]
    verdicts = spark.createDataFrame(labels, ["internal_id", "verdict"])
    peers = materialize(anomalies.build_peer_name_pairs(objects))
    scored = feedback.ReviewedModel.fit(objects, peers, verdicts).judge(objects, peers)
    assert {
        row["internal_id"]
        for row in collect_rows(anomalies.build_outlier_findings(scored))
    } >= set(range(150, 170))


def test_reconstruction_error_increases_with_distance_and_unseen_formats(spark):
    def make_features(n, number_format_expr, distance_expr):
        return spark.range(n).selectExpr(
            "id",
            "'CH' AS country_code",
            f"{number_format_expr} AS number_format",
            f"{distance_expr} AS street_distance_m",
            "10 + id % 7 AS street_name_length",
            "id % 5 AS n_neighbours",
        )

    model = materialize(
        autoencoder.fit(
            make_features(500, "IF(id % 4 = 0, '9a', '9')", "20D + id % 90")
        )
    )
    unseen = make_features(
        141, "IF(id = 140, 'a-9', '9')", "IF(id = 140, 50D, 50 * pow(100, id / 35))"
    ).where("id % 35 = 0")
    *errors_by_distance, unseen_format_error = (
        row.reconstruction_error
        for row in autoencoder.with_reconstruction_error(unseen, model)
        .orderBy("id")
        .collect()
    )
    assert (
        errors_by_distance == sorted(set(errors_by_distance))
        and unseen_format_error > 10 * errors_by_distance[0]
    )


def test_rare_number_formats_have_higher_reconstruction_error(
    spark, data_dir, tmp_path
):
    features = group_rows(Objects(data_dir).address_format_features, "internal_id")
    rows = [
        features[row["internal_id"]][0] | row
        for row in collect_rows(
            queries.address_format_anomalies(spark, data_dir, str(tmp_path))
        )
    ]
    assert len(rows) == len(features) and all(
        0 <= row["reconstruction_error"] < math.inf for row in rows
    )
    assert_top_percent_flagged(rows, "reconstruction_error", "country_code")
    for code, houses in group_rows(rows, "country_code").items():
        assert (tmp_path / "address_models" / f"country_code={code}").is_dir()
        format_counts = Counter(house["number_format"] for house in houses)
        rare_format_errors, common_format_errors = (
            [
                h["reconstruction_error"]
                for h in houses
                if (100 * format_counts[h["number_format"]] < len(houses)) == is_rare
            ]
            for is_rare in (True, False)
        )
        assert median(common_format_errors) < 0.1 and min(
            rare_format_errors, default=1
        ) > median(common_format_errors)
        houses_by_features = group_rows(
            houses,
            "number_format",
            "street_distance_m",
            "street_name_length",
            "n_neighbours",
        )
        assert all(
            len(group_rows(group, "reconstruction_error")) == 1
            for group in houses_by_features.values()
        )
