"""Validation of the translated names in `name:XX` tags."""

import logging

from pyspark.sql import DataFrame

from placeloom.functions.sql import literal, one_of
from placeloom.functions.text import divergence
from placeloom.models import transliteration
from placeloom.models.language import MIN_TEXT_LENGTH, LanguageDetector
from placeloom.models.open_set import OpenSetDetector
from placeloom.operators.relational import skew_join, summarize
from placeloom.plans.validation.flags import FlagTable
from placeloom.storage.scratch import materialize

log = logging.getLogger(__name__)

Detector = LanguageDetector | OpenSetDetector

# The languages (ISO 639-1) whose name tags are checked.
CHECKED_LANGUAGES = (
    "af",
    "sq",
    "ar",
    "hy",
    "az",
    "eu",
    "be",
    "bn",
    "bs",
    "bg",
    "ca",
    "zh",
    "hr",
    "cs",
    "da",
    "nl",
    "en",
    "et",
    "fi",
    "fr",
    "gl",
    "ka",
    "de",
    "el",
    "gu",
    "he",
    "hi",
    "hu",
    "is",
    "id",
    "ga",
    "it",
    "ja",
    "kn",
    "kk",
    "ko",
    "lv",
    "lt",
    "mk",
    "ms",
    "ml",
    "mt",
    "mr",
    "mn",
    "no",
    "fa",
    "pl",
    "pt",
    "ro",
    "ru",
    "sr",
    "sk",
    "sl",
    "es",
    "sw",
    "sv",
    "ta",
    "te",
    "th",
    "tr",
    "uk",
    "ur",
    "vi",
)
MIN_CONFIDENCE = 0.7
# Bounds on the outlier fence: the fraction of a transliteration that may differ before it is flagged.
LOWEST_FENCE, HIGHEST_FENCE = 0.5, 0.9
# Prior weight: with this many examples, a language pair's fence and the global fence are weighted equally.
PRIOR_EXAMPLES = 10

# Matches a language code with optional script or region, but not keys such as name:left or name:etymology.
_LANGUAGE_KEY_PATTERN = r"\Aname:[a-z]{2,3}([-_][A-Za-z0-9]+)*\z"


def extract_translated_names(objects: DataFrame) -> DataFrame:
    """Extract the translated city and state names that are long enough for language detection."""
    tags = objects.where("object_type IN ('city', 'state')").selectExpr(
        "internal_id", "country_code", "explode(tags)"
    )
    is_checked_language = one_of("key", [f"name:{code}" for code in CHECKED_LANGUAGES])
    return tags.where(
        f"{is_checked_language} AND length(value) >= {MIN_TEXT_LENGTH}"
    ).selectExpr(
        "internal_id",
        "key AS tag_key",
        "country_code",
        "substring_index(key, ':', -1) AS lang",
        r"replace(value, '\n', ' ') AS tag_value",
    )


def classify_name_languages(objects: DataFrame, detector: Detector) -> DataFrame:
    """Detect the language of each translated name and add an `outcome`: unknown, match, mismatch or unsure."""
    outcome = f"""CASE WHEN detected IS NULL THEN 'unknown' WHEN detected = lang THEN 'match'
        WHEN confidence >= {literal(MIN_CONFIDENCE)} THEN 'mismatch' ELSE 'unsure' END"""
    return detector.detect(extract_translated_names(objects), "tag_value").selectExpr(
        "*", f"{outcome} AS outcome"
    )


def flag_wrong_languages(
    objects: DataFrame, detector: Detector, flags: FlagTable
) -> DataFrame:
    """Append and return findings for translated names that are confidently detected as another language."""
    return flag_mismatches(classify_name_languages(objects, detector), detector, flags)


def flag_mismatches(
    classified: DataFrame, detector: Detector, flags: FlagTable
) -> DataFrame:
    """Like `flag_wrong_languages`, but for names that the detector has already classified."""
    findings = materialize(
        classified.where("outcome = 'mismatch'").selectExpr(
            "internal_id",
            "tag_key AS old_value",
            "country_code",
            "'name_lang_mismatch' AS flag_type",
            "format_string('%s (%.2f)', detected, confidence) AS new_value",
            "detected",
            "confidence",
            f"'{detector.name}' AS source",
        )
    )
    flags.append(findings)
    is_trained_language = one_of(
        "old_value", [f"name:{code}" for code in detector.priors]
    )
    totals = summarize(
        findings,
        ["country_code"],
        n="count(*)",
        n_unlearned=f"count_if(NOT {is_trained_language})",
    ).collect()
    counts = {row.country_code: row.n for row in sorted(totals)}
    log.info(
        "language flags per country: %s; in total: %d", counts, sum(counts.values())
    )
    if n_unlearned := sum(row.n_unlearned for row in totals):
        log.warning(
            "%d of these flags are on languages that the detector has not learned",
            n_unlearned,
        )
    return findings


def compare_translations(objects: DataFrame) -> DataFrame:
    """Transliterate each city's names into one of its other languages and compare them with that language's tag.

    All non-empty names in any language are included, and the target is English where available.
    The expected divergence depends on the language pair, so a name is `flagged` when it exceeds
    its pair's upper outlier `fence`. The fewer `n_examples` a pair has, the more its fence is
    smoothed towards the global fence.
    """
    tags = objects.where("object_type = 'city'").selectExpr(
        "internal_id", "country_code", "explode(tags)"
    )
    names = tags.where(
        f"value != '' AND key RLIKE {literal(_LANGUAGE_KEY_PATTERN)}"
    ).selectExpr(
        "*",
        "substring_index(key, ':', -1) AS lang",
        r"replace(value, '\n', ' ') AS tag_value",
    )
    per_city = summarize(
        names,
        ["internal_id", "country_code"],
        names="sort_array(collect_list(struct(lang != 'en', lang, lower(tag_value) AS text)))",
    )
    pairs = materialize(
        per_city.selectExpr(
            "*", "explode(slice(names, 2, size(names))) AS other"
        ).selectExpr(
            "internal_id",
            "country_code",
            "other.lang AS source_lang",
            "other.text AS source",
            "names[0].lang AS target_lang",
            "names[0].text AS target",
        )
    )
    transliterated = transliteration.transliterate(
        pairs, transliteration.learn_rules(pairs)
    )
    # Many names keep their spelling across languages, so the original may match better than the transliteration.
    min_divergence = (
        f"least({divergence('rendering', 'target')}, {divergence('source', 'target')})"
    )
    scored = materialize(
        transliterated.selectExpr("*", f"{min_divergence} AS divergence")
    )
    upper_fence = "2 * percentile(divergence, 0.75D) - percentile(divergence, 0.25D)"
    clamped_fence = f"greatest(least({upper_fence}, {literal(HIGHEST_FENCE)}), {literal(LOWEST_FENCE)})"
    global_fence = literal(scored.selectExpr(clamped_fence).first()[0])
    smoothed_fence = f"round((count(*) * {clamped_fence} + {PRIOR_EXAMPLES} * {global_fence}) / (count(*) + {PRIOR_EXAMPLES}), 9)"
    fences = summarize(
        scored,
        transliteration.LANGUAGE_COLUMNS,
        n_examples="count(*)",
        fence=smoothed_fence,
    )
    return skew_join(scored, fences, transliteration.LANGUAGE_COLUMNS).selectExpr(
        *scored.columns, "n_examples", "fence", "divergence > fence AS flagged"
    )
