"""Supported country codes and the expected language of each country's place names."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from placeloom.functions.sql import one_of

# Supported countries (ISO 3166-1) and their primary language (ISO 639-1).
PRIMARY_LANGUAGE = {
    "AD": "ca",
    "AL": "sq",
    "AT": "de",
    "BE": "fr",
    "BG": "bg",
    "BY": "be",
    "CH": "de",
    "CZ": "cs",
    "DE": "de",
    "DK": "da",
    "ES": "es",
    "FI": "fi",
    "FR": "fr",
    "GB": "en",
    "GE": "ka",
    "GR": "el",
    "HR": "hr",
    "HU": "hu",
    "IL": "he",
    "IT": "it",
    "LT": "lt",
    "LU": "fr",
    "LV": "lv",
    "MC": "fr",
    "MD": "ro",
    "ME": "sr",
    "NL": "nl",
    "NO": "no",
    "PL": "pl",
    "PT": "pt",
    "RO": "ro",
    "RS": "sr",
    "RU": "ru",
    "SE": "sv",
    "SI": "sl",
    "SK": "sk",
    "TR": "tr",
    "UA": "uk",
}

CountryCodes = str | Iterable[str]


def to_unique_uppercase(codes: CountryCodes) -> list[str]:
    """Uppercase and deduplicate one or more codes, preserving their order."""
    return list(
        dict.fromkeys(
            code.upper() for code in ([codes] if isinstance(codes, str) else codes)
        )
    )


def normalize(codes: CountryCodes) -> list[str]:
    """Apply `to_unique_uppercase` and require two-letter codes, since they are used as directory names."""
    upper_codes = to_unique_uppercase(codes)
    malformed = [code for code in upper_codes if not re.fullmatch("[A-Z]{2}", code)]
    if malformed:
        raise ValueError(f"not two-letter country codes: {malformed}")
    return upper_codes


def only(df: DataFrame, codes: CountryCodes | None) -> DataFrame:
    """Filter `df` to the given countries, or return it unchanged if `codes` is None."""
    return df if codes is None else df.where(one_of("country_code", normalize(codes)))


def get_distinct_codes(df: DataFrame) -> list[str]:
    """Return the sorted distinct country codes. Safe to collect, as there are at most 676 two-letter codes."""
    return sorted(
        row.country_code for row in df.select("country_code").distinct().collect()
    )
