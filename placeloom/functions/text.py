"""SQL expression builders for parsing tag values, cleaning house numbers and comparing names."""

from placeloom.functions.sql import literal

# Characters that mappers put around a house number, and number signs that they prefix it with.
HOUSENUMBER_TRIM_CHARS = "\"' "
HOUSENUMBER_PREFIX_CHARS = "#№"


def tag(key: str) -> str:
    """Look up `key` in the `tags` column, returning null if it is missing."""
    return f"tags[{literal(key)}]"


def as_integer(text: str) -> str:
    """Cast a string of one to nine digits to an integer. Anything else, such as "8;9", becomes null."""
    return rf"IF({text} RLIKE r'\A[0-9]{{1,9}}\z', try_cast({text} AS INT), NULL)"


def as_number(text: str) -> str:
    """Cast a plain, possibly negative decimal to a double. Anything else, such as "840 m", becomes null."""
    return rf"IF({text} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', try_cast({text} AS DOUBLE), NULL)"


def as_boolean(text: str) -> str:
    """Map yes/true/1 to true, no/false/0 to false, and anything else to null."""
    return f"CASE WHEN {text} IN ('yes', 'true', '1') THEN true WHEN {text} IN ('no', 'false', '0') THEN false END"


def parse_digits(text: str) -> str:
    """Strip all non-digit characters and cast to a double, returning null if there are no digits."""
    return f"try_cast(regexp_replace({text}, '[^0-9]', '') AS DOUBLE)"


def parse_decimal(text: str) -> str:
    """Strip everything except digits and dots and cast to a double, returning null if the cast fails."""
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '') AS DOUBLE)"


def clean_housenumber(raw: str) -> str:
    trimmed = f"trim(BOTH {literal(HOUSENUMBER_TRIM_CHARS)} FROM {raw})"
    return f"trim(LEADING {literal(HOUSENUMBER_PREFIX_CHARS)} FROM {trimmed})"


def starts_with_digit(text: str) -> str:
    return f"(substr({text}, 1, 1) BETWEEN '0' AND '9')"


def housenumber_format(text: str) -> str:
    """Replace each run of digits with 9 and each run of letters with a, so 12b/3 becomes 9a/9."""
    return rf"regexp_replace(regexp_replace({text}, '[0-9]+', '9'), r'\p{{L}}+', 'a')"


def housenumber_sort_key(text: str) -> str:
    """Build a natural sort key (2, 10, 10a, then non-numeric values) whose `text` field holds the original value.

    Leading digits are compared by length and then lexicographically, so long numbers cannot overflow.
    """
    digits = rf"regexp_extract({text}, r'\A0*([0-9]*)', 1)"
    return (
        f"named_struct('wordy', NOT {starts_with_digit(text)}, "
        f"'magnitude', length({digits}), 'digits', {digits}, 'text', {text})"
    )


def divergence(a: str, b: str) -> str:
    """Compute Levenshtein distance over code points, normalized by the longer length; 0 for two empty strings."""
    return f"(levenshtein({a}, {b}) / greatest(length({a}), length({b}), 1))"


def divergence_prefilter(a: str, b: str, max_divergence: float) -> str:
    """Build a cheap prefilter that accepts every pair whose `divergence` is at most `max_divergence`.

    Checks the length difference first, then a banded edit distance.
    """
    max_edits = (
        f"INT(ceil({literal(max_divergence)} * greatest(length({a}), length({b}))))"
    )
    return f"(abs(length({a}) - length({b})) <= {max_edits} AND levenshtein({a}, {b}, {max_edits}) >= 0)"


def tag_list(tags: str = "tags") -> str:
    """Convert a tag map to a sorted array of key=value strings."""
    return f"sort_array(transform(map_entries({tags}), entry -> concat(entry.key, '=', entry.value)))"
