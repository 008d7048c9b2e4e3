"""Small test corpora. All text is synthetic, including the low-quality samples."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeloom.schemas import LONG, TEXT, columns
from tests.worlds import create_dataframe

DOCUMENTS_SCHEMA = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    id key row rank size weight unit origin rate copies kept word bits tie text_sha256 votes words lines digest node
    component start length offset ids draw visit entry payload record_id original evidence host n _digest _rank a.b
""".split()

_SYLLABLES = "an ber col den el fin gor hal in jun kel lo mar nor os pel ri sol tan ul ven wit".split()
_FUNCTION_WORDS = "the of and to in is that it for".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(rng: random.Random, n_words: int) -> str:
    words, is_sentence_start = [], True
    for _ in range(n_words):
        is_stopword = rng.random() < 0.3
        word = (
            rng.choice(_FUNCTION_WORDS)
            if is_stopword
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def junk(rng: random.Random, n_words: int) -> str:
    words = split_words(prose(rng, n_words))
    return rng.choice(
        [
            " ".join(word + 3 * rng.choice("#$%&*") for word in words),
            " | ".join(words),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words[:6] for _ in range(n_words // 6)),
        ]
    )


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    passage = prose(rng, 60)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "Ünï cödé",
        "ünï cödé",
        "two words here K İ ſ",
        "🙂 a@b.example 🙂",
        "a\x00b c",
        "it's  two   spaces\n\n and <|endoftext|> . ,x",
        "x" * 30_000,
        "7" * 30_000,
        passage,
        passage.upper(),
        passage.replace(" ", "\n"),
        "\n".join([passage] * 3),
        prose(rng, 60_000),
    ]


def documents(
    texts: list[str | None], sources: tuple[str | None, ...] = ("web",)
) -> list[dict]:
    return [
        {
            "doc_id": 7 * i - 14,
            "text": text,
            "lang": "en",
            "source": sources[i % len(sources)],
            "n_chars": i,
        }
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return an all-null row, a row with a null ID, three duplicate rows and two texts that share an ID."""
    rng = random.Random(1)
    null_row = dict.fromkeys(DOCUMENTS_SCHEMA.names)
    first, second, third = (prose(rng, 80) for _ in range(3))
    pairs = [
        (None, None),
        (None, first),
        (1, second),
        (1, second),
        (1, second),
        (2, second),
        (2, third),
    ]
    return [null_row | {"doc_id": doc_id, "text": text} for doc_id, text in pairs]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: list[dict], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in CONFLICTING_COLUMNS."""
    return with_conflicting_columns(
        create_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
    )


def assert_preserves_columns(result_df: DataFrame, docs_df: DataFrame) -> pa.Table:
    table = result_df.toArrow()
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        set(table[name].to_pylist()) <= {"extra"} for name in CONFLICTING_COLUMNS
    )
    return table
