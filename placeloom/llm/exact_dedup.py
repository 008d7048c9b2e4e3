"""Exact deduplication with a two-pass Bloom prefilter, implemented with DataFrame functions only.

The first pass adds every text's hash to a counting Bloom filter and keeps the cells that were hit
at least twice. The second probes those cells. A row with any cell unset is definitely unique and
skips the shuffle; only the remaining candidates are shuffled and compared by their full SHA-256.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sha2, xxhash64

from placeloom.llm.bloom import MAX_FILTER_WORDS, RepeatFilter
from placeloom.llm.frames import nest_other_columns
from placeloom.llm.text import ascii_lower, text_or_empty
from placeloom.operators.relational import first_per_key, skew_join, summarize
from placeloom.storage.scratch import stage_table


def text_sha256(text_column: str) -> Column:
    """Return the deduplication key: the SHA-256 of the ASCII-lowercased text, treating null as empty."""
    return sha2(ascii_lower(text_or_empty(text_column)), 256)


def label_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return each row's id, `keep_id` (the largest id in its duplicate group), `group_size`, `kept` and `text_sha256`.

    Null and empty texts are equal. A null id ranks lowest. Identical rows all count towards
    `group_size` and get the same result. Other columns are ignored. Empty input gives empty output.
    """
    hashed = docs.select(
        col(id_column).alias("id"), text_sha256(text_column).alias("text_sha256")
    )
    hashed = stage_table(hashed, "text-hashes")
    unique, candidates = RepeatFilter.of(hashed, max_filter_words).split(hashed)
    groups = summarize(
        candidates, ["text_sha256"], keep_id="max(id)", group_size="count(*)"
    )
    labelled = skew_join(candidates, groups, ["text_sha256"]).unionByName(
        unique.selectExpr("*", "id AS keep_id", "1L AS group_size")
    )
    return labelled.select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        expr("id <=> keep_id AS kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return exactly one full row per distinct text, chosen from those that `label_duplicates` marks as `kept`.

    Each task emits only its top-ranked row per text, so a heavily duplicated text is not a hot key.
    Duplicate candidates are looked up again by a cheap hash of the raw text, so a unique text is
    lowercased and hashed with SHA-256 only once.
    """
    raw_hash = xxhash64(text_column)
    digest = text_sha256(text_column)
    hashed = stage_table(
        docs.select(raw_hash.alias("spelling"), digest.alias("text_sha256")),
        "text-hashes",
    )
    _, candidate_hashes = RepeatFilter.of(hashed, max_filter_words).split(hashed)
    raw_hash_filter = RepeatFilter.admitting(
        candidate_hashes, max_filter_words, "spelling"
    )
    unique, candidates = (
        df.select("row.*")
        for df in raw_hash_filter.split(nest_other_columns(docs, spelling=raw_hash))
    )
    candidates = nest_other_columns(
        candidates, id=col(id_column), text_sha256=digest, tie=raw_hash
    )
    return unique.union(
        first_per_key(candidates, ["text_sha256"], ["id DESC", "tie"]).select("row.*")
    )
