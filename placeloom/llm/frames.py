"""Helpers for joining results back to documents, without shuffling the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from placeloom.llm.text import text_or_empty
from placeloom.operators.relational import Names, skew_join
from placeloom.storage.scratch import stage_table

BROADCAST_BYTES_KEY = "spark.placeloom.corpus.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 24


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Join a materialized `lookup_df`, using a broadcast join if it is small and a skew-aware shuffle join otherwise.

    The broadcast threshold is set by `spark.placeloom.corpus.broadcastBytes`.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    n_bytes = (
        lookup_df.select(F.sum(_estimate_bytes(struct("*"), lookup_df.schema))).first()[
            0
        ]
        or 0
    )
    return skew_join(
        df, broadcast(lookup_df) if n_bytes <= threshold else lookup_df, on, how
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a hash table, in bytes. Fixed-width values are sized without being read."""
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, (ArrayType, MapType)):
        return _estimate_bytes(to_json(value), StringType())
    is_variable_width = isinstance(kind, (StringType, BinaryType))
    return _FIELD_BYTES + (
        coalesce(octet_length(value), lit(0)) if is_variable_width else lit(0)
    )


def nest_other_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the existing columns in a `row` struct to avoid name collisions, and add the given columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def exclude_rows(
    docs: DataFrame, excluded: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `excluded`."""
    keys = stage_table(excluded.select("key").distinct(), "dropped")
    return size_aware_join(
        nest_other_columns(docs, key=row_key(id_column, text_column)),
        keys,
        ["key"],
        "left_anti",
    ).select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
