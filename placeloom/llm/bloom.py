"""A Bloom filter of duplicate values, implemented with DataFrame functions only.

All bits for a value fall in one 64-bit word, so a probe is a single lookup. The filter grows with
the number of duplicate values, which keeps the false positive rate near 0.1% at any size.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from placeloom.llm.frames import get_shuffle_partitions
from placeloom.operators.relational import summarize
from placeloom.storage.scratch import stage_table, create_temporary_folder

MAX_FILTER_WORDS = 1 << 39
SLICE_WORDS = 1 << 21

_ROWS_PER_SHARD = 1 << 16
_VALUES_PER_WORD = 2
# A value's `address` is its word index, followed by a 4-bit cell offset for each 16-bit quarter of that word.
_CELL_BITS = 16
_CELL_EXPRS = [
    f"{16 * quarter} + INT(shiftright(address, {4 * quarter}) & 15)"
    for quarter in range(4)
]
_WORD = f"shiftright(address, {_CELL_BITS})"
_BITS = " | ".join(f"shiftleft(1L, {cell})" for cell in _CELL_EXPRS)


def _hash_address_expr(column: str, n_words: int) -> str:
    return f"xxhash64({column}) & {(n_words << _CELL_BITS) - 1}L AS address"


@dataclass(frozen=True)
class RepeatFilter:
    """A sparse Bloom filter over `column`. Of its `n_words` words, only those with non-zero `bits` are stored."""

    words: DataFrame
    n_words: int
    column: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        max_words: int = MAX_FILTER_WORDS,
        column: str = "text_sha256",
    ) -> "RepeatFilter":
        """Build a counting Bloom filter with one word per row, and keep the cells hit at least twice.

        The counting filter is sharded by word. Each task sends each shard a single row holding its
        addresses for that shard. Sorted addresses are tagged with the parity of their position, so a
        task emits an address at most twice, however often it occurs. `df` should be materialized.
        Lowering `max_words` increases false positives but never causes false negatives.
        """
        n_rows = df.count()
        n_counting_words = 1 << n_rows.bit_length()
        n_shards = max(get_shuffle_partitions(df), ceil(n_rows / _ROWS_PER_SHARD))
        occurrences = (
            df.selectExpr(_hash_address_expr(column, n_counting_words))
            .sortWithinPartitions("address")
            .selectExpr(
                f"{_WORD} % {n_shards} AS shard",
                "struct(address, spark_partition_id() AS task, monotonically_increasing_id() % 2 = 0 AS is_even) AS seen",
            )
        )
        addresses = summarize(
            occurrences, ["shard"], seen="collect_set(seen)"
        ).selectExpr("shard", "inline(seen)")
        hits = addresses.selectExpr(
            "shard",
            f"{_WORD} AS word",
            f"explode(array({', '.join(_CELL_EXPRS)})) AS cell",
        )
        repeated_cells = hits.groupBy(hits.columns).count().where("count > 1")
        # Drop words with fewer set bits than a value requires, since they can never match.
        words = summarize(
            repeated_cells, ["shard", "word"], bits="bit_or(shiftleft(1L, cell))"
        )
        words = stage_table(
            words.where(f"bit_count(bits) >= {len(_CELL_EXPRS)}"), "bloom-counts"
        )
        return cls._folded(words, min(max_words, n_counting_words), column)

    @classmethod
    def admitting(cls, df: DataFrame, max_words: int, column: str) -> "RepeatFilter":
        """Build a filter that matches every row of `df`, to look up known duplicate candidates by another column."""
        words = df.selectExpr(_hash_address_expr(column, MAX_FILTER_WORDS)).selectExpr(
            f"{_WORD} AS word", f"{_BITS} AS bits"
        )
        return cls._folded(stage_table(words, "bloom-cells"), max_words, column)

    @classmethod
    def _folded(cls, words: DataFrame, max_words: int, column: str) -> "RepeatFilter":
        n_words = 1 << min(
            (words.count() // _VALUES_PER_WORD).bit_length(), max_words.bit_length() - 1
        )
        folded = summarize(
            words.selectExpr(f"word % {n_words} AS word", "bits"),
            ["word"],
            bits="bit_or(bits)",
        )
        return cls(stage_table(folded, "bloom"), n_words, column)

    def split(
        self, df: DataFrame, slice_words: int = SLICE_WORDS
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into definitely unique rows and duplicate candidates, without shuffling either.

        Each broadcast holds at most `slice_words` words. For a larger filter, the rows are first written
        out partitioned by slice, and the slices are then probed sequentially.
        """
        n_slices = ceil(self.n_words / slice_words)
        hashed = df.selectExpr(
            "*", _hash_address_expr(self.column, self.n_words)
        ).selectExpr("*", f"{_WORD} AS word")

        def probe_slice(slice_df: DataFrame, slice_id: int) -> DataFrame:
            joined = slice_df.join(
                broadcast(self.words.where(f"word % {n_slices} = {slice_id}")),
                "word",
                "left",
            )
            return joined.select(
                *df.columns, expr(f"({_BITS}) & ~coalesce(bits, 0) = 0 AS admitted")
            )

        probed = probe_slice(hashed, 0)
        if n_slices > 1:
            spark = df.sparkSession
            slices_dir = create_temporary_folder(spark, "bloom-slices")
            results_dir = create_temporary_folder(spark, "bloom-answers")
            hashed.selectExpr("*", f"word % {n_slices} AS slice").write.parquet(
                slices_dir.path, "append", "slice"
            )
            for slice_id in range(n_slices):
                if slices_dir.exists(path := f"{slices_dir.path}/slice={slice_id}"):
                    probe_slice(
                        spark.read.schema(hashed.schema).parquet(path), slice_id
                    ).write.parquet(results_dir.path, "append")
            slices_dir.discard()
            probed = spark.read.schema(probed.schema).parquet(results_dir.path)
        return probed.where("NOT admitted").drop("admitted"), probed.where(
            "admitted"
        ).drop("admitted")
