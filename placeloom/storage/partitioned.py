"""Parquet tables partitioned by country, so that reloading one country does not rewrite the others."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeloom import countries
from placeloom.functions.sql import LiteralValue, one_of
from placeloom.session import run_concurrently
from placeloom.storage.files import Files

# Number of consecutive internal ids within a partition that are written by the same task.
IDS_PER_RANGE = 1 << 16


def read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema, so that empty tables are also readable."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def repartition_for_write(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Repartition by the partition columns `levels` to avoid writing one file per task per partition.

    Rows with an `internal_id` are also grouped by id range. Small partitions still produce few files,
    while large ones are written, and later read, by many tasks.
    """
    if "internal_id" not in rows.columns:
        return rows.hint("rebalance", *levels)
    with_id_range = rows.selectExpr("*", f"internal_id DIV {IDS_PER_RANGE} AS _run")
    return with_id_range.hint("rebalance", *levels, "_run").drop("_run")


def replace(rows: DataFrame, root: str, **levels: Sequence[str]) -> None:
    """Overwrite every partition in the Cartesian product of the `levels` values, in one pass over `rows`.

    Partitions with no input rows are emptied, whereas Spark's dynamic overwrite would keep their
    existing rows. `rows` must not be read from the partitions being overwritten.
    """
    replace_partitions(rows, root, list(levels), list(product(*levels.values())))


def build_partition_predicate(
    levels: Sequence[str], partitions: Sequence[Sequence[LiteralValue]]
) -> str:
    """Build a SQL predicate matching any of the given value combinations of the partition columns `levels`."""
    values = [
        list(dict.fromkeys(partition[i] for partition in partitions))
        for i in range(len(levels))
    ]
    if len(partitions) == prod(map(len, values)):
        return " AND ".join(map(one_of, levels, values))
    return one_of(
        f"concat_ws('/', {', '.join(levels)})",
        ("/".join(map(str, partition)) for partition in partitions),
    )


def replace_partitions(
    rows: DataFrame,
    root: str,
    levels: Sequence[str],
    partitions: Sequence[Sequence[LiteralValue]],
) -> None:
    """Like `replace`, but overwrite only `partitions`, given as distinct value combinations of the columns `levels`."""
    files = Files(rows.sparkSession, root)
    partition_dirs = [
        "/".join([root, *map("{}={}".format, levels, partition)])
        for partition in partitions
    ]
    files.make_folder(root)
    if not partition_dirs:
        return
    old_entries = {folder: files.any_entry(folder) for folder in partition_dirs}
    output_df = rows.where(build_partition_predicate(levels, partitions))
    if (
        "bucket" in levels
        or len(
            {
                dict(zip(levels, partition)).get("country_code")
                for partition in partitions
            }
        )
        > 1
    ):
        output_df = repartition_for_write(output_df, levels)
    output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        root, "overwrite", list(levels)
    )
    unwritten_dirs = [
        folder
        for folder, entry in old_entries.items()
        if (files.exists(entry) if entry else not files.exists(folder))
    ]
    empty_df = rows.drop(*levels).limit(0)
    run_concurrently(
        rows.sparkSession,
        (
            partial(empty_df.write.parquet, folder, "overwrite")
            for folder in unwritten_dirs
        ),
    )


def write(
    rows: DataFrame,
    path: str,
    codes: countries.CountryCodes | None = None,
    arranged: bool = False,
) -> None:
    """Overwrite the whole table, or only the country partitions in `codes`.

    Multi-country input is first repartitioned by country to avoid one file per task per country.
    For a full overwrite, set `arranged` to preserve the existing partitioning and sort order.
    """
    if codes is None:
        rows = rows if arranged else rows.hint("rebalance", "country_code")
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", "country_code"
        )
    else:
        replace(rows, path, country_code=countries.normalize(codes))


def save(rows: DataFrame, path: str, arranged: bool = False) -> DataFrame:
    """Overwrite the table and read it back from storage."""
    write(rows, path, arranged=arranged)
    return read(rows.sparkSession, path, rows.schema)
