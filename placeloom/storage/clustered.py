"""Sorted Parquet tables that let range queries skip irrelevant files, row groups and pages.

<path>/rows     the data, globally sorted across files
<path>/files    per-file min/max statistics for the range-filtered columns
<path>/_schema  the schema; empty while a write is in progress
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from placeloom.functions.sql import LiteralValue, literal
from placeloom.operators.relational import Names, summarize
from placeloom.storage.files import Files
from placeloom.storage.scratch import choose_partition_count

ROWS_PER_FILE = 500_000
ROW_GROUP_BYTES = 4 << 20

# Inclusive lower and upper bounds; None means unbounded on that side.
Range = tuple[LiteralValue, LiteralValue]


@dataclass(frozen=True)
class ClusteredTable:
    """A stored, sorted table. `files` lists each `file` name with its `<column>_low` and `<column>_high` statistics."""

    path: str
    schema: StructType
    files: DataFrame

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        sort_exprs: Names,
        stats_columns: Names,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> "ClusteredTable":
        """Overwrite the table with `df` sorted by `sort_exprs`. `df` should already be materialized."""
        spark = df.sparkSession
        sort_columns = [f"_order_{index}" for index in range(len(sort_exprs))]
        file_system = Files(spark, path)
        file_system.write_text(f"{path}/_schema")
        keyed_df = df.withColumns(dict(zip(sort_columns, map(expr, sort_exprs))))
        # An explicit partition count prevents a small table from being coalesced into one file.
        n_partitions = choose_partition_count(df)
        sorted_df = (
            keyed_df.repartitionByRange(n_partitions, *sort_columns)
            .sortWithinPartitions(*sort_columns)
            .drop(*sort_columns)
        )
        write_options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        sorted_df.write.options(**write_options).parquet(f"{path}/rows", "overwrite")

        written_df = (
            spark.read.schema(df.schema)
            .parquet(f"{path}/rows")
            .selectExpr("*", "_metadata.file_name AS file")
        )
        stats_exprs = {
            f"{name}_{suffix}": f"{agg}({name})"
            for name in stats_columns
            for suffix, agg in (("low", "min"), ("high", "max"))
        }
        summarize(written_df, ["file"], **stats_exprs).write.parquet(
            f"{path}/files", "overwrite"
        )
        file_system.write_text(f"{path}/_schema", df.schema.json())
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ClusteredTable":
        if not (schema_json := Files(spark, path).read_text(f"{path}/_schema")):
            raise FileNotFoundError(
                f"{path} holds no table, or only one whose writing did not finish"
            )
        return cls(
            path,
            StructType.fromJson(json.loads(schema_json)),
            spark.read.parquet(f"{path}/files"),
        )

    def scan(self, **ranges: Range) -> DataFrame:
        """Return the rows within the given ranges, using min/max file pruning and Parquet predicate pushdown."""
        file_filters, row_filters = ["true"], ["true"]
        for name, (low, high) in ranges.items():
            for bound, operator, suffix in ((low, ">=", "high"), (high, "<=", "low")):
                if bound is not None:
                    file_filters.append(f"{name}_{suffix} {operator} {literal(bound)}")
                    row_filters.append(f"{name} {operator} {literal(bound)}")
        return self.read(self.files.where(" AND ".join(file_filters))).where(
            " AND ".join(row_filters)
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Read the files listed in `files_df`. Their names are collected to the driver, as in any scan."""
        paths = sorted(
            f"{self.path}/rows/{row.file}"
            for row in files_df.select("file").distinct().collect()
        )
        return files_df.sparkSession.read.schema(self.schema).parquet(*paths)
