"""Self-contained country dumps: nine Parquet tables at `<root>/dump=<country>/table_name=<table>`."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeloom import countries, schemas
from placeloom.operators.relational import summarize
from placeloom.plans.hierarchy.tables import (
    ALIAS_TABLE,
    REGISTRY_TABLE,
    TABLE_NAMES,
    AddressTables,
)
from placeloom.session import run_concurrently
from placeloom.storage import partitioned
from placeloom.storage.files import Files

_COMMIT_MARKER_LENGTH = 32


class MissingDumpError(FileNotFoundError):
    """Raised when a country's dump does not exist or its export did not finish."""


def _folder(root: str, code: str) -> str:
    return f"{root}/dump={code}"


def _commit_marker_path(root: str, code: str) -> str:
    return f"{_folder(root, code)}/_seal"


class Dump:
    """A committed dump of one country. `seal` holds its commit marker, which is unique to each export."""

    def __init__(self, spark: SparkSession, root: str, code: str):
        self._spark = spark
        self.root = root
        self.code = code
        self.seal = Files(spark, root).read_text(_commit_marker_path(root, code))
        if len(self.seal) != _COMMIT_MARKER_LENGTH:
            raise MissingDumpError(f"no finished dump of {code} in {root}")

    def path(self, table_name: str) -> str:
        return f"{_folder(self.root, self.code)}/table_name={table_name}"

    def objects(self, object_types: Sequence[str] = schemas.OBJECT_TYPES) -> DataFrame:
        return self._read(object_types, schemas.OBJECTS)

    def registry(self) -> DataFrame:
        return self._read([REGISTRY_TABLE], schemas.REGISTRY)

    def aliases(self) -> DataFrame:
        return self._read([ALIAS_TABLE], schemas.ALIASES)

    def _read(self, table_names: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(self.path, table_names))


def export(
    tables: AddressTables, root: str, codes: countries.CountryCodes
) -> list[Dump]:
    """Overwrite the dumps of the given countries, leaving other countries' dumps unchanged.

    The commit marker is cleared first and written last, so a partial dump is never treated as complete.
    """
    spark, codes = tables.objects.sparkSession, countries.normalize(codes)
    files = Files(spark, root)
    for code in codes:
        files.write_text(_commit_marker_path(root, code))
    run_concurrently(
        spark,
        (
            partial(
                partitioned.replace,
                df.selectExpr("*", "country_code AS dump"),
                root,
                dump=codes,
                table_name=table_names,
            )
            for df, table_names in tables.routed()
        ),
    )
    for code in codes:
        files.write_text(_commit_marker_path(root, code), uuid.uuid4().hex)
    return [Dump(spark, root, code) for code in codes]


def read_objects(
    spark: SparkSession, root: str, codes: countries.CountryCodes
) -> DataFrame:
    """Read the objects from the given countries' committed dumps into one DataFrame."""
    committed_dumps = [Dump(spark, root, code) for code in countries.normalize(codes)]
    return spark.read.schema(schemas.OBJECTS).parquet(
        *(
            dump.path(table_name)
            for dump in committed_dumps
            for table_name in schemas.OBJECT_TYPES
        )
    )


def summarize_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count and internal id range for each of the nine tables in every dump."""
    ids_df = spark.read.schema(
        "internal_id BIGINT, dump STRING, table_name STRING"
    ).parquet(root)
    table_stats_df = summarize(
        ids_df,
        ["dump", "table_name"],
        figures="struct(count(*) AS n, min(internal_id) AS low, max(internal_id) AS high)",
    )
    return (
        summarize(
            table_stats_df,
            ["dump"],
            tables="map_from_entries(collect_list(struct(table_name, figures)))",
        )
        .selectExpr("*", f"explode(array{TABLE_NAMES}) AS table_name")
        .selectExpr(
            "dump AS country_code",
            "table_name",
            "coalesce(tables[table_name].n, 0) AS n_rows",
            "tables[table_name].low AS min_internal_id",
            "tables[table_name].high AS max_internal_id",
        )
    )
