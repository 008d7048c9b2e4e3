"""Export the store as a self-contained SQL dump that initializes an empty database. No connection is made.

    <root>/1_tables.sql  extensions and tables
    <root>/2_rows/*.gz   COPY blocks, which may be loaded in any order and in parallel
    <root>/3_keys.sql    primary keys, the foreign key from aliases to the registry, and indexes
    <root>/rejects/*.gz  rows that violate a primary key, as COPY blocks for `rejected_<table>`

A single null or duplicate key would make adding the primary key constraint fail. All such rows are therefore
quarantined with a `reason` of `null_key` or `shared_key`, including every copy of a duplicate key.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit
from pyspark.sql.types import StructType

from placeloom import schemas
from placeloom.functions.sql import literal, one_of, named_struct
from placeloom.operators.relational import skew_join, summarize, union_all
from placeloom.plans.hierarchy.tables import AddressTables
from placeloom.plans.publishing import ddl
from placeloom.session import run_concurrently
from placeloom.sources.copy_text import CopyBlocks, to_copy_blocks
from placeloom.storage.files import Files
from placeloom.storage.scratch import stage_table

TABLES = ddl.sql_tables(compact_id="id")

_REJECTED_PREFIX = "rejected_"
_KEY = ["table_name", "_key"]


@dataclass(frozen=True)
class StandaloneDump:
    """An export read back from its files: the declared primary `keys` and the `accepted` and `rejected` rows.

    The `compact_id` column is exported as `id`. Objects stored without a geometry get a point at their coordinates.
    """

    keys: dict[str, str]
    accepted: AddressTables
    rejected: AddressTables

    @classmethod
    def write(cls, tables: AddressTables, root: str) -> "StandaloneDump":
        """Overwrite the export in `root`. The keys file is written last, so a partial export is never read."""
        spark = tables.objects.sparkSession
        files = Files(spark, root)
        files.write_text(f"{root}/3_keys.sql")
        files.write_text(
            f"{root}/1_tables.sql",
            "SET client_encoding = 'UTF8';\n" + ddl.create_tables_sql(TABLES),
        )

        (objects, object_types), *other_tables = tables.routed()
        point = named_struct(
            points=f"array({named_struct(x='lon', y='lat')})",
            lines="array()",
            polygons="array()",
            srid=str(schemas.DEGREES_SRID),
        )
        geometry = expr(f"coalesce(geometry, nvl2(lon + lat, {point}, NULL))")
        objects = objects.withColumn("geometry", geometry).withColumnRenamed(
            "compact_id", "id"
        )
        routed = [(objects, object_types), *other_tables]
        keyed = [
            (_with_primary_key(df, names), TABLES[names[0]].schema)
            for df, names in routed
        ]
        rejected_keys = stage_table(
            _find_rejected_keys(union_all(df.select(_KEY) for df, _ in keyed)),
            "refused-keys",
        )

        accepted = union_all(
            to_copy_blocks(skew_join(df, rejected_keys, _KEY, "left_anti"), schema)
            for df, schema in keyed
        )
        rejected = union_all(
            to_copy_blocks(
                skew_join(df, rejected_keys, _KEY, "inner").withColumn(
                    "table_name", concat(lit(_REJECTED_PREFIX), "table_name")
                ),
                _with_reason(schema),
            )
            for df, schema in keyed
        )
        run_concurrently(
            spark,
            (
                partial(
                    blocks.select("value").write.mode("overwrite").text,
                    f"{root}/{folder}",
                    "gzip",
                )
                for folder, blocks in (("2_rows", accepted), ("rejects", rejected))
            ),
        )
        files.write_text(
            f"{root}/3_keys.sql",
            ddl.primary_keys_sql(TABLES) + ddl.foreign_keys_and_indexes_sql(),
        )
        return cls.read(spark, root)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "StandaloneDump":
        if not (statements := Files(spark, root).read_text(f"{root}/3_keys.sql")):
            raise FileNotFoundError(f"{root} holds no finished export")
        dump = CopyBlocks.read(spark, f"{root}/{{2_rows,rejects}}/*.gz")
        accepted = []
        rejected = []
        for names in AddressTables.NAMES:
            schema = TABLES[names[0]].schema
            accepted.append(dump.rows(names, schema))
            rejected.append(
                dump.rows(
                    [_REJECTED_PREFIX + name for name in names], _with_reason(schema)
                )
            )
        return cls(
            ddl.parse_primary_keys(statements),
            AddressTables(*accepted),
            AddressTables(*rejected),
        )


def _with_reason(schema: StructType) -> StructType:
    return schemas.columns(schema, reason=schemas.TEXT)


def _with_primary_key(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Add each row's primary key as `_key`, wrapped in a struct to make joins null-safe."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {TABLES[name].key}"
        for name in names
        if TABLES[name].key
    )
    return df.selectExpr(
        "*", f"struct(CASE table_name {when_clauses} END AS value) AS _key"
    )


def _find_rejected_keys(keys: DataFrame) -> DataFrame:
    has_key = one_of(
        "table_name", [name for name, table in TABLES.items() if table.key]
    )
    rejected_keys = summarize(keys.where(has_key), _KEY, n="count(*)").where(
        "n > 1 OR _key.value IS NULL"
    )
    return rejected_keys.selectExpr(
        *_KEY, "nvl2(_key.value, 'shared_key', 'null_key') AS reason"
    )
