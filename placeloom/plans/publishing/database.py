"""Export the final tables as a SQL dump for PostgreSQL with PostGIS and hstore.

`<root>/_schema.sql` creates the extensions, tables and primary keys, and
`<root>/country_code=<country>/*.gz` contain the rows as COPY blocks. The data files are independent
and can be loaded in parallel. Run `<root>/_indexes.sql` last. This module exports individual
countries; `standalone` exports a whole store and quarantines rows that would violate key constraints.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeloom import schemas
from placeloom.operators.relational import listed, summarize, union_all
from placeloom.plans.hierarchy.tables import AddressTables
from placeloom.plans.publishing import ddl
from placeloom.sources.copy_text import CopyBlocks, to_copy_blocks
from placeloom.storage.files import Files

_SCHEMAS = (schemas.OBJECTS, schemas.REGISTRY, schemas.ALIASES)
# Hash coordinates directly, as formatting them is slow. Include sizes because the hash ignores array boundaries.
_GEOMETRY_DIGEST = """struct(
    xxhash64(geometry), geometry IS NULL, array_size(geometry.points), transform(geometry.lines, line -> size(line)),
    transform(geometry.polygons, rings -> transform(rings, ring -> size(ring)))
)"""


def export(tables: AddressTables, root: str) -> AddressTables:
    """Overwrite the partitions of the countries in `tables`, then read back and return all tables in `root`."""
    spark = tables.objects.sparkSession
    tables_with_schemas = list(zip(tables.routed(), _SCHEMAS))
    blocks_df = union_all(
        to_copy_blocks(df, schema) for (df, _), schema in tables_with_schemas
    )
    writer = blocks_df.write.options(
        partitionOverwriteMode="dynamic", compression="gzip"
    ).mode("overwrite")
    writer.partitionBy("country_code").text(root)
    files = Files(spark, root)
    files.write_text(
        f"{root}/_schema.sql",
        ddl.create_tables_sql(ddl.sql_tables())
        + ddl.primary_keys_sql(ddl.sql_tables()),
    )
    files.write_text(f"{root}/_indexes.sql", ddl.foreign_keys_and_indexes_sql())
    return read(spark, root)


def read(spark: SparkSession, root: str) -> AddressTables:
    """Read the tables of all countries using only the exported files."""
    pattern = f"{root}/country_code=*/*.gz"
    if not Files(spark, root).sizes(pattern):
        return AddressTables(
            *(spark.createDataFrame([], schema) for schema in _SCHEMAS)
        )
    dump = CopyBlocks.read(spark, pattern)
    return AddressTables(
        *(
            dump.rows(table_names, schema)
            for table_names, schema in zip(AddressTables.NAMES, _SCHEMAS)
        )
    )


def _digest(schema: StructType) -> str:
    exprs = (_GEOMETRY_DIGEST if name == "geometry" else name for name in schema.names)
    return f"xxhash64(to_json(struct({listed(exprs)})))"


def verify(actual: AddressTables, expected: AddressTables) -> None:
    """Raise `ValueError` unless both sets of tables contain the same rows, compared by a hash of all columns."""

    def hash_rows(tables: AddressTables, sign: int) -> DataFrame:
        return union_all(
            df.selectExpr(
                "table_name",
                "internal_id",
                f"{sign} AS n",
                f"{_digest(schema)} AS hash",
            )
            for (df, _), schema in zip(tables.routed(), _SCHEMAS)
        )

    net_counts_df = summarize(
        hash_rows(actual, 1).union(hash_rows(expected, -1)),
        ["hash", "table_name", "internal_id"],
        n="sum(n)",
    )
    mismatches_df = net_counts_df.where("n != 0")
    n_mismatches, example = mismatches_df.selectExpr(
        "count(*)", "min(struct(table_name, internal_id))"
    ).first()
    if n_mismatches:
        raise ValueError(
            f"{n_mismatches} exported rows differ from the tables, such as {example}"
        )
