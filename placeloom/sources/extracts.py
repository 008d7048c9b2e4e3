"""Shared utilities for map extract readers. Files are stored at `<folder>/<country code>/<any name>`."""

import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placeloom import countries, schemas
from placeloom.functions.text import tag_list
from placeloom.operators.relational import union_all
from placeloom.sources.tables import SCHEMAS, Elements
from placeloom.storage.files import Files
from placeloom.storage.scratch import stage_table

ELEMENT_SCHEMA = schemas.columns(
    country_code=schemas.TEXT,
    kind=schemas.TEXT,
    element_id=schemas.LONG,
    lon=schemas.DOUBLE,
    lat=schemas.DOUBLE,
    refs=schemas.WAYS["refs"].dataType,
    members=schemas.RELATIONS["members"].dataType,
    tags=schemas.TAGS,
)
ELEMENT_ARROW_SCHEMA = to_arrow_schema(ELEMENT_SCHEMA)

# Reads a projection of `ELEMENT_SCHEMA` for one element kind, optionally filtered to those with any given tag key.
Scan = Callable[[str, StructType, Collection[str] | None], DataFrame]


class UnreadableFileError(ValueError):
    """A source file is truncated, corrupt or not in the expected format."""


def resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def opened(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for random access within a task, re-raising failures as `UnreadableFileError` with the URI."""
    try:
        file_system, path = resolve_file_system(uri)
        with file_system.open_input_file(path) as file:
            yield file
    except Exception as error:
        raise UnreadableFileError(f"cannot read {uri}: {error!r}") from error


def find_extracts(
    spark: SparkSession, folder: str, pattern: str, codes: countries.CountryCodes | None
) -> list[dict]:
    """List the `uri`, `size` and `country_code` of each extract. Raises if a requested country has none."""
    file_sizes = Files(spark, folder).sizes(f"{folder}/[A-Za-z][A-Za-z]/{pattern}")
    extracts = [
        {"uri": uri, "size": size, "country_code": uri.split("/")[-2].upper()}
        for uri, size in file_sizes.items()
    ]
    if codes is None:
        return extracts
    codes = countries.normalize(codes)
    missing_codes = sorted(set(codes) - {file["country_code"] for file in extracts})
    if missing_codes:
        raise FileNotFoundError(
            f"{folder} holds no {pattern} of {', '.join(missing_codes)}"
        )
    return [file for file in extracts if file["country_code"] in codes]


def parallelize_work_items(
    spark: SparkSession, work_items: list[dict], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame of files or byte ranges, with as many partitions as items.

    Spark estimates the decoded data to be as small as the input list, and would broadcast it in a join.
    Going through an RDD drops that estimate, so joins are planned from runtime shuffle statistics.
    """
    jdf = (
        spark.createDataFrame(pa.Table.from_pylist(work_items, pa.schema(column_types)))
        .repartition(max(len(work_items), 1))
        ._jdf
    )
    # Use the JVM RDD: a Python RDD would need a second worker process for every task.
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def build_element_batch(country_code: str, kind: str, columns: dict) -> pa.RecordBatch:
    """Build a record batch for one element kind, filling the other kinds' columns with nulls."""
    n_rows = len(columns["element_id"])
    columns = columns | {
        "country_code": pa.repeat(country_code, n_rows),
        "kind": pa.repeat(kind, n_rows),
    }
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in ELEMENT_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=ELEMENT_ARROW_SCHEMA)


@dataclass(frozen=True)
class ElementsInFiles(Elements):
    """File-backed elements that push node filters and column pruning down to the scan, so less is decoded."""

    scan: Scan

    @classmethod
    def of(cls, scan: Scan) -> "ElementsInFiles":
        """Create file-backed elements from a scan function.

        Only relations are decoded eagerly, since there are few and an import reads them several times.
        """
        return cls(
            _scan_table(scan, "node"),
            _scan_table(scan, "way"),
            stage_table(_scan_table(scan, "relation"), "relations"),
            scan,
        )

    def nodes_with(self, tag_keys: Collection[str]) -> DataFrame:
        return _scan_table(self.scan, "node", any_tag=sorted(tag_keys))

    def positions(self) -> DataFrame:
        return _scan_table(self.scan, "node", without="tags")


def _scan_table(
    scan: Scan,
    kind: str,
    without: str | None = None,
    any_tag: Collection[str] | None = None,
) -> DataFrame:
    column_names = [name for name in SCHEMAS[f"map_{kind}s"].names if name != without]
    schema = StructType(
        [
            ELEMENT_SCHEMA["element_id" if name == f"{kind}_id" else name]
            for name in column_names
        ]
    )
    return scan(kind, schema, any_tag).toDF(*column_names)


def flatten_elements(elements: Elements) -> DataFrame:
    """Union all elements into one flat table, with references and tags as text, for inspection and comparison."""
    children_sql = {
        "node": "CAST(array() AS ARRAY<STRING>)",
        "way": "CAST(refs AS ARRAY<STRING>)",
        "relation": "transform(members, member -> concat_ws(':', member.kind, member.ref_id, member.member_role))",
    }
    return union_all(
        df.selectExpr(
            "country_code",
            f"'{kind}' AS kind",
            f"{kind}_id AS element_id",
            *(
                axis if kind == "node" else f"CAST(NULL AS DOUBLE) AS {axis}"
                for axis in ("lon", "lat")
            ),
            f"{children_sql[kind]} AS children",
            f"{tag_list()} AS tag_list",
        )
        for kind, df in elements.by_kind().items()
    )
