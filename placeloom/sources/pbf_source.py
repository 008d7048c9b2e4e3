"""The Spark data source `osm_pbf`, which reads `<folder>/<country code>/*.pbf` and decodes only the requested data.

    read_where(spark, folder, "kind = 'way' AND tag_highway = 'primary'", tag_columns=["highway"])
    spark.read.format("osm_pbf").option("kinds", '["relation"]').load(folder)  # after register(spark)

Files are split into byte ranges without a full scan. Filters prune data at three levels:

- `country_code` filters skip whole folders;
- `kind` filters prune the ranges of a sorted file by binary search, and otherwise skip decoding;
- tag column filters skip every block whose string table lacks the key or the value.

List options are JSON-encoded. `countries` and `kinds` restrict what is read, `any_tag` keeps only
elements with one of the given keys, and `tag_columns` adds a column `tag_<key>` per key, with
non-alphanumeric characters replaced by _. Omitting `tags` from the schema avoids decoding them unless
a tag filter or column needs them. `bytes_per_task` sets the range size.

Spark 4.1 plans all scans of one `load()` with the filters that were last pushed down to any of them,
which would drop rows. Filter pushdown therefore requires the `single_scan` option, which asserts
that every scan of the loaded DataFrame uses the same filters. `read_where` guarantees this.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
)
from pyspark.sql.types import StructType

from placeloom import countries, schemas
from placeloom.sources import pbf
from placeloom.sources.extracts import (
    ELEMENT_SCHEMA,
    ElementsInFiles,
    build_element_batch,
    resolve_file_system,
    find_extracts,
    parallelize_work_items,
    opened,
)
from placeloom.sources.tables import Elements
from placeloom.storage.files import Files

BYTES_PER_TASK = 16 << 20
FEWEST_BYTES_PER_TASK = 1 << 20

_ALWAYS_TRUE_PREDICATE = "spark_partition_id() >= 0"
_RANGE_COLUMNS = {
    "uri": pa.string(),
    "country_code": pa.string(),
    "start": pa.int64(),
    "stop": pa.int64(),
}


@dataclass
class ByteRange(InputPartition):
    uri: str
    country_code: str
    start: int
    stop: int


class PbfSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "osm_pbf"

    def schema(self) -> StructType:
        return schemas.columns(
            ELEMENT_SCHEMA,
            **dict.fromkeys(_parse_tag_columns(self.options), schemas.TEXT),
        )

    def reader(self, schema: StructType) -> "PbfReader":
        return PbfReader(self.options, schema)


def _parse_tag_columns(options: dict[str, str]) -> dict[str, str]:
    return {
        "tag_" + re.sub(r"\W", "_", key): key
        for key in json.loads(options.get("tag_columns", "[]"))
    }


class PbfReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        path = options["path"].rstrip("/")
        self.root = f"file://{quote(path)}" if path.startswith("/") else path
        self.columns = schema.names
        self.bytes_per_task = int(options.get("bytes_per_task", BYTES_PER_TASK))
        self.tag_columns = _parse_tag_columns(options)
        filters = {
            name: set(json.loads(options[name]))
            for name in ("countries", "kinds", "any_tag")
            if name in options
        }
        self.allowed = {
            "country_code": filters.get("countries"),
            "kind": filters.get("kinds", set(pbf.KINDS)),
        }
        self.any_tag = filters.get("any_tag")
        self.is_single_scan = options.get("single_scan") == "true"
        # A block is decoded only if it contains at least one string from each of these sets.
        self.needed_strings = [] if self.any_tag is None else [self.any_tag]

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Record filters for data skipping. Return all of them, since Spark must still filter the remaining rows."""
        for predicate in filters:
            if not (
                self.is_single_scan and isinstance(predicate, (EqualTo, In, IsNotNull))
            ):
                continue
            column = predicate.attribute[0]
            if column in self.tag_columns:
                self.needed_strings.append({self.tag_columns[column]})
            if not isinstance(predicate, IsNotNull):
                values = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                if column in self.tag_columns:
                    self.needed_strings.append(values)
                elif column in self.allowed:
                    self.allowed[column] = (
                        values
                        if self.allowed[column] is None
                        else values & self.allowed[column]
                    )
        return filters

    def partitions(self) -> list[ByteRange]:
        file_system, root = resolve_file_system(self.root)
        codes, ranges = self.allowed["country_code"], []
        for entry in file_system.get_file_info(
            pyarrow.fs.FileSelector(root, allow_not_found=True, recursive=True)
        ):
            name = str(PurePosixPath(entry.path).relative_to(root))
            if re.fullmatch(r"[A-Za-z]{2}/[^/]*\.pbf", name) and (
                codes is None or name[:2].upper() in codes
            ):
                uri, starts = f"{self.root}/{quote(name)}", range(
                    0, max(entry.size, 1), self.bytes_per_task
                )
                ranges += [
                    ByteRange(uri, name[:2].upper(), start, start + starts.step)
                    for start in self._prune(uri, starts)
                ]
        return ranges

    def read(self, partition: ByteRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with_tags = bool(
            self.needed_strings or {"tags", *self.tag_columns} & set(self.columns)
        )
        with opened(partition.uri) as file:
            for block in pbf.iter_data_blocks(file, partition.start, partition.stop):
                if all(
                    pbf.has_any_string(block, strings)
                    for strings in self.needed_strings
                ):
                    for kind, columns in pbf.elements(
                        block, self.allowed["kind"], with_tags
                    ):
                        yield self._selected(
                            build_element_batch(partition.country_code, kind, columns)
                        )

    def read_ranges(self, ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decoded
            for batch in ranges
            for row in batch.to_pylist()
            for decoded in self.read(ByteRange(**row))
        )

    def _prune(self, uri: str, starts: range) -> range:
        """Prune ranges by kind. In a sorted file, a range spans from its first block's kind to the next range's."""
        kind_indices = [
            index
            for index, kind in enumerate(pbf.KINDS)
            if kind in self.allowed["kind"]
        ]
        if not kind_indices or len(starts) == 1 or len(kind_indices) == len(pbf.KINDS):
            return starts if kind_indices else starts[:0]
        with opened(uri) as file:
            if not pbf.is_sorted_by_kind(file):
                return starts
            kind_index_at = partial(pbf.first_kind_from, file)
            first = bisect_left(starts, kind_indices[0], key=kind_index_at)
            stop = bisect_right(starts, kind_indices[-1], key=kind_index_at)
        return starts[max(first - 1, 0) : stop]

    def _selected(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        def get_tag_values(key: str) -> pa.Array:
            return pc.map_lookup(batch["tags"], pa.scalar(key), "first")

        if self.any_tag:
            batch = batch.filter(
                np.any([get_tag_values(key).is_valid() for key in self.any_tag], axis=0)
            )
        tag_arrays = {
            name: get_tag_values(key)
            for name, key in self.tag_columns.items()
            if name in self.columns
        }
        return pa.record_batch(
            [
                tag_arrays[name] if name in tag_arrays else batch[name]
                for name in self.columns
            ],
            self.columns,
        )


def register(spark: SparkSession) -> None:
    """Register the `osm_pbf` format with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PbfSource)


def read_where(
    spark: SparkSession, folder: str, condition: str, **options: list[str] | int
) -> DataFrame:
    """Read the elements that match a SQL condition, pushing it down to the source."""
    register(spark)
    reader = spark.read.format(PbfSource.name()).options(
        **{name: json.dumps(value) for name, value in options.items()}
    )
    # The nondeterministic predicate prevents later filters from being pushed down.
    return (
        reader.load(Files(spark, folder).uri(folder), single_scan=True)
        .where(condition)
        .where(_ALWAYS_TRUE_PREDICATE)
    )


def read_pbf(
    spark: SparkSession, folder: str, codes: countries.CountryCodes | None = None
) -> Elements:
    """Read elements for the given countries, or all. A truncated or corrupt file raises an error that names it.

    Partitions are planned in this process, because Spark would start new processes for every scan.
    """
    files = find_extracts(spark, folder, "*.pbf", codes)
    bytes_per_core = (
        sum(file["size"] for file in files) // spark.sparkContext.defaultParallelism
    )
    shared_options = {
        "path": Files(spark, folder).uri(folder),
        "countries": json.dumps(sorted({file["country_code"] for file in files})),
        "bytes_per_task": min(
            max(bytes_per_core, FEWEST_BYTES_PER_TASK), BYTES_PER_TASK
        ),
    }

    def scan(
        kind: str, schema: StructType, any_tag: Collection[str] | None
    ) -> DataFrame:
        filters = {"kinds": [kind]} | (
            {} if any_tag is None else {"any_tag": list(any_tag)}
        )
        reader = PbfReader(
            shared_options
            | {name: json.dumps(value) for name, value in filters.items()},
            schema,
        )
        ranges_df = parallelize_work_items(
            spark, list(map(vars, reader.partitions())), **_RANGE_COLUMNS
        )
        return ranges_df.mapInArrow(reader.read_ranges, schema)

    return ElementsInFiles.of(scan)
