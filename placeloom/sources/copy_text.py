"""Parse and serialize COPY blocks and their values in gzip-compressed SQL text dumps.

Gzip is not splittable, so the first job only decompresses the files, numbers the lines and stages
them. The few start and end marker lines then map each line range to its table, and the fields are
parsed in parallel.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    lit,
    map_entries,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from placeloom import schemas
from placeloom.functions import wkb
from placeloom.functions.arrays import nest, run_start_mask, value_numbers
from placeloom.functions.sql import literal, one_of
from placeloom.operators.relational import compute_once, summarize
from placeloom.sources.extracts import UnreadableFileError
from placeloom.storage.files import Files
from placeloom.storage.scratch import stage_table

_BLOCK_START = literal(
    r'^COPY (?:[^\s.(]+\.)?"?([^\s.("]+)"? ?(?:\(([^\t]*)\) )?FROM stdin;$'
)
_BLOCK_END, _NULL = "\\.", "\\N"
_ESCAPES = {"t": "\t", "n": "\n", "r": "\r"}
_RARE_ESCAPES = {"b": "\b", "f": "\f", "v": "\v"}
_QUOTED_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'
_LINES_PER_STRETCH, _LINES_PER_BLOCK = 1024, 1000


@dataclass(frozen=True)
class CopyBlocks:
    """Numbered `lines` of dump files, plus the table name, columns and line range of each of their `blocks`."""

    lines: DataFrame
    blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, pattern: str) -> "CopyBlocks":
        """Decompress the files matching a glob pattern, failing fast on corrupt or truncated files."""
        file_sizes = Files(spark, pattern).sizes(pattern)
        if not file_sizes or not all(file_sizes.values()):
            raise UnreadableFileError(f"{pattern} matches no dump, or an empty one")
        raw_lines = spark.read.options(
            ignoreCorruptFiles=False, recursiveFileLookup=True
        ).text(pattern, lineSep="\n")
        numbered_lines = raw_lines.selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS line",
            "value",
        )
        lines = stage_table(numbered_lines, "dump-lines")
        blocks = stage_table(_pair_block_markers(lines), "dump-blocks")
        if unclosed_block := blocks.where("closing IS NULL").first():
            raise UnreadableFileError(f"{unclosed_block.file} ends within a block")
        return cls(lines, blocks)

    def has(self, table: str) -> bool:
        return not self.blocks.where(f"table_name = {literal(table)}").isEmpty()

    def rows(
        self,
        tables: list[str],
        schema: StructType,
        column_aliases: dict[str, str] | None = None,
    ) -> DataFrame:
        """Parse the rows of `tables` into `schema`.

        `column_aliases` maps a column to an alternative name that a block header may use.
        A block without a column list is assumed to have the columns of `schema`.
        """

        def column_index_sql(name: str) -> str:
            candidates = {name, (column_aliases or {}).get(name, name)}
            position_sql = f"array_max(array({', '.join(f'array_position(listed, {literal(candidate)})' for candidate in candidates)}))"
            return f"IF({position_sql} > 0, {position_sql} - 1, raise_error(concat('no column {name} in ', file)))"

        default_columns_sql = f"array({', '.join(map(literal, schema.names))})"
        block_bins = (
            self.blocks.where(one_of("table_name", tables))
            .withColumn(
                "listed", expr(f"IF(size(listed) > 0, listed, {default_columns_sql})")
            )
            .selectExpr(
                "file",
                "opening",
                "closing",
                "size(listed) AS width",
                f"array({', '.join(map(column_index_sql, schema.names))}) AS places",
                f"explode(sequence(opening DIV {_LINES_PER_STRETCH}, closing DIV {_LINES_PER_STRETCH})) AS stretch",
            )
        )
        binned_lines = self.lines.selectExpr(
            "*", f"line DIV {_LINES_PER_STRETCH} AS stretch"
        )
        data_lines = binned_lines.join(block_bins, ["file", "stretch"]).where(
            "line > opening AND line < closing"
        )
        split_lines = data_lines.selectExpr("*", r"split(value, '\t') AS fields")
        validated_fields_sql = "IF(size(fields) = width, fields, raise_error(concat('wrong number of fields in ', file)))"
        unescaped = compute_once(
            split_lines, "fields", expr(validated_fields_sql)
        ).selectExpr(
            *(
                f"{_unescape_field(f'fields[places[{index}]]')} AS {name}"
                for index, name in enumerate(schema.names)
            )
        )
        return unescaped.select(
            *(
                _parse_value(col(field.name), field.dataType).alias(field.name)
                for field in schema
            )
        )


def _pair_block_markers(lines: DataFrame) -> DataFrame:
    """Pair start and end markers into one row per block.

    After an end marker, only the first line matching the COPY header pattern starts a block.
    """
    is_block_start = f"startswith(value, 'COPY ') AND value RLIKE {_BLOCK_START}"
    markers = lines.selectExpr("*", f"value = {literal(_BLOCK_END)} AS closes").where(
        f"closes OR ({is_block_start})"
    )
    running_end_count = "count_if(closes) OVER (PARTITION BY file ORDER BY line)"
    blocks = summarize(
        markers.selectExpr("*", f"{running_end_count} - INT(closes) AS nth"),
        ["file", "nth"],
        first="min(IF(closes, NULL, struct(line, value)))",
        closing="max(IF(closes, line, NULL))",
    )
    return blocks.where("first IS NOT NULL").selectExpr(
        "file",
        "first.line AS opening",
        "closing",
        f"regexp_extract(first.value, {_BLOCK_START}, 1) AS table_name",
        rf"""regexp_extract_all(regexp_extract(first.value, {_BLOCK_START}, 2), r'[^\s,"]+', 0) AS listed""",
    )


def to_copy_blocks(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize rows into complete COPY blocks by `table_name` and `country_code`.

    Returns `country_code` and the block text in `value`. Each block is self-contained, so blocks can be
    written in any order and without a shuffle.
    """
    fields = (
        _escape_text(_serialize_value(col(field.name), field.dataType))
        for field in schema
    )
    header = format_string(
        f"COPY %s ({', '.join(schema.names)}) FROM stdin;", "table_name"
    )
    lines = df.select(
        "country_code", header.alias("opening"), concat_ws("\t", *fields).alias("line")
    )
    return lines.mapInArrow(_build_copy_blocks, "country_code STRING, value STRING")


def _build_copy_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, headers, lines = batch.sort_by(
            [("country_code", "ascending"), ("opening", "ascending")]
        ).columns
        chunk_ids = np.arange(len(lines)) // _LINES_PER_BLOCK
        block_starts = np.flatnonzero(
            run_start_mask(value_numbers(codes), value_numbers(headers), chunk_ids)
        )
        bodies = pc.binary_join(
            nest(lines, np.diff(block_starts, append=len(lines))), "\n"
        )
        blocks = pc.binary_join_element_wise(
            headers.take(block_starts), bodies, _BLOCK_END, "\n"
        )
        yield pa.record_batch(
            {"country_code": codes.take(block_starts), "value": blocks}
        )


def _serialize_value(value: Column, kind: DataType) -> Column:
    """Serialize a value to text: tags as "key"=>"value" pairs, arrays in braces, geometry as hex-encoded EWKB."""

    def quote(text: Column) -> Column:
        return concat(
            lit('"'), regexp_replace(text.cast("string"), r'["\\]', r"\\$0"), lit('"')
        )

    if kind == schemas.TAGS:
        pairs = transform(
            map_entries(value),
            lambda tag: concat_ws("=>", quote(tag.key), quote(tag.value)),
        )
        return array_join(pairs, ", ")
    if isinstance(kind, ArrayType):
        items = (
            transform(value, quote)
            if kind.elementType == schemas.TEXT
            else value.cast("array<string>")
        )
        return concat(lit("{"), array_join(items, ","), lit("}"))
    if kind == schemas.GEOMETRY:
        return F.hex(wkb.geometry_to_ewkb(value))
    return (
        date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
        if kind == schemas.TIME
        else value.cast("string")
    )


def _parse_value(text: Column, kind: DataType) -> Column:
    def extract_and_unescape(pattern: str, group: int) -> Column:
        matches = regexp_extract_all(text, lit(pattern), group)
        return transform(matches, lambda item: regexp_replace(item, r"(?s)\\(.)", "$1"))

    if kind == schemas.TAGS:
        return map_from_arrays(
            *(
                extract_and_unescape(f"{_QUOTED_PATTERN}=>{_QUOTED_PATTERN}", group)
                for group in (1, 2)
            )
        )
    if isinstance(kind, ArrayType):
        is_text = kind.elementType == schemas.TEXT
        return (
            extract_and_unescape(_QUOTED_PATTERN, 1)
            if is_text
            else regexp_extract_all(text, lit("[^{},]+"), 0).cast(kind)
        )
    return (
        wkb.geometry_from_ewkb(unhex(text))
        if kind == schemas.GEOMETRY
        else text.cast(kind)
    )


def _escape_text(text: Column) -> Column:
    for escape_code, character in {"\\": "\\", **_ESCAPES}.items():
        text = replace(text, lit(character), lit(f"\\{escape_code}"))
    return coalesce(text, lit(_NULL))


def _unescape_field(field: str) -> str:
    """Build a SQL expression that unescapes a COPY field.

    Splitting on escaped backslashes first prevents them from starting another escape sequence.
    """
    part_sql = "part"
    for escape_code, character in (_ESCAPES | _RARE_ESCAPES).items():
        part_sql = rf"replace({part_sql}, '\\{escape_code}', chr({ord(character)}))"
    return rf"""CASE
        WHEN NOT contains({field}, '\\') THEN {field}
        WHEN {field} != '\\N' THEN array_join(transform(split({field}, r'\\\\'), part -> {part_sql}), '\\') END"""
