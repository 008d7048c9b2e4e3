"""A splittable OSM XML reader that parses each file in parallel.

Spark's built-in XML source reads a whole file in one task, once per element kind. This reader splits
a file at opening tags and parses each split independently. The splits together cover every byte, so a
malformed file cannot go undetected.

Text that looks like a tag may be inside a comment, a CDATA section or a processing instruction. Each
byte range is therefore pre-scanned once per possible initial state. Chaining the state transitions
gives its actual initial state, and with it the offset of its first real element.

The pre-scan also records the element kinds in each range. Extracts list nodes, ways and relations
in order, so reading one kind scans little more than that kind's section of a file.
"""

import re
from collections.abc import Collection, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeloom import countries
from placeloom.functions.arrays import expand_ranges, offsets
from placeloom.sources.extracts import (
    ElementsInFiles,
    build_element_batch,
    find_extracts,
    parallelize_work_items,
    opened,
)
from placeloom.sources.markup import (
    CLOSING_DELIMITERS,
    TagIndex,
    validate_and_clean_markup,
)
from placeloom.sources.tables import Elements

BYTES_PER_TASK = 32 << 20

_CHUNK_BYTES = 1 << 20
_KINDS = ("node", "way", "relation")
_OPENING_TAG = re.compile(rb"<(?:node|way|relation)[\s/>]")
_OPENING_DELIMITER_PATTERN = re.compile(b"|".join(map(re.escape, CLOSING_DELIMITERS)))
# Each state is the closing delimiter of the currently open non-markup section, or empty if none is open.
_SCANNER_STATES = [b"", *CLOSING_DELIMITERS.values()]
_RANGE_COLUMNS = {"uri": pa.string(), "start": pa.int64(), "end": pa.int64()}


def read_xml(
    spark: SparkSession,
    folder: str,
    codes: countries.CountryCodes | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> Elements:
    """Read `<folder>/<country code>/*.osm`, in UTF-8 and without a document type.

    A malformed part is an error that names its file, raised when a table with rows in that part is read.
    """
    splits = _plan_splits(
        spark, find_extracts(spark, folder, "*.osm", codes), bytes_per_task
    )

    def scan(
        kind: str, schema: StructType, any_tag: Collection[str] | None
    ) -> DataFrame:
        matching_splits = [split for split in splits if kind in split["kinds"]]
        read = partial(_read_splits, kind=kind, names=schema.names, any_tag=any_tag)
        return parallelize_work_items(
            spark, matching_splits, **_RANGE_COLUMNS, country_code=pa.string()
        ).mapInArrow(read, schema)

    return ElementsInFiles.of(scan)


def _plan_splits(spark: SparkSession, files: list[dict], step: int) -> list[dict]:
    """Split files at element boundaries about every `step` bytes, recording the `kinds` each split may contain.

    Collects one row per task. A split without elements is assigned all kinds, so that it is still validated.
    """
    split_kinds = {file["uri"]: {0: _KINDS} for file in files}
    large_files = [file for file in files if file["size"] > step]
    if ranges := [
        file | {"start": offset, "end": offset + step}
        for file in large_files
        for offset in range(0, file["size"], step)
    ]:
        scans_df = parallelize_work_items(spark, ranges, **_RANGE_COLUMNS).mapInArrow(
            _scan_ranges,
            "uri STRING, start BIGINT, outcomes ARRAY<ARRAY<BIGINT>>, kinds ARRAY<STRING>",
        )
        state = 0
        for uri, start, outcomes, kinds in sorted(scans_df.collect()):
            state, *first_element = outcomes[state if start else 0]
            split_kinds[uri] |= dict.fromkeys(first_element if start else [0], kinds)
    return [
        file | {"start": start, "end": end, "kinds": split_kinds[file["uri"]][start]}
        for file in files
        for start, end in pairwise([*split_kinds[file["uri"]], file["size"]])
    ]


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with opened(byte_range["uri"]) as file:
            start, end = (
                _find_offset_after_bracket(file, byte_range["start"])
                if byte_range["start"]
                else 0
            ), _find_offset_after_bracket(file, byte_range["end"])
            data = file.read_at(end - start, start)
        outcomes = [
            _scan(data, start, closing_delimiter)
            for closing_delimiter in _SCANNER_STATES
        ]
        kinds = [kind for kind in _KINDS if _contains_opening_tag(data, kind)] or _KINDS
        scan_result = {
            "uri": byte_range["uri"],
            "start": byte_range["start"],
            "outcomes": outcomes,
            "kinds": kinds,
        }
        yield pa.RecordBatch.from_pylist([scan_result])


def _contains_opening_tag(data: bytes, kind: str) -> bool:
    return f"<{kind}".encode() in data


def _find_offset_after_bracket(file: pa.NativeFile, at: int) -> int:
    """Return the offset just after the next `>`, which is never in the middle of a delimiter."""
    for start in range(at, file.size(), _CHUNK_BYTES):
        if (index := file.read_at(_CHUNK_BYTES, start).find(b">")) >= 0:
            return start + index + 1
    return file.size()


def _scan(data: bytes, offset: int, closing_delimiter: bytes) -> list[int]:
    """Return the index of the scanner state after `data`, followed by the offset of its first element, if any."""
    position, first_element = 0, []
    while (position := data.find(closing_delimiter, position)) >= 0:
        delimiter_match = _OPENING_DELIMITER_PATTERN.search(data, position)
        if not first_element and (
            tag_match := _OPENING_TAG.search(
                data,
                position,
                delimiter_match.start() if delimiter_match else len(data),
            )
        ):
            first_element = [offset + tag_match.start()]
        if not delimiter_match:
            return [0, *first_element]
        position = delimiter_match.end()
        closing_delimiter = CLOSING_DELIMITERS[delimiter_match[0]]
    return [_SCANNER_STATES.index(closing_delimiter), *first_element]


def _read_splits(
    batches: Iterator[pa.RecordBatch],
    kind: str,
    names: list[str],
    any_tag: Collection[str] | None,
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        start, end = split["start"], split["end"]
        with opened(split["uri"]) as file:
            prefix, suffix = b"<osm>" if start else b"", (
                b"</osm>" if end < file.size() else b""
            )
            for chunk in _iter_element_chunks(
                validate_and_clean_markup(
                    b"".join([prefix, file.read_at(end - start, start), suffix])
                )
            ):
                if _contains_opening_tag(chunk, kind):
                    columns = decode_element_columns(
                        TagIndex(chunk), kind, "tags" in names, any_tag
                    )
                    yield build_element_batch(
                        split["country_code"], kind, columns
                    ).select(names)


def _iter_element_chunks(markup: bytes) -> Iterator[bytes]:
    """Yield chunks of complete elements, sized to roughly fit in the CPU cache."""
    start = 0
    while tag_match := _OPENING_TAG.search(markup, start + _CHUNK_BYTES):
        yield markup[start : tag_match.start()]
        start = tag_match.start()
    yield markup[start:]


def decode_element_columns(
    tags: TagIndex,
    kind: str,
    with_tags: bool = True,
    any_tag: Collection[str] | None = None,
) -> dict:
    """Decode elements of one kind. If `any_tag` is set, skip non-matching elements after decoding only their keys."""
    starts, ends = _spans(tags, kind)

    def read_required_attribute(
        positions: np.ndarray, attribute: str, data_type: pa.DataType = pa.string()
    ) -> pa.Array:
        values = tags.values(positions, attribute)
        if values.null_count:
            raise ValueError(f"the attribute {attribute} is missing")
        return values.cast(data_type)

    def find_children(name: str) -> tuple[np.ndarray, np.ndarray]:
        positions = tags.named(name)
        parent_indices, child_indices = expand_ranges(
            np.searchsorted(positions, starts), np.searchsorted(positions, ends)
        )
        return parent_indices, positions[child_indices]

    def build_offsets(parent_indices: np.ndarray) -> pa.Array:
        return offsets(np.bincount(parent_indices, minlength=len(starts)))

    if any_tag is not None:
        parent_indices, tag_positions = find_children("tag")
        key_mask = pc.is_in(
            read_required_attribute(tag_positions, "k"),
            pa.array(list(any_tag), pa.string()),
        )
        matching_indices = np.unique(
            parent_indices[key_mask.to_numpy(zero_copy_only=False)]
        )
        starts, ends = starts[matching_indices], ends[matching_indices]
    columns = {"element_id": read_required_attribute(starts, "id", pa.int64())}
    if with_tags:
        parent_indices, tag_positions = find_children("tag")
        columns["tags"] = pa.MapArray.from_arrays(
            build_offsets(parent_indices),
            read_required_attribute(tag_positions, "k"),
            read_required_attribute(tag_positions, "v"),
        )
    if kind == "node":
        return columns | {
            axis: read_required_attribute(starts, axis, pa.float64())
            for axis in ("lon", "lat")
        }
    parent_indices, child_positions = find_children("nd" if kind == "way" else "member")
    refs = read_required_attribute(child_positions, "ref", pa.int64())
    if kind == "way":
        return columns | {
            "refs": pa.ListArray.from_arrays(build_offsets(parent_indices), refs)
        }
    fields = [
        read_required_attribute(child_positions, "type"),
        refs,
        tags.values(child_positions, "role").fill_null(""),
    ]
    members = pa.StructArray.from_arrays(fields, ["kind", "ref_id", "member_role"])
    return columns | {
        "members": pa.ListArray.from_arrays(build_offsets(parent_indices), members)
    }


def _spans(tags: TagIndex, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the opening and closing tag positions for the elements of one kind."""
    opening_tags = {name: tags.named(name) for name in _KINDS}
    closing_tags = tags.named(f"/{kind}")
    starts = opening_tags[kind]
    all_starts = np.sort(np.concatenate(list(opening_tags.values())))
    ends = starts.copy()
    has_body = ~tags.close_themselves(starts)
    if not np.array_equal(
        np.searchsorted(all_starts, starts[has_body]) + 1,
        np.searchsorted(all_starts, closing_tags),
    ):
        raise ValueError("an element within an element")
    ends[has_body] = closing_tags
    return starts, ends
