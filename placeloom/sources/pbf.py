"""Decode any byte range of an OSM PBF file into Arrow.

A file is a sequence of independently compressed blocks. A range reads the blocks that start in it, and
locates the first by searching for the block header signature. Compressed data could contain that signature
by chance, so each range verifies that the next one will start exactly where its own last block ends.
"""

import lzma
import re
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import expand_ranges, nest, offsets, make_struct_array

KNOWN_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
SORTED_BY_KIND = b"Sort.Type_then_ID"
KINDS = ("node", "way", "relation")
MAX_HEADER_BYTES = 64 << 10

# Data block signature: the header length followed by the header's first field.
_BLOCK_OPENING = re.compile(rb"\x00\x00..\x0a\x07OSMData", re.DOTALL)
_OPENING_BYTES = 13
_SEARCH_BYTES = 256 << 10

# Field numbers of the format's protocol buffer messages.
HEADER_TYPE, HEADER_DATA_SIZE = 1, 3
BLOB_RAW = 1
BLOB_RAW_SIZE = 2
BLOB_ZLIB = 3
BLOB_LZMA = 4
BLOB_LZ4 = 6
BLOB_ZSTD = 7
REQUIRED_FEATURES, OPTIONAL_FEATURES = 4, 5
STRING_TABLE = 1
GROUPS = 2
GRANULARITY = 17
LAT_OFFSET = 19
LON_OFFSET = 20
STRINGS = 1
PLAIN_NODES = 1
DENSE_NODES = 2
WAYS = 3
RELATIONS = 4
ID, KEYS, VALUES = 1, 2, 3
LAT, LON, DENSE_TAGS = 8, 9, 10
REFS = 8
MEMBER_ROLES, MEMBER_IDS, MEMBER_TYPES = 8, 9, 10

Message = dict[int, list[bytes]]


def iter_data_blocks(file: pa.NativeFile, start: int, stop: int) -> Iterator[Message]:
    """Yield the decompressed data blocks that start in a byte range. The first range validates the file header."""
    offset = _find_block(file, start, stop) if start else _read_file_header(file)[1]
    file_size = file.size()
    if offset is None:
        return
    while offset < file_size and (
        offset < stop or not _BLOCK_OPENING.match(file.read_at(_OPENING_BYTES, offset))
    ):
        payload_start, offset = _read_block_extent(file, offset, b"OSMData")
        yield _decompress_block(file.read_at(offset - payload_start, payload_start))
    if offset < file_size:
        # Detect a truncated block here, because the next range would skip it as a false signature match.
        _read_block_extent(file, offset, b"OSMData")
    if _find_block(file, stop, offset) is not None:
        raise ValueError(
            f"the block that ends at byte {offset} holds what looks like another; read the file in one range"
        )


def is_sorted_by_kind(file: pa.NativeFile) -> bool:
    return SORTED_BY_KIND in _read_file_header(file)[0][OPTIONAL_FEATURES]


def first_kind_from(file: pa.NativeFile, start: int) -> int:
    """Return the `KINDS` index of the first element in the blocks from `start` on, or `len(KINDS)` if there is none."""
    for group in (
        _parse_message(group)
        for block in iter_data_blocks(file, start, file.size())
        for group in block[GROUPS]
    ):
        for kind_index, field in (
            (0, PLAIN_NODES),
            (0, DENSE_NODES),
            (1, WAYS),
            (2, RELATIONS),
        ):
            if group[field]:
                return kind_index
    return len(KINDS)


def has_any_string(block: Message, strings: Collection[str]) -> bool:
    """Check whether any of `strings` may be a key, value or role in the block. False positives are possible."""
    return any(string.encode() in block[STRING_TABLE][0] for string in strings)


def _read_block_extent(
    file: pa.NativeFile, offset: int, block_type: bytes
) -> tuple[int, int]:
    """Return the payload's start and stop offsets for the block at `offset`."""
    header_length = int.from_bytes(file.read_at(4, offset), "big")
    if not 0 < header_length <= min(MAX_HEADER_BYTES, file.size() - offset - 4):
        raise ValueError(f"no block header at byte {offset}")
    header = _parse_message(file.read_at(header_length, offset + 4))
    start = offset + 4 + header_length
    if header[HEADER_TYPE] != [block_type]:
        raise ValueError(f"unexpected block {header[HEADER_TYPE]} at byte {offset}")
    if (
        not start
        < (stop := start + _decode_int64_field(header, HEADER_DATA_SIZE))
        <= file.size()
    ):
        raise EOFError("the file ends within a block")
    return start, stop


def _read_file_header(file: pa.NativeFile) -> tuple[Message, int]:
    start, stop = _read_block_extent(file, 0, b"OSMHeader")
    header = _decompress_block(file.read_at(stop - start, start))
    if unsupported_features := set(header[REQUIRED_FEATURES]) - KNOWN_FEATURES:
        raise ValueError(f"unsupported features {unsupported_features}")
    return header, stop


def _find_block(file: pa.NativeFile, start: int, stop: int) -> int | None:
    for offset in range(start, min(stop, file.size()), _SEARCH_BYTES):
        for match in _BLOCK_OPENING.finditer(
            file.read_at(min(_SEARCH_BYTES, stop - offset) + _OPENING_BYTES - 1, offset)
        ):
            with suppress(ValueError, EOFError, LookupError):
                _read_block_extent(file, offset + match.start(), b"OSMData")
                return offset + match.start()
    return None


def _decode_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] >= 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _parse_message(data: bytes) -> Message:
    """Return each field's values as raw bytes, so that packed and unpacked numbers can be decoded the same way."""
    message, offset = defaultdict(list), 0
    while offset < len(data):
        key, start = _decode_varint(data, offset)
        if key & 7 == 0:
            offset = _decode_varint(data, start)[1]
        elif key & 7 == 2:
            length, start = _decode_varint(data, start)
            offset = start + length
        else:
            offset = start + {1: 8, 5: 4}[key & 7]
        message[key >> 3].append(data[start:offset])
    if offset > len(data):
        raise EOFError("a message ends within a field")
    return message


def _decode_int64_field(message: Message, field: int, default: int = 0) -> int:
    """Decode a field as a signed 64-bit integer."""
    return (
        (_decode_varint(message[field][-1], 0)[0] + 2**63) % 2**64 - 2**63
        if message[field]
        else default
    )


class _MessageBatch:
    """Vectorized parser for messages of one type. Each pass reads the next field of every message."""

    def __init__(self, encoded_messages: list[bytes]):
        self._octets = np.frombuffer(b"".join(encoded_messages), np.uint8)
        self._n_messages = len(encoded_messages)
        lengths = np.fromiter(map(len, encoded_messages), np.int64)
        ends = np.cumsum(lengths)
        positions = ends - lengths
        field_batches = [np.empty((4, 0), np.int64)]
        while len(pending := np.flatnonzero(positions < ends)):
            key, start = self._varints(positions[pending])
            wire_type = key & 7
            stop = start + np.where(wire_type == 1, 8, 4)
            is_varint = wire_type % 2 == 0
            value = np.zeros(len(key), np.int64)
            value[is_varint], stop[is_varint] = self._varints(start[is_varint])
            start, stop = np.where(wire_type == 2, (stop, stop + value), (start, stop))
            if np.any(
                (stop > ends[pending])
                | (stop < start)
                | ~np.isin(wire_type, (0, 1, 2, 5))
            ):
                raise ValueError("a message has a malformed field")
            positions[pending] = stop
            field_batches.append((pending, key >> 3, start, stop))
        fields = np.concatenate(field_batches, axis=1)
        self._owner, self._field, self._start, self._stop = fields[
            :, np.argsort(fields[0], kind="stable")
        ]

    def _varints(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, positions, pending, shift = (
            np.zeros(len(positions), np.int64),
            positions.copy(),
            np.arange(len(positions)),
            0,
        )
        while len(pending):
            current_bytes = self._octets[positions[pending]]
            values[pending] |= (current_bytes & 0x7F).astype(np.int64) << shift
            positions[pending] += 1
            pending = pending[current_bytes >= 0x80]
            shift = shift + 7
        return values, positions

    def numbers(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode a varint field across all messages, returning the values and the count per message."""
        field_mask = self._field == field
        range_indices, positions = expand_ranges(
            self._start[field_mask], self._stop[field_mask]
        )
        field_bytes = self._octets[positions]
        bounds = np.concatenate([[0], np.flatnonzero(field_bytes < 0x80) + 1])
        shifts = 7 * (
            np.arange(len(field_bytes)) - np.repeat(bounds[:-1], np.diff(bounds))
        )
        values = np.bitwise_or.reduceat(
            (field_bytes & 0x7F).astype(np.int64) << shifts, bounds[:-1]
        )
        return values, np.bincount(
            self._owner[field_mask][range_indices[bounds[:-1]]],
            minlength=self._n_messages,
        )

    def deltas(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `numbers`, but decode zigzag-encoded deltas and accumulate them within each message."""
        zigzag, counts = self.numbers(field)
        running_totals = np.cumsum(
            (zigzag.view(np.uint64) >> 1).view(np.int64) ^ -(zigzag & 1)
        )
        preceding_totals = np.concatenate([[0], running_totals])[
            np.cumsum(counts) - counts
        ]
        return running_totals - np.repeat(preceding_totals, counts), counts


def _decompress_block(data: bytes) -> Message:
    blob = _parse_message(data)
    if blob[BLOB_ZLIB]:
        return _parse_message(zlib.decompress(blob[BLOB_ZLIB][0]))
    if blob[BLOB_LZMA]:
        return _parse_message(lzma.decompress(blob[BLOB_LZMA][0]))
    for field, codec in ((BLOB_LZ4, "lz4_raw"), (BLOB_ZSTD, "zstd")):
        if blob[field]:
            return _parse_message(
                pa.decompress(
                    blob[field][0],
                    _decode_int64_field(blob, BLOB_RAW_SIZE),
                    codec,
                    asbytes=True,
                )
            )
    return _parse_message(blob[BLOB_RAW][0])


def elements(
    block: Message, kinds: Collection[str], with_tags: bool
) -> Iterator[tuple[str, dict]]:
    """Yield `(kind, columns)` for each element group in a data block whose kind is in `kinds`."""
    strings = pa.array(
        _parse_message(block[STRING_TABLE][0])[STRINGS], pa.binary()
    ).cast(pa.string())

    def build_tags(keys: np.ndarray, values: np.ndarray, counts: np.ndarray) -> dict:
        return {
            "tags": pa.MapArray.from_arrays(
                offsets(counts), strings.take(keys), strings.take(values)
            )
        }

    def decode_tags(messages: _MessageBatch) -> dict:
        return (
            build_tags(messages.numbers(KEYS)[0], *messages.numbers(VALUES))
            if with_tags
            else {}
        )

    def decode_node_columns(messages: _MessageBatch) -> dict:
        coordinates = {
            name: (
                _decode_int64_field(block, offset_field)
                + _decode_int64_field(block, GRANULARITY, 100)
                * messages.deltas(field)[0]
            )
            / 1e9
            for name, field, offset_field in (
                ("lon", LON, LON_OFFSET),
                ("lat", LAT, LAT_OFFSET),
            )
        }
        return {"element_id": messages.deltas(ID)[0], **coordinates}

    for group in map(_parse_message, block[GROUPS]):
        for dense_nodes in (
            _MessageBatch([encoded])
            for encoded in group[DENSE_NODES]
            if "node" in kinds
        ):
            columns = decode_node_columns(dense_nodes)
            yield "node", columns | (
                build_tags(*_decode_dense_tags(dense_nodes, len(columns["element_id"])))
                if with_tags
                else {}
            )
        if group[PLAIN_NODES] and "node" in kinds:
            nodes = _MessageBatch(group[PLAIN_NODES])
            yield "node", decode_node_columns(nodes) | decode_tags(nodes)
        if group[WAYS] and "way" in kinds:
            ways = _MessageBatch(group[WAYS])
            yield "way", {
                "element_id": ways.numbers(ID)[0],
                "refs": nest(*ways.deltas(REFS)),
            } | decode_tags(ways)
        if group[RELATIONS] and "relation" in kinds:
            relations = _MessageBatch(group[RELATIONS])
            member_ids, counts = relations.deltas(MEMBER_IDS)
            members = make_struct_array(
                kind=pa.array(KINDS).take(relations.numbers(MEMBER_TYPES)[0]),
                ref_id=member_ids,
                member_role=strings.take(relations.numbers(MEMBER_ROLES)[0]),
            )
            columns = {
                "element_id": relations.numbers(ID)[0],
                "members": nest(members, counts),
            }
            yield "relation", columns | decode_tags(relations)


def _decode_dense_tags(
    dense_nodes: _MessageBatch, n_nodes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return key indices, value indices and the tag count per node. A zero key terminates a node's tags."""
    tag_stream, _ = dense_nodes.numbers(DENSE_TAGS)
    zero_indices = np.flatnonzero(tag_stream == 0)
    delimiter_indices = zero_indices[np.diff(zero_indices, prepend=-1) % 2 == 1]
    pairs = np.delete(tag_stream, delimiter_indices)
    counts = (
        np.diff(delimiter_indices, prepend=-1) // 2
        if len(tag_stream)
        else np.zeros(n_nodes, dtype=np.int64)
    )
    return pairs[0::2], pairs[1::2], counts
