"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each document is split into full-length sequences and a remainder. The remainders of a block of
documents are bin-packed into the fewest windows that could hold them, and windows are added while
any of them overflows. Blocks are formed within input partitions, so neither texts nor tokens are
shuffled, and no id, source or group of duplicates can become a hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from placeloom.llm.kernels.differencing import partition_into_windows
from placeloom.llm.text import text_or_empty
from placeloom.llm.tokens import Vocabulary, id_array
from placeloom.operators.relational import summarize
from placeloom.schemas import LONG, columns

_SEQUENCES_PER_BATCH = 1024
_PARTITION_SHIFT = 33


class _Piece(NamedTuple):
    key: object
    row: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int) -> "_Piece":
        return _Piece(
            self.key,
            self.row,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most `capacity` tokens, in blocks of `block_documents`.

    Windows are added only until a block's padding fraction would exceed `max_padding`. Windows that
    still overflow are then trimmed to capacity, and their overflow is repacked with the pieces from
    the other windows. A larger `max_padding` therefore splits fewer documents.
    """

    vocabulary: Vocabulary
    capacity: int = 1024
    max_padding: float = 0.02
    block_documents: int = 2048

    def __post_init__(self):
        if (
            self.capacity < 1
            or self.block_documents < 1
            or not 0 <= self.max_padding < 1
        ):
            raise ValueError(f"parameters out of range: {self}")

    def pieces(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Tokenize and pack the documents, returning one row per piece.

        Each row has the document id, the piece's `start` and `length` within the document,
        `doc_tokens`, `sequence_id`, `offset`, `row_id` and the binary token `ids`.

        Every token belongs to exactly one piece, regardless of text length. Null or empty text
        produces only the EOS token. Rows with null or duplicate ids are all packed and can be
        distinguished by `row_id`. Sequence ids are unique but not consecutive. Each partition is
        sorted deterministically by content, including ties, so task retries produce the same
        sequences. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(
            col(id_column).alias("key"), text_or_empty(text_column).alias("text")
        )
        long_fields = dict.fromkeys(
            ("start", "length", "doc_tokens", "sequence_id", "offset", "row_id"), LONG
        )
        schema = columns(
            key=texts.schema["key"].dataType, **long_fields, ids=BinaryType()
        )
        row_type = pa.struct(to_arrow_schema(schema))

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
            documents = (
                _Piece(key, row_id, len(token_ids), 0, token_ids)
                for row_id, (key, token_ids) in enumerate(
                    self.vocabulary.encode(batches), base_id
                )
            )
            for sequences in batched(
                enumerate(self._sequences(documents), base_id), _SEQUENCES_PER_BATCH
            ):
                rows = [
                    row
                    for sequence_id, pieces in sequences
                    for row in _iter_piece_rows(pieces, sequence_id)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        ordered = (
            texts.withColumn("draw", xxhash64("key", "text"))
            .sortWithinPartitions("draw", "key")
            .drop("draw")
        )
        return ordered.mapInArrow(pack_partition, schema).toDF(
            id_column, *schema.names[1:]
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble one row per sequence, with integer token `ids` and piece `lengths` for attention masks.

        Each sequence is padded to `capacity` unless its length is a power of two.
        """
        decoded = pieces.select(
            "sequence_id", "offset", "length", id_array("ids").alias("ids")
        )
        grouped = summarize(
            decoded,
            ["sequence_id"],
            n="INT(sum(length))",
            parts="sort_array(collect_list(struct(offset, length, ids)))",
        )
        padding = (
            f"array_repeat({pad_id}, IF(bit_count(n) = 1, 0, {self.capacity} - n))"
        )
        return grouped.selectExpr(
            "sequence_id",
            f"flatten(parts.ids) || {padding} AS ids",
            "parts.length AS lengths",
        )

    def _sequences(self, documents: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        remainders = []
        for document in documents:
            remainder_start = document.doc_tokens - document.doc_tokens % self.capacity
            yield from (
                [document.part(start, start + self.capacity)]
                for start in range(0, remainder_start, self.capacity)
            )
            if remainder_start < document.doc_tokens:
                remainders.append(document.part(remainder_start, document.doc_tokens))
            if len(remainders) == self.block_documents:
                yield from self._balance(remainders)
                remainders = []
        if remainders:
            yield from self._balance(remainders)

    def _balance(self, pieces: list[_Piece]) -> Iterator[list[_Piece]]:
        fractional_windows = sum(len(piece.ids) for piece in pieces) / self.capacity
        n_windows = ceil(fractional_windows)
        increment = ceil(fractional_windows / 256)
        n_spare = max(int(fractional_windows / (1 - self.max_padding)) - n_windows, 0)
        while pieces:
            assignments = partition_into_windows(
                [len(piece.ids) for piece in pieces], n_windows
            )
            windows = [
                (load, [pieces[index] for index in sorted(indices)])
                for load, indices in assignments
            ]
            overflowing = [window for load, window in windows if load > self.capacity]
            if not overflowing:
                yield from (window for _, window in windows)
                return
            if n_spare:
                # Double the increment so that even a block that is far from fitting needs few retries.
                n_added = min(increment, n_spare)
                n_windows = n_windows + n_added
                n_spare = n_spare - n_added
                increment = 2 * increment
                continue
            pieces = [
                piece
                for load, window in windows
                if load <= self.capacity
                for piece in window
            ]
            for window in overflowing:
                packed, overflow = self._trimmed(window)
                yield packed
                pieces += overflow
            n_windows -= len(overflowing)

    def _trimmed(self, window: list[_Piece]) -> tuple[list[_Piece], list[_Piece]]:
        """Return the pieces that exactly fill the window and the overflow, splitting at most one piece."""
        packed = []
        overflow = []
        remaining_capacity = self.capacity
        for piece in sorted(window, key=lambda piece: len(piece.ids)):
            n_packed = min(remaining_capacity, len(piece.ids))
            if n_packed > 0:
                packed.append(piece.part(0, n_packed))
            if n_packed < len(piece.ids):
                overflow.append(piece.part(n_packed, len(piece.ids)))
            remaining_capacity -= n_packed
        return packed, overflow


def _iter_piece_rows(pieces: list[_Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for key, row_id, doc_tokens, start, token_ids in pieces:
        yield key, start, len(
            token_ids
        ), doc_tokens, sequence_id, offset, row_id, token_ids.tobytes()
        offset += len(token_ids)
