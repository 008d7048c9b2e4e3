"""Token ids in raw shard files, with a minimal perfect hash index for constant-time lookup by key.

    store.json       metadata: bytes per token id and number of index partitions; written last
    shards/*.bin     raw little-endian token ids; documents are in key order across the sorted files
    index/*.mph      a key count, one pilot per bucket, and one slot per key
    catalog/         a Parquet table of every document's key, occurrence and location

A key's SHA-256 determines its index partition, bucket, slot and fingerprint. The slot holds the
document's location and the fingerprint, which is used to reject unknown keys. A lookup takes three
small index reads and one shard read, regardless of store size. Duplicate keys are distinguished by
a zero-based *occurrence*, which is hashed with the key so that every row has its own slot.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from placeloom.functions.arrays import run_start_mask
from placeloom.llm.files import created, create_empty_folder
from placeloom.llm.frames import size_aware_join, get_shuffle_partitions
from placeloom.llm.kernels.batches import slices, text_bytes
from placeloom.llm.kernels.perfect_hash import (
    PILOT_DTYPE,
    bucket_index,
    find_pilots,
    n_buckets,
    slot_index,
)
from placeloom.llm.text import text_or_empty
from placeloom.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from placeloom.operators.relational import summarize
from placeloom.schemas import LONG, columns
from placeloom.sources.extracts import opened
from placeloom.storage.files import Files
from placeloom.storage.scratch import stage_table

SHARD_TOKENS = 1 << 28
KEYS_PER_PART = 250_000

_LOCATION_COLUMNS = ("shard", "offset", "n_tokens", "start")
_COUNT_DTYPE = np.dtype("<i8")
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<u4"),
        ("n_tokens", "<u4"),
        ("start", "<i8"),
    ]
)
_DIGEST_DTYPE = np.dtype(
    [("part", ">u8"), ("address", ">u8"), ("probe", ">u8"), ("fingerprint", ">u8")]
)
_SHARDS_PER_TASK = 10**9
_ROWS_PER_BATCH = 10_000
_TOKENS_PER_BATCH = 1 << 20
# Sentinel bytes that never occur in valid UTF-8.
_NULL, _SEPARATOR = b"\xfe", b"\xff"


@dataclass(frozen=True)
class TokenStore:
    """A handle to a fully written token store. Keys are integers or strings."""

    uri: str
    id_bytes: int
    n_parts: int

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        key_column: str = "doc_id",
        text_column: str = "text",
        shard_tokens: int = SHARD_TOKENS,
        keys_per_part: int = KEYS_PER_PART,
    ) -> "TokenStore":
        """Tokenize all documents and write the store to `folder`, which must be new or empty.

        A shard is closed once it reaches `shard_tokens`; documents are never split across shards.
        Null or empty text encodes to just the end-of-document id. Every row is written and indexed.
        Null keys sort first, and rows with the same key are ordered by the hash of their text. Other
        columns are ignored, and empty input produces an empty store.
        """
        if not 0 < shard_tokens <= 1 << 32:
            raise ValueError("offsets within a shard must fit into 32 bits")
        spark = docs.sparkSession
        uri = create_empty_folder(spark, folder)
        for subfolder in ("shards", "index"):
            create_empty_folder(spark, f"{folder}/{subfolder}")
        n_parts = max(get_shuffle_partitions(docs), ceil(docs.count() / keys_per_part))
        store = cls(uri, 2 if vocabulary.largest_id() < 1 << 16 else 4, n_parts)
        texts = docs.select(
            col(key_column).alias("key"), text_or_empty(text_column).alias("text")
        )
        locations = stage_table(
            store._write_shards(texts, vocabulary, shard_tokens), "token-places"
        )
        _build_catalog(locations).write.parquet(f"{folder}/catalog")
        n_keys = store._write_index(spark.read.parquet(f"{folder}/catalog"))
        metadata = {
            "id_bytes": store.id_bytes,
            "n_parts": n_parts,
            "n_keys": n_keys,
            "end_id": vocabulary.end_id,
        }
        Files(spark, folder).write_text(f"{folder}/store.json", json.dumps(metadata))
        return store

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by URI or absolute local path. Neither this nor `get` needs a Spark session."""
        with opened(f"{uri}/store.json") as file:
            metadata = json.loads(file.read())
        return cls(uri, metadata["id_bytes"], metadata["n_parts"])

    def get(self, key: int | str | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if this key and occurrence are not in the store."""
        key_bytes = _NULL if key is None else str(key).encode()
        key_bytes += _SEPARATOR + str(occurrence).encode() if occurrence else b""
        digest = np.frombuffer(hashlib.sha256(key_bytes).digest(), _DIGEST_DTYPE)
        with opened(
            self._index_uri((int(digest["part"][0]) >> 32) % self.n_parts)
        ) as file:
            n_keys = int(_read(file, _COUNT_DTYPE, 0)[0])
            if n_keys == 0:
                return None
            pilot = _read(
                file,
                PILOT_DTYPE,
                bucket_index(digest["address"], n_keys)[0],
                after=_COUNT_DTYPE.itemsize,
            )
            (slot,) = _read(
                file,
                _SLOT_DTYPE,
                slot_index(digest["probe"], pilot, n_keys)[0],
                after=_slots_offset(n_keys),
            )
        if slot["fingerprint"] != digest["fingerprint"][0]:
            return None
        with opened(self._shard_uri(slot["shard"])) as file:
            return self._read_ids(file, slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the `key` and `occurrence` of every stored row."""
        return spark.read.parquet(f"{unquote(self.uri)}/catalog").select(
            "key", "occurrence"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return `start` (global token offset), `n_tokens` and binary `ids` for each row whose `key` is stored.

        Without an `occurrence` column, each key matches its first occurrence and null keys are dropped.
        Keys are grouped by index partition for the lookup, then by shard and offset range for the read.
        """
        if "occurrence" not in keys.columns:
            keys = keys.where("key IS NOT NULL").selectExpr("key", "0L AS occurrence")
        location_schema = columns(
            key=keys.schema["key"].dataType,
            n_rows=LONG,
            **dict.fromkeys(_LOCATION_COLUMNS, LONG),
        )
        lookup_keys = self._with_digest(
            summarize(keys, ["key", "occurrence"], n_rows="count(*)")
        )
        locations = lookup_keys.groupBy("part").applyInArrow(
            lambda part: self._locate(part), location_schema
        )
        shard_ranges = locations.repartition(
            self.n_parts, "shard", expr(f"offset DIV {_TOKENS_PER_BATCH}")
        )
        documents = shard_ranges.sortWithinPartitions("shard", "offset").mapInArrow(
            self._read_documents, columns(location_schema, ids=BinaryType())
        )
        return documents.selectExpr(
            "key", "start", "n_tokens", "ids", "explode(sequence(1, n_rows)) AS copy"
        ).drop("copy")

    def _shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shards/{shard:016d}.bin"

    def _index_uri(self, part: int) -> str:
        return f"{self.uri}/index/{part:07d}.mph"

    def _with_digest(self, df: DataFrame) -> DataFrame:
        key_expr = f"""coalesce(BINARY(STRING(key)), X'{_NULL.hex()}')
            || IF(occurrence > 0, X'{_SEPARATOR.hex()}' || BINARY(STRING(occurrence)), X'')"""
        return df.selectExpr("*", f"sha2({key_expr}, 256) AS hex").selectExpr(
            *df.columns,
            "unhex(hex) AS digest",
            f"BIGINT(conv(left(hex, 8), 16, 10)) % {self.n_parts} AS part",
        )

    def _write_shards(
        self, texts: DataFrame, vocabulary: Vocabulary, shard_tokens: int
    ) -> DataFrame:
        """Sort the texts by key, tokenize and write each range partition, and return the document locations."""
        schema = columns(
            key=texts.schema["key"].dataType,
            shard=LONG,
            nth=LONG,
            offset=LONG,
            n_tokens=LONG,
        )
        row_type = pa.struct(to_arrow_schema(schema))

        def assign_locations(
            documents: Iterable[tuple[object, np.ndarray]],
        ) -> Iterator[tuple]:
            shard = TaskContext.get().partitionId() * _SHARDS_PER_TASK
            offset = 0
            for key, ids in documents:
                yield shard, offset, key, ids
                shard, offset = (
                    (shard, offset + len(ids))
                    if offset + len(ids) < shard_tokens
                    else (shard + 1, 0)
                )

        def write_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for shard, documents in groupby(
                assign_locations(vocabulary.encode(batches)), itemgetter(0)
            ):
                with created(self._shard_uri(shard)) as file:
                    for doc_index, (_, offset, key, ids) in enumerate(documents):
                        file.write(ids.astype(f"<u{self.id_bytes}"))
                        yield key, shard, doc_index, offset, len(ids)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(write_documents(batches), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

        partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
            "key", "tie"
        )
        return partitioned.sortWithinPartitions("key", "tie").mapInArrow(
            write_partition, schema
        )

    def _write_index(self, catalog: DataFrame) -> int:
        entries = self._with_digest(catalog).select(
            "part", "digest", *_LOCATION_COLUMNS
        )
        # Add a placeholder row with a null digest to each index partition so empty ones are written too.
        parts = entries.unionByName(
            catalog.sparkSession.range(self.n_parts).toDF("part"),
            allowMissingColumns=True,
        )
        counts = parts.groupBy("part").applyInArrow(
            lambda part: self._write_part(part), "n_keys long"
        )
        return counts.selectExpr("sum(n_keys)").first()[0]

    def _write_part(self, part: pa.Table) -> pa.Table:
        entries = part.drop_null().sort_by("start")
        digests = _unpack_digests(entries)
        n_keys = len(entries)
        pilots = find_pilots(digests["address"], digests["probe"])
        slots = np.zeros(n_keys, _SLOT_DTYPE)
        slot_indices = slot_index(
            digests["probe"], pilots[bucket_index(digests["address"], n_keys)], n_keys
        )
        slots["fingerprint"][slot_indices] = digests["fingerprint"]
        for name in _LOCATION_COLUMNS:
            slots[name][slot_indices] = entries[name].to_numpy()
        with created(self._index_uri(part["part"][0].as_py())) as file:
            file.write(
                np.array(n_keys, _COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + slots.tobytes()
            )
        return pa.table({"n_keys": [n_keys]})

    def _locate(self, lookup_keys: pa.Table) -> pa.Table:
        with opened(self._index_uri(lookup_keys["part"][0].as_py())) as file:
            n_keys = int(_read(file, _COUNT_DTYPE, 0)[0])
            pilots = _read(
                file, PILOT_DTYPE, 0, n_buckets(n_keys), after=_COUNT_DTYPE.itemsize
            )
            slots = _read(file, _SLOT_DTYPE, 0, n_keys, after=_slots_offset(n_keys))
        lookup_keys = lookup_keys if n_keys else lookup_keys[:0]
        digests = _unpack_digests(lookup_keys)
        slots = slots[
            slot_index(
                digests["probe"],
                pilots[bucket_index(digests["address"], n_keys)],
                n_keys,
            )
        ]
        locations = {name: slots[name].astype(np.int64) for name in _LOCATION_COLUMNS}
        candidates = pa.table(
            {"key": lookup_keys["key"], "n_rows": lookup_keys["n_rows"], **locations}
        )
        return candidates.filter(slots["fingerprint"] == digests["fingerprint"])

    def _read_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in shards[run_start_mask(shards)]:
                locations = batch.filter(shards == shard)
                offsets, lengths = (
                    locations["offset"].to_numpy(),
                    locations["n_tokens"].to_numpy(),
                )
                with opened(self._shard_uri(shard)) as file:
                    for chunk in slices(lengths, _TOKENS_PER_BATCH):
                        ids = [
                            self._read_ids(file, *span).tobytes()
                            for span in zip(offsets[chunk], lengths[chunk])
                        ]
                        yield locations[chunk].append_column(
                            "ids", pa.array(ids, pa.binary())
                        )

    def _read_ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        return _read(file, np.dtype(f"<u{self.id_bytes}"), offset, n_tokens).astype(
            TOKEN_ID_DTYPE
        )


def _build_catalog(locations: DataFrame) -> DataFrame:
    """Add `start` and `occurrence`. Equal keys are adjacent, so `occurrence` is the offset from the key's first row."""
    shards = summarize(locations, ["shard"], n_ids="sum(n_tokens)", n_rows="count(*)")
    # This is the only single-partition sort, and it has just one row per shard file.
    prefix_sums = (
        f"sum({column}) OVER (ORDER BY shard) - {column} AS {column}_before"
        for column in ("n_ids", "n_rows")
    )
    numbered = size_aware_join(
        locations,
        stage_table(shards.selectExpr("shard", *prefix_sums), "shard-starts"),
        ["shard"],
    )
    numbered = numbered.selectExpr(
        "*",
        "n_ids_before + offset AS start",
        "n_rows_before + nth AS number",
        "struct(key) AS name",
    )
    duplicate_keys = (
        summarize(numbered, ["name"], first="min(number)", n="count(*)")
        .where("n > 1")
        .drop("n")
    )
    return size_aware_join(
        numbered, stage_table(duplicate_keys, "shared-keys"), ["name"]
    ).selectExpr("key", "coalesce(number - first, 0) AS occurrence", *_LOCATION_COLUMNS)


def _unpack_digests(table: pa.Table) -> np.ndarray:
    return text_bytes(table["digest"].combine_chunks())[0].view(_DIGEST_DTYPE)


def _slots_offset(n_keys: int) -> int:
    return _COUNT_DTYPE.itemsize + PILOT_DTYPE.itemsize * n_buckets(n_keys)


def _read(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    count: int = 1,
    after: int = 0,
) -> np.ndarray:
    """Read `count` items from an array stored at byte offset `after`. Raises if the file is truncated."""
    data = file.read_at(
        int(count) * dtype.itemsize, after + int(start_index) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, int(count))
