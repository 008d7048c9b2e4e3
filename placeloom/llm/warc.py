"""Writing and reading WARC archives, with segmented records, chunked responses and revisits.

A record's segments may be spread across files in any order. The reader groups them by origin id,
sorts them by segment number and verifies their total length before decoding the chunked transfer
encoding, since a chunk may span segments. Unsegmented records are not shuffled.
"""

import base64
import gzip
import io
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from placeloom.functions.arrays import vectorized
from placeloom.llm.files import created, create_empty_folder
from placeloom.llm.frames import size_aware_join
from placeloom.llm.kernels.warc_records import (
    HeaderFields,
    extract_http_payload,
    build_http_response,
    read_records,
    serialize_record,
)
from placeloom.llm.text import text_or_empty
from placeloom.operators.relational import skew_join, summarize
from placeloom.schemas import TAGS, columns
from placeloom.sources.extracts import parallelize_work_items, opened
from placeloom.storage.files import Files
from placeloom.storage.scratch import stage_table

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = columns(fields=TAGS, block=BinaryType())
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 5000


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages as chunked HTTP responses, compressing each record separately.

    A response larger than `segment_bytes` is split using continuation records. A file is closed once
    it reaches `file_bytes`, even between two segments. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored, and the others become revisits of it.
    """

    segment_bytes: int = 16 << 20
    chunk_bytes: int = 4 << 10
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 1000
    compression_level: int = 1

    def write(
        self,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
    ) -> int:
        """Write a record for every row to `folder`, which must be new or empty, and return the file count.

        Null HTML becomes an empty payload, and a null URL becomes `about:blank`. Spaces, control and
        non-ASCII characters in a URL are percent-encoded. A null id is omitted from the headers and
        ranks lowest; ties on id are broken by a hash. Duplicate rows are all written, with the same
        record id. Other columns are ignored, and empty input produces no files.
        """
        uri = create_empty_folder(pages.sparkSession, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        rows = pages.select(
            col(id_column), col(url_column), text_or_empty(html_column)
        ).toDF("id", "url", "html")
        rows = rows.selectExpr(
            "id",
            "coalesce(url, 'about:blank') AS url",
            "BINARY(html) AS payload",
            "sha1(payload) AS digest",
        ).selectExpr("*", "md5(to_json(struct(id, url, digest))) AS record_id")
        digest_groups = summarize(
            rows.where(f"length(payload) >= {self.min_revisit_bytes}"),
            ["digest"],
            original="max(struct(id, record_id)).record_id",
            n="count(*)",
        )
        originals = stage_table(
            digest_groups.where("n > 1").drop("n"), "repeated-payloads"
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records = (
                gzip.compress(
                    serialize_record(fields, block), self.compression_level, mtime=0
                )
                for batch in batches
                for page in batch.to_pylist()
                for fields, block in self._records(page, date)
            )
            n_files = 0
            for first_record in records:
                n_files += 1
                with created(
                    f"{uri}/part-{TaskContext.get().partitionId():06d}-{n_files:05d}.warc.gz"
                ) as file:
                    for compressed in chain([first_record], records):
                        file.write(compressed)
                        if file.tell() >= self.file_bytes:
                            break
            yield pa.record_batch({"n_files": [n_files]})

        # Sort so that a retried task writes identical files.
        ordered = size_aware_join(rows, originals, ["digest"]).sortWithinPartitions(
            "id", "record_id"
        )
        return (
            ordered.mapInArrow(write_files, "n_files long")
            .selectExpr("coalesce(sum(n_files), 0)")
            .first()[0]
        )

    def _records(self, page: dict, date: str) -> Iterator[tuple[HeaderFields, bytes]]:
        page_record_id = uuid.UUID(page["record_id"])
        original_id = uuid.UUID(page["original"] or page["record_id"])
        target_uri = quote(page["url"], punctuation)

        def build_header(record_type: str, record_id: uuid.UUID) -> HeaderFields:
            return {
                "WARC-Type": record_type,
                "WARC-Record-ID": f"<{record_id.urn}>",
                "WARC-Date": date,
                "WARC-Target-URI": target_uri,
            }

        digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
        page_fields = {
            "WARC-Payload-Digest": f"sha1:{digest}",
            PAGE_ID_FIELD: _percent_encode(page["id"]),
        }
        if page_record_id != original_id:
            revisit_fields = {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": f"<{original_id.urn}>",
            }
            yield build_header(
                "revisit", page_record_id
            ) | page_fields | revisit_fields, b""
            return
        block = build_http_response(page["payload"], self.chunk_bytes)
        first_segment, *continuations = (
            block[start : start + self.segment_bytes]
            for start in range(0, len(block), self.segment_bytes)
        )
        page_fields |= {
            "Content-Type": "application/http;msgtype=response",
            "WARC-Segment-Number": 1 if continuations else None,
        }
        yield build_header("response", page_record_id) | page_fields, first_segment
        for segment_number, segment in enumerate(continuations, 2):
            segment_fields = {
                "WARC-Segment-Origin-ID": f"<{page_record_id.urn}>",
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number > len(continuations) else None
                ),
            }
            yield build_header(
                "continuation", uuid.uuid5(page_record_id, str(segment_number))
            ) | segment_fields, segment


def _percent_encode(value: object) -> str | None:
    return None if value is None else quote(str(value), punctuation)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the logical records of all `.warc` and `.warc.gz` files in a folder, with one task per file.

    Returns `record_id`, `record_type`, `target_uri`, `refers_to` (a record id), all `fields` keyed by
    lowercase name, `n_segments`, `payload` and `status`. The status is `ok` or the reason the payload
    is null: `missing_segment`, `conflicting_segments`, `wrong_length` or `broken_framing`.
    A revisit has no payload of its own; see `resolve_revisits`. Continuation records are
    deduplicated. A truncated or malformed archive raises `UnreadableFileError`.
    """
    uris = sorted(Files(spark, folder).sizes(f"{folder}/*.{{warc,warc.gz}}"))
    files = parallelize_work_items(
        spark, [{"uri": uri} for uri in uris], uri=pa.string()
    )
    unsegmented = _scan(files, segments=False).selectExpr(
        "*", "1 AS n_segments", "'ok' AS status"
    )
    records = unsegmented.unionByName(_reassemble_segments(_scan(files, segments=True)))
    content_expr = "IF(status = 'ok' AND fields['warc-type'] != 'revisit', block, NULL)"
    decoded = records.withColumn(
        "payload",
        _payloads(content_expr, "fields['content-type'] ILIKE 'application/http%'"),
    )
    return decoded.selectExpr(
        "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS record_id",
        "fields['warc-type'] AS record_type",
        "fields['warc-target-uri'] AS target_uri",
        "fields['warc-refers-to'] AS refers_to",
        "fields",
        "n_segments",
        "payload",
        "IF(status = 'ok' AND record_type != 'revisit' AND payload IS NULL, 'broken_framing', status) AS status",
    )


def _scan(files: DataFrame, segments: bool) -> DataFrame:
    """Read either segments or unsegmented records. Scanning twice is cheaper than persisting or shuffling everything."""
    row_type = pa.struct(to_arrow_schema(_RECORD_SCHEMA))

    def read_file(uri: str) -> Iterator[list[tuple]]:
        with opened(uri) as file:
            stream, rows, n_bytes = io.BufferedReader(file, 1 << 20), [], 0
            for fields, block in read_records(
                gzip.GzipFile(fileobj=stream) if uri.endswith(".gz") else stream
            ):
                if ("warc-segment-number" in fields) == segments:
                    rows.append((fields, block))
                    n_bytes += len(block)
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield rows
                    rows, n_bytes = [], 0
            yield rows

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            yield from (
                pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                for rows in read_file(uri)
            )

    return files.mapInArrow(read_files, _RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble one record per first segment, or per origin without one. Group size is bounded by record size."""
    numbered = segments.selectExpr(
        "coalesce(fields['warc-segment-origin-id'], fields['warc-record-id']) AS origin",
        "try_cast(fields['warc-segment-number'] AS BIGINT) AS number",
        "try_cast(fields['warc-segment-total-length'] AS BIGINT) AS total",
        "fields",
        "block",
    )
    origin_groups = summarize(
        numbered,
        ["origin"],
        parts="sort_array(collect_set(struct(number, total, STRING(block) AS block)))",
        fields="min_by(fields, number)",
        n_copies="greatest(count_if(number = 1), 1)",
    )
    reassembled = origin_groups.selectExpr(
        "fields",
        "n_copies",
        "parts.number AS numbers",
        "element_at(parts, -1).total AS total",
        "BINARY(array_join(parts.block, '')) AS block",
    )
    status_expr = """CASE
        WHEN size(array_distinct(numbers)) < size(numbers) THEN 'conflicting_segments'
        WHEN numbers != sequence(1L, size(numbers)) OR total IS NULL THEN 'missing_segment'
        WHEN total != length(block) THEN 'wrong_length'
        ELSE 'ok' END"""
    return reassembled.selectExpr(
        "fields",
        "block",
        "size(numbers) AS n_segments",
        f"{status_expr} AS status",
        "explode(sequence(1, n_copies)) AS copy",
    ).drop("copy")


@vectorized(BinaryType())
def _payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    pairs = zip(blocks.to_pylist(), is_http.to_pylist())
    return pa.array(
        [
            extract_http_payload(block) if http and block else block
            for block, http in pairs
        ],
        pa.binary(),
    )


def resolve_revisits(
    records: DataFrame, original_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an `original` struct with the `original_columns` of the record each revisit refers to, if present.

    `records` is scanned three times, so materialize it first with only the required columns.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), struct(*original_columns).alias("original")
    )
    resolved = skew_join(
        records.where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        ["refers_to"],
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
