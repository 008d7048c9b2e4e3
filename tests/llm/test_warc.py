"""WARC round-trip tests and tests on hand-built files. All corruption is synthetic."""

import gzip
import hashlib
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placeloom.llm import queries, warc
from placeloom.llm.kernels.warc_records import extract_http_payload, build_http_response
from placeloom.schemas import LONG, TEXT, columns
from tests.brute.rows import group_rows, table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_edge_case_texts, prose, with_conflicting_columns
from tests.worlds import create_dataframe, create_arrow_table

PAGES_SCHEMA = columns(page_id=LONG, url=TEXT, html=TEXT)
CHUNKED_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED_HEADER
    + b"4;note=x\r\n\xff\x00\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
)
PAYLOAD = b"\xff\x00\r\n0123456789"


def make_pages(htmls):
    return [
        {"page_id": i, "url": f"https://example.com/{i}", "html": html}
        for i, html in enumerate(htmls)
    ]


def segment(origin_id, number, block, total_length=None):
    header = f"WARC-Type: response\r\nWARC-Record-ID: {origin_id}\r\ncontent-type:\r\n application/http; msgtype=response"
    if number > 1:
        header = f"WARC-Type: continuation\r\nWARC-Record-ID: {origin_id}{number}\r\nWARC-Segment-Origin-ID: {origin_id}"
    header += f"\r\nWARC-Segment-Number: {number}" + (
        f"\r\nWARC-Segment-Total-Length: {total_length}" if total_length else ""
    )
    return (
        f"WARC/1.0\r\n{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    large_text = prose(random.Random(1), 6000)
    htmls = [
        page["html"] for page in table(sample_dir, "pages")
    ] + make_edge_case_texts()
    pages = make_pages(htmls + 3 * [large_text, "é" * 500, "x" * 999, "", None])
    pq.write_table(create_arrow_table(pages, PAGES_SCHEMA), tmp_path / "pages.parquet")
    encoded = [page | {"bytes": (page["html"] or "").encode()} for page in pages]
    expected = [
        page
        | {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "status": "ok",
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": duplicates[-1]["page_id"] if is_revisit else None,
        }
        for payload, duplicates in group_rows(encoded, "bytes").items()
        for page in duplicates
        for is_revisit in [len(payload) >= 1000 and page is not duplicates[-1]]
    ]
    result = queries.archive_pages(spark, str(tmp_path))
    assert result.columns[:5] == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_same_rows(result.drop("n_segments"), expected)
    assert result.where("n_segments > 1").count() > 10


def test_edge_case_rows_round_trip_with_segments_across_files(spark, tmp_path):
    edge_case_html = "é🙂\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 40
    pages = make_pages([edge_case_html, edge_case_html, None, "", "short"])
    pages += [pages[1], pages[4], dict.fromkeys(PAGES_SCHEMA.names)]
    pages.append({"page_id": 9, "url": "a b\r\nX: é", "html": edge_case_html + "!"})
    writer = warc.WarcWriter(
        segment_bytes=37, chunk_bytes=11, file_bytes=3000, min_revisit_bytes=100
    )
    n_files = writer.write(
        with_conflicting_columns(
            create_dataframe(spark, pages, PAGES_SCHEMA).coalesce(1)
        ),
        str(tmp_path),
    )
    assert n_files == len(list(tmp_path.iterdir())) > 5
    records = collect_rows(
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    )
    actual = [
        (
            row["fields"].get("page-id", "None"),
            (row["original"] or row)["payload"].decode(),
        )
        for row in records
    ]
    assert sorted(actual) == sorted(
        (str(page["page_id"]), page["html"] or "") for page in pages
    )
    assert [
        row["fields"]["page-id"] for row in records if row["record_type"] == "revisit"
    ] == ["0"]
    assert {"about:blank", "a%20b%0D%0AX:%20%C3%A9"} < {
        row["target_uri"] for row in records
    }


def test_reassembles_out_of_order_segments_and_reports_corruption(spark, tmp_path):
    a = MESSAGE[:50]
    b = MESSAGE[50:59]
    c = MESSAGE[59:]
    size = len(MESSAGE)
    cases = {
        "whole": ("ok", [(1, a), (2, b), (3, c, size)]),
        "doubled": ("ok", [(1, a), (2, b), (2, b), (3, c, size)]),
        "gap": ("missing_segment", [(1, a), (3, c, size)]),
        "headless": ("missing_segment", [(2, b), (3, c, size)]),
        "endless": ("missing_segment", [(1, a), (2, b)]),
        "rivals": (
            "conflicting_segments",
            [(1, a), (2, b), (2, b.upper()), (3, c, size)],
        ),
        "short": ("wrong_length", [(1, a), (2, b[1:]), (3, c, size)]),
        "unframed": ("broken_framing", [(1, a), (2, b[:-1]), (3, c, size - 1)]),
    }
    records = [
        segment(origin_id, *part)
        for origin_id, (_, parts) in cases.items()
        for part in parts
    ]
    records.append(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: info\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual = collect_rows(warc.read_archives(spark, str(tmp_path)))
    assert sorted(
        (row["record_id"], row["status"], row["payload"]) for row in actual
    ) == sorted(
        [
            ("info", "ok", b"hi"),
            *(
                (origin_id, status, PAYLOAD if status == "ok" else None)
                for origin_id, (status, _) in cases.items()
            ),
        ]
    )


def test_file_truncated_mid_record_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(segment("x", 1, MESSAGE)[:-20])
    with pytest.raises(Exception, match=r"cannot read \S*cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()


@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_bytes):
    message = build_http_response(payload, chunk_bytes)
    assert extract_http_payload(message) == payload
    assert all(
        extract_http_payload(message[:end]) is None for end in range(len(message) - 2)
    )


def test_non_chunked_body_is_unchanged():
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n3\r\nabc") == b"3\r\nabc"
    assert extract_http_payload(CHUNKED_HEADER + b"F" * 40 + b"\r\nabc") is None


def test_empty_input_produces_no_files_or_records(spark, tmp_path):
    assert (
        warc.WarcWriter().write(
            create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
        )
        == 0
    )
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).count() == 0
