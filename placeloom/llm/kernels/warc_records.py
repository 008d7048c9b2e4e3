"""Serialize and parse individual WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import re
from collections.abc import Iterator
from typing import BinaryIO

HeaderFields = dict[str, object]

_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:(?:.*,)?[ \t]*chunked[ \t]*\r?$")


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload using chunked transfer encoding."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return headers + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the message body without chunk framing, extensions or trailers, or None if the framing is malformed."""
    header_end = _HEADER_END.search(message)
    if header_end is None:
        return None
    if not _IS_CHUNKED.search(message, 0, header_end.end()):
        return message[header_end.end() :]
    chunks, offset = [], header_end.end()
    while chunk_header := _CHUNK_HEADER.match(message, offset):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[chunk_header.end() : end])
        offset = end + 2
    return None


def serialize_record(fields: HeaderFields, block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Only one record is held in memory at a time.
    """
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {version_line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) != int(fields["content-length"]):
            raise ValueError("the file ends within a record")
        yield fields, block
