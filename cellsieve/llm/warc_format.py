"""Encode and decode individual WARC 1.1 records (ISO 28500) as gzip members."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
HTTP_TYPE = "application/http; msgtype=response"
BARE_TYPE = "application/octet-stream"
BLANK_LINE = b"\r\n\r\n"
COMPRESSION_LEVEL = 4
# A gzip member ends with its little-endian uncompressed size, so below 16 MiB its last byte is 0.
MAX_MEMBER_BYTES = 2**24 - 1
MEMBER_END = b"\0"
READ_CHUNK_BYTES = 2**20


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in uppercase base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(capture: dict) -> bytes:
    """Encode a capture as a gzipped response record, or as a revisit if ``original`` is set."""
    original = capture["original"]
    http_head = capture["http_head"] or b""
    payload = capture["payload"]
    block = http_head + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _to_uri(capture["url"]),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": HTTP_TYPE if http_head else BARE_TYPE,
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _to_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    return b"".join(
        gzip.compress(
            record[start : start + MAX_MEMBER_BYTES], COMPRESSION_LEVEL, mtime=0
        )
        for start in range(0, len(record), MAX_MEMBER_BYTES)
    )


def parse_records(chunks: Iterator[memoryview]) -> Iterator[dict]:
    """Yield records from a plain or gzipped archive, ending with an ``error`` if it is corrupt."""
    archive = io.BufferedReader(_ChunkReader(chunks))
    stream = (
        gzip.GzipFile(fileobj=archive)
        if archive.peek().startswith(b"\x1f\x8b")
        else archive
    )
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("expected the start of a record")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


class _ChunkReader(io.RawIOBase):
    """A file-like reader over an iterator of byte chunks that holds one chunk at a time."""

    def __init__(self, chunks: Iterator[memoryview]):
        self._chunks = filter(len, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._chunks, b"")
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _parse_record(stream: BinaryIO) -> dict:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    length = int(fields.get("content-length", -1))
    block = b"".join(_read_exactly(stream, length))

    is_http = fields.get("content-type", "").startswith("application/http")
    header_end = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get(PAGE_ID_FIELD.lower()),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_head": block[:header_end],
        "payload": None if is_revisit else block[header_end:],
        "payload_bytes": None if is_revisit else length - header_end,
        "payload_digest": (
            _parse_payload_digest(fields) if is_revisit else digest(block[header_end:])
        ),
    }


def _read_exactly(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    while length > 0 and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        length -= len(chunk)
        yield chunk
    if length:
        raise ValueError("a record has no length or is cut short")


def _parse_payload_digest(fields: dict[str, str]) -> str | None:
    """Return the header's payload digest, converting hex SHA-1 (from some crawlers) to base32."""
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
    if re.fullmatch("[0-9A-F]{40}", declared_digest):
        return base64.b32encode(bytes.fromhex(declared_digest)).decode()
    return declared_digest or None


def _to_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
