"""Serialize WARC 1.1 records (ISO 28500) and parse them from byte streams."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(Exception):
    """Raised when the next WARC record in a stream is malformed or truncated."""


@dataclass(frozen=True)
class RecordHeader:
    """A record header's raw bytes and its fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]
    block_bytes: int


def base32_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    return base32_digest(hashlib.sha1(payload).digest())


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and percent-encoding control characters in values."""
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, RECORD_END])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, joining folded lines."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line[:1] in (" ", "\t"):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, or return None at the end of the stream."""
    line = stream.readline(_MAX_HEADER_BYTES)
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"Expected a record, found {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES - len(raw))
        if not line:
            raise CorruptArchiveError("A header does not end")
        raw += line
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A header has no valid Content-Length")
    return RecordHeader(bytes(raw), fields, int(fields["content-length"]))


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block that follows `header`, in chunks of bounded size."""
    remaining = header.block_bytes
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("A record is cut short")
        remaining -= len(chunk)
        yield chunk


def split_http(header: RecordHeader, block: bytes) -> tuple[dict[str, str], bytes]:
    """Split a block into HTTP header fields and payload. A non-HTTP block is all payload."""
    if not header.fields.get("content-type", "").lower().startswith("application/http"):
        return {}, block
    separator = _BLANK_LINE.search(block)
    header_end = separator.end() if separator else len(block)
    return parse_fields(block[:header_end]), block[header_end:]
