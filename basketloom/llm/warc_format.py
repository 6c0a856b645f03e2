"""Serialization and streaming parsing of WARC records (ISO 28500)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
# Maximum number of bytes read for one record header line.
_MAX_LINE_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains data other than WARC records."""


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as `Name: value` lines, skipping `None` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def parse_fields(lines: bytes) -> dict[str, list[str]]:
    """Parse `Name: value` lines into lists keyed by lowercased name. An indented line continues the previous value."""
    fields: dict[str, list[str]] = {}
    values = None
    for line in lines.decode(errors="replace").split("\n"):
        name, colon, value = line.partition(":")
        if values and line.startswith((" ", "\t")):
            values[-1] += " " + line.strip()
        elif colon:
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member, so that a reader can start at any record."""
    header = b"WARC/1.1\r\n" + serialize_fields(
        {**fields, "Content-Length": len(block)}
    )
    return zlib.compress(header + _LINE_END + block + 2 * _LINE_END, level, wbits=31)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield the header fields and content block of each record in an uncompressed stream."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {version[:20]!r}")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            lines.append(line)
        fields = parse_fields(b"".join(lines))
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"record {fields.get('warc-record-id')} is cut off or has no length"
            )
        yield fields, block


def split_http(message: bytes) -> tuple[str, bytes, bytes]:
    """Split an HTTP request or response into its start line, raw header lines and raw body."""
    start_line, _, _ = message.partition(b"\n")
    head, _, body = message.partition(
        2 * _LINE_END if start_line.endswith(b"\r") else b"\n\n"
    )
    return (
        start_line.decode(errors="replace").strip(),
        head[len(start_line) + 1 :],
        body,
    )
