"""Writing web pages to deduplicated WARC archives, and reading arbitrary WARC archives as one row per record."""

from __future__ import annotations

import gzip
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.llm.frames import salted_left_join
from basketloom.llm.task_files import (
    prepare_output_dir,
    open_file,
    task_file_name,
    whole_file,
)
from basketloom.llm.warc_format import (
    CorruptArchiveError,
    compress_record,
    serialize_fields,
    parse_fields,
    records,
    split_http,
)
from basketloom.llm.workers import BLOCK_BYTES, Batches, iter_block_slices, map_batches
from basketloom.sources.storage import Folder, stage
from basketloom.sources.tables import create_small_df

RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, concurrent_to array<string>, target_uri string, "
    "date string, payload_digest string, refers_to_uri string, http_line string, fields map<string, string>, "
    "payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URI = "about:invalid"


def sha1_base32(data: Column | str) -> Column:
    """Return the SHA-1 digest in RFC 4648 Base32. Every ten hex digits map to eight Base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write each row (`page_id`, `url`, `html`) as a capture to a new directory, one `.warc.gz` file per task.

    A capture consists of a request, a response or revisit, and a metadata record with the page id, each linked to the
    previous one by `WARC-Concurrent-To`. Payloads of at least `min_revisit_bytes` are deduplicated: the page with the
    largest id becomes the response and the others become revisits of it. Rows that tie for the largest id are all
    responses, and null ids sort lowest. Null html is written as an empty payload and a missing url as
    `about:invalid`. Extra columns are ignored, and empty input produces no archives.
    """
    output_dir = prepare_output_dir(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for block in iter_block_slices(batch["payload"])
            for row in batch[block].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_name = task_file_name(".warc.gz")
        with whole_file(f"{output_dir}/{file_name}") as stream:
            for page in chain([first_row], rows):
                for fields, block in _build_capture_records(page, date):
                    stream.write(compress_record(fields, block, level))
        yield pa.record_batch({"archive": [file_name]})

    payloads = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "CAST(nvl(html, '') AS binary) AS payload",
    )
    payloads = payloads.withColumn("digest", sha1_base32("payload"))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    by_digest = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("uses")
    )
    duplicates = stage(by_digest.where("uses > 1"), "payloads").rows
    captures = salted_left_join(
        payloads, duplicates, "digest", F.struct("page_id", "url"), pages.count()
    )
    captures = captures.withColumn(
        "original", F.expr("if(original.page_id <=> page_id, NULL, original)")
    )
    map_batches(captures, write_archive, "archive string").write.format("noop").mode(
        "append"
    ).save()
    Folder(pages.sparkSession, output_dir).write_note("_SUCCESS", "")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files as one row per record, with schema `RECORD_SCHEMA`.

    Each file is streamed by a separate task. `fields` holds the HTTP headers or a metadata record's fields, and
    `payload` the rest of the content. A corrupt file raises `CorruptArchiveError` rather than dropping records.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(path)
    base_uri = folder.address()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    file_names = [
        (name,) for name in folder.names() if name.endswith((".warc", ".warc.gz"))
    ]

    def read_archives(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            for fields, block in _read_archive_records(f"{base_uri}/{name}"):
                rows.append({"archive": name, **_record_to_row(fields, block)})
                buffered_bytes += len(block) + 512
                if buffered_bytes > BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = create_small_df(spark, file_names, "archive string").repartition(
        max(len(file_names), 1)
    )
    return map_batches(archives, read_archives, RECORD_SCHEMA)


def _escape_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_URI


def _build_capture_records(page: dict, date: str) -> Iterator[tuple[dict, bytes]]:
    uri = _escape_uri(page["url"])
    host, _, resource = uri.partition("://")[2].partition("#")[0].partition("/")
    request_id, response_id, metadata_id = (
        f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3)
    )

    def build_header(
        record_type: str, record_id: str, concurrent_to: str | None, content_type: str
    ) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "WARC-Concurrent-To": concurrent_to,
            "Content-Type": content_type,
        }

    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_header(
        "request", request_id, None, "application/http;msgtype=request"
    ), request

    http_headers = serialize_fields(
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(page["payload"]),
        }
    )
    http_head = b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n"
    response_header = build_header(
        "response", response_id, request_id, "application/http;msgtype=response"
    )
    response_header["WARC-Payload-Digest"] = f"sha1:{page['digest']}"
    if page["original"]:
        refers_to = {
            "WARC-Refers-To-Target-URI": _escape_uri(page["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield {
            **response_header,
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            **refers_to,
        }, http_head
    else:
        yield response_header, http_head + page["payload"]

    metadata = serialize_fields({"page-id": page["page_id"]})
    yield build_header(
        "metadata", metadata_id, response_id, "application/warc-fields"
    ), metadata


def _read_archive_records(uri: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 2**20)
        try:
            yield from records(
                io.BufferedReader(gzip.GzipFile(fileobj=stream))
                if uri.endswith(".gz")
                else stream
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _record_to_row(header: dict[str, list[str]], block: bytes) -> dict:
    first_values = {name: values[0] for name, values in header.items()}
    content_type = first_values.get("content-type", "").lower()
    if content_type.startswith(("application/http", "message/http")):
        http_line, field_lines, payload = split_http(block)
    elif content_type.startswith("application/warc-fields"):
        http_line, field_lines, payload = None, block, b""
    else:
        http_line, field_lines, payload = None, b"", block
    return {
        "record_id": first_values.get("warc-record-id"),
        "record_type": first_values.get("warc-type"),
        "concurrent_to": header.get("warc-concurrent-to", []),
        "target_uri": first_values.get("warc-target-uri"),
        "date": first_values.get("warc-date"),
        "payload_digest": first_values.get("warc-payload-digest"),
        "refers_to_uri": first_values.get("warc-refers-to-target-uri"),
        "http_line": http_line,
        "fields": [
            (name, ", ".join(values))
            for name, values in parse_fields(field_lines).items()
        ],
        "payload": payload,
    }
