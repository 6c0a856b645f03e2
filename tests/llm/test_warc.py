"""Test WARC writing, reading and capture assembly. All pages and records here are synthetic."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from basketloom.crosscheck import load_sql
from basketloom.llm import queries
from basketloom.llm.captures import assemble_captures
from basketloom.llm.warc import read_records, write_archives
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import write_data_folder
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n🙂"
PAGES = [
    (1, "http://a.example/x?y=1#z", "<p>é</p>"),
    (9, "http://b.example/путь\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "", "<p>é</p>"),
    (2, None, None),
    (3, "no address", ""),
    (4, "http://c.example", RECORD_LIKE_PAYLOAD),
    (4, "http://c.example", RECORD_LIKE_PAYLOAD),
    (5, "http://d.example", "long " * 1_000_000),
    *(
        (page_id, f"http://e.example/{page_id}", "the same error page")
        for page_id in range(100, 500)
    ),
]


def pages(spark, rows):
    pages_df = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return pages_df.withColumns(
        dict.fromkeys(("digest", "payload", "original", "uses"), F.lit("mine"))
    )


def build_captures(spark, records, **options):
    records_df = create_small_df(
        spark,
        records,
        "record_id string, record_type string, concurrent_to array<string>",
    )
    return assemble_captures(
        records_df.withColumns(dict.fromkeys(("id", "part", "record"), F.lit("mine"))),
        **options,
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, rows):
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        max_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_reference = (
            ("response", None) if page_id == max_id else ("revisit", max_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    assert_same_rows(
        queries.warc_captures(
            spark, write_data_folder(tmp_path, pages=pages(spark, rows))
        ),
        expected,
    )


def test_captures_match_reference_sql_on_sample_dataset(spark):
    data_dir = data_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        assert_same_rows(
            queries.warc_captures(spark, data_dir),
            connection.execute(load_sql("warc_captures")).fetchall(),
        )


def test_capture_nests_request_payload_and_metadata(spark, tmp_path):
    write_archives(pages(spark, PAGES[:2] + PAGES[5:6]), str(tmp_path))
    captures_df = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "metadata[0].fields['page-id']",
        "requests[0].http_line",
        "requests[0].fields.host",
        "response.http_line",
        "string(response.payload)",
        "response.refers_to_uri",
    )
    encoded_path = "/%D0%BF%D1%83%D1%82%D1%8C%0D%0AWARC-Type:%20forged"
    assert collect_sorted_rows(captures_df) == [
        (
            "1",
            "GET /x?y=1 HTTP/1.1",
            "a.example",
            "HTTP/1.1 200 OK",
            "",
            f"http://b.example{encoded_path}",
        ),
        (
            "4",
            "GET / HTTP/1.1",
            "c.example",
            "HTTP/1.1 200 OK",
            RECORD_LIKE_PAYLOAD,
            None,
        ),
        (
            "9",
            f"GET {encoded_path} HTTP/1.1",
            "b.example",
            "HTTP/1.1 200 OK",
            "<p>é</p>",
            None,
        ),
    ]
    for archive in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: request\r\n"
        )


def test_reads_third_party_archives_and_rejects_truncated_ones(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To: <b>\r\n"
        b"WARC-Target-URI: first\r\n\tsecond\r\nContent-Length: 4\r\n\r\n\xff\r\n!\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record * 2)
    columns = ("record_type", "concurrent_to", "target_uri", "payload")
    expected = ("resource", ["<a>", "<b>"], "first second", b"\xff\r\n!")
    assert (
        collect_sorted_rows(read_records(spark, str(tmp_path)), *columns)
        == [expected] * 2
    )
    # Deliberately truncate the record.
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(record[:-6]))
    with pytest.raises(PythonException, match="short.warc.gz: record None is cut off"):
        read_records(spark, str(tmp_path)).collect()


def test_assembly_follows_links_in_both_directions_and_preserves_all_records(spark):
    records = [
        *[
            ("r1", "response", []),
            ("q1", "request", ["r1"]),
            ("m1", "metadata", ["r1", "q1"]),
        ]
        * 2,
        *[
            ("r2", "revisit", ["q2"]),
            ("q2", "request", None),
            ("m2", "metadata", ["q2"]),
            ("c2", None, ["r2"]),
        ],
        *[
            ("r3", "response", ["r1", "missing", None]),
            ("m3", "metadata", ["r3", "r2"]),
        ],
        *[("lost", "request", ["elsewhere"]), (None, "metadata", ["r3"])],
    ]
    id_columns = (
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
        "others.record_id",
    )
    assert collect_sorted_rows(
        build_captures(spark, records), "capture_id", *id_columns
    ) == [
        ("lost", None, ["lost"], [], []),
        ("r1", "r1", ["q1"], ["m1"], []),
        ("r2", "r2", ["q2"], ["m2", "m3"], ["c2"]),
        ("r3", "r3", [], [None], []),
    ]


def test_oversized_capture_is_split_across_rows(spark):
    records = [
        ("r", "response", []),
        *((f"m{i}", "metadata", ["r"]) for i in range(500)),
    ]
    rows = build_captures(spark, records, part_records=50).collect()
    assert (
        sum(len(row.metadata) for row in rows) == 500
        and max(len(row.metadata) for row in rows) < 100
    )
    assert [row.part for row in rows if row.response] == [0]
