"""Compare split-based text reads with whole-file reads. All files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.plans.reviews import inbox, taxonomy
from basketloom.sources.csv_files import read_csv_dump
from basketloom.sources.framing import (
    CLOSING_BRACES,
    CSV_RECORDS,
    JSON_ELEMENTS,
    Framing,
)
from basketloom.sources.text_files import TextFolder
from basketloom.sources.text_records import RECORD_ORDER, read_records
from tests.support import (
    assert_same_rows,
    largest_shuffle_read,
    collect_sorted_rows,
    session_settings,
    read_source_rows,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "4k"}
PARTS = ["слово", " ", ",", '"', "\n", "\r\n", "\\", "]", "[", "{", "}", '",']


def cut(framing: Framing, text: bytes) -> list[bytes]:
    return [
        text[start:end]
        for start, end in pairwise([0, *framing.scan(text, 0)[0], len(text)])
        if start < end
    ]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(PARTS, k=rng.choice([1, 3, 8] * 30 + [2500])))
        for _ in range(count)
    ]


@settings(deadline=None, max_examples=500)
@given(st.text('a,"\n', max_size=30))
def test_csv_record_boundaries_match_stdlib_reader(text):
    def parse_csv(content: str) -> list[list[str]]:
        return list(csv.reader(io.StringIO(content, newline="")))

    assert [
        parse_csv(record.decode()) for record in cut(CSV_RECORDS, text.encode())
    ] == [[row] for row in parse_csv(text)]


@settings(deadline=None, max_examples=500)
@given(
    st.text('a,"\\\n[]{}', max_size=30), st.sampled_from([CSV_RECORDS, JSON_ELEMENTS])
)
def test_composed_chunk_state_transitions_match_full_scan(text, framing):
    chunks = [
        chunk + framing.separator for chunk in text.encode().split(framing.separator)
    ]
    states = [0, 1]
    for chunk in chunks:
        states = framing.advance(chunk, states)
    assert states == [framing.scan(b"".join(chunks), state)[1] for state in (0, 1)]


@pytest.mark.parametrize(
    "framing",
    [CSV_RECORDS, JSON_ELEMENTS, CLOSING_BRACES],
    ids=["csv", "json", "braces"],
)
def test_split_read_matches_sequential_scan(spark, tmp_path, framing):
    texts = make_edge_case_texts(400)
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(enumerate(texts))
    elements = [
        {"a": [text, {"b": 1}], "c": 2} if len(text) % 2 else text for text in texts
    ]
    nested_json = json.dumps(elements, ensure_ascii=False)
    contents = [
        csv_buffer.getvalue(),
        nested_json,
        "".join(texts),
        f"{nested_json},",
        f"{nested_json}}}",
        "x",
    ]
    for index, content in enumerate(contents):
        (tmp_path / str(index)).write_bytes(
            content.encode("utf-8-sig" if index % 2 else "utf-8")
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        records = (
            read_records(spark, str(tmp_path), framing, block_bytes=700)
            .orderBy(*RECORD_ORDER)
            .toPandas()
        )
    file_groups = [group for _, group in records.groupby("file")]
    expected = [cut(framing, text.encode()) for text in contents]
    assert sorted(list(map(str.encode, group.text)) for group in file_groups) == sorted(
        expected
    )
    for group in file_groups:
        assert (
            list(group.is_first)
            == list(group.is_last)[::-1]
            == [True] + [False] * (len(group) - 1)
        )


def test_csv_read_preserves_unescaped_quotes_and_multiline_fields_with_minimal_shuffle(
    spark, tmp_path
):
    raw_to_parsed = {
        'pizza 12" thin': 'pizza 12" thin',
        '"two\nlines, ""quoted"""': 'two\nlines, "quoted"',
        "a": "a",
    }
    fields = random.Random(1).choices(list(raw_to_parsed), k=6000)
    (tmp_path / "dump.csv").write_text(
        "key,text\n" + "\n".join(f"{key},{field}" for key, field in enumerate(fields))
    )
    with session_settings(spark, SMALL_SPLITS_CONF), largest_shuffle_read(
        spark
    ) as peak_read:
        df = read_csv_dump(spark, str(tmp_path), "key int, text string")
        assert_same_rows(df, list(enumerate(map(raw_to_parsed.get, fields))))
    assert peak_read.rows < 60


def write_files(folder, data_dir: str, kind: str, extra_files: dict[str, str]) -> str:
    files = [
        (row["file_name"], row["content"])
        for row in read_source_rows(data_dir, "review_files")
        if row["folder"] == kind
    ]
    for index, (name, content) in enumerate([*files, *extra_files.items()]):
        (folder / f"{index} {name}").write_bytes(content.encode())
    return str(folder)


def test_inbox_split_read_matches_whole_file_read(spark, odd_data, tmp_path):
    texts = make_edge_case_texts(300)
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows(
        [[], ["review_column", "n"], *((text, 1) for text in texts)]
    )
    json_array = json.dumps(
        [{"отзыв": text} if len(text) % 2 else text for text in [*texts, "[]"]]
        + [[[1, 2]], None]
    )
    extra_files = {
        "long.txt": "\r".join(texts),
        "long.csv": f"\ufeff{csv_buffer.getvalue()}",
        "long.json": f"\ufeff {json_array}\n",
    }
    malformed = [
        json_array[:-1],
        "[1,]",
        "[1,2],",
        "[1,2],[3,4]",
        "{1],2]",
        '{"a": [1, 2], "b": 3}',
        "\n\n",
    ]
    extra_files |= {
        f"{index}.json": content for index, content in enumerate(malformed)
    } | {"blank.csv": "\n\r\n"}
    path = write_files(tmp_path, odd_data, "inbox", extra_files)

    expected = collect_sorted_rows(
        inbox.read_items(TextFolder(spark, path).small_files())
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        split_source = TextFolder(spark, path, whole_file_bytes=0)
        assert (
            split_source.small_files().isEmpty()
            and collect_sorted_rows(inbox.read_folder_items(split_source)) == expected
        )
    json_items = sorted(
        (pos, review)
        for _, name, pos, review, *_ in expected
        if name.endswith("long.json")
    )
    assert json_items == list(enumerate([*texts, "[]", None, None]))


def test_labelled_corpus_split_read_matches_whole_file_read(spark, odd_data, tmp_path):
    json_objects = ", ".join(
        json.dumps({"отзыв": text, "теги": ["a"]}) for text in make_edge_case_texts(300)
    )
    path = write_files(
        tmp_path,
        odd_data,
        "labelled",
        {"closed": json_objects, "cut off": json_objects + '{"отзыв": "x"'},
    )
    expected = collect_sorted_rows(
        taxonomy.labelled_corpus(TextFolder(spark, path).small_files())
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert (
            expected
            and collect_sorted_rows(
                taxonomy.read_labelled_folder(
                    TextFolder(spark, path, whole_file_bytes=100)
                )
            )
            == expected
        )
