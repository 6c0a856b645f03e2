"""Test the review jobs against pure Python reference implementations. All reviews and files are synthetic."""

from __future__ import annotations

import json
import logging
from collections import Counter
from pathlib import Path

import pytest

from basketloom.plans.reviews import inbox, queries, taxonomy
from tests.plain_reviews import ReferenceReviews, trimmed
from tests.support import assert_same_rows, make_df, collect_sorted_rows

REFERENCE_QUERY_NAMES = sorted(
    name
    for name in vars(ReferenceReviews)
    if not name.startswith("_") and name != "read_review_json"
)


def read_saved_text(folder: Path) -> str:
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(folder.glob("part-*"))
    )


def read_saved_objects(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_saved_text(folder).split("\n") if line]


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_query_matches_reference_implementation(spark, data, name):
    expected = getattr(ReferenceReviews(data), name)()
    assert expected
    assert_same_rows(getattr(queries, name)(spark, data), expected)


def test_json_items_without_a_review_are_preserved_as_raw_json(spark, data):
    rows = sorted(queries.read_review_json(spark, data).collect())
    decoded = [
        (*row[:3], None if row.raw_json is None else [json.loads(row.raw_json)])
        for row in rows
    ]
    assert decoded == ReferenceReviews(data).read_review_json()


def test_prompts_list_the_taxonomy_in_order_and_differ_only_in_the_review(spark, data):
    reference = ReferenceReviews(data)
    ranked_labels = reference.review_taxonomy()
    expected_parts = []
    for _, category, count, _ in (row for row in ranked_labels if row[0] == "category"):
        expected_parts += [
            category,
            str(count),
            *(
                row[2]
                for row in reference.category_examples()
                if row[0] == category and row[1] < 3
            ),
        ]
    expected_parts += [
        label
        for kind, label, _, rank in ranked_labels
        if kind == "subcategory" and rank <= 15
    ]
    expected_parts.append(
        ", ".join(
            label
            for kind, label, _, rank in ranked_labels
            if kind == "tag" and rank <= 30
        )
    )

    rows = queries.review_prompts(spark, data).collect()
    assert len(rows) == sum(
        bool(trimmed(review["review"])) for review in reference.reviews
    )
    assert len({tuple(row.prompt.rsplit(row.review, 1)) for row in rows}) == 1
    position = 0
    for part in [*expected_parts, rows[0].review, "категория", "подкатегория", "теги"]:
        position = rows[0].prompt.index(part, position) + len(part)


def test_saved_results_use_russian_keys_and_exclude_rejected_reviews(
    spark, odd_data, tmp_path
):
    rows = queries.annotate_reviews(spark, odd_data, str(tmp_path)).collect()
    accepted = read_saved_objects(tmp_path / "accepted")
    rejected = read_saved_objects(tmp_path / "rejected")
    assert {tuple(item) for item in accepted} == {
        ("review_id", "отзыв", "категория", "подкатегория", "теги")
    }
    assert "🙂" in read_saved_text(
        tmp_path / "accepted"
    ) and "\\u04" not in read_saved_text(tmp_path / "accepted")
    assert sorted(item["review_id"] for item in accepted) == sorted(
        row.review_id for row in rows if row.accepted
    )
    assert len(accepted) + len(rejected) == len(rows)
    assert {item["failure"] for item in rejected} == {
        "blank",
        "no_answer",
        "unparsable",
    }


def test_file_annotation_reports_skipped_files_and_totals(
    spark, odd_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "basketloom"):
        rows = (
            queries.annotate_review_files(spark, odd_data, str(tmp_path))
            .filter("accepted")
            .collect()
        )
    saved = read_saved_objects(tmp_path / "accepted")
    assert sorted((item["file_id"], item["pos"]) for item in saved) == sorted(
        row[:2] for row in rows
    )
    assert {item["file_name"] for item in saved} >= {"a.json", "b.csv", "d.txt"}
    errors = sorted(
        item["problem"] for item in read_saved_objects(tmp_path / "unreadable_files")
    )
    assert errors == ["invalid_json"] * 3 + ["no_review_column"] * 3
    assert f"total : {len(rows)}" in caplog.messages
    category_counts = [
        item
        for item in read_saved_objects(tmp_path / "label_counts")
        if item["kind"] == "category"
    ]
    assert {item["label"]: item["n"] for item in category_counts} == Counter(
        row.category for row in rows
    )


def parse_json_items(spark, *contents: str | None):
    files = [
        {"file_id": file_id, "file_name": "a.json", "content": content}
        for file_id, content in enumerate(contents)
    ]
    return inbox.read_items(make_df(spark, "review_files", files))


def test_140_mb_json_array_is_read_in_order_by_multiple_tasks(spark):
    element_expr = "concat('{\"отзыв\": \"', number, repeat('x', 1000), '\"}')"
    content_expr = f"concat('[', array_join(transform(sequence(0, 140000 + id), number -> {element_expr}), ','), ']') AS content"
    items_df = inbox.read_items(
        spark.range(1).selectExpr(
            "id AS file_id", "'a.json' AS file_name", content_expr
        )
    )
    assert (
        items_df.filter("review = concat(pos, repeat('x', 1000))").count()
        == items_df.count()
        == 140_001
    )
    assert len(items_df.inputFiles()) > 1


def test_elements_exceeding_spark_parser_limits_are_read_without_data_loss(spark):
    long_text = "я" * 21_000_000
    long_number = "9" * 1200
    nested_array = "[" * 30_000 + "]" * 30_000
    items_df = parse_json_items(
        spark,
        f'["a", {{"отзыв": "{long_text}\\n"}}, {long_number}]',
        f'["b", {nested_array}, {{"x": {nested_array}, "отзыв": "c"}}]',
        f'{{"отзыв": {long_number}}}',
    )
    assert collect_sorted_rows(
        items_df, "file_id", "pos", "review", "raw_json", "problem"
    ) == [
        (0, 0, "a", None, None),
        (0, 1, long_text + "\n", None, None),
        (0, 2, None, long_number, None),
        (1, 0, "b", None, None),
        (1, 1, None, nested_array, None),
        (1, 2, "c", None, None),
        (2, 0, None, f'{{"отзыв": {long_number}}}', None),
    ]


def test_malformed_json_file_yields_only_an_error_row(spark):
    malformed = [
        '["a",]',
        '[,"a"]',
        '["a" "b"]',
        '["a"] x',
        '["a", NaN]',
        '["a", [1}]',
        '["a", {"b" 1}]',
        '["a", "b',
    ]
    malformed += [
        '["a"]]',
        '["a", 01]',
        '["a", "\t"]',
        "[" * 50_000,
        "[" * 40 + "1," + "]" * 40,
        "\f[]",
        " ",
        None,
    ]
    items_df = parse_json_items(
        spark, *malformed, " [ \n] ", r'["a,]\"", ["[", {"}": ","}]]'
    )
    valid_file_id = len(malformed) + 1
    expected = [
        (file_id, None, None, "invalid_json") for file_id in range(len(malformed))
    ]
    expected += [
        (valid_file_id, 'a,]"', None, None),
        (valid_file_id, None, '["[",{"}":","}]', None),
    ]
    assert_same_rows(
        items_df.select("file_id", "review", "raw_json", "problem"), expected
    )


def test_very_long_fields_and_truncated_files_are_read_without_data_loss(spark):
    long_text = 'слово, "ещё"\n' * 40_000
    escaped_text = long_text.replace('"', '""')
    files = [
        {
            "file_id": 1,
            "file_name": "a.csv",
            "content": f'review_column,n\n"{escaped_text}",1\n' + "x" + ",y" * 50_000,
        },
        {"file_id": 2, "file_name": "a.json", "content": json.dumps([long_text])},
    ]
    items_df = inbox.read_items(make_df(spark, "review_files", files))
    assert collect_sorted_rows(items_df, "file_id", "pos", "review") == [
        (1, 0, long_text),
        (1, 1, "x"),
        (2, 0, long_text),
    ]

    truncated_files = [
        {"file_id": 1, "content": json.dumps({"отзыв": long_text}) + "{" * 500_000}
    ]
    assert collect_sorted_rows(
        taxonomy.labelled_corpus(make_df(spark, "review_files", truncated_files)),
        "review",
    ) == [(long_text,)]
