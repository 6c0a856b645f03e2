"""Tests for JSON numbers that exceed the length limit of Spark's parser. All objects and answers are synthetic."""

from __future__ import annotations

import json

import pytest

from basketloom.plans.reviews import answers, recorded, taxonomy
from tests.support import make_df, collect_sorted_rows

DIGITS = "1234567890" * 120
VALID = [
    DIGITS,
    f"-{DIGITS}",
    f"0.{DIGITS}",
    f"1e{DIGITS}",
    f"{DIGITS}.{DIGITS}E-{DIGITS}",
    f"[{DIGITS}, {DIGITS}]",
]
INVALID = [
    f"0{DIGITS}",
    f"+{DIGITS}",
    f"{DIGITS}.",
    f"{DIGITS}e",
    f"{DIGITS}x",
    f"{DIGITS} 1",
    f'"{DIGITS}',
]
# Digits inside a string must be preserved, even after an escaped quote or a Unicode escape.
LABEL = f'"{DIGITS} я{DIGITS}\\'
OBJECTS = [
    f'{{"категория": {json.dumps(LABEL)}, "n": {number}, "теги": ["{DIGITS}"]}}'
    for number in VALID + INVALID
]
EXPECTED_PARSED_ROWS = [(position, LABEL, [DIGITS]) for position in range(len(VALID))]


def test_labelled_object_is_parsed_only_when_long_number_is_valid(spark):
    files_df = make_df(
        spark,
        "file_id bigint, content string",
        [{"file_id": 1, "content": ",".join(OBJECTS)}],
    )
    assert (
        collect_sorted_rows(
            taxonomy.labelled_corpus(files_df), "pos", "category", "tags"
        )
        == EXPECTED_PARSED_ROWS
    )


@pytest.mark.parametrize(
    "read",
    [
        answers.read_first_flat_object,
        answers.read_outer_object,
        answers.read_outer_object_verbatim,
    ],
)
def test_parses_answer_with_long_number_and_unmatched_quote_in_prose(spark, read):
    rows = [
        {"place": position, "answer": f'The 12" pizza: {text}'}
        for position, text in enumerate(OBJECTS)
    ]
    parsed_df = read(
        make_df(spark, "place int, answer string", [*rows, {"place": -1}])
    ).filter("parsed IS NOT NULL")
    assert (
        collect_sorted_rows(parsed_df, "place", "parsed.category", "parsed.tags")
        == EXPECTED_PARSED_ROWS
    )


def test_extracts_reply_text_from_body_with_long_number(spark):
    bodies = [
        f'{{"response": {json.dumps(OBJECTS[0])}, "n": {number}}}'
        for number in VALID + INVALID
    ]
    review = {
        "review_id": 1,
        "provider": "ollama",
        "replies": [{"status": 200, "body": body} for body in bodies],
    }
    texts_df = recorded.reply_texts(make_df(spark, "reviews", [review])).orderBy(
        "attempt"
    )
    assert [row.answer for row in texts_df.collect()] == [OBJECTS[0]] * len(VALID) + [
        None
    ] * len(INVALID)
