"""Parse classification labels from a model's free-text answer.

Each reader takes a DataFrame with an `answer` column and adds `parsed`: a struct of the `category`,
`subcategory` and `tags` returned by the model, or null if the answer fails parsing or validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.json_values import (
    allow_duplicate_keys,
    as_string,
    get_json_path,
    parse_json_strict,
    truncate_long_numbers,
    string_elements,
)
from basketloom.functions.text import strip
from basketloom.plans.reviews.vocabulary import CATEGORY_KEY, SUBCATEGORY_KEY, TAGS_KEY

_LABELS = ("_category", "_subcategory")


def read_first_flat_object(rows: DataFrame) -> DataFrame:
    """Parse the first valid JSON object without inner braces. Strip labels and tags; missing labels default to ''."""
    matches = F.regexp_extract_all("answer", F.lit(r"\{[^{}]*+\}"), 0)
    candidates = F.transform(
        matches, lambda json_str: F.try_parse_json(truncate_long_numbers(json_str))
    )
    labels = [F.coalesce(strip(as_string(label)), F.lit("")) for label in _LABELS]
    tags = F.transform(string_elements("_tags"), strip)
    return _with_parsed(
        rows, F.get(F.array_compact(candidates), 0), _labels_are_strings(), labels, tags
    )


def read_outer_object(rows: DataFrame) -> DataFrame:
    """Parse the substring from the first '{' to the last '}' as JSON. Strip labels but not tags."""
    labels = [strip(as_string(label)) for label in _LABELS]
    return _with_parsed(
        rows,
        _parse_outer_object(),
        _labels_are_strings(),
        labels,
        string_elements("_tags"),
    )


def read_outer_object_verbatim(rows: DataFrame) -> DataFrame:
    """Parse like `read_outer_object`, but skip stripping and treat numeric, boolean or null labels as missing."""
    is_nested = [
        F.to_json(label).rlike(r"\A[\[{]").eqNullSafe(True) for label in _LABELS
    ]
    labels = [as_string(label) for label in _LABELS]
    return _with_parsed(
        rows,
        _parse_outer_object(),
        ~(is_nested[0] | is_nested[1]),
        labels,
        string_elements("_tags"),
    )


def _parse_outer_object() -> Column:
    # Wrap the match in a single-element array so the regex is evaluated once rather than per reference.
    matches = F.array(F.regexp_extract("answer", r"(?s)\A[^{]*+(\{.*\})", 1))
    return F.get(
        F.transform(
            matches, lambda json_str: parse_json_strict(truncate_long_numbers(json_str))
        ),
        0,
    )


def _labels_are_strings() -> Column:
    category_valid, subcategory_valid = (
        F.col(label).isNull() | as_string(label).isNotNull() for label in _LABELS
    )
    return category_valid & subcategory_valid


def _with_parsed(
    rows: DataFrame,
    json_obj: Column,
    labels_ok: Column,
    labels: list[Column],
    tags: Column,
) -> DataFrame:
    """Add the `parsed` struct column, which is null if the JSON object is missing or fails validation.

    `labels_ok`, `labels` and `tags` may reference the temporary columns `_category`, `_subcategory` and
    `_tags`, which are extracted from `json_obj`.
    """
    allow_duplicate_keys(rows.sparkSession)
    json_keys = {
        "_category": CATEGORY_KEY,
        "_subcategory": SUBCATEGORY_KEY,
        "_tags": TAGS_KEY,
    }
    is_valid = (
        F.expr("_object IS NOT NULL AND (_tags IS NULL OR _tag_list IS NOT NULL)")
        & labels_ok
    )
    parsed = F.struct(
        labels[0].alias("category"),
        labels[1].alias("subcategory"),
        F.expr("coalesce(_tag_list, array()) AS tags"),
    )
    return (
        rows.withColumn("_object", json_obj)
        .withColumns(
            {column: get_json_path("_object", key) for column, key in json_keys.items()}
        )
        .withColumn("_tag_list", tags)
        .select(*rows.columns, F.when(is_valid, parsed).alias("parsed"))
    )
