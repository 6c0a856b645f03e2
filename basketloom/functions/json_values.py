"""Strict, type-aware JSON access using Spark's variant type.

`from_json` and `get_json_object` accept single quotes and coerce numbers to strings, which would let malformed model
responses through. Variants preserve types and reject invalid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum nesting depth supported by `split_array`.
SPLIT_DEPTH = 16
# Spark's parser rejects numbers with more digits than this.
NUMBER_DIGITS = 1000

_STRING_PATTERN = r'''"(?:[^"\\]++|\\.)*+"'''
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys in JSON objects, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse the text as a variant, returning null unless the entire input is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    with its own hash appended as a sentinel, which is the second element only if the text is one complete value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def truncate_long_numbers(text: Column) -> Column:
    """Truncate numbers to fit the parser's length limit without affecting JSON validity or string values.

    Use only when numeric values are not needed: in long inputs, each digit sequence outside strings is truncated to
    nine digits. The closing quote is optional so that incomplete input is scanned only once.
    """
    truncated = F.regexp_replace(
        text, rf"(?s)({_STRING_PATTERN}?)|([0-9]{{9}})[0-9]++", "$1$2"
    )
    return F.when(F.octet_length(text) > NUMBER_DIGITS, truncated).otherwise(text)


def split_array(text: Column) -> Column:
    """Split a JSON array on top-level commas into unparsed elements, tracking only quotes and brackets.

    The array is valid JSON if and only if every element is. Returns null if the text does not look like a single
    array or nests deeper than `SPLIT_DEPTH`. Possessive quantifiers keep matching linear and avoid stack growth.
    """
    nested_pattern = _STRING_PATTERN
    for _ in range(SPLIT_DEPTH):
        nested_pattern = (
            rf"""{_STRING_PATTERN}|[\[{{](?:[^"\[\]{{}}]++|{nested_pattern})*+[\]}}]"""
        )
    element_pattern = rf"""(?:[^"\[\]{{}},]++|{nested_pattern})*+"""
    is_array = text.rlike(
        rf"(?s)\A{_WHITESPACE_PATTERN}\[{element_pattern}(?:,{element_pattern})*+\]{_WHITESPACE_PATTERN}\z"
    )
    next_element_pattern = rf"(?s)\G(?:\A{_WHITESPACE_PATTERN}\[(?!{_WHITESPACE_PATTERN}\])|,)({element_pattern})"
    return F.when(is_array, F.regexp_extract_all(text, F.lit(next_element_pattern), 1))


def get_json_path(value: Column | str, *path: str | int) -> Column:
    """Return the variant at a path of keys and array indices, or null if missing. A JSON null counts as present."""
    json_path = "".join(
        f"[{segment}]" if isinstance(segment, int) else f"['{segment}']"
        for segment in path
    )
    return F.try_variant_get(value, f"${json_path}", "variant")


def as_string(value: Column | str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_array(value: Column | str) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def string_elements(value: Column | str) -> Column:
    """Return the string elements of a JSON array in order, or null if the value is not an array."""
    return F.array_compact(F.transform(as_array(value), as_string))
