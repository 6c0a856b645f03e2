"""Column expressions for text processing."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space, and the four information separators.
WHITE_SPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)

# Letter-by-letter Russian-to-Latin transliteration table; the hard and soft signs are dropped.
_RUSSIAN = "абвгдеёжзийклмнопрстуфхцчшщыэюя"
_LATIN = "abvgdeezzijklmnoprstufhccssyeua"
_HARD_SOFT_SIGNS = "ъьЪЬ"


def is_known(column: str) -> Column:
    """Check that the value is neither null nor a source system's missing-value placeholder ('' or 'unknown')."""
    return F.expr(f"`{column}` IS NOT NULL AND `{column}` NOT IN ('', 'unknown')")


def strip(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, unlike `trim`, which removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Check that the text is not null, empty or whitespace-only."""
    return F.coalesce(strip(text) != "", F.lit(False))


def truncate_text(text: Column, max_chars: int) -> Column:
    """Truncate the text to `max_chars` characters, appending '...' if it was longer."""
    return F.when(
        F.length(text) > max_chars, F.concat(text.substr(1, max_chars), F.lit("..."))
    ).otherwise(text)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the given literal substrings."""
    return text.rlike("|".join(re.escape(substring) for substring in substrings))


def sanitize_filename(text: Column, max_chars: int = 80) -> Column:
    """Convert the text to a short ASCII slug that is a safe file name on any file system or object store."""
    transliterated = F.translate(
        text, _RUSSIAN + _RUSSIAN.upper() + _HARD_SOFT_SIGNS, _LATIN + _LATIN.upper()
    )
    return F.btrim(
        F.regexp_replace(transliterated, "[^A-Za-z0-9]+", "-").substr(1, max_chars),
        F.lit("-"),
    )
