"""Line-level quality filtering: remove failing lines, then reject documents that lose too much content.

Every rule is evaluated per document, so there is no shuffle and duplicates cannot cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import unique_column_name, replace_text
from basketloom.llm.ragged import (
    Words,
    to_numpy_mask,
    flatten_bytes,
    lengths_to_offsets,
)
from basketloom.llm.workers import apply_text_udf

# All patterns use RE2 syntax. Terminal punctuation, followed by any closing quotes or brackets:
SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*"""
SYMBOLS = b"#*$%&|<>"
# Separators between menu or breadcrumb entries, and link labels that count as navigation when alone on a line.
MENU_SEPARATOR = r"\s[|»›>•·/]\s"
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "log ?out",
    "sign (in|up)",
    "next( page)?",
    "previous( page)?",
    "read more",
    "share( this)?",
    "back to top",
    "skip to (main )?content",
    "contact us",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "(licensed|released|distributed) under .{0,60}licen[sc]e",
    "privacy policy",
    "cookie policy",
    "uses? (of )?cookies",
    "terms of (use|service)",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum.*",
)
# Language-independent notice markers: a copyright sign with a year, or a license tag.
NOTICE_PATTERNS = (r"(©|\(c\)|copyright)\s*(19|20)\d\d\b", "spdx-license-identifier:")

LINE_RULES = ("navigation", "boilerplate", "punctuation")
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    *(f"n_{rule}_lines" for rule in LINE_RULES),
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds and patterns."""

    min_words: int = 50
    # Maximum percentage of words covered by trigrams that occur more than once in the text.
    max_repeat_percent: int = 50
    # Maximum fraction of word characters lost to line removal.
    max_lost_share: float = 0.5

    max_symbols_per_word: float = 0.5
    # Limits runs of repeated punctuation, such as "!!" or "?!".
    max_outcries_per_word: float = 0.3
    # A line is a menu if it has at least two separators and averages at most this many words per entry.
    menu_entry_words: int = 3
    # Lines with more words, or a smaller fraction of boilerplate phrases, are treated as prose about the topic.
    notice_words: int = 30
    min_phrase_share: float = 0.4
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(rules: QualityRules = QualityRules()) -> Column:
    """Assess the full `text` and return a struct of `COUNT_FIELDS`, `lost_share`, `base_failed`, `kept` and `clean_text`.

    Text is split on line feeds. Blank lines are preserved. Other lines are removed under the first rule they violate:

    - navigation: the line is a menu, a breadcrumb trail or a standalone link label;
    - boilerplate: it is short and has a notice marker or is largely boilerplate, or it duplicates an earlier line;
    - punctuation: it contains no sentence ending, or has too many symbols or runs of repeated punctuation.

    `base_failed` means the original text is too short or too repetitive. A document is `kept` unless it fails that
    check, loses too much content, or has too few words left. Null and empty texts have no words and fail. Each text
    is processed whole and needs about 30 times its size in worker memory.
    """
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    return_schema = f"{counts_schema}, lost_share double, base_failed boolean, kept boolean, clean_text string"
    return apply_text_udf(partial(_assess_batch, rules=rules), return_schema)


def clean_documents(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with cleaned text. Other columns are retained regardless of name.

    Duplicate rows get the same result, and empty input produces empty output.
    """
    quality_col = unique_column_name(docs_df, "verdict")
    passed_df = docs_df.withColumn(quality_col, assess_quality(rules)).where(
        F.col(quality_col).kept
    )
    return replace_text(passed_df, F.col(quality_col).clean_text).drop(quality_col)


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()
    words = Words.of(lines)
    word_counts = words.per_text()
    char_counts = words.per_text(pc.utf8_length(words.values).to_numpy())
    data, offsets = flatten_bytes(lines)
    symbol_counts = np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))
    is_duplicate = pd.Index(
        text_indices * len(lines) + _dictionary_encode(lines)
    ).duplicated() & (word_counts > 0)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    result = {
        "n_words": sum_per_text(word_counts),
        "word_chars": sum_per_text(char_counts),
        "n_symbols": sum_per_text(symbol_counts),
        "n_dup_lines": sum_per_text(is_duplicate),
        "n_repeat_words": sum_per_text(
            words.per_text(
                _in_repeated_window(words.values, text_indices[words.owners])
            )
        ),
        "n_lines": sum_per_text(word_counts > 0),
    }
    is_removed = np.zeros(len(lines), bool)
    for rule, violations in zip(
        LINE_RULES,
        _find_rule_violations(lines, word_counts, symbol_counts, is_duplicate, rules),
    ):
        result[f"n_{rule}_lines"] = sum_per_text(
            violations & ~is_removed & (word_counts > 0)
        )
        is_removed |= violations & (word_counts > 0)

    result["lost_share"] = sum_per_text(char_counts * is_removed) / np.maximum(
        result["word_chars"], 1
    )
    too_repetitive = (
        100 * result["n_repeat_words"] > rules.max_repeat_percent * result["n_words"]
    )
    result["base_failed"] = (result["n_words"] < rules.min_words) | too_repetitive
    has_enough_content = (result["lost_share"] <= rules.max_lost_share) & (
        sum_per_text(word_counts * ~is_removed) >= rules.min_words
    )
    result["kept"] = ~result["base_failed"] & has_enough_content
    retained_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(sum_per_text(~is_removed)), lines.filter(~is_removed)
    )
    result["clean_text"] = pc.binary_join(retained_lines, "\n")
    return pa.StructArray.from_arrays(list(result.values()), list(result))


def _find_rule_violations(
    lines: pa.Array,
    word_counts: np.ndarray,
    symbol_counts: np.ndarray,
    is_duplicate: np.ndarray,
    rules: QualityRules,
) -> tuple[np.ndarray, ...]:
    """Return a boolean mask of violating lines for each rule in `LINE_RULES`."""

    def matches_any(*patterns: str, template: str = "{}") -> np.ndarray:
        if not patterns:
            return np.zeros(len(lines), bool)
        return to_numpy_mask(
            pc.match_substring_regex(
                lines, template.format("|".join(patterns)), ignore_case=True
            )
        )

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(lines, pattern).to_numpy()

    separator_counts = count_matches(MENU_SEPARATOR)
    is_menu = (separator_counts >= 2) & (
        word_counts - separator_counts
        <= rules.menu_entry_words * (separator_counts + 1)
    )
    is_label = matches_any(
        *rules.navigation_labels, template=r"^[^\pL\pN]*(?:{})[^\pL\pN]*$"
    )
    is_notice = matches_any(*NOTICE_PATTERNS, *rules.boilerplate_phrases) & (
        word_counts <= rules.notice_words
    )
    is_notice[is_notice] = _is_boilerplate(lines.filter(is_notice), rules)
    has_sentence = matches_any(rf"{SENTENCE_END}(?:\s|$)", "[。！？]")
    punctuation_runs = count_matches("[!?]{2,}")
    is_noisy = (symbol_counts > rules.max_symbols_per_word * word_counts) | (
        punctuation_runs > rules.max_outcries_per_word * word_counts
    )
    return is_menu | is_label, is_notice | is_duplicate, ~has_sentence | is_noisy


def _is_boilerplate(lines: pa.Array, rules: QualityRules) -> np.ndarray:
    stripped_lines = pc.replace_substring_regex(
        lines, f"(?i){'|'.join(rules.boilerplate_phrases)}", ""
    )
    lengths, stripped_lengths = (
        pc.utf8_length(array).to_numpy() for array in (lines, stripped_lines)
    )
    has_notice_marker = to_numpy_mask(
        pc.match_substring_regex(lines, "|".join(NOTICE_PATTERNS), ignore_case=True)
    )
    return has_notice_marker | (
        lengths - stripped_lengths >= rules.min_phrase_share * lengths
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as a unique integer code less than `len(values)`."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_window(words: pa.Array, texts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    codes = _dictionary_encode(words)
    trigram_starts = np.flatnonzero(texts[:-2] == texts[2:])
    bigram_codes, _ = pd.factorize(
        (texts[trigram_starts] * len(codes) + codes[trigram_starts]) * len(codes)
        + codes[trigram_starts + 1]
    )
    duplicate_starts = trigram_starts[
        pd.Index(bigram_codes * len(codes) + codes[trigram_starts + 2]).duplicated(
            keep=False
        )
    ]
    is_covered = np.zeros(len(codes), bool)
    is_covered[duplicate_starts[:, None] + np.arange(3)] = True
    return is_covered
