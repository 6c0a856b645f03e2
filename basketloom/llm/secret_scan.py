"""Detect and redact credentials in text using only DataFrame operations.

Each rule's regex is compiled to a trigram index query and run only on the candidate documents that the query
returns. Rules with no required trigrams, such as the hex string rule, run on all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import unique_column_name, replace_text
from basketloom.llm.trigram_index import build_index, mark_candidates
from basketloom.llm.trigram_queries import build_trigram_query
from basketloom.llm.workers import sanitized_text
from basketloom.sources.storage import stage


@dataclass(frozen=True)
class Rule:
    """A Java regex that must not match the empty string. A match counts if `group` is at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of other common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{1,32}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES
REDACTION_MARKER = "[SECRET]"

# Prefix scans run in chunks of this size to avoid quadratic time on texts with many matches.
_RUN_PIECE = 256


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    name: str = "spans",
) -> DataFrame:
    """Add or replace the array column `name` with the `kind`, `start` and `end` of each secret in `text`.

    Matches are leftmost and non-overlapping within a rule, but may overlap across rules. Spans are sorted by start,
    then by rule. Offsets are zero-based code points with an exclusive end. Null or empty texts have no spans. Rows
    with null or duplicate ids are scanned independently. To try new rules without reindexing, pass the stored
    `build_index` output for these rows as `index`. Empty input returns no rows. Each text is scanned in one piece and
    needs about twenty times its size in task memory.
    """
    index = stage(build_index(docs), "trigrams").rows if index is None else index
    candidate_col = unique_column_name(docs, "candidate")
    marked = mark_candidates(
        docs,
        index,
        [build_trigram_query(rule.pattern) for rule in rules],
        candidate_col,
    )

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        has_match = F.col(candidate_col)[rule_index] & F.col("text").rlike(rule.pattern)
        return F.when(has_match, _find_match_spans(rule, rule_index)).otherwise(
            F.array()
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    sorted_spans = F.sort_array(
        F.concat(
            *(apply_rule(rule_index, rule) for rule_index, rule in enumerate(rules))
        )
    )
    return marked.withColumn(
        name, F.transform(sorted_spans, select_output_fields)
    ).drop(candidate_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace secrets with `marker`, merging overlapping spans. Preserves all rows, columns and null texts."""
    spans_col = unique_column_name(docs, "spans")
    redacted = F.when(
        F.size(spans_col) > 0, _redact_spans(F.col(spans_col), marker)
    ).otherwise(F.col("text"))
    return replace_text(find_secrets(docs, rules, name=spans_col), redacted).drop(
        spans_col
    )


def _find_match_spans(rule: Rule, rule_index: int) -> Column:
    """Return the rule's spans, deriving offsets from the cumulative lengths of matches and the gaps between them."""
    text = sanitized_text()
    pattern = F.lit(rule.pattern)

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    match_sizes, group_sizes = (
        lengths(F.regexp_extract_all(text, pattern, group)) for group in (0, rule.group)
    )
    deltas = F.array_compact(
        F.zip_with(
            lengths(F.split(text, rule.pattern)),
            match_sizes,
            lambda gap, match: gap + match,
        )
    )
    ends = _prefix_scan(deltas, lambda acc, delta: acc + delta)
    matches = F.arrays_zip(
        ends.alias("end"), match_sizes.alias("size"), group_sizes.alias("group_size")
    )

    def to_span(match: Column) -> Column:
        start = (match.end - match.size).alias("start")
        return F.struct(
            start,
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            match.end.alias("end"),
        )

    return F.transform(
        F.filter(matches, lambda match: match.group_size >= rule.min_length), to_span
    )


def _redact_spans(spans: Column, marker: str) -> Column:
    """Replace the spans in the text with `marker`. Fixed-width UTF-32 allows slicing by code point without a scan."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            with_bom = F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(marker)),
            )

        suffix = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(spans.end, lambda acc, end: F.greatest(acc, end))
    return _let(
        F.encode(sanitized_text(), "UTF-32"),
        lambda utf32: _let(max_ends, lambda ends: redact(utf32, ends)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers."""

    def scan_from_zero(array: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), value))

        return F.aggregate(array, F.array(F.lit(0)).cast("array<int>"), accumulate)

    def scan_chunks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_RUN_PIECE)
        )
        return F.transform(
            starts, lambda start: scan_from_zero(F.slice(array, start, _RUN_PIECE))
        )

    def apply_carry(chunk: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(chunk, 2, _RUN_PIECE), lambda value: combine(carry, value)
        )

    def merge_chunks(chunks: Column) -> Column:
        carries = scan_from_zero(
            F.transform(chunks, lambda chunk: F.element_at(chunk, -1))
        )
        return F.flatten(F.array_compact(F.zip_with(chunks, carries, apply_carry)))

    return _let(_let(values, scan_chunks), merge_chunks)
