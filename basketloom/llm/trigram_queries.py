"""Extraction of the trigrams that any match of a regular expression must contain (based on Cox, 2012).

The analysis is conservative: unsupported constructs are assumed to match anything, so a query never excludes a text
that the regex matches. Trigrams consist of ASCII characters and are lowercased, as in `trigram_index`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser

# A subexpression is tracked as an exact set of strings only up to this set size.
MAX_STRINGS = 16
# Spark uses Java regexes. These constructs also parse in Python, but with different semantics: nested or intersected
# character classes, vertical whitespace, and the flags for comments and Unicode case folding.
_UNSUPPORTED_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v|\(\?[a-z-]*[xu]|\\\]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf
# The query for a regex with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a Boolean trigram query that is satisfied by every text containing a match of `pattern`."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _settle(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(part.parts if isinstance(part, AllOf) else {part} for part in parts)
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _settle(known: set[str] | Query) -> Query:
    """Convert a subexpression's exact set of matching strings to a query. A query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    return _concatenate(
        _analyze_node(str(opcode), argument) for opcode, argument in nodes
    )


def _concatenate(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    clauses, exact_set = [], {""}
    for part in parts:
        if isinstance(part, set) and len(exact_set) * len(part) <= MAX_STRINGS:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
        elif isinstance(part, set):
            clauses, exact_set = [*clauses, _settle(exact_set)], part
        else:
            clauses, exact_set = [*clauses, _settle(exact_set), part], {""}
    return _all_of([*clauses, _settle(exact_set)]) if clauses else exact_set


def _analyze_node(opcode: str, argument) -> set[str] | Query:
    match opcode, argument:
        case "LITERAL", code_point:
            return _expand_char_class([code_point])
        case "IN", members if all(
            str(kind) in ("LITERAL", "RANGE") for kind, _ in members
        ):
            ranges = (
                value if isinstance(value, tuple) else (value, value)
                for _, value in members
            )
            return _expand_char_class(
                [
                    code_point
                    for low, high in ranges
                    for code_point in range(low, high + 1)
                ]
            )
        case "SUBPATTERN", (_, _, _, nodes):
            return _analyze_sequence(nodes)
        case "BRANCH", (_, branches):
            alternatives = [_analyze_sequence(nodes) for nodes in branches]
            if all(isinstance(alternative, set) for alternative in alternatives):
                return set().union(*alternatives)
            return _any_of(map(_settle, alternatives))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            body = _analyze_sequence(nodes)
            if min_count == 0:
                return (
                    body | {""}
                    if max_count == 1 and isinstance(body, set)
                    else MATCH_ALL
                )
            return _concatenate(
                [body] * min_count
                if min_count == max_count <= 3
                else [body] * min(min_count, 3) + [MATCH_ALL]
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _expand_char_class(code_points: list[int]) -> set[str] | Query:
    characters = {chr(code_point).lower() for code_point in code_points}
    return (
        characters
        if max(code_points) < 128 and len(characters) <= MAX_STRINGS
        else MATCH_ALL
    )
