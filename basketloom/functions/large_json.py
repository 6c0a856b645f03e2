"""Strict JSON parsing without size limits, as a fallback for the few inputs that Spark's parser rejects.

Spark's parser fails on very long strings and numbers and on deep nesting, without distinguishing invalid input from
oversized input. This parser handles nesting without recursion and never converts numbers.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

# Captures brackets and commas outside strings. The closing quote is optional so incomplete input is scanned only once.
_DELIMITER_PATTERN = re.compile(r""""(?:[^"\\]++|\\.)*+"?|([\[\]{},])""", re.DOTALL)


def parse_shallow(text: str) -> object:
    """Parse JSON, replacing numbers with 0 and nested containers with []. Raises `ValueError` if any part is invalid."""
    stack: list[list[str]] = [[]]
    start = 0
    for pos, delimiter in _find_delimiters(text):
        if delimiter in "[{":
            stack[-1].append(text[start:pos])
            stack.append([])
            start = pos
        elif delimiter in "]}" and len(stack) > 2:
            _decode("".join([*stack.pop(), text[start : pos + 1]]))
            stack[-1].append("[]")
            start = pos + 1
    if len(stack) > 2:
        raise ValueError("not one whole JSON value")
    return _decode("".join(part for parts in stack for part in parts) + text[start:])


def elements(array_text: str) -> Iterator[str]:
    """Yield the raw text of each element of a valid JSON array."""
    depth = start = 0
    for pos, delimiter in _find_delimiters(array_text):
        if (
            depth == 1
            and delimiter in ",]"
            and (element := array_text[start:pos].strip())
        ):
            yield element
        depth += (delimiter in "[{") - (delimiter in "]}")
        if depth == 1 and delimiter in "[,":
            start = pos + 1


def refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _find_delimiters(text: str) -> Iterator[tuple[int, str]]:
    return (
        (match.start(), match[1])
        for match in _DELIMITER_PATTERN.finditer(text)
        if match[1]
    )


def _decode(text: str) -> object:
    return json.loads(
        text,
        parse_int=lambda _: 0,
        parse_float=lambda _: 0,
        parse_constant=refuse_constant,
    )
