"""Record boundary detection in text formats, for readers that start in the middle of a file.

The only context needed from the preceding text is the parser state: twice the bracket nesting depth, plus one if inside
quotes. A chunk's change in depth is independent of the starting depth, so two scans, one starting outside quotes and
one inside, give its end state for any start state.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Framing:
    """Record framing rules: a record ends at each `separator` outside `quotes` at the given `depth` of `brackets`."""

    separator: bytes
    # Matches one quoted string. The capture group is the closing quote, or empty if the string is unterminated.
    quotes: re.Pattern[bytes] | None = None
    brackets: Mapping[bytes, int] = field(default_factory=dict)
    depth: int = 0
    # Whether CR and CRLF are also treated as the separator.
    any_line_end: bool = False

    @property
    def between_records(self) -> int:
        """The parser state at a record boundary."""
        return 2 * self.depth

    def scan(self, text: bytes, state: int) -> tuple[np.ndarray, int]:
        """Return the record end offsets and final parser state for `text`, which must start after a separator."""
        (depth, in_quotes), data = divmod(state, 2), np.frombuffer(text, np.uint8)
        token_offsets = np.flatnonzero(
            self._is_mark[data] if self.brackets else data == ord(self.separator)
        )
        if self.quotes:
            quote_matches = list(self.quotes.finditer(b'"' * in_quotes + text))
            quote_bounds = (
                np.array([match.span() for match in quote_matches], np.int64).ravel()
                - in_quotes
            )
            token_offsets = token_offsets[
                np.searchsorted(quote_bounds, token_offsets, side="right") % 2 == 0
            ]
            in_quotes = int(bool(quote_matches) and not quote_matches[-1][1])
        depth_deltas = self._changes[data[token_offsets]]
        end_offsets = (
            token_offsets[
                (depth_deltas == 0) & (depth + depth_deltas.cumsum() == self.depth)
            ]
            + 1
        )
        return end_offsets, 2 * (depth + int(depth_deltas.sum())) + in_quotes

    def advance(self, text: bytes, states: list[int]) -> list[int]:
        """Return the parser state after `text` for each start state."""
        end_states = {
            in_quotes: self.scan(text, in_quotes)[1]
            for in_quotes in {state % 2 for state in states}
        }
        return [state - state % 2 + end_states[state % 2] for state in states]

    @cached_property
    def _changes(self) -> np.ndarray:
        return np.array([self.brackets.get(bytes([byte]), 0) for byte in range(256)])

    @cached_property
    def _is_mark(self) -> np.ndarray:
        return (self._changes != 0) | (np.arange(256) == ord(self.separator))


LINES = Framing(b"\n", any_line_end=True)
CLOSING_BRACES = Framing(b"}")
# A quote opens a quoted field only at the start of the field. Elsewhere in unquoted text it is a literal character.
CSV_RECORDS = Framing(b"\n", re.compile(rb'"(?<![^,\n]")[^"]*+(?:""[^"]*+)*+("?)'))
# Braces count as two levels, so depth 1 occurs only directly inside a top-level array.
JSON_ELEMENTS = Framing(
    b",",
    re.compile(rb'"(?:[^"\\]++|\\.)*+("?)', re.DOTALL),
    {b"[": 1, b"]": -1, b"{": 2, b"}": -2},
    depth=1,
)
