"""Sparse counts of (hashed context, next byte) pairs, and their serialization into compressed pages.

A key stores the context's hash slot in its high bits and the next byte in its low 8 bits, so sorting groups keys by
context and then by bit prefix. Pages partition the slots into equal ranges; keys do not depend on the page count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import zstandard

from basketloom.llm.ragged import lengths_to_offsets, run_starts

# Width of the context hash in bits, independent of corpus size.
SLOT_BITS = 32
# Quantization step for log odds, which are stored as int8.
ODDS_UNIT = 1 / 16
# Smoothing pseudocount added to both outcomes of a bit.
COUNT_PRIOR = 0.4


@dataclass(frozen=True)
class KeyCounts:
    """Sparse counter of sorted, distinct, unsigned `keys` and their `counts`."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls) -> KeyCounts:
        return cls(np.zeros(0, np.uint64), np.zeros(0, np.int64))

    @classmethod
    def of(cls, keys: np.ndarray) -> KeyCounts:
        """Count the occurrences of each key. Sorts `keys` in place."""
        keys.sort()
        starts = run_starts(keys)
        return cls(keys[starts], np.diff(starts, append=len(keys)))

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = run_starts(keys)
        return cls(keys[starts], np.add.reduceat(counts, starts))

    @classmethod
    def merged(cls, counters: Iterable[KeyCounts]) -> KeyCounts:
        """Sum any number of counters, using memory proportional to the result size."""

        def merge(parts: list[KeyCounts]) -> KeyCounts:
            return cls.summed(
                *map(np.concatenate, zip(*((part.keys, part.counts) for part in parts)))
            )

        buffer, n_pending_keys = [cls.empty()], 0
        for counter in counters:
            buffer.append(counter)
            n_pending_keys += len(counter.keys)
            if n_pending_keys > len(buffer[0].keys):
                buffer, n_pending_keys = [merge(buffer)], 0
        return merge(buffer)

    def plus(self, other: KeyCounts) -> KeyCounts:
        """Return the sum of this counter and `other` without re-sorting."""
        positions, found = self._find(other.keys)
        counts = self.counts.copy()
        counts[positions[found]] += other.counts[found]
        new_indexes = np.flatnonzero(~found)
        counts = np.insert(counts, positions[new_indexes], other.counts[new_indexes])
        return KeyCounts(
            np.insert(self.keys, positions[new_indexes], other.keys[new_indexes]),
            counts,
        )

    def log_odds(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the log odds of each bit in each key's byte, packed as eight int8 values per uint64.

        Each bit is conditioned only on the context and the preceding bits, and has log odds 0 if that prefix is unseen.
        Every count is reduced by one (leave-one-out), so a key seen only once does not favour its own training text.
        """
        positions, found = self._find(query_keys)
        odds = np.empty(len(query_keys), np.uint64)
        odds[found] = self._own_odds[positions[found]]
        if not found.all():
            odds[~found] = self._odds_from_counts(query_keys[~found])
        return odds

    def _find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's insertion index and a mask of the keys already present."""
        positions = np.searchsorted(self.keys, query_keys)
        return positions, (
            self.keys.take(positions, mode="clip") == query_keys
            if len(self.keys)
            else np.zeros(len(query_keys), bool)
        )

    @cached_property
    def _own_odds(self) -> np.ndarray:
        return self._odds_from_counts(self.keys)

    @cached_property
    def _counts_before(self) -> np.ndarray:
        return lengths_to_offsets(self.counts - 1)

    def _odds_from_counts(self, query_keys: np.ndarray) -> np.ndarray:
        def count_prefix_matches(low_bits: int) -> np.ndarray:
            lower_bound = query_keys >> low_bits << low_bits
            start, stop = (
                np.searchsorted(self.keys, bound)
                for bound in (lower_bound, lower_bound + (1 << low_bits))
            )
            return self._counts_before[stop] - self._counts_before[start]

        odds = np.empty((len(query_keys), 8), np.int8)
        total_counts = count_prefix_matches(8)
        for bit in range(8):
            match_counts = count_prefix_matches(7 - bit)
            ratio = (match_counts + COUNT_PRIOR) / (
                total_counts - match_counts + COUNT_PRIOR
            )
            odds[:, bit], total_counts = (
                np.rint(np.log(ratio) / ODDS_UNIT).clip(-127, 127),
                match_counts,
            )
        return odds.view(np.uint64).ravel()


def split_by_page(keys: np.ndarray, n_pages: int) -> Iterator[tuple[int, slice]]:
    """Partition sorted `keys` by page, yielding the page number and slice for each non-empty page."""
    pages = (keys >> 8) * n_pages >> SLOT_BITS
    return (
        (int(pages[start]), slice(start, stop))
        for start, stop in pairwise([*run_starts(pages), len(keys)])
    )


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit values and compress them with zstd."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.copy(), 1)


def unpack(packed: bytes, dtype: type = np.uint64) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return unpack(packed).cumsum()
