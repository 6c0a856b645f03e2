"""Bit-sliced Bloom signatures of documents (Faloutsos and Christodoulakis, 1984; Goodwin et al., 2017).

A document's signature is a Bloom filter of its terms. A shard stores signatures of equal width as slices, where each
slice is a bitmap of one bit position across all of the shard's documents. ANDing a term's slices matches every
document that contains the term, with occasional false positives.

A term is inserted once for each threshold in `LEVELS` that it reaches, so the slices also bound term frequency.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from basketloom.llm.ragged import (
    Words,
    split_bytes,
    flatten_bytes,
    concat_ranges,
    run_starts,
)

# Minimum term frequency for each level.
LEVELS = (1, 2, 4, 12)
# Minimum bits per entry and number of hash functions. Together they keep the false positive rate below 1%.
BITS_PER_ENTRY, HASHES = 12, 4
MIN_WIDTH = 64
# A shard is full when it reaches either limit. A document that needs more bits gets its own shard.
SHARD_BITS, SHARD_DOCS = 2**22, 1024

# Terms consist of digits, ASCII letters and non-ASCII characters. All other bytes are delimiters and map to a space.
_TERM_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Fractional part of the golden ratio, used for hash mixing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TermCounts:
    """Term frequencies for a block, ordered by text: each entry has a text index, a `spellings` index and a count."""

    spellings: pa.Array
    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Count terms, lowercasing only ASCII letters. `lengths` holds each text's term count, including repeats."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        words = Words.of(split_bytes(_TERM_BYTES[data], offsets, pa.string()))
        encoded = words.values.dictionary_encode()
        pairs = np.sort(
            words.owners.astype(np.int64) << 32 | encoded.indices.to_numpy()
        )
        starts = run_starts(pairs)
        counts = np.diff(starts, append=len(pairs))
        pairs = pairs[starts]
        return cls(
            encoded.dictionary, pairs >> 32, pairs & 2**32 - 1, counts, words.per_text()
        )


@dataclass(frozen=True)
class Shard:
    """The `keys`, `lengths` and bit `slices` of a group of documents, with one packed row per bit position."""

    keys: np.ndarray
    lengths: np.ndarray
    slices: np.ndarray

    def presence(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the terms that may reach it in some document and their 0/1 term-document matrix."""
        terms = np.arange(len(hashes))
        bitmaps = np.full((len(hashes), self.slices.shape[1]), 255, np.uint8)
        for level in range(len(LEVELS)):
            for positions in _bit_positions(
                _hash_entries(hashes[terms], np.uint64(level)), len(self.slices)
            ):
                bitmaps &= self.slices.take(positions, axis=0)
            has_match = bitmaps.any(axis=1)
            terms = terms[has_match]
            bitmaps = bitmaps[has_match]
            yield terms, np.unpackbits(bitmaps, axis=1, count=len(self.keys))


def hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, terms.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(terms),
    )


class ShardWriter:
    """Buckets documents by signature width, so long ones neither saturate their filters nor widen the short ones."""

    def __init__(self, bits_per_entry: float = BITS_PER_ENTRY):
        self._bits_per_entry = bits_per_entry
        self._waiting: dict[int, list[tuple[int, int, np.ndarray]]] = defaultdict(list)

    def add(self, keys: np.ndarray, block: TermCounts) -> Iterator[Shard]:
        """Buffer the documents that have terms and yield any shards that become full."""
        level_counts = np.searchsorted(LEVELS, block.counts, side="right")
        hashes = hash_terms(block.spellings)[block.terms].repeat(level_counts)
        entries = _hash_entries(
            hashes, concat_ranges(0, level_counts).astype(np.uint64)
        )
        ends = (
            np.bincount(block.owners, level_counts, len(keys)).cumsum().astype(np.int64)
        )
        for key, length, doc_entries in zip(
            keys.tolist(), block.lengths.tolist(), np.split(entries, ends[:-1])
        ):
            if length:
                width = max(
                    MIN_WIDTH,
                    1 << int(len(doc_entries) * self._bits_per_entry).bit_length(),
                )
                self._waiting[width].append((key, length, doc_entries.copy()))
                if len(self._waiting[width]) >= min(SHARD_DOCS, SHARD_BITS // width):
                    yield _build_shard(self._waiting.pop(width), width)

    def finish(self) -> Iterable[Shard]:
        """Return the remaining partially filled shards."""
        return (_build_shard(docs, width) for width, docs in self._waiting.items())


def _build_shard(docs: list[tuple[int, int, np.ndarray]], width: int) -> Shard:
    keys, lengths, entries = zip(*docs)
    doc_indices = np.arange(len(docs)).repeat(list(map(len, entries)))
    bits = np.zeros((width, len(docs)), bool)
    for positions in _bit_positions(np.concatenate(entries), width):
        bits.ravel()[positions * len(docs) + doc_indices] = True
    return Shard(np.array(keys), np.array(lengths), np.packbits(bits, axis=1))


def _hash_entries(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    mixed = (hashes + levels) * np.uint64(_GOLDEN_RATIO_64)
    return mixed ^ mixed >> 29


def _bit_positions(entries: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield each entry's signature bit positions using double hashing. `width` must be a power of two."""
    position = entries.view(np.int64)
    stride = entries.view(np.int64) >> 32 | 1
    for _ in range(HASHES):
        position = position + stride & width - 1
        yield position
