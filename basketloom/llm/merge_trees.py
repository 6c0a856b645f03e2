"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Leaf `i` holds the key `rank * width + i` of the pair starting at position `i`, and each internal node holds the
minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge updates three
leaves, so a word of n bytes takes O(n log n) time, however long or repetitive it is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from basketloom.llm.ragged import lengths_to_offsets, concat_ranges

# Marks a symbol that has been merged into its left neighbor, or padding past the end of a word.
TOMBSTONE = -1
# Minimum number of same-width words for vectorization to pay off. Smaller groups are merged one word at a time.
FOREST_MIN_WORDS = 48
# Maximum number of leaves per forest (a batch of segment trees).
FOREST_LEAVES = 2**18


class MergeTable:
    """Maps each pair of token IDs to its merge rank and merged ID. Pairs without a merge rule have the rank `none`."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.none = len(merges)
        self.outcomes = np.array([merged_id for _, _, merged_id in merges], np.int64)
        self._by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._by_pair), dtype=np.int64)
        self._ranks = np.array([*self._by_pair.values(), self.none], np.int64)

    def rank(self, left: int, right: int) -> int:
        return self._by_pair.get(left << 32 | right, self.none)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer((left << 32 | right).ravel())
        ].reshape(left.shape)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word until none apply. Input and output are flattened symbols and word offsets."""
    symbols = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for depth in np.unique(depths[depths > 0]).tolist():
        width = 1 << depth
        word_indices = np.flatnonzero(depths == depth)
        for batch in np.array_split(
            word_indices, -(-len(word_indices) * width // FOREST_LEAVES)
        ):
            if len(batch) >= FOREST_MIN_WORDS:
                positions = concat_ranges(offsets[batch], lengths[batch])
                valid_mask = np.arange(width + 1) < lengths[batch, None]
                padded = np.full(valid_mask.shape, TOMBSTONE)
                padded[valid_mask] = symbols[positions]
                symbols[positions] = _merge_forest(padded, merges)[valid_mask]
            else:
                for start, stop in zip(offsets[batch], offsets[batch + 1]):
                    symbols[start:stop] = _merge_word(
                        symbols[start:stop].tolist(), width, merges
                    )
    keep_mask = symbols != TOMBSTONE
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_word(word: list[int], width: int, merges: MergeTable) -> list[int]:
    """Apply merges to a single word using one segment tree. Position `width` is the sentinel for both ends."""
    symbols = word + [TOMBSTONE] * (width + 1 - len(word))
    next_pos = list(range(1, width + 2))
    prev_pos = [width, *range(width)]

    def leaf_key(pos: int) -> int:
        return merges.rank(symbols[pos], symbols[next_pos[pos]]) * width + pos

    tree = [0] * width + [leaf_key(pos) for pos in range(width)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < merges.none * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        symbols[left], symbols[right] = int(merges.outcomes[rank]), TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in {prev_pos[left], left, right} - {width}:
            node = width + pos
            tree[node] = leaf_key(pos)
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return symbols[: len(word)]


def _merge_forest(symbols: np.ndarray, merges: MergeTable) -> np.ndarray:
    """Vectorized `_merge_word` for words padded to the same width. Each step applies one merge per active tree."""
    n_words = len(symbols)
    width = symbols.shape[1] - 1
    next_pos = np.tile(np.arange(1, width + 2), (n_words, 1))
    prev_pos = np.tile(np.roll(np.arange(width + 1), 1), (n_words, 1))
    trees = np.zeros((n_words, 2 * width), np.int64)
    trees[:, width:] = merges.ranks(
        symbols[:, :-1], symbols[:, 1:]
    ) * width + np.arange(width)
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    nodes = trees.ravel()
    active_words = np.arange(n_words)
    while len(
        active_words := active_words[trees[active_words, 1] < merges.none * width]
    ):
        rank, left = np.divmod(trees[active_words, 1], width)
        right = next_pos[active_words, left]
        successor = next_pos[active_words, right]
        predecessor = prev_pos[active_words, left]
        symbols[active_words, left], symbols[active_words, right] = (
            merges.outcomes[rank],
            TOMBSTONE,
        )
        next_pos[active_words, left], prev_pos[active_words, successor] = (
            successor,
            left,
        )
        tree_offsets = active_words * 2 * width
        for pos in (np.where(predecessor == width, left, predecessor), left, right):
            key = (
                merges.ranks(
                    symbols[active_words, pos],
                    symbols[active_words, next_pos[active_words, pos]],
                )
                * width
                + pos
            )
            node = width + pos
            nodes[tree_offsets + node] = key
            for _ in range(width.bit_length() - 1):
                key = np.minimum(key, nodes[tree_offsets + (node ^ 1)])
                node = node >> 1
                nodes[tree_offsets + node] = key
    return symbols
