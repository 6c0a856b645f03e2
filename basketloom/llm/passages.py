"""Split texts into passages and extract bag-of-words and shape features for each passage."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from basketloom.llm.ragged import (
    Words,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Maximum words per passage. Each text is split into as few passages as possible, all of nearly equal length.
PASSAGE_WORDS = 64
# Number of feature-hashing buckets for words.
WORD_HASH_BUCKETS = 2**16

# Byte classes for the frequency features. Each punctuation mark is its own class; unlisted bytes share an extra one.
_BYTE_CLASSES = (
    *map(
        str.encode,
        (
            " ",
            "\n",
            "\t\v\f\r",
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
        ),
    ),
    *map(str.encode, string.punctuation),
    *map(bytes, (range(0x80, 0xC0), range(0xC0, 0xE0), range(0xE0, 0x100))),
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    "u1",
)
_NUM_WHITESPACE_CLASSES = 3
# Inclusive upper bounds, in bytes, of the word-length histogram bins. Longer words go in an overflow bin.
_WORD_LENGTHS = (1, 2, 3, 5, 7, 10, 15, 25)
# Fractional part of the golden ratio, used to combine hashes.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

NUM_SHAPE_FEATURES = len(_BYTE_CLASSES) + 1 + len(_WORD_LENGTHS) + 1 + 3
PACKED_BAG_TYPE = "struct<shapes: binary, n_words: binary, words: binary>"


@dataclass(frozen=True)
class Bags:
    """Passage features for a batch of texts, concatenated in text order.

    `sizes` is the passage count per text, `shapes` the feature row per passage, `n_words` the word count per passage,
    and `words` the hash bucket of each word. A text with no words has a single passage with no words.
    """

    sizes: np.ndarray
    shapes: np.ndarray
    n_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Bags:
        """Extract passage features. Shape features are square roots of these ratios: each byte class and word-length
        bin, words repeated within the passage, trigrams seen earlier in the text, and word count over `PASSAGE_WORDS`.
        """
        words, (sizes, n_words, byte_offsets) = Words.of(
            pc.ascii_lower(texts)
        ), _split_passages(texts)
        encoded = words.values.dictionary_encode()
        passage_ids = np.arange(len(n_words))
        vocabulary = (
            pc.ascii_trim(encoded.dictionary, string.punctuation)
            .cast(pa.binary())
            .to_numpy(False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]
        length_bins = np.searchsorted(
            _WORD_LENGTHS, pc.binary_length(encoded.dictionary)
        )[encoded.indices.to_numpy()]
        word_passage_ids = passage_ids.repeat(n_words)

        def compute_ratios(
            classes: np.ndarray, n_classes: int, counts: np.ndarray
        ) -> np.ndarray:
            hist = np.bincount(
                (passage_ids * n_classes).repeat(counts) + classes,
                minlength=len(passage_ids) * n_classes,
            )
            return hist.reshape(-1, n_classes) / np.maximum(counts, 1)[:, None]

        trigram_hashes = hashes.copy()
        in_same_text = np.zeros(len(hashes), bool)
        trigram_hashes[2:] += (
            hashes[:-2] * _GOLDEN_RATIO_64 + hashes[1:-1]
        ) * _GOLDEN_RATIO_64
        in_same_text[2:] = words.owners[2:] == words.owners[:-2]
        is_dup_trigram = np.zeros(len(hashes), bool)
        is_dup_trigram[in_same_text] = _is_duplicate_in_group(
            trigram_hashes[in_same_text], words.owners[in_same_text]
        )
        features = [
            compute_ratios(
                _BYTE_TO_CLASS[flatten_bytes(texts)[0]],
                len(_BYTE_CLASSES) + 1,
                np.diff(byte_offsets),
            ),
            compute_ratios(length_bins, len(_WORD_LENGTHS) + 1, n_words),
            compute_ratios(
                _is_duplicate_in_group(hashes, word_passage_ids), 2, n_words
            )[:, 1:],
            compute_ratios(is_dup_trigram, 2, n_words)[:, 1:],
            n_words[:, None] / PASSAGE_WORDS,
        ]
        return cls(
            sizes,
            np.sqrt(np.hstack(features)).astype(np.float16),
            n_words,
            (hashes % WORD_HASH_BUCKETS).astype("u2"),
        )

    @classmethod
    def unpacked(cls, bags: pa.StructArray) -> Bags:
        (shapes, _), (n_words, offsets), (words, _) = (
            flatten_bytes(field) for field in bags.flatten()
        )
        shapes = shapes.view(np.float16).reshape(-1, NUM_SHAPE_FEATURES)
        return cls(
            np.diff(offsets), shapes, n_words.astype(np.int64), words.view(np.uint16)
        )

    def packed(self) -> pa.StructArray:
        """Serialize to one `PACKED_BAG_TYPE` struct per text."""
        offsets = lengths_to_offsets(self.sizes)
        shapes = split_bytes(self.shapes.ravel(), offsets * NUM_SHAPE_FEATURES)
        n_words = self.n_words.astype(np.uint8)
        fields = [
            shapes,
            split_bytes(n_words, offsets),
            split_bytes(self.words, lengths_to_offsets(self.n_words)[offsets]),
        ]
        return pa.StructArray.from_arrays(fields, ["shapes", "n_words", "words"])

    def split(self, groups: list[np.ndarray]) -> list[Bags]:
        """Return one `Bags` for each group of text indices."""
        passage_offsets = lengths_to_offsets(self.sizes)
        word_offsets = lengths_to_offsets(self.n_words)

        def take(text_idx: np.ndarray) -> Bags:
            passage_idx = concat_ranges(passage_offsets[text_idx], self.sizes[text_idx])
            words = self.words[
                concat_ranges(word_offsets[passage_idx], self.n_words[passage_idx])
            ]
            return Bags(
                self.sizes[text_idx],
                self.shapes[passage_idx],
                self.n_words[passage_idx],
                words,
            )

        return list(map(take, groups))


def passage_texts(texts: pa.Array) -> pa.Array:
    """Return the passages used by `Bags.of` as strings. Concatenating a text's passages reproduces the text."""
    return split_bytes(flatten_bytes(texts)[0], _split_passages(texts)[2], pa.string())


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage count per text, the word count per passage, and the byte offsets of passage boundaries."""
    data, text_offsets = flatten_bytes(texts)
    in_word = _BYTE_TO_CLASS[data] >= _NUM_WHITESPACE_CLASSES
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[text_offsets] = False
    word_starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    word_offsets = np.searchsorted(word_starts, text_offsets)
    n_words = np.diff(word_offsets)
    sizes = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    split_idx = word_offsets[:-1].repeat(sizes) + concat_ranges(
        0, sizes
    ) * n_words.repeat(sizes) // sizes.repeat(sizes)
    byte_offsets = np.append(word_starts, len(data))[
        np.append(split_idx, len(word_starts))
    ]
    byte_offsets[lengths_to_offsets(sizes)] = text_offsets
    return sizes, np.diff(split_idx, append=len(word_starts)), byte_offsets


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in their group."""
    return pd.Index(
        hashes + group_ids.astype(np.uint64) * _GOLDEN_RATIO_64
    ).duplicated()
