"""Test segment-tree BPE and the word-cached encoder against the `tokenizers` library applied to whole texts."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.bpe import Codec, decode_ids, encode_texts
from basketloom.llm.merge_trees import FOREST_MIN_WORDS, MergeTable, merge_words
from basketloom.llm.ragged import lengths_to_offsets
from basketloom.llm.tokenizing import ChunkCache, library_encoder
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    token_ids_to_bytes,
    documents,
    encode_text,
    make_edge_case_corpus,
    prose,
    tokenizer,
    tokenizer_file,
)
from tests.support import assert_same_rows, collect_sorted_rows

DEFINITION = Path(tokenizer_file()).read_text(encoding="utf-8")
ENCODERS = {
    "trees": Codec(json.loads(DEFINITION)).encode,
    "library": library_encoder(DEFINITION),
}
FRAGMENTS = [
    *"aB's1. \n\t\x1c\x85\xa0\u2003\u3000é€日🙂<",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def encoded(encode, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", ENCODERS)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer(name, texts):
    assert encoded(ENCODERS[name], texts) == [encode_text(text) for text in texts]


def test_unicode_pretokenization_matches_reference_tokenizer():
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x34000))
    ]
    texts = [
        " ".join(f"{char}'s" for char in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    mismatches = [
        text[0]
        for text, ids in zip(texts, encoded(ENCODERS["trees"], texts))
        if ids != encode_text(text)
    ]
    assert mismatches == []


@pytest.mark.parametrize("count", [5, 40 * FOREST_MIN_WORDS])
def test_segment_trees_merge_leftmost_lowest_rank_pair(count):
    merge_rules = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (0, 1, 5),
        (3, 2, 6),
        (2, 0, 7),
        (4, 4, 8),
        (5, 3, 9),
    ]
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merge_rules)
    }

    def merge_naively(word: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
        ]:
            (_, merged), i = min(candidates)
            word = [*word[:i], merged, *word[i + 2 :]]
        return word

    rng = random.Random(count)
    words = [rng.choices([0, 0, 1], k=rng.randrange(40)) for _ in range(count)]
    symbols, offsets = merge_words(
        np.array(sum(words, [])),
        lengths_to_offsets(list(map(len, words))),
        MergeTable(merge_rules),
    )
    assert [symbols[start:stop].tolist() for start, stop in pairwise(offsets)] == list(
        map(merge_naively, words)
    )


def test_encoding_is_correct_after_full_cache_resets():
    small_cache = ChunkCache(ENCODERS["trees"], [], capacity=3000)
    assert [encoded(small_cache.encode, [prose(seed)])[0] for seed in range(8)] == [
        encode_text(prose(seed)) for seed in range(8)
    ]


def test_non_byte_level_tokenizer_falls_back_to_whole_texts_or_raises(spark):
    name = "word_bpe_49k.json"
    texts = ["Hello,  World's end", ""]
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoded(
            library_encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8")),
            texts,
        )
        == expected
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), tokenizer_file(name))


def test_round_trips_edge_case_documents(spark, odd_documents, no_documents):
    def compute_digests(text):
        return (
            sha256(token_ids_to_bytes(encode_text(text))).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )

    expected = [
        (doc_id, len(encode_text(text)), *compute_digests(text))
        for doc_id, text in make_edge_case_corpus()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, odd_documents), expected)
    assert queries.bpe_round_trip(spark, no_documents).count() == 0


def test_decodes_invalid_and_edge_case_token_sequences(spark):
    sequences = [
        [],
        [50256, 0],
        encode_text("🙂 é")[1:],
        [60_000, 5, 2**32 - 1],
        list(range(120, 260)),
    ]
    rows = [(doc_id, token_ids_to_bytes(ids)) for doc_id, ids in enumerate(sequences)]
    decoded = decode_ids(
        create_small_df(spark, [*rows, (9, None)], "doc_id bigint, ids binary")
    )
    expected = [tokenizer().decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_sorted_rows(decoded) == [*enumerate(expected), (9, "")]


def test_text_exceeding_block_size_is_not_truncated(spark):
    row = encode_texts(documents(spark, [(1, LONG_TEXT)]), round_trip=True).first()
    assert (row.ids, row.decoded) == (
        token_ids_to_bytes(encode_text(LONG_TEXT)),
        LONG_TEXT,
    )
