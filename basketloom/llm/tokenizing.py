"""Batch text tokenization with a cache, so that each distinct word is encoded only once.

A byte-level BPE tokenizer never merges across the boundaries of its pre-tokenization pattern. A text can therefore be
split at any of those boundaries, and its token ids are the concatenated ids of the chunks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from basketloom.llm.ragged import (
    ID_TYPE,
    split_bytes,
    to_numpy_mask,
    flatten_bytes,
    lengths_to_offsets,
)
from basketloom.llm.workers import iter_block_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger blocks contain more repeated words, so they deduplicate better.
TOKENIZER_BLOCK_BYTES = 4 * 2**20
# Per-worker size limit for cached chunks and their token ids.
CACHE_BYTES = 40 * 2**20

# Maps texts to a flat array of token ids and per-text offsets.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in _BYTES])
_ENDS_LETTERS = (_BYTES < 128) & ~_IS_LETTER
# The four values are the UTF-8 lead bytes of all non-ASCII whitespace characters.
_NEVER_SPACE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_tokenizer(spark: SparkSession, file: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition. The default file is read from the `TOKENIZER_DIR` directory."""
    path = Path(file) if file else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only applies byte-level splitting and merges, so its tokens reproduce the text."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


class ChunkCache:
    """Splits texts into roughly word-sized chunks and calls `encode_fn` only on cache misses."""

    def __init__(
        self,
        encode_fn: Encode,
        added_tokens: Sequence[str],
        capacity: int = CACHE_BYTES,
    ):
        self._encode_new = encode_fn
        self._added_tokens = [
            re.compile(re.escape(token.encode())) for token in added_tokens
        ]
        self._capacity = capacity
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        boundaries = self._cuts(data, offsets)
        chunks = split_bytes(data, boundaries, pa.string()).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find the boundaries detectable from two bytes: after ASCII letters and before a word's leading space."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & _NEVER_SPACE[data[1:]]
        for pattern in self._added_tokens:
            for match in pattern.finditer(data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._chunks, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[positions.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy_mask(positions.is_valid())
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            new_chunks = distinct_chunks.take(misses)
            ids, offsets = self._encode_new(new_chunks)
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays(
                [self._ids, pa.ListArray.from_arrays(offsets.astype(np.int32), ids)]
            )
        token_ids = self._ids.take(cache_indices)
        if self._chunks.nbytes + self._ids.nbytes > self._capacity:
            self._chunks, self._ids = distinct_chunks, token_ids
        return token_ids


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> Encode:
    """Build a `tokenizers` encoder without special tokens, truncation or padding. Each worker caches one."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return tokenizer.encode_batch_fast([text], **options)[0].ids

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [np.array(tokenize(text), ID_TYPE) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    config = json.loads(definition)
    if not is_plain_byte_bpe(config):
        return encode_texts

    added_tokens = {token["id"]: token["content"] for token in config["added_tokens"]}
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token_id: len(content.encode()) for token_id, content in added_tokens.items()
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode_chunks(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode many chunks per tokenizer call, then recover the chunk offsets from the token byte lengths."""
        id_batches = (
            tokenize(chunks[block].to_pylist())
            for block in iter_block_slices(chunks, 2048)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), ID_TYPE)
        return ids, np.searchsorted(
            lengths_to_offsets(token_bytes[ids]), flatten_bytes(chunks)[1]
        )

    return ChunkCache(encode_chunks, list(added_tokens.values())).encode


def encode_documents(
    definition: str, texts: pa.Array, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids, with `eos_id` appended to each text, and the per-text offsets."""
    ids, offsets = library_encoder(definition)(texts)
    return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
