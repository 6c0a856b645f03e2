"""Byte-level BPE encoding and decoding of a corpus from a tokenizer JSON file, with merges applied by `merge_trees`."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from basketloom.llm.merge_trees import MergeTable, merge_words
from basketloom.llm.ragged import ID_TYPE, split_bytes, to_numpy_mask, flatten_bytes
from basketloom.llm.tokenizing import (
    TOKENIZER_BLOCK_BYTES,
    ChunkCache,
    is_plain_byte_bpe,
    broadcast_tokenizer,
)
from basketloom.llm.workers import (
    Batches,
    iter_block_slices,
    map_batches,
    iter_text_blocks,
    sanitized_text,
)

# Pre-tokenization regex used by byte-level tokenizers. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame, tokenizer_file: str | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`. With `round_trip`, also return the `decoded` text.

    Token ids match the `tokenizers` library with no special tokens added; a special token that appears literally in
    the text is mapped to its id. Null or empty text produces no tokens. Rows with a null or duplicate `doc_id` are
    encoded normally, extra columns are ignored, and empty input returns no rows. No shuffle is required.

    Each text is encoded in one piece and needs about 100x its size in worker memory. Raises `ValueError` if the
    tokenizer is not a byte-level BPE.
    """
    definition = _broadcast_definition(docs, tokenizer_file)

    def encode_batches(batches: Batches) -> Batches:
        codec = _load_codec(definition.value)
        for block in iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
            ids, offsets = codec.encode(block["text"])
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": split_bytes(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": codec.decode(ids, offsets)} if round_trip else {})
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return map_batches(
        texts,
        encode_batches,
        "doc_id bigint, n_tokens bigint, ids binary" + ", decoded string" * round_trip,
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode each row of `doc_id` and `ids` into `doc_id` and `text`.

    Special tokens are kept in the text, unknown ids are skipped, invalid UTF-8 becomes U+FFFD and null ids return ''.
    """
    definition = _broadcast_definition(encoded, tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        codec = _load_codec(definition.value)
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_block_slices(batch["ids"])
        ):
            data, offsets = flatten_bytes(block["ids"])
            texts = codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)
            yield pa.record_batch({"doc_id": block["doc_id"], "text": texts})

    ids = encoded.selectExpr("CAST(doc_id AS bigint)", "coalesce(ids, X'') AS ids")
    return map_batches(ids, decode_batches, "doc_id bigint, text string")


class Codec:
    """Batch encoder and decoder built from a tokenizer's vocabulary and merge rules."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        non_printable_bytes = [
            value for value in range(256) if value not in PRINTABLE_BYTES
        ]
        char_to_byte = {chr(value): value for value in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + i): value for i, value in enumerate(non_printable_bytes)
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        id_to_bytes |= {
            vocabulary[token]: bytes(map(char_to_byte.get, token))
            for token in vocabulary.keys() - added_tokens.keys()
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )

        self._merges = MergeTable(
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ]
        )
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )
        self._added = pa.array(list(added_tokens), pa.string())
        self._added_ids = np.array(list(added_tokens.values()), np.int64)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Use the `tokenizers` regex engine: engines on other Unicode versions disagree on which characters are letters.
        self._split = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "isolated"
        ).pre_tokenize_str
        self.encode = ChunkCache(self._encode_chunks, list(added_tokens)).encode

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = flatten_bytes(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        byte_strings = split_bytes(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pa.array(
            [self._words(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.string())
        )
        added_indexes = pc.index_in(words.values, self._added)
        # Replace each added token with a one-byte placeholder so that no merge applies to it.
        data, offsets = flatten_bytes(
            pc.if_else(added_indexes.is_valid(), " ", words.values)
        )
        symbols = self._byte_ids[data]
        symbols[offsets[:-1][to_numpy_mask(added_indexes.is_valid())]] = (
            self._added_ids[added_indexes.drop_null().to_numpy()]
        )
        ids, offsets = merge_words(symbols, offsets, self._merges)
        return ids.astype(ID_TYPE), offsets[words.offsets.to_numpy()]

    def _words(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._added_pattern.split(chunk)):
            words += [part] if i % 2 else [word for word, _ in self._split(part)]
        return words


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> Codec:
    return Codec(json.loads(definition))


def _broadcast_definition(df: DataFrame, tokenizer_file: str | None) -> Broadcast[str]:
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    if not is_plain_byte_bpe(json.loads(definition.value)):
        raise ValueError(
            "only byte-level BPE tokenizers without a normalizer are supported"
        )
    return definition
