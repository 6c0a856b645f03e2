"""Vectorized token counting over Arrow batches, which avoids creating a Python object per build or token."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Replace invalid UTF-8 bytes to match the behaviour of Spark's `split`.
_LISTS = "make_valid_utf8(glyph_ids) AS glyph_ids"


def batch_frequencies(builds: DataFrame) -> DataFrame:
    """Return `occurrences` and `build_count` per `token`, summed from per-batch partial counts."""
    ship_package(builds.sparkSession)
    count_cols = ["occurrences", "build_count"]

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            row_ids, token_ids, tokens = _encode_tokens(batch["glyph_ids"])
            _, deduplicated_ids, _ = _count_pairs(row_ids, token_ids)
            counts = (
                np.bincount(ids, minlength=len(tokens))
                for ids in (token_ids, deduplicated_ids)
            )
            yield pa.record_batch([tokens, *counts], ["token", *count_cols])

    partials = builds.selectExpr(_LISTS).mapInArrow(
        count_tokens, "token string, occurrences bigint, build_count bigint"
    )
    return partials.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def with_sparse_counts(builds: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace `glyph_ids` and `numbers` with a sparse vector stored as ascending `indices` and their `values`.

    Token counts come first, followed by the numeric features. Out-of-vocabulary tokens are dropped.
    """
    ship_package(builds.sparkSession)
    vocab_index = {token: index for index, token in enumerate(vocabulary)}
    other_cols = builds.drop("glyph_ids", "numbers").columns

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            row_ids, token_ids, tokens = _encode_tokens(batch["glyph_ids"])
            indices = np.array(
                [vocab_index.get(token, -1) for token in tokens.to_pylist()], np.int64
            )[token_ids]
            counts = _count_pairs(row_ids[indices >= 0], indices[indices >= 0])
            row_ids, indices, values = map(
                np.append, counts, _numeric_entries(batch["numbers"], len(vocab_index))
            )
            order = row_ids.argsort(kind="stable")
            offsets = np.int32(row_ids[order].searchsorted(np.arange(len(batch) + 1)))
            arrays = (
                pa.ListArray.from_arrays(offsets, column[order])
                for column in (indices.astype(np.int32), values)
            )
            yield pa.record_batch(
                [*batch.select(other_cols).columns, *arrays],
                [*other_cols, "indices", "values"],
            )

    new_cols = F.expr("CAST(NULL AS array<int>) AS indices"), F.expr(
        "CAST(NULL AS array<double>) AS values"
    )
    return builds.select(*other_cols, F.expr(_LISTS), "numbers").mapInArrow(
        encode, builds.select(*other_cols, *new_cols).schema
    )


def _encode_tokens(token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the tokens, returning each occurrence's row index and token id, plus the dictionary."""
    split = pc.split_pattern(token_lists, ",")
    tokens = split.flatten().dictionary_encode()
    return (
        split.value_parent_indices().to_numpy(),
        tokens.indices.to_numpy(),
        tokens.dictionary,
    )


def _count_pairs(row_ids: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the row index, token index and count of each distinct pair, sorted by row and then token."""
    pairs, counts = np.unique(row_ids << 32 | indices, return_counts=True)
    return pairs >> 32, pairs & 2**32 - 1, counts


def _numeric_entries(
    features: pa.ListArray, first_index: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, feature index and value of each numeric feature entry."""
    row_ids = np.arange(len(features)).repeat(features.value_lengths().to_numpy())
    positions = np.arange(len(row_ids)) - row_ids.searchsorted(row_ids)
    return (
        row_ids,
        first_index + positions,
        features.flatten().to_numpy(zero_copy_only=False),
    )
