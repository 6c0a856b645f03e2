"""Ragged arrays of texts, words and id lists, stored as flat arrays with offsets for vectorized processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and zero-based offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Split `data` at the given offsets into an Arrow array of `data_type` (binary by default)."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """All words in a block of texts, in order, each with the index of its source text."""

    values: pa.Array
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        is_word = pc.not_equal(values, "")
        return cls(
            values.filter(is_word),
            pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
            len(texts),
        )

    def per_text(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its words' integer `weights` if given."""
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text, and collapse whitespace to single spaces."""
    return pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " "
    )
