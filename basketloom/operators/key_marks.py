"""Approximate key membership, for splitting a large table by a key set of any size without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.sources.storage import stage

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
WORDS = 2**19


@dataclass(frozen=True)
class KeyBitmap:
    """A materialized bitmap of key hashes (a single-hash Bloom filter), small enough to broadcast.

    There are no false negatives, but hash collisions cause false positives: about 3% for a million keys. Equal keys
    of equal types always get the same result, so multiple tables are split consistently.
    """

    words: DataFrame

    @classmethod
    def of(cls, keys: DataFrame) -> KeyBitmap:
        word_index, mask = _word_index_and_mask(keys.columns)
        return cls(
            stage(
                keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(mask).alias("_bits")
                ),
                "key-marks",
            ).rows
        )

    def flag(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add the boolean column `name`, which is true if the row's key matches the bitmap."""
        word_index, mask = _word_index_and_mask(key)
        joined = rows.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        return joined.select(
            *rows.columns,
            (F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0).alias(name),
        )


def _word_index_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    key_hash = f"xxhash64({', '.join(key)})"
    return F.expr(f"pmod(shiftright({key_hash}, 6), {WORDS})"), F.expr(
        f"shiftleft(1L, int({key_hash} & 63))"
    )
