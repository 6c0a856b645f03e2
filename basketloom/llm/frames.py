"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it covers more than 1 / HOT_KEY_DIVISOR of the rows, so this also bounds the number of hot keys.
HOT_KEY_DIVISOR = 4096
# Keys with at most this many rows are never worth salting.
SMALL_KEY_ROWS = 128
# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
FILTER_WORDS, FILTER_BITS = 2**20, 4


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def replace_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    updated_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column, row_count: int
) -> DataFrame:
    """Left-join `df` to a materialized lookup with one row per key, salting hot keys to mitigate skew.

    `row_count` is the size of `df`. The lookup's `uses` column holds each key's row count in `df` and is dropped.
    Lookup rows for hot keys are replicated, and a hash of `salt_by` picks the replica. Only hot keys are broadcast.
    """
    rows_per_salt = max(SMALL_KEY_ROWS, row_count / HOT_KEY_DIVISOR)
    replica_counts_df = lookup_df.withColumn(
        "_copies", F.greatest(F.ceil(F.col("uses") / rows_per_salt), F.lit(1))
    ).drop("uses")
    hot_keys_df = F.broadcast(
        replica_counts_df.filter("_copies > 1").select(join_key, "_copies")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_copies", F.lit(1)))
    salted_df = (
        df.join(hot_keys_df, join_key, "left").withColumn("_salt", salt).drop("_copies")
    )
    replicated_df = replica_counts_df.withColumn(
        "_salt", F.expr("explode(sequence(0L, _copies - 1))")
    ).drop("_copies")
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str, n_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key is definitely not in `keys_df` and possible matches.

    Only possible matches need an exact join. Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007), broadcast
    as at most `n_words` rows of two integers regardless of the number of keys. The false positive rate is about 1% at
    five keys per word and 28% at twenty. This only affects performance: there are no false negatives.
    """
    key_hash = F.xxhash64(join_key)
    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "held")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    word_index = F.pmod(F.shiftright(key_hash, 6 * FILTER_BITS), F.lit(n_words))

    bloom_df = keys_df.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    probed_df = df.withColumn(index_col, word_index).join(
        F.broadcast(bloom_df), index_col, "left"
    )
    might_contain = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed_df.filter(~might_contain).drop(index_col, bits_col), probed_df.filter(
        might_contain
    ).drop(index_col, bits_col)
