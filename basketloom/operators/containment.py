"""Substring containment join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.layout import input_bytes

# Patterns up to this length are matched by the join key alone.
KEY_CHARS = 32
# Broadcast the patterns if their source tables take at most this many bytes on disk.
BROADCAST_BYTES = 4 * 2**20


def containment_join(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join rows where `text_col` contains the non-empty literal string in `pattern_col`, returning each pair once.

    Each text is exploded into its substrings of up to `KEY_CHARS` characters, which are equi-joined to the patterns.
    A longer pattern is matched on its prefix and then verified in full. The cost scales with the text length
    and the number of matches, not with the product of the two table sizes.
    """
    suffixes = f"regexp_extract_all({text_col}, '(?s)(?=(.{{1,{KEY_CHARS}}})).', 1)"
    substrings = f"flatten(transform({suffixes}, tail -> transform(sequence(1, length(tail)), n -> left(tail, n))))"
    repartitioned = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, text_col
    )
    keyed = repartitioned.selectExpr(
        "*", f"explode(array_distinct({substrings})) AS _key"
    )
    # Without a hint Spark might broadcast the substrings, because its size estimate ignores the explode fan-out.
    strategy = "broadcast" if input_bytes(patterns) <= BROADCAST_BYTES else "merge"
    candidates = keyed.join(
        patterns.withColumn("_key", F.substring(pattern_col, 1, KEY_CHARS)).hint(
            strategy
        ),
        "_key",
    )
    return candidates.filter(F.col(text_col).contains(F.col(pattern_col))).drop("_key")
