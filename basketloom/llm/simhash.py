"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketloom.llm.frames import (
    salted_left_join,
    split_by_bloom_filter,
    unique_column_name,
)
from basketloom.llm.pigeonring import find_spanning_edges
from basketloom.llm.ragged import flatten_bytes, concat_ranges, normalize_texts
from basketloom.llm.workers import apply_text_udf, sanitized_text
from basketloom.operators.components import connected_components
from basketloom.sources.storage import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Maximum number of shingles materialized as Python objects at once.
HASH_BATCH_SIZE = 2**16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of `text` as a bigint: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive words, space-joined and ASCII-lowercased; every occurrence counts. A text
    with fewer words forms a single shingle, and a null text or one with no words has fingerprint 0. Each text is
    processed in one piece and needs about twenty times its size in worker memory.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Texts with no words share fingerprint 0. Duplicate rows are preserved. Rows with null ids are
    linked as usual, but `component_id` is null only if every id in the group is null. Other columns are ignored, and
    empty input returns no rows. Fingerprints are deduplicated before the search.
    """
    fingerprints = stage(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    clusters = _cluster_fingerprints(fingerprints.rows, F.col("doc_id"), max_distance)
    groups = clusters.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("uses")
    )
    groups = stage(groups.filter("uses > 1"), "groups").rows
    with_component_ids = salted_left_join(
        clusters, groups, "component", F.col("fingerprint"), fingerprints.count
    )
    lookup = with_component_ids.filter("uses > 1 OR component_id IS NOT NULL")
    lookup = stage(
        lookup.selectExpr(
            "fingerprint", "nvl(component_id, first) AS component_id", "uses"
        ),
        "shared",
    ).rows
    joined = salted_left_join(
        fingerprints.rows, lookup, "fingerprint", F.col("doc_id"), fingerprints.count
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "nvl(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicate_groups` group, preserving all columns.

    Null ids sort last, and exactly one row is kept on ties. Digests of the rows to drop are staged in a table. Only
    the rows that `split_by_bloom_filter` flags as possible matches are joined to it, on a key that spreads duplicate
    texts across partitions; the other rows are not shuffled.
    """
    row_hash = F.unhex(
        F.md5(
            F.concat_ws(
                ":",
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                sanitized_text(),
            )
        )
    )
    fingerprints = docs.select(
        "doc_id",
        row_hash.alias("identity"),
        fingerprint(shingle_words).alias("fingerprint"),
    )
    fingerprints = stage(fingerprints, "fingerprints").rows
    clusters = _cluster_fingerprints(
        fingerprints,
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "identity"),
        max_distance,
    )

    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "place")
    canonical = clusters.groupBy("component").agg(
        F.min("first")["identity"].alias("identity")
    )
    flags = fingerprints.selectExpr("identity", "false AS wins").union(
        canonical.selectExpr("identity", "true")
    )
    key_stats = flags.groupBy(F.col("identity").alias(key_col)).agg(
        F.max("wins").alias("wins"), F.count("*").alias("marks")
    )
    # Select every key except those of canonical rows with no exact duplicate.
    duplicate_keys = stage(
        key_stats.filter("NOT (wins AND marks = 2)"), "duplicates"
    ).rows
    unmatched, candidates = split_by_bloom_filter(
        docs.withColumn(key_col, row_hash), duplicate_keys, key_col
    )
    parts = [unmatched, candidates.join(duplicate_keys, key_col, "left_anti")]
    tied_keys = duplicate_keys.filter("wins")
    if not tied_keys.isEmpty():
        # Spark also applies this window limit in each task before the shuffle, so identical rows do not cause skew.
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        exact_duplicates = candidates.join(tied_keys, key_col, "left_semi").withColumn(
            rank_col, row_number
        )
        parts.append(exact_duplicates.filter(F.col(rank_col) == 1).drop(rank_col))
    return reduce(DataFrame.union, (part.drop(key_col) for part in parts))


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum sort key (`first`), row count (`uses`) and `component`."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("uses")
    )
    distinct = stage(distinct, "classes")
    components = connected_components(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct.rows.join(components, "fingerprint", "left")
    return stage(
        joined.withColumn("component", F.coalesce("component", "fingerprint")),
        "classes",
    ).rows


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    data, offsets = flatten_bytes(normalize_texts(texts))
    spaces = np.flatnonzero(data == ord(" "))
    non_empty = np.diff(offsets) > 0
    word_starts = np.sort(
        np.concatenate([offsets[:-1][non_empty], spaces + 1]), kind="stable"
    )
    word_ends = np.sort(np.concatenate([offsets[1:][non_empty], spaces]), kind="stable")
    word_offsets = np.searchsorted(word_starts, offsets)
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    counts = (np.diff(word_offsets) - widths + 1) * non_empty
    first_words = concat_ranges(word_offsets[:-1], counts)
    hashes = _hash_shingles(
        data.tobytes(),
        word_starts[first_words],
        word_ends[first_words + np.repeat(widths, counts) - 1],
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        votes = (
            np.bincount(bin_offsets + values, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
        fingerprints[:, byte_index] = np.packbits(
            2 * votes > counts[:, None], bitorder="little"
        )
    return pa.array(fingerprints.view("<i8").ravel())


def _hash_shingles(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), "<u8")
    for batch_start in range(0, len(starts), HASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + HASH_BATCH_SIZE)
        bounds = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = np.fromiter(
            [xxh64_intdigest(data[start:end], SEED) for start, end in bounds], np.uint64
        )
    return hashes
