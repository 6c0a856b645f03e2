"""An exact unigram language model with additive smoothing, used as the baseline for the context-mixing model.

Tokens are the ASCII-lowercased words of a text plus one end token. The vocabulary grows with the corpus, so it is
kept as a DataFrame. A bounded number of the most frequent words are broadcast; the rest are looked up with a join,
which therefore has no hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.ragged import Words, lengths_to_offsets
from basketloom.llm.workers import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_text_blocks,
    sanitized_text,
)
from basketloom.sources.storage import stage

# Limits on the broadcast vocabulary: the number of words and the length of each.
COMMON_WORDS = 2**19
COMMON_WORD_BYTES = 64
COUNTING_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class UnigramModel:
    """`counts` has columns `word` and `n`. `n_texts` counts the end token, which the other two totals include."""

    counts: DataFrame
    common: Broadcast[pa.Table]
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def learn(
        cls, docs: DataFrame, max_common_words: int = COMMON_WORDS
    ) -> UnigramModel:
        """Count the tokens of every row. A null or empty text contributes only the end token."""
        partial_counts = map_batches(
            docs.select(sanitized_text().alias("text")),
            _count_words,
            "word string, n bigint",
        )
        counts = stage(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        ).rows

        magnitude = F.floor(F.log2("n")).alias("magnitude")
        histogram = counts.groupBy(magnitude).agg(
            F.count("*").alias("words"), F.sum("n").alias("tokens")
        )
        buckets = sorted(histogram.collect(), reverse=True)
        cumulative_words = accumulate(row.words for row in buckets)
        top_buckets = [
            row.magnitude
            for row, n_words in zip(buckets, cumulative_words)
            if n_words <= max_common_words
        ]
        common_counts = counts.filter(
            magnitude.isin(top_buckets) & (F.octet_length("word") <= COMMON_WORD_BYTES)
        )
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            common_counts.toArrow().combine_chunks()
        )

        n_texts = docs.count()
        n_tokens = sum(row.tokens for row in buckets)
        n_distinct = sum(row.words for row in buckets)
        return cls(
            counts,
            broadcast_counts,
            n_texts,
            n_tokens + n_texts,
            n_distinct + (n_texts > 0),
        )

    def score(
        self, docs: DataFrame, *passthrough_cols: Column | str, smoothing: float = 0.1
    ) -> DataFrame:
        """Return `passthrough_cols`, `n_tokens`, `n_known` (tokens seen in training) and `log10_p` for each row.

        A token seen c times has probability (c + smoothing) / (N + smoothing * (V + 1)). Rows with null or duplicate
        ids are scored individually. A model trained on an empty corpus gives every text a `log10_p` of 0.
        """
        broadcast_counts = self.common

        def score_common_words(texts: pa.Array) -> pa.Array:
            words = Words.of(pc.ascii_lower(texts))
            counts = _lookup_common_counts(words.values, broadcast_counts.value)
            unmatched = pa.ListArray.from_arrays(
                lengths_to_offsets(words.per_text(counts == 0)),
                words.values.filter(counts == 0),
            )
            log_sums = np.bincount(
                words.owners, np.log10(counts + smoothing) * (counts > 0), len(texts)
            ).astype(float)
            return pa.StructArray.from_arrays(
                [words.per_text(), log_sums, unmatched], ["n_words", "logs", "rest"]
            )

        common_stats = apply_text_udf(
            score_common_words,
            "n_words bigint, logs double, rest array<string>",
            COUNTING_BLOCK_BYTES,
        )
        partial_scores = docs.select(
            F.struct(*passthrough_cols).alias("carried"), common_stats.alias("found")
        )
        partial_scores = stage(
            partial_scores.select(
                F.monotonically_increasing_id().alias("row"), "carried", "found.*"
            ),
            "lookups",
        ).rows

        rare_stats = (
            partial_scores.select("row", F.explode("rest").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
        )
        rare_stats = rare_stats.agg(
            F.count("*").alias("rare_words"),
            F.sum(F.log10(F.col("n") + smoothing)).alias("rare_logs"),
        )
        n_tokens = F.col("n_words") + 1
        n_unknown = F.expr("size(rest) - nvl(rare_words, 0)")
        n_known = F.col("n_words") - n_unknown + int(self.n_texts > 0)
        end_and_unknown_logs = math.log10(
            self.n_texts + smoothing
        ) + n_unknown * math.log10(smoothing)
        log_numerator = F.expr("logs + nvl(rare_logs, 0)") + end_and_unknown_logs
        log10_p = log_numerator - n_tokens * math.log10(
            self.n_tokens + smoothing * (self.n_distinct + 1)
        )
        output_cols = (
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            log10_p.alias("log10_p"),
        )
        return partial_scores.join(rare_stats, "row", "left").select(
            "carried.*", *output_cols
        )


def _lookup_common_counts(words: pa.Array, common_counts: pa.Table) -> np.ndarray:
    """Return each word's count in `common_counts`, or 0. The hash table holds only the block's distinct words."""
    encoded = words.dictionary_encode()
    positions = pc.index_in(common_counts["word"], encoded.dictionary)
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[positions.drop_null().to_numpy()] = (
        common_counts["n"].filter(positions.is_valid()).to_numpy()
    )
    return counts[encoded.indices.to_numpy()]


def _count_words(batches: Batches) -> Batches:
    for block in iter_text_blocks(batches, COUNTING_BLOCK_BYTES):
        yield pa.record_batch(
            Words.of(pc.ascii_lower(block["text"])).values.value_counts().flatten(),
            ["word", "n"],
        )
