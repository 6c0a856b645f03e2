"""Exact BM25 ranking over an index of bit-sliced Bloom `signatures`.

The bit slices give an upper bound on each document's score for each query. The documents with the highest bounds are
scored first, and their k-th best score becomes a corpus-wide pruning threshold. Every document whose bound meets the
threshold is then scored exactly from its text. All others are provably outside the top k.

Neither the index nor the corpus is collected to the driver. Queries are broadcast in size-limited blocks, and each task
emits only its top few results per query, so duplicates with tied scores do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.llm.bm25 import Bm25, QueryBlock
from basketloom.llm.frames import split_by_bloom_filter
from basketloom.llm.ragged import lengths_to_offsets, run_starts
from basketloom.llm.signatures import BITS_PER_ENTRY, Shard, ShardWriter, TermCounts
from basketloom.llm.workers import (
    Batches,
    map_batches,
    apply_text_udf,
    iter_text_blocks,
    sanitized_text,
)
from basketloom.operators.layout import repartition_if_small
from basketloom.operators.ranking import top_per_group, add_exclusive_prefix_sum
from basketloom.sources.storage import stage
from basketloom.sources.tables import create_empty_df

# Maximum bytes of query text per block, not counting its last query. Only the current block is broadcast.
QUERY_BLOCK_BYTES = 2**20
# Bytes added to each query's size, which also bounds the number of queries per block.
QUERY_OVERHEAD = 128
# The pruning threshold is computed from INITIAL_CANDIDATE_FACTOR * k documents.
INITIAL_CANDIDATE_FACTOR = 2
# Approximate number of terms a task buffers before it aggregates and flushes their document frequencies.
MAX_BUFFERED_TERMS = 2**19

_INDEX_SCHEMA = pa.schema(
    {
        "keys": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "term": pa.string(),
        "df": pa.int64(),
    }
)
_SCORES_SCHEMA = "query bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class SignatureIndex:
    """An index of `docs`, with materialized signature `shards` and partial document frequencies (`df`) per `term`."""

    docs: DataFrame
    shards: DataFrame
    frequencies: DataFrame
    model: Bm25

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        bits_per_entry: float = BITS_PER_ENTRY,
        k1: int = Bm25.k1,
        b: int = Bm25.b,
    ) -> SignatureIndex:
        """Index the full text of every document in one pass. `bits_per_entry` affects performance, never results.

        Terms are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. Texts that are null or
        have no terms are neither counted nor returned. Duplicate rows count separately, and extra columns are
        ignored. Each text is processed whole and needs about 40 times its size in worker memory.
        """
        if k1 < 0 or not 0 <= b <= 100:
            raise ValueError("k1 must not be negative, and b is from 0 to 100")
        texts_df = docs_df.select(
            F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        # Rows that share a key are scored together, so collisions can only add candidates.
        keyed_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
        build_rows = partial(_build_index_rows, bits_per_entry=bits_per_entry)
        index_df = map_batches(
            repartition_if_small(keyed_df.select("key", "text")),
            build_rows,
            from_arrow_schema(_INDEX_SCHEMA),
        )
        index_df = stage(index_df, "signatures").rows
        shards_df = index_df.where("term IS NULL").select("keys", "lengths", "slices")
        n_docs, n_terms = (
            shards_df.select(F.explode("lengths").alias("n"))
            .agg(F.count("*"), F.sum("n"))
            .first()
        )
        return cls(
            keyed_df,
            shards_df,
            index_df.where("df > 0").select("term", "df"),
            Bm25(n_docs, n_terms or 0, k1, b),
        )

    def search(
        self, items_df: DataFrame, k: int, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Return the top `k` documents scoring above 0 for each item's `text`, as `item_id`, `rank`, `doc_id`, `score`.

        Query terms count once per occurrence. Ties are broken by ascending `doc_id`, nulls last. Duplicate documents
        each take a rank, and duplicate items each get a result list. Null or unmatched items produce no rows, and
        the result is empty if either input is. Extra columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        size = (F.octet_length(sanitized_text()) + QUERY_OVERHEAD).alias("size")
        terms = apply_text_udf(
            _distinct_terms, "array<struct<term: string, repeats: bigint>>"
        ).alias("terms")
        staged_queries = stage(
            items_df.select(
                "item_id", F.monotonically_increasing_id().alias("query"), size, terms
            ),
            "items",
        )
        offsets_df = add_exclusive_prefix_sum(
            staged_queries, ["query"], "size", "start"
        )
        postings_df = self._weighted(
            offsets_df.selectExpr(
                f"start DIV {block_bytes} AS block", "query", "inline(terms)"
            )
        )

        ranked_df = create_empty_df(
            items_df.sparkSession, f"{_SCORES_SCHEMA}, rank int"
        )
        for (block_id,) in postings_df.select("block").distinct().collect():
            block = QueryBlock.of(
                self.model, postings_df.where(F.col("block") == block_id).toArrow()
            )
            ranked_df = ranked_df.union(self._search_block(block, k))
        return ranked_df.join(staged_queries.rows, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted(self, postings_df: DataFrame) -> DataFrame:
        """Compute each query term's `weight` and materialize the terms whose weight is positive."""
        query_terms_df = stage(
            postings_df.select("term").distinct(), "query-terms"
        ).rows
        frequencies_df = (
            self.frequencies.join(query_terms_df, "term", "left_semi")
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        weight = F.col("repeats") * self.model.weight(F.col("df"))
        weighted_df = postings_df.join(frequencies_df, "term").select(
            "block", "query", "term", weight.alias("weight")
        )
        return stage(weighted_df.where("weight > 0"), "query-weights").rows

    def _search_block(self, block: QueryBlock, k: int) -> DataFrame:
        broadcast_block = self.docs.sparkSession.sparkContext.broadcast(block)
        find_top_candidates = partial(
            _top_candidates_by_bound,
            shared=broadcast_block,
            count=INITIAL_CANDIDATE_FACTOR * k,
        )
        initial_df = map_batches(
            self.shards, find_top_candidates, "place int, key bigint, bound bigint"
        )
        initial_df = top_per_group(
            initial_df,
            ["place"],
            [F.desc("bound"), "key"],
            INITIAL_CANDIDATE_FACTOR * k,
            "rank",
        )
        kth_best_df = self._best(
            initial_df.select("key", F.array("place").alias("places")),
            broadcast_block,
            k,
        ).where(F.col("rank") == k)

        thresholds = np.ones(len(block.numbers), np.int64)
        kth_scores = kth_best_df.select("query", "score").toArrow()
        thresholds[np.searchsorted(block.numbers, kth_scores["query"].to_numpy())] = (
            kth_scores["score"].to_numpy()
        )
        filter_candidates = partial(
            _candidates_above_thresholds, shared=broadcast_block, floors=thresholds
        )
        candidates_df = map_batches(
            self.shards, filter_candidates, "key bigint, places array<int>"
        )
        staged_ranks = stage(self._best(candidates_df, broadcast_block, k), "ranks")
        broadcast_block.destroy()
        return staged_ranks.rows

    def _best(
        self, candidates_df: DataFrame, shared: Broadcast[QueryBlock], k: int
    ) -> DataFrame:
        """Score each candidate document against the queries indexed by `places`, and return the top `k` per query."""
        merged_df = stage(
            candidates_df.distinct().groupBy("key").agg(_union_arrays("places")),
            "candidates",
        ).rows
        _, possible_matches_df = split_by_bloom_filter(self.docs, merged_df, "key")
        texts_df = possible_matches_df.join(merged_df, "key").select(
            "doc_id", "text", "places"
        )
        scores_df = map_batches(
            repartition_if_small(texts_df),
            partial(_compute_exact_scores, shared=shared),
            _SCORES_SCHEMA,
        ).where("score > 0")
        return top_per_group(
            scores_df,
            ["query"],
            [F.desc("score"), F.asc_nulls_last("doc_id")],
            k,
            "rank",
        )


def _union_arrays(array_col: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(array_col))).alias(array_col)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    term_counts = TermCounts.of(texts)
    pairs = pa.StructArray.from_arrays(
        [term_counts.spellings.take(term_counts.terms), term_counts.counts],
        ["term", "repeats"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(term_counts.owners, minlength=len(texts))), pairs
    )


def _build_index_rows(batches: Batches, bits_per_entry: float) -> Batches:
    """Yield one row per signature shard in a partition, plus rows of partial document frequencies."""

    def serialize_shard(shard: Shard) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [vars(shard) | {"slices": shard.slices.tobytes()}], _INDEX_SCHEMA
        )

    def aggregate_frequencies(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("term", use_threads=False)
            .aggregate([("df", "sum")])
        )
        null_columns = [
            pa.nulls(len(totals), dtype) for dtype in _INDEX_SCHEMA.types[:-2]
        ]
        return pa.table(
            [*null_columns, totals["term"], totals["df_sum"]], schema=_INDEX_SCHEMA
        ).to_batches()

    writer, buffer = ShardWriter(bits_per_entry), []
    for block in iter_text_blocks(batches):
        term_counts = TermCounts.of(block["text"])
        yield from map(
            serialize_shard, writer.add(block["key"].to_numpy(), term_counts)
        )
        buffer.append(
            pa.table(
                {"term": term_counts.spellings, "df": np.bincount(term_counts.terms)}
            )
        )
        if sum(map(len, buffer)) > MAX_BUFFERED_TERMS:
            yield from aggregate_frequencies(buffer)
            buffer = []
    yield from map(serialize_shard, writer.finish())
    yield from aggregate_frequencies(buffer) if buffer else ()


def _iter_shards(batches: Batches) -> Iterator[Shard]:
    for batch in batches:
        for keys, lengths, slices in zip(*batch.columns):
            packed = np.frombuffer(slices.as_buffer(), np.uint8).reshape(
                -1, -(-len(keys) // 8)
            )
            yield Shard(keys.values.to_numpy(), lengths.values.to_numpy(), packed)


def _top_candidates_by_bound(
    batches: Batches, shared: Broadcast[QueryBlock], count: int
) -> Batches:
    """For each query index (`place`), yield the partition's `count` document keys with the highest upper `bound`."""
    bounds, keys = np.zeros((2, len(shared.value.numbers), count), np.int64)
    for shard in _iter_shards(batches):
        for group, shard_bounds in shared.value.bounds(shard):
            all_bounds = np.hstack([bounds[group], shard_bounds])
            all_keys = np.hstack(
                [keys[group], np.broadcast_to(shard.keys, shard_bounds.shape)]
            )
            top_indices = np.argpartition(-all_bounds, count - 1, axis=1)[:, :count]
            bounds[group], keys[group] = np.take_along_axis(
                all_bounds, top_indices, 1
            ), np.take_along_axis(all_keys, top_indices, 1)
    query_indices, _ = nonzero = bounds.nonzero()
    yield pa.record_batch(
        {
            "place": query_indices.astype(np.int32),
            "key": keys[nonzero],
            "bound": bounds[nonzero],
        }
    )


def _candidates_above_thresholds(
    batches: Batches, shared: Broadcast[QueryBlock], floors: np.ndarray
) -> Batches:
    """Yield each candidate's `key` and the query indices (`places`) where its bound meets the threshold in `floors`."""
    for shard in _iter_shards(batches):
        meets_threshold = np.vstack(
            [
                bounds >= floors[group, None]
                for group, bounds in shared.value.bounds(shard)
            ]
        )
        doc_indices, query_indices = meets_threshold.T.nonzero()
        doc_starts = run_starts(doc_indices)
        queries_per_doc = pa.ListArray.from_arrays(
            np.append(doc_starts, len(doc_indices)), query_indices.astype(np.int32)
        )
        yield pa.record_batch(
            {"key": shard.keys[doc_indices[doc_starts]], "places": queries_per_doc}
        )


def _compute_exact_scores(batches: Batches, shared: Broadcast[QueryBlock]) -> Batches:
    for block in iter_text_blocks(batches):
        doc_indices = pc.list_parent_indices(block["places"]).to_numpy()
        query_indices = block["places"].flatten().to_numpy()
        scores = shared.value.scores(block["text"], doc_indices, query_indices)
        pairs = {
            "query": shared.value.numbers[query_indices],
            "doc_id": block["doc_id"].take(doc_indices),
        }
        yield pa.record_batch(pairs | {"score": scores})
