"""Test ranked search against brute-force BM25 scoring of every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.crosscheck import load_sql
from basketloom.llm import queries
from basketloom.llm.bm25 import Bm25, QueryBlock
from basketloom.llm.lexical_search import SignatureIndex
from basketloom.llm.signatures import BITS_PER_ENTRY, ShardWriter, TermCounts
from basketloom.llm.workers import BLOCK_BYTES
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows, data_folder, read_source_rows

ITEMS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(prose(seed, 20) for seed in range(80)),
            "KA ka Ka-lo",
            "absent",
            prose(7, 9000),
        ]
    ),
    *[(200, "two, one")] * 2,
    (None, "high low"),
]


def items(spark, rows):
    df = create_small_df(spark, rows, "item_id bigint, text string")
    return df.withColumns(
        dict.fromkeys(
            ("query", "terms", "size", "rank", "doc_id", "score"), F.lit("mine")
        )
    )


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").encode().lower().decode(),
        )
    )


class ReferenceRanker:
    def __init__(self, docs: list[tuple]):
        self.docs = [
            (key, terms, terms.total())
            for key, text in docs
            if (terms := count_terms(text))
        ]
        self.n_docs, self.n_terms = len(self.docs), sum(
            length for *_, length in self.docs
        )
        self.df = Counter(term for _, terms, _ in self.docs for term in terms)

    def weights(self, text: str | None) -> dict[str, int]:
        return {
            term: query_tf
            * math.floor(
                1000 * math.log((2 * self.n_docs + 2) / (2 * self.df[term] + 1))
            )
            for term, query_tf in count_terms(text).items()
        }

    def scores(self, text: str | None) -> list[int]:
        weights = self.weights(text)

        def score_document(tf: Counter, length_norm: int) -> int:
            return sum(
                weight * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
                for term, weight in weights.items()
            )

        return [
            score_document(terms, 75 + 25 * length * self.n_docs // self.n_terms)
            for _, terms, length in self.docs
        ]

    def top(self, query_rows: list[tuple], k: int) -> list[tuple]:
        results = []
        for item_id, text in query_rows:
            matches = [
                (key, score)
                for (key, *_), score in zip(self.docs, self.scores(text))
                if score > 0
            ]
            matches.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
            results += [
                (item_id, rank, *pair) for rank, pair in enumerate(matches[:k], 1)
            ]
        return results


@pytest.mark.parametrize(
    "bits_per_entry, block_bytes, k", [(BITS_PER_ENTRY, 2**20, 3), (0.01, 16_000, 20)]
)
def test_edge_cases_and_ties_match_reference_despite_signature_false_positives(
    spark, bits_per_entry, block_bytes, k
):
    docs = make_edge_case_corpus() + [(key, prose(5)) for key in range(1200, 1100, -1)]
    index = SignatureIndex.build(documents(spark, docs), bits_per_entry)
    assert_same_rows(
        index.search(items(spark, ITEMS), k, block_bytes),
        ReferenceRanker(docs).top(ITEMS, k),
    )


def test_finds_term_at_end_of_text_exceeding_block_size(spark):
    docs = [(1, "filler words " * (BLOCK_BYTES // 10) + "needle"), (2, "other words")]
    query_rows = [(1, "needle words")]
    result_df = SignatureIndex.build(documents(spark, docs)).search(
        items(spark, query_rows), 5
    )
    assert_same_rows(result_df, ReferenceRanker(docs).top(query_rows, 5))


@pytest.mark.parametrize(
    "docs, asked",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?!")], [(1, "a")])],
)
def test_empty_index_or_query_set_returns_no_rows(spark, tmp_path, docs, asked):
    data_dir = write_data_folder(
        tmp_path, documents=documents(spark, docs), benchmark=items(spark, asked)
    )
    result_df = queries.ranked_documents(spark, data_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.collect() == []


def test_supplied_documents_match_reference_sql_with_full_recall(spark):
    data_dir = data_folder("sf0.1")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.execute(load_sql("ranked_documents")).fetchall()
    assert_same_rows(queries.ranked_documents(spark, data_dir), expected)


def test_score_upper_bounds_hold_and_prune_most_documents():
    tables = (
        read_source_rows(data_folder("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    doc_texts, query_texts = ([row["text"] for row in rows] for rows in tables)
    reference = ReferenceRanker(list(enumerate(doc_texts)))
    writer = ShardWriter()
    postings = [
        {"query": query_id, "term": term, "weight": weight}
        for query_id, text in enumerate(query_texts)
        for term, weight in reference.weights(text).items()
    ]
    block = QueryBlock.of(
        Bm25(reference.n_docs, reference.n_terms), pa.Table.from_pylist(postings)
    )
    bounds, scores = np.zeros((2, len(query_texts), len(doc_texts)), np.int64)
    for shard in [
        *writer.add(np.arange(len(doc_texts)), TermCounts.of(pa.array(doc_texts))),
        *writer.finish(),
    ]:
        bounds[:, shard.keys] = np.vstack([chunk for _, chunk in block.bounds(shard)])
    scores[:, [key for key, *_ in reference.docs]] = [
        reference.scores(text) for text in query_texts
    ]
    assert (bounds >= scores).all()
    assert (bounds >= np.sort(scores)[:, [-20]]).mean() < 0.05
