"""Test the unigram model against reference counts, and context mixing on its probabilities and held-out text."""

from __future__ import annotations

import base64
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.context_mixing import MixingModel
from basketloom.llm.count_pages import KeyCounts, unpack, unpack_sorted
from basketloom.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    LONG_TEXT,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
    split_words,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

TRAINING_DOCS = [(key, prose(key, 400)) for key in range(60)]


@pytest.fixture(scope="module")
def model(spark) -> MixingModel:
    return MixingModel.learn(documents(spark, TRAINING_DOCS), pages=5)


def collect_counts(model: MixingModel) -> KeyCounts:
    return KeyCounts.merged(
        KeyCounts(unpack_sorted(row.keys), unpack(row.counts, np.int64))
        for row in model.pages.collect()
    )


def reference_unigram_scores(training_docs: list, docs: list) -> list[tuple]:
    counts = Counter(
        token
        for _, text in training_docs
        for token in [*split_words(text, lower=True), None]
    )
    rows = []
    for key, text in docs:
        token_counts = [
            counts.get(token, 0) for token in [*split_words(text, lower=True), None]
        ]
        score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        rows.append(
            (key, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return rows


@pytest.mark.parametrize("common_words", [0, 30])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(
    spark, common_words
):
    docs = make_edge_case_corpus(2000)
    unigram_model = UnigramModel.learn(documents(spark, docs[::2]), common_words)
    assert len(unigram_model.common.value) <= common_words
    assert_same_rows(
        unigram_model.score(documents(spark, docs), "doc_id"),
        reference_unigram_scores(docs[::2], docs),
    )


def test_edge_case_documents_are_scored_by_models_fit_on_training_split(
    spark, odd_documents, no_documents
):
    training_docs = [
        doc
        for doc in make_edge_case_corpus()
        if doc[0] is not None and zlib.crc32(str(doc[0]).encode()) % 10
    ]
    scored_df = queries.context_mixing_scores(spark, odd_documents)
    expected = reference_unigram_scores(training_docs, make_edge_case_corpus())
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    rows = scored_df.collect()
    assert sorted(row.doc_id for row in rows if not row.held_out) == sorted(
        key for key, _ in training_docs
    )
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(text)) + 1 for _, text in training_docs)
    }
    assert all(-math.inf < row.score < 0 for row in rows)
    assert queries.context_mixing_scores(spark, no_documents).count() == 0


def test_models_trained_on_empty_corpus(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "ab  c"), (2, None)])
    assert_same_rows(
        MixingModel.learn(empty_df).score(docs_df),
        [(1, 5, 40.0, 8.0), (2, 1, 8.0, 8.0)],
    )
    assert_same_rows(
        UnigramModel.learn(empty_df).score(docs_df, "doc_id"),
        [(1, 3, 0, 0.0), (2, 1, 0, 0.0)],
    )


def test_scores_are_independent_of_scan_count_and_page_count(spark):
    docs_df = documents(spark, make_edge_case_corpus())
    is_training = F.col("doc_id") % 3 > 0
    expected = collect_sorted_rows(MixingModel.learn_and_score(docs_df, is_training))
    for n_pages in (2, 37):
        assert (
            collect_sorted_rows(
                MixingModel.learn(docs_df.filter(is_training), pages=n_pages).score(
                    docs_df
                )
            )
            == expected
        )


def test_bits_per_byte_is_low_for_repetitive_text_and_high_for_noise_seen_in_training(
    spark,
):
    seen_noise, unseen_noise = (
        base64.b85encode(random.Random(seed).randbytes(240)).decode() for seed in (1, 2)
    )
    docs_df = documents(
        spark,
        [
            *TRAINING_DOCS,
            (100, seen_noise),
            (-1, unseen_noise * 100),
            (-2, f"{LONG_TEXT} "),
        ],
    )
    scores_by_id = {
        row.doc_id: row
        for row in MixingModel.learn_and_score(docs_df, F.col("doc_id") >= 0).collect()
    }
    assert (
        scores_by_id[-1].bits_per_byte < 0.2
        and scores_by_id[-2].n_bytes == len(LONG_TEXT) + 1
    )
    assert (
        scores_by_id[100].bits_per_byte
        > 6
        > 2 * max(scores_by_id[key].bits_per_byte for key, _ in TRAINING_DOCS)
    )


def test_model_grows_with_corpus_and_counts_every_byte(spark, tmp_path):
    rng = random.Random(3)
    docs = [(key, rng.randbytes(3000).hex()) for key in range(200)]
    data_dirs = (
        write_data_folder(tmp_path / str(size), documents=documents(spark, docs[:size]))
        for size in (20, 200)
    )
    small_model, large_model = (
        MixingModel.learn(queries.read_table(spark, data_dir, "documents"))
        for data_dir in data_dirs
    )
    assert large_model.pages.count() > small_model.pages.count()
    assert len(collect_counts(large_model).keys) > 5 * len(
        collect_counts(small_model).keys
    )
    assert collect_counts(large_model).counts.sum() == 200 * 6001 * len(
        large_model.predictors.orders
    )


def test_model_compresses_held_out_text_better_than_zlib(spark):
    data_dir = data_folder("sf0.01")
    held_out_df = queries.context_mixing_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    bits = -sum(row.score for row in rows) / math.log10(2)
    assert bits < 0.8 * 8 * len(
        zlib.compress(" ".join(row.text for row in rows).lower().encode(), 9)
    )
