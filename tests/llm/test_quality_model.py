"""Test the quality classifier against a reference, numerical gradients and held-out labels. The spam is synthetic."""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketloom.llm import queries
from basketloom.llm.gated_attention import GatedAttentionNetwork, TrainingConfig
from basketloom.llm.passages import Bags
from basketloom.llm.quality_model import BLOCK_BYTES, QualityModel, drop_low_quality
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_preserves_columns,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

SPAM = " ".join(f"BUY!! NOW$$$ {number}%" for number in range(20))
DOCS_WITH_SPAM = [
    (key, prose(key, 90) if key % 4 else f"{prose(key, 30)} {SPAM}")
    for key in range(1000, 1200)
]
FAST_TRAINING = TrainingConfig(min_steps=100)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def make_random_network(bags: Bags) -> GatedAttentionNetwork:
    rng = np.random.default_rng(0)
    network = GatedAttentionNetwork.untrained(
        bags, np.ones(1), TrainingConfig(width=3, attention_width=2)
    )
    layers = {
        name: rng.normal(0, 0.2 if name == "encoder" else 1, weights.shape)
        for name, weights in network.layers.items()
    }
    return GatedAttentionNetwork(
        network.mean,
        network.spread,
        rng.normal(0, 0.3, network.embeddings.shape),
        layers,
    )


def reference_passage_features(text: str | None) -> list[tuple[list[float], list[int]]]:
    """Return the dense features and word hash buckets for each passage."""
    data = (text or "").encode()
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    words = [match[0].lower().strip(string.punctuation.encode()) for match in matches]
    n_passages = max(-(-len(matches) // 64), 1)
    word_offsets = [i * len(words) // n_passages for i in range(n_passages + 1)]
    byte_offsets = [
        0,
        *(matches[word_start].start() for word_start in word_offsets[1:-1]),
        len(data),
    ]
    first_seen = {}
    is_repeated_trigram = [
        i > 1 and first_seen.setdefault(tuple(words[i - 2 : i + 1]), i) < i
        for i in range(len(words))
    ]
    punctuation_classes = (re.escape(char).encode() for char in string.punctuation)
    byte_classes = [
        b" ",
        b"\n",
        b"\t\v\f\r",
        b"a-z",
        b"A-Z",
        b"0-9",
        *punctuation_classes,
    ]
    byte_classes += [
        b"\x80-\xbf",
        b"\xc0-\xdf",
        b"\xe0-\xff",
        b"\x00-\x08\x0e-\x1f\x7f",
    ]
    passages = []
    for word_start, word_end, byte_start, byte_end in zip(
        word_offsets, word_offsets[1:], byte_offsets, byte_offsets[1:]
    ):
        ratios = [
            len(re.findall(b"[%s]" % byte_class, data[byte_start:byte_end]))
            / max(byte_end - byte_start, 1)
            for byte_class in byte_classes
        ]
        length_bins = [
            bisect_left((1, 2, 3, 5, 7, 10, 15, 25), len(match[0]))
            for match in matches[word_start:word_end]
        ]
        counts = [
            *map(length_bins.count, range(9)),
            word_end - word_start - len(set(words[word_start:word_end])),
            sum(is_repeated_trigram[word_start:word_end]),
        ]
        ratios += [
            *(count / max(word_end - word_start, 1) for count in counts),
            (word_end - word_start) / 64,
        ]
        buckets = [xxh64_intdigest(word) % 2**16 for word in words[word_start:word_end]]
        passages.append((np.sqrt(ratios).astype(np.float16), buckets))
    return passages


def reference_score(network: GatedAttentionNetwork, text: str | None) -> float:
    layers = network.layers
    weighted_sum = 0
    total_weight = 0
    for features, buckets in reference_passage_features(text):
        inputs = (features - network.mean) / network.spread @ layers[
            "encoder"
        ] + layers["offset"]
        encoded = np.tanh(
            inputs + sum(network.embeddings[bucket] for bucket in buckets) / 8
        )
        gated = np.tanh(encoded @ layers["content"]) / (
            1 + np.exp(-encoded @ layers["gate"])
        )
        weight = math.exp(gated @ layers["attention"])
        weighted_sum = weighted_sum + weight * encoded
        total_weight = total_weight + weight
    return 1 / (
        1
        + math.exp(
            -(weighted_sum / total_weight) @ layers["output"] - layers["bias"][0]
        )
    )


def test_edge_case_scores_match_reference_end_to_end(spark):
    network = make_random_network(Bags.of(pa.array([prose(1, 500), SPAM])))
    docs = make_edge_case_corpus(3000)
    scored_df = documents(spark, docs).select(
        "doc_id", "text", QualityModel(network).score()
    )
    assert_same_rows(
        scored_df, [(key, text, reference_score(network, text)) for key, text in docs]
    )


def test_passages_reconstruct_text_exceeding_block_size(spark):
    docs = [
        *make_edge_case_corpus(200),
        (77, f" {prose(3, 500)}\n" * (BLOCK_BYTES // 2000)),
    ]
    model = QualityModel(make_random_network(Bags.of(pa.array([SPAM]))))
    for text, passages in (
        documents(spark, docs).select("text", model.attention()).collect()
    ):
        assert "".join(passage for passage, _ in passages) == (text or "")
        assert sum(weight for _, weight in passages) == pytest.approx(1)


def test_gradients_match_finite_differences():
    bags = Bags.of(pa.array([prose(1, 200), "", f"{prose(2, 70)} {SPAM}"]))
    targets = np.array([1, 0, 0])
    network = make_random_network(bags)
    layer_grads, buckets, embedding_grads = network.gradients(bags, targets)
    params_and_grads = [
        (network.layers[name], grad) for name, grad in layer_grads.items()
    ]
    for params, grad in params_and_grads + [
        (network.embeddings[bucket], bucket_grad)
        for bucket, bucket_grad in zip(buckets[:20], embedding_grads)
    ]:
        for index in np.ndindex(params.shape):
            base_loss = network.loss(bags, targets)
            params[index] += 1e-7
            assert (network.loss(bags, targets) - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )
            params[index] -= 1e-7


@pytest.mark.parametrize("seed", range(3))
def test_attention_locates_spam_passage_using_only_document_labels(spark, seed):
    rng = random.Random(seed)
    # Spam words use the same lengths and letters as the surrounding prose, so only word identity distinguishes them.
    spam_words = ["pills", "casino", "win", "bonus", "go", "cheap", "jackpot", "deal"]
    spam_words = [
        word + suffix for word in spam_words for suffix in ("", "s", "y", "er", "é")
    ]

    def make_text(key: int) -> str:
        words = prose(key, 640).split(" ")
        if key % 3 == 0:
            start = rng.randrange(len(words) - 60)
            words[start : start + 60 : 3] = rng.choices(spam_words, k=20)
        return " ".join(words)

    docs_df = documents(spark, [(key, make_text(key)) for key in range(750)])
    labels_df = labels(spark, [(key, int(key % 3 > 0)) for key in range(600)])
    model = QualityModel.learn(docs_df, labels_df, training=TrainingConfig(seed=seed))
    rows = (
        docs_df.where("doc_id >= 600")
        .select("doc_id", model.score(), model.attention())
        .collect()
    )
    assert np.mean([(score >= 0.3) == (key % 3 > 0) for key, score, _ in rows]) > 0.95
    top_passages = [
        max(passages, key=lambda row: row.weight).passage
        for key, _, passages in rows
        if key % 3 == 0
    ]
    assert (
        np.mean(
            [
                not set(spam_words).isdisjoint(passage.split())
                for passage in top_passages
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_on_supplied_documents(spark, scale):
    scored_df = queries.quality_scores(spark, data_folder(scale)).where("held_out")
    labelled_pdf = scored_df.join(
        queries.read_table(spark, data_folder(scale), "labels"), "doc_id"
    ).toPandas()
    assert (
        labelled_pdf[labelled_pdf.quality == 1].predicted.mean() > 0.97
        and labelled_pdf[labelled_pdf.quality == 0].predicted.mean() < 0.1
    )


def test_scores_are_independent_of_held_out_labels_and_row_order(spark, tmp_path):
    original_df = labels(spark, [(key, int(key % 4 > 0)) for key, _ in DOCS_WITH_SPAM])
    flipped_df = original_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.is_held_out(5).cast("int"))
    )
    original_scores_df, flipped_scores_df = (
        queries.quality_scores(
            spark,
            write_data_folder(
                tmp_path / name, documents=documents(spark, docs), labels=labels_df
            ),
        )
        for name, docs, labels_df in [
            ("a", DOCS_WITH_SPAM, original_df),
            ("b", DOCS_WITH_SPAM[::-1], flipped_df),
        ]
    )
    assert_same_rows(original_scores_df, collect_sorted_rows(flipped_scores_df))


def test_drops_low_quality_rows_after_training_on_bounded_sample_with_edge_case_labels(
    spark,
):
    label_rows = [(key, int(key % 4 > 0)) for key, _ in DOCS_WITH_SPAM] * 2 + [
        (None, 0),
        (1001, None),
        (1002, 7),
        (5000, 0),
    ]
    docs_df = documents(spark, [*DOCS_WITH_SPAM, DOCS_WITH_SPAM[1], (None, SPAM)])
    model = QualityModel.learn(
        docs_df,
        labels(spark, label_rows),
        sample_rows=150,
        sample_passages=200,
        training=FAST_TRAINING,
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert_preserves_columns(filtered_df, docs_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [DOCS_WITH_SPAM[1], *(doc for doc in DOCS_WITH_SPAM if doc[0] % 4)],
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([(1, 0)], 1 / 6), ([(1, 1), (2, 1)], 0.9)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, expected):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "one two")])
    assert_same_rows(
        docs_df.select(QualityModel.learn(docs_df, labels(spark, marks)).score()),
        [(expected,)] * 3,
    )


def test_empty_table_returns_no_scores(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, documents=documents(spark, []), labels=labels(spark, [(1, 1)])
    )
    assert queries.quality_scores(spark, data_dir).collect() == []
