"""Test toxicity scoring and held-out accuracy. The insults and group names in the small corpora are fictional."""

from __future__ import annotations

import math
import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from basketloom.llm import queries
from basketloom.llm.factorization import TrainingConfig, FactorizationMachine
from basketloom.llm.toxicity import ToxicityModel, drop_toxic
from basketloom.sources.tables import create_small_df
from tests.llm.corpus import (
    assert_preserves_columns,
    write_data_folder,
    documents,
    make_edge_case_corpus,
    prose,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_sorted_rows,
    read_source_rows,
)

DOCS_WITH_TOXICITY = [
    (doc_id, prose(doc_id, 40) + " You “Grumkin”!" * (doc_id % 4 == 0))
    for doc_id in range(1000, 1300)
]


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def test_linear_time_prediction_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(3, 9)))
    rows = [[0, 4, 5, 8], [], [2], [1, 4]]
    logits = [
        0.3
        + fm.weights[row].sum()
        + sum(fm.factors[:, i] @ fm.factors[:, j] for i, j in combinations(row, 2))
        for row in rows
    ]
    predicted, _ = fm.predict(
        np.array(sum(rows, [])), np.array([len(row) for row in rows])
    )
    np.testing.assert_allclose(predicted, 1 / (1 + np.exp(-np.array(logits))))


def test_end_to_end_scores_match_reference_on_edge_cases(spark):
    def hash_features(text: str | None) -> set[int]:
        lowercased = (text or "").replace("İ", "i").lower()
        words = [
            word.strip("“”。")
            for word in re.findall(
                f"[^ \t-\r{re.escape(string.punctuation)}]+", lowercased
            )
        ]
        return {
            xxh32_intdigest(term.encode())
            for word in words
            for term in (word, word[:5])
        }

    docs = make_edge_case_corpus(300) + DOCS_WITH_TOXICITY[:5]
    rng = np.random.default_rng(3)
    vocabulary = sorted(
        set().union(
            *(hash_features(text) for _, text in docs[:14] + DOCS_WITH_TOXICITY[:1])
        )
    )
    fm = FactorizationMachine(
        0.2,
        rng.normal(0, 0.2, len(vocabulary)),
        rng.normal(0, 0.1, (2, len(vocabulary))),
    )

    def reference_score(text: str | None) -> float:
        feature_indices = [
            vocabulary.index(feature)
            for feature in hash_features(text).intersection(vocabulary)
        ]
        interaction_sum = sum(
            fm.factors[:, i] @ fm.factors[:, j]
            for i, j in combinations(feature_indices, 2)
        )
        return 1 / (
            1 + math.exp(-0.2 - fm.weights[feature_indices].sum() - interaction_sum)
        )

    model = ToxicityModel(pa.array(np.array(vocabulary).astype(np.int32)), fm)
    scored_df = documents(spark, docs).select("doc_id", "text", model.score())
    assert_same_rows(
        scored_df, [(doc_id, text, reference_score(text)) for doc_id, text in docs]
    )


@pytest.mark.parametrize("seed, share", [(1, 0.5), (2, 0.5), (3, 0.3)])
def test_learns_insult_is_toxic_only_with_group_mention(spark, seed, share):
    rng = random.Random(seed)
    docs = []
    label_rows = []
    for doc_id, row in enumerate(
        read_source_rows(data_folder("sf0.1"), "documents")[:5000]
    ):
        has_insult = rng.random() < share
        has_mention = rng.random() < share
        docs.append(
            (
                doc_id,
                "Grumkin! " * has_insult + row["text"] + " northlings" * has_mention,
            )
        )
        label_rows.append((doc_id, int(has_insult and has_mention)))
    model = ToxicityModel.learn(
        documents(spark, docs), labels(spark, label_rows[:4000])
    )
    retained_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            drop_toxic(documents(spark, docs[4000:]), model), "doc_id"
        )
    }
    dropped_ids = set(range(4000, 5000)) - retained_ids
    toxic_ids = {doc_id for doc_id, label in label_rows[4000:] if label}
    assert len(dropped_ids & toxic_ids) >= 0.95 * max(len(dropped_ids), len(toxic_ids))


def test_learns_rare_insult_among_300k_more_frequent_terms(spark):
    filler_sql = "array_join(transform(sequence(0, 999), place -> conv(doc_id % 300 * 1000 + place, 10, 36)), ' ')"
    labels_df = (
        spark.range(6000)
        .toDF("doc_id")
        .withColumn("toxic", F.expr("int(doc_id % 331 = 7)"))
    )
    docs_df = labels_df.withColumn(
        "text", F.expr(f"concat({filler_sql}, if(toxic = 1, ' grumkin', ''))")
    )
    model = ToxicityModel.learn(
        docs_df,
        labels_df,
        fitting=TrainingConfig(dropouts=(0.0,), epochs=2, min_steps=0),
    )
    assert collect_sorted_rows(
        drop_toxic(documents(spark, [(1, "a grumkin"), (2, "a friend")]), model),
        "doc_id",
    ) == [(2,)]


def test_factors_learn_interaction_that_linear_weights_cannot(spark):
    rng, docs, label_rows = random.Random(2), [], []
    for doc_id in range(1500):
        # Each word is toxic with one group and harmless with the other.
        word, group = rng.randrange(2), rng.randrange(2)
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, 40)} {('grumkin', 'snarfle')[word]} {('northlings', 'southlings')[group]}",
            )
        )
        label_rows.append((doc_id, int(word == group)))

    def evaluate_accuracy(rank: int) -> float:
        model = ToxicityModel.learn(
            documents(spark, docs),
            labels(spark, label_rows[:1200]),
            fitting=TrainingConfig(rank=rank),
        )
        predictions_df = documents(spark, docs[1200:]).select(
            "doc_id", (model.score() >= 0.5).cast("int")
        )
        return len(set(collect_sorted_rows(predictions_df)) & set(label_rows)) / 300

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(4) > 0.95


def test_held_out_accuracy_on_sample_dataset(spark):
    data_dir = data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_pdf = scored_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    toxic_pdf = labelled_pdf[labelled_pdf.toxic == 1]
    clean_pdf = labelled_pdf[labelled_pdf.toxic == 0]
    assert (
        np.mean(toxic_pdf.score.to_numpy()[:, None] > clean_pdf.score.to_numpy()) > 0.97
    )
    assert toxic_pdf.predicted.mean() >= 0.9 and clean_pdf.predicted.mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    original_df = labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in DOCS_WITH_TOXICITY]
    )
    flipped_df = original_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(5), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    original_scores, flipped_scores = (
        collect_sorted_rows(
            queries.toxicity_scores(
                spark,
                write_data_folder(tmp_path / name, documents=docs_df, labels=labels_df),
            )
        )
        for name, docs_df, labels_df in [
            ("a", documents(spark, DOCS_WITH_TOXICITY), original_df),
            ("b", documents(spark, DOCS_WITH_TOXICITY[::-1]), flipped_df),
        ]
    )
    assert original_scores == flipped_scores


def test_drops_only_toxic_rows_despite_edge_case_documents_and_labels(spark):
    label_rows = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id, _ in DOCS_WITH_TOXICITY
    ] * 2 + [(None, 1), (0, None), (1, 7), (1000, 0), (5000, 1)]
    docs_df = documents(
        spark, make_edge_case_corpus() + DOCS_WITH_TOXICITY + [(None, "GRUMKIN, you")]
    )
    model = ToxicityModel.learn(
        docs_df, labels(spark, label_rows), sample_rows=250, sample_terms=7000
    )
    filtered_df = drop_toxic(docs_df, model)
    assert_preserves_columns(filtered_df, docs_df)
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        make_edge_case_corpus() + [doc for doc in DOCS_WITH_TOXICITY if doc[0] % 4],
    )
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks, toxic", [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_score_is_constant_without_both_classes(spark, marks, toxic):
    docs_df = documents(spark, [(1, "one"), (2, None), (3, "one two")])
    ((score,),) = (
        docs_df.select(ToxicityModel.learn(docs_df, labels(spark, marks)).score())
        .distinct()
        .collect()
    )
    assert 0 < score < 1 and (score >= 0.5) == toxic
