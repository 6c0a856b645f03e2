"""Test that Bloom filtering avoids shuffling most rows when the join keys are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketloom.llm.frames import split_by_bloom_filter
from basketloom.llm.simhash import drop_near_duplicates
from basketloom.sources.storage import stage
from tests.llm.corpus import documents, prose
from tests.support import largest_shuffle_read, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "words, most_doubtful", [(2**20, 500), (100, 700), (1, 10_000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, words, most_doubtful
):
    df = spark.range(10_000).select(
        F.lit("a").alias("word"), "id", F.lit("b").alias("held")
    )
    unmatched, candidates = (
        split_df.collect()
        for split_df in split_by_bloom_filter(
            df, spark.range(0, 10_000, 20), "id", words
        )
    )
    assert sorted(map(tuple, unmatched + candidates)) == [
        ("a", row_id, "b") for row_id in range(10_000)
    ]
    assert all(row.id % 20 for row in unmatched) and len(candidates) <= most_doubtful


def test_empty_bloom_filter_matches_no_rows_including_null_keys(spark):
    df = spark.range(3).selectExpr("nullif(id, 0) AS id")
    assert [
        split_df.count() for split_df in split_by_bloom_filter(df, spark.range(0), "id")
    ] == [3, 0]


def test_exact_join_shuffles_only_candidate_rows(spark):
    keys_df = spark.range(0, 10_000, 100)
    with session_settings(spark, NO_BROADCAST), largest_shuffle_read(
        spark
    ) as shuffle_metrics:
        _, candidates_df = split_by_bloom_filter(
            spark.range(0, 10_000, numPartitions=2), keys_df, "id"
        )
        assert len(candidates_df.join(keys_df, "id").collect()) == 100
    assert shuffle_metrics.written <= 100


def test_deduplication_shuffles_only_duplicate_documents(spark):
    docs_df = stage(
        documents(spark, [(doc_id, prose(doc_id % 390)) for doc_id in range(400)]),
        "documents",
    ).rows
    deduplicated_df = drop_near_duplicates(docs_df)
    with session_settings(spark, NO_BROADCAST), largest_shuffle_read(
        spark
    ) as shuffle_metrics:
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(
            range(390)
        )
    assert 0 < shuffle_metrics.written <= 10
