"""Convert each build's comma-separated `glyph_ids` to token counts. Tokens are not trimmed, and '' is a valid token."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketloom.operators.ranking import add_row_number
from basketloom.plans.models.token_batches import batch_frequencies
from basketloom.sources.storage import stage

FEATURE_PREFIX = "g"
# Vocabularies up to this size are inlined in the query plan to avoid a join and a shuffle of all builds.
MAX_INLINE_VOCABULARY = 256

_TOKENS = "split(glyph_ids, ',')"


def token_frequencies(builds: DataFrame) -> DataFrame:
    """Return each `token` with its total `occurrences` and the number of builds that contain it."""
    token_arrays = builds.selectExpr(
        f"explode(map(false, {_TOKENS}, true, array_distinct({_TOKENS}))) AS (once, tokens)"
    )
    return (
        token_arrays.selectExpr("explode(tokens) AS token", "once")
        .groupBy("token")
        .agg(
            F.expr("count_if(NOT once) AS occurrences"),
            F.expr("count_if(once) AS build_count"),
        )
    )


def token_vocabulary(builds: DataFrame) -> DataFrame:
    """Return each token with its feature name and its index in code-point order ('10' sorts before '2')."""
    numbered = add_row_number(
        stage(token_frequencies(builds), "tokens"), ["token"], "number"
    )
    return numbered.selectExpr(
        "token",
        f"concat('{FEATURE_PREFIX}', token) AS feature",
        "int(number - 1) AS token_index",
        "occurrences",
        "build_count",
    )


def token_counts(
    builds: DataFrame, inline_vocabulary: int = MAX_INLINE_VOCABULARY
) -> DataFrame:
    """Return each build's sparse feature vector as two arrays: ascending token indexes and their counts."""
    builds = builds.filter("glyph_ids IS NOT NULL")
    vocabulary = stage(token_frequencies(builds).select("token"), "tokens")
    if vocabulary.count <= inline_vocabulary:
        tokens = F.lit(sorted(token for (token,) in vocabulary.rows.collect())).cast(
            "array<string>"
        )
        token_positions = F.transform(
            F.expr(_TOKENS), lambda token: F.array_position(tokens, token)
        )
        indexed = builds.withColumn("numbers", token_positions)
    else:
        exploded_tokens = builds.selectExpr(
            "build_id", "win_rate", f"explode({_TOKENS}) AS token"
        )
        indexed = (
            exploded_tokens.join(
                add_row_number(vocabulary, ["token"], "number"), "token"
            )
            .groupBy("build_id")
            .agg(
                F.max("win_rate").alias("win_rate"),
                F.collect_list("number").alias("numbers"),
            )
        )
    return indexed.withColumn(
        "present", F.sort_array(F.array_distinct("numbers"))
    ).selectExpr(
        "build_id",
        "win_rate",
        f"int({vocabulary.count}) AS vocabulary_size",
        "transform(present, number -> int(number - 1)) AS token_indexes",
        "transform(present, number -> size(numbers) - size(array_remove(numbers, number))) AS counts",
    )


def collect_model_tokens(builds: DataFrame, limit: int) -> list[Row]:
    """Collect the `token_frequencies` rows in feature order. Raise ValueError if there are more than `limit`."""
    tokens = batch_frequencies(builds).limit(limit + 1).collect()
    if len(tokens) > limit:
        raise ValueError(
            f"the builds have more than {limit} distinct tokens, which is this model's limit"
        )
    return sorted(tokens)


def with_token_counts(builds: DataFrame, tokens: list[Row]) -> DataFrame:
    """Add a `token_counts` vector column, using `tokens` as the vocabulary."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        [row.token for row in tokens], "tokens", "token_counts"
    )
    return vectorizer.transform(builds.withColumn("tokens", F.expr(_TOKENS))).drop(
        "tokens", "glyph_ids"
    )
