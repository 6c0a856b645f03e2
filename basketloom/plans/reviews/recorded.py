"""Replay recorded endpoint responses as a model, to relabel reviews under new rules without paying for inference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import safe_divide
from basketloom.functions.json_values import (
    allow_duplicate_keys,
    as_string,
    get_json_path,
    parse_json_strict,
    truncate_long_numbers,
)
from basketloom.functions.text import strip
from basketloom.operators.inference import Model, Request
from basketloom.sources.endpoints import PROVIDERS

_FIRST_ERROR_STATUS = 400


def reply_texts(recorded_reviews: DataFrame) -> DataFrame:
    """Return `review_id`, `attempt` and `answer` (the generated text, null on failure) per recorded response."""
    return _explode_recorded_calls(recorded_reviews).selectExpr(
        "review_id", "index + 1 AS attempt", "answer"
    )


def endpoint_reliability(
    recorded_reviews: DataFrame, parse_answer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count each provider's recorded calls by outcome. An answer is usable if `parse_answer` can parse it."""
    outcome_counts = (
        parse_answer(_explode_recorded_calls(recorded_reviews))
        .groupBy("provider")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(reply.status IS NULL) AS timeouts"),
            F.expr(f"count_if(reply.status >= {_FIRST_ERROR_STATUS}) AS http_errors"),
            F.expr(
                f"count_if(reply.status < {_FIRST_ERROR_STATUS} AND answer IS NULL) AS without_text"
            ),
            F.expr("count(answer) - count(parsed) AS unparsable"),
            F.expr("count(parsed) AS usable"),
        )
    )
    return outcome_counts.withColumn("usable_share", safe_divide("usable", "calls"))


def replay_from_row() -> Model:
    """Return a model that replays each attempt from the `provider` and `replies` columns of the review's own row."""
    return Model(_replay_response, _with_recorded_answers)


def replay_by_text(recorded_reviews: DataFrame) -> Model:
    """Return a model that looks up recorded responses by `review` text, using the lowest id among duplicates."""
    deduplicated = recorded_reviews.groupBy("review").agg(
        F.expr("min_by(struct(provider, replies), review_id) AS recording")
    )
    recordings = deduplicated.select("review", "recording.*")
    return Model(
        _replay_response,
        lambda rows: _with_recorded_answers(rows.join(recordings, "review", "left")),
    )


def _replay_response(request: Request) -> str | None:
    answers = request.context or []
    return answers[request.attempt - 1] if request.attempt <= len(answers) else None


def _explode_recorded_calls(recorded_reviews: DataFrame) -> DataFrame:
    responses = recorded_reviews.selectExpr(
        "review_id", "provider", "posexplode(replies) AS (index, reply)"
    )
    return responses.withColumn(
        "answer", _extract_answer(recorded_reviews, F.col("reply"))
    )


def _with_recorded_answers(rows: DataFrame) -> DataFrame:
    answers = F.transform("replies", lambda response: _extract_answer(rows, response))
    return rows.withColumn("context", answers).drop("provider", "replies")


def _extract_answer(rows: DataFrame, response: Column) -> Column:
    allow_duplicate_keys(rows.sparkSession)
    body = parse_json_strict(
        F.when(
            response["status"] < _FIRST_ERROR_STATUS,
            truncate_long_numbers(response["body"]),
        )
    )
    provider_answers = (
        F.when(F.col("provider") == name, get_json_path(body, *provider.answer_at))
        for name, provider in PROVIDERS.items()
    )
    # A one-element array lets the type check and the extraction share one parse of the body.
    texts = F.transform(
        F.array(F.coalesce(*provider_answers)), lambda value: strip(as_string(value))
    )
    return F.get(F.array_remove(texts, ""), 0)
