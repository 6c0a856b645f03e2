"""Batch LLM inference over a DataFrame, with retries and checkpointed responses.

Each attempt processes the rows that still lack a valid response and writes its results to storage. As a result,
downstream actions never repeat a model call, a restarted job processes only the missing rows, and responses are
validated by the same Spark expressions that parse them.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketloom.operators.layout import cluster_for_write
from basketloom.shipping import ship_package
from basketloom.sources.storage import (
    Folder,
    append_writer,
    create_scratch_folder,
    stage,
)

# Maximum number of checkpoint writes per attempt, regardless of row count.
MAX_SAVES = 64
# Rows per task in the first batch, before the model's throughput is known.
INITIAL_ROWS_PER_TASK = 500


class Request(NamedTuple):
    """A single model request. `context` is the row's value from `Model.add_context`, if any."""

    prompt: str
    attempt: int
    temperature: float
    max_tokens: int
    context: Any = None


@dataclass(frozen=True)
class Model:
    """Model client. `ask` runs on the executors and returns the response. Returning None or raising fails the attempt.

    For a model that needs more than the prompt, `add_context` adds a `context` column. It may drop
    the columns that the context was derived from.
    """

    ask: Callable[[Request], str | None]
    add_context: Callable[[DataFrame], DataFrame] = lambda rows: rows.withColumn(
        "context", F.expr("string(NULL)")
    )


@dataclass(frozen=True)
class PromptTemplate:
    """Prefix and suffix for each row's text, sent to each executor once rather than stored with every row."""

    before: str = ""
    after: str = ""

    def around(self, text: Column) -> Column:
        return F.concat(F.lit(self.before), text, F.lit(self.after))


@dataclass(frozen=True)
class InferenceTask:
    """Inference settings for the input column `text`. `read_answer` parses `answer` into `parsed`, null if invalid."""

    text: str
    read_answer: Callable[[DataFrame], DataFrame]
    template: PromptTemplate = PromptTemplate()
    tries: int = 3
    temperature: float = 0.1
    max_tokens: int = 300


@dataclass(frozen=True)
class Pacing:
    """Limits concurrency to `tasks` times `calls_per_task` calls; the default is one task per core.

    Responses are checkpointed about every `save_seconds`, based on observed throughput, or after `rows_per_task` rows
    per task if that is set, but at most `MAX_SAVES` times. An interrupted job repeats only the calls since the last
    checkpoint. `pause` is the delay between attempts in seconds. With `ask_again`, rows that an earlier run left as
    'no_answer', for example after an outage, are retried.
    """

    tasks: int | None = None
    calls_per_task: int = 1
    rows_per_task: int | None = None
    save_seconds: float = 600.0
    pause: float = 1.0
    ask_again: bool = False


def batch_infer(
    rows: DataFrame,
    key: str,
    task: InferenceTask,
    model: Model,
    path: str,
    throttle: Pacing = Pacing(),
) -> DataFrame:
    """Run inference, adding `attempts` and the valid `response` and its `parsed` form, or the last attempt's `failure`.

    The failure is 'no_answer' or 'unparsable'. All results are checkpointed under `path`, keyed by the unique column
    `key` and the input text, so a row whose text has changed is sent to the model again.
    """
    ship_package(rows.sparkSession)
    if throttle.ask_again and Folder(rows.sparkSession, path).names():
        unanswered = _infer_with_retries(rows, key, task, model, path, throttle).filter(
            "failure = 'no_answer'"
        )
        retry_rows = rows.join(
            stage(unanswered.select(key), "unanswered").rows, key, "left_semi"
        )
        _infer_with_retries(
            retry_rows.select(*rows.columns),
            key,
            task,
            model,
            path,
            throttle,
            forget_silence=True,
        )
    return _infer_with_retries(rows, key, task, model, path, throttle)


def _infer_with_retries(
    rows: DataFrame,
    key: str,
    task: InferenceTask,
    model: Model,
    path: str,
    throttle: Pacing,
    forget_silence: bool = False,
) -> DataFrame:
    pending = model.add_context(rows)
    input_cols = pending.columns
    outputs = []
    for attempt in range(1, task.tries + 1):
        results = _InferenceAttempt(attempt, task, model, throttle).run(
            pending, key, f"{path}/attempt={attempt}", forget_silence
        )
        completed = (
            results if attempt == task.tries else results.filter("parsed IS NOT NULL")
        )
        outputs.append(completed.withColumn("attempts", F.lit(attempt)))
        pending = results.filter("parsed IS NULL").select(*input_cols)

    return reduce(DataFrame.unionByName, outputs).select(
        *(column for column in input_cols if column != "context"),
        "attempts",
        F.expr("if(parsed IS NULL, NULL, answer) AS response"),
        F.expr(
            "CASE WHEN answer IS NULL THEN 'no_answer' WHEN parsed IS NULL THEN 'unparsable' END AS failure"
        ),
        "parsed",
    )


@dataclass(frozen=True)
class _InferenceAttempt:
    number: int
    question: InferenceTask
    model: Model
    pacing: Pacing

    def run(
        self, rows: DataFrame, key: str, path: str, forget_silence: bool
    ) -> DataFrame:
        """Add this attempt's `answer` and `parsed`, calling the model only for rows not yet checkpointed in `path`."""
        spark = rows.sparkSession
        if not Folder(spark, path).exists():
            return spark.read.schema(self._ask_all(rows, key, path)).parquet(path)

        text_hash = F.xxhash64(self.question.text).alias("text_hash")
        join_keys = [key, "text_hash"]
        hashed = rows.select("*", text_hash)

        def read_checkpoint() -> DataFrame:
            return (
                spark.read.schema(self._ask(rows).schema)
                .parquet(path)
                .select(key, text_hash, "answer", "parsed")
            )

        processed = (
            read_checkpoint().filter("answer IS NOT NULL")
            if forget_silence
            else read_checkpoint()
        )
        self._ask_all(
            hashed.join(processed, join_keys, "left_anti").select(*rows.columns),
            key,
            path,
        )
        deduplicated = (
            read_checkpoint()
            .groupBy(*join_keys)
            .agg(F.expr("max_by(struct(answer, parsed), answer IS NOT NULL) AS best"))
        )
        return hashed.join(deduplicated, join_keys).select(*rows.columns, "best.*")

    def _ask_all(self, rows: DataFrame, key: str, path: str) -> StructType:
        """Run inference batch by batch, append the results to `path`, and return their schema."""
        for batch in self._portions(rows, key):
            results = self._ask(batch)
            append_writer(results).parquet(path)
        return results.schema

    def _portions(self, rows: DataFrame, key: str) -> Iterator[DataFrame]:
        """Yield the rows in one or more batches, each repartitioned evenly across the allowed number of tasks."""
        spark = rows.sparkSession
        row_count = rows.count()
        throttle = self.pacing
        if row_count and self.number > 1:
            time.sleep(throttle.pause)
        num_tasks = max(
            min(throttle.tasks or spark.sparkContext.defaultParallelism, row_count), 1
        )
        num_slices = min(
            math.ceil(
                row_count
                / (num_tasks * (throttle.rows_per_task or INITIAL_ROWS_PER_TASK))
            ),
            MAX_SAVES,
        )
        if num_slices <= 1:
            yield rows.repartition(num_tasks)
            return
        staging_dir = Folder(spark, create_scratch_folder(spark, "questions"))
        sliced = rows.withColumn("slice_no", F.pmod(F.xxhash64(key), F.lit(num_slices)))
        cluster_for_write(sliced, ["slice_no"]).write.partitionBy("slice_no").parquet(
            staging_dir.path, mode="append"
        )
        pending_paths = [f"{staging_dir.path}/{name}" for name in staging_dir.names()]
        batch_slices = 1
        while pending_paths:
            start_time = time.monotonic()
            yield spark.read.schema(rows.schema).parquet(
                *pending_paths[:batch_slices]
            ).repartition(num_tasks)
            pending_paths = pending_paths[batch_slices:]
            if throttle.rows_per_task is None:
                batch_slices = max(
                    int(
                        batch_slices
                        * throttle.save_seconds
                        / (time.monotonic() - start_time)
                    ),
                    1,
                )

    def _ask(self, rows: DataFrame) -> DataFrame:
        """Call the model for each row and parse the response. Sets `context` to null on rows that need no retry."""
        call_model = self.model.ask
        text_col = self.question.text
        num_threads = self.pacing.calls_per_task
        prefix = self.question.template.before
        suffix = self.question.template.after
        settings = (self.number, self.question.temperature, self.question.max_tokens)

        def infer_row(text: str, context: Any) -> str | None:
            try:
                response = call_model(
                    Request(f"{prefix}{text}{suffix}", *settings, context)
                )
                # A lone surrogate from a truncated response cannot be stored as UTF-8.
                return (
                    response.encode(errors="replace").decode()
                    if response and not response.isspace()
                    else None
                )
            except Exception as error:
                logging.getLogger(__name__).warning("a model call failed: %r", error)
                return None

        def infer_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                map_fn = pool.map if num_threads > 1 else map
                for batch in batches:
                    responses = list(
                        map_fn(
                            infer_row,
                            batch[text_col].to_pylist(),
                            batch["context"].to_pylist(),
                        )
                    )
                    yield batch.append_column(
                        "answer", pa.array(responses, batch[text_col].type)
                    )

        schema = StructType([*rows.schema, StructField("answer", StringType())])
        parsed = self.question.read_answer(rows.mapInArrow(infer_batches, schema))
        return parsed.withColumn("context", F.expr("if(parsed IS NULL, context, NULL)"))
