"""Run an annotator, write its results to an output folder, and read the saved labels back.

    responses/          cached model responses, so that a rerun sends only new reviews to the model
    accepted/           JSON Lines with the Russian keys of the labelled files
    accepted_csv/       the same rows as CSV for spreadsheets, if requested
    rejected/           unlabelled reviews and their failure reasons
    label_counts/       the total and per-label counts, when labelling files
    unreadable_files/   input files that yielded no reviews, when labelling files

A review is resubmitted if its text has changed, and `Pacing.ask_again` retries those that failed in an outage.
Use a new folder when changing the model or the prompt.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.ranking import top_per_group
from basketloom.plans.reviews import inbox
from basketloom.plans.reviews.annotate import OUTCOME_COLUMNS, Annotator
from basketloom.plans.reviews.insights import label_counts
from basketloom.plans.reviews.vocabulary import (
    CATEGORY_KEY,
    REVIEW_KEY,
    SUBCATEGORY_KEY,
    TAGS_KEY,
    TAGS_TEXT_KEY,
)
from basketloom.session import run_concurrently
from basketloom.sources.csv_files import csv_reader, csv_writer
from basketloom.sources.storage import stage, with_row_count

log = logging.getLogger(__name__)

LOGGED_CATEGORIES, LOGGED_TAGS = 100, 5
_TEXT_KEYS = {
    "review": REVIEW_KEY,
    "category": CATEGORY_KEY,
    "subcategory": SUBCATEGORY_KEY,
}
_SAVED_SCHEMA = ", ".join(
    ["review_id bigint", *(f"`{key}` string" for key in _TEXT_KEYS.values())]
)


def annotate_table(
    reviews: DataFrame, annotator: Annotator, output_dir: str, also_csv: bool = False
) -> DataFrame:
    """Label rows with a unique `review_id` and a `review`, then save and return both accepted and rejected rows."""
    labelled = stage(
        annotator.label(reviews, _response_cache_path(annotator, output_dir)), "labels"
    ).rows
    _save_results(labelled, ["review_id"], output_dir, also_csv)
    return labelled


def annotate_files(
    items: DataFrame, annotator: Annotator, output_dir: str, also_csv: bool = False
) -> DataFrame:
    """Label the `inbox` items of text, JSON and CSV files, save the results by file and position, and return them all.

    Texts are deduplicated before inference, so duplicates need no extra model calls and get identical labels.
    """
    reviews = inbox.load_reviews(items, output_dir).withColumn(
        "review_id", F.expr("sha2(coalesce(review, ''), 256)")
    )
    distinct_texts = reviews.selectExpr(
        "review_id", "coalesce(review, '') AS review"
    ).distinct()
    outcomes = annotator.label(
        distinct_texts, _response_cache_path(annotator, output_dir)
    )
    labels_by_text = stage(
        outcomes.select("review_id", "failure", *OUTCOME_COLUMNS), "labels"
    ).rows
    labelled = reviews.join(labels_by_text, "review_id")
    run_concurrently(
        items.sparkSession,
        lambda: _save_results(
            labelled, ["file_id", "file_name", "pos"], output_dir, also_csv
        ),
        lambda: report_counts(labelled, output_dir),
    )
    return labelled.drop("review_id")


def report_counts(labelled: DataFrame, output_dir: str) -> None:
    """Save the total and per-label counts of accepted reviews, and log the top categories and tags."""
    counts = stage(label_counts(labelled), "label-counts").rows
    counts.drop("first_seen").write.mode("overwrite").json(f"{output_dir}/label_counts")
    top_labels = top_per_group(
        counts, ["kind"], [F.desc("n"), "first_seen"], LOGGED_CATEGORIES
    )
    counts_to_log = top_labels.filter(
        f"kind IN ('total', 'category') OR (kind = 'tag' AND place <= {LOGGED_TAGS})"
    )
    for kind, _, label, count in sorted(
        counts_to_log.select("kind", "place", "label", "n").collect()
    ):
        log.info("%s %s: %d", kind, label, count)


def read_accepted(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted reviews that `annotate_table` saved as JSON."""
    accepted = spark.read.schema(f"{_SAVED_SCHEMA}, `{TAGS_KEY}` array<string>").json(
        f"{output_dir}/accepted"
    )
    return accepted.toDF("review_id", *_TEXT_KEYS, "tags")


def read_accepted_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted reviews that `annotate_table` saved as CSV."""
    reader = csv_reader(
        spark, f"{_SAVED_SCHEMA}, `{TAGS_TEXT_KEY}` string", keep_empty_text=True
    )
    return reader.load(f"{output_dir}/accepted_csv").toDF(
        "review_id", *_TEXT_KEYS, "tags_text"
    )


def _response_cache_path(annotator: Annotator, output_dir: str) -> str:
    return f"{output_dir}/responses/{annotator.profile.name}"


def _save_results(
    labelled: DataFrame, id_cols: Sequence[str], output_dir: str, also_csv: bool
) -> None:
    accepted = (
        labelled.filter("accepted")
        .select(*id_cols, *_TEXT_KEYS, "tags")
        .withColumnsRenamed(_TEXT_KEYS)
    )
    accepted_json_writer = accepted.withColumnRenamed("tags", TAGS_KEY).write.option(
        "ignoreNullFields", False
    )
    accepted_csv_writer = csv_writer(
        accepted.withColumn(TAGS_TEXT_KEY, F.array_join("tags", ", ")).drop("tags")
    )
    rejected, rejected_metrics = with_row_count(
        labelled.filter("NOT accepted").select(
            *id_cols, "review", "attempts", "failure"
        )
    )
    writes = [
        lambda: accepted_json_writer.mode("overwrite").json(f"{output_dir}/accepted"),
        lambda: rejected.write.mode("overwrite").json(f"{output_dir}/rejected"),
    ]
    if also_csv:
        writes.append(
            lambda: accepted_csv_writer.mode("overwrite").save(
                f"{output_dir}/accepted_csv"
            )
        )
    run_concurrently(labelled.sparkSession, *writes)
    if rejected_metrics.get["rows"]:
        log.warning(
            "%d reviews got no labels; they are listed in %s/rejected",
            rejected_metrics.get["rows"],
            output_dir,
        )
