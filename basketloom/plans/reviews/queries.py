"""Review jobs that run on a data folder. By default, inference jobs replay the responses recorded in `reviews`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.text import has_text
from basketloom.operators.inference import Model, Pacing
from basketloom.operators.layout import repartition_if_small
from basketloom.plans.reviews import (
    inbox,
    insights,
    prompts,
    recorded,
    repair,
    results,
    taxonomy,
)
from basketloom.plans.reviews.annotate import OUTCOME_COLUMNS, Annotator, resolve_labels
from basketloom.plans.reviews.profiles import (
    ADVANCED,
    BASIC,
    NOTEBOOK,
    PROFILES,
    Profile,
)
from basketloom.plans.reviews.taxonomy import Taxonomy
from basketloom.session import run_concurrently
from basketloom.sources.storage import create_scratch_folder, stage
from basketloom.sources.tables import Tables

# Replayed calls are free to repeat and need no backoff between retries.
REPLAY_PACING = Pacing(rows_per_task=500_000, pause=0)


def read_review_lines(spark: SparkSession, data: str) -> DataFrame:
    """Read reviews from the inbox's plain-text files, one per line."""
    return inbox.read_lines(_inbox(spark, data))


def read_review_json(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Read reviews from the inbox's JSON files. Invalid files are reported and skipped."""
    files = _inbox(spark, data).filter(inbox.is_json())
    return inbox.load_reviews(
        inbox.read_items(files), _output_folder(spark, target)
    ).drop("file_name")


def read_review_csv(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Read reviews from the inbox's CSV files. Files without the review column are reported and skipped."""
    files = _inbox(spark, data).filter(inbox.is_csv())
    return inbox.load_reviews(
        inbox.read_items(files), _output_folder(spark, target)
    ).select("file_id", "pos", "review")


def labelled_corpus(spark: SparkSession, data: str) -> DataFrame:
    """Parse the manually labelled reviews from the labelled files, skipping malformed records."""
    return taxonomy.labelled_corpus(_files(spark, data, "labelled"))


def review_taxonomy(spark: SparkSession, data: str) -> DataFrame:
    """Rank the categories, subcategories and tags of the manually labelled corpus."""
    return _count_corpus_labels(spark, data).ranked()


def category_examples(
    spark: SparkSession, data: str, count: int = 3, max_chars: int = 200
) -> DataFrame:
    """Return the first `count` manually labelled reviews of each category, with long text truncated."""
    return taxonomy.category_examples(labelled_corpus(spark, data), count, max_chars)


def prompt_label_lists(spark: SparkSession, data: str) -> DataFrame:
    """Return the labels in each profile's prompt with their positions."""
    return prompts.prompt_labels(
        _count_corpus_labels(spark, data), list(PROFILES.values())
    )


def review_prompts(spark: SparkSession, data: str) -> DataFrame:
    """Build the advanced profile's prompt for each non-blank review."""
    prompt = prompts.prompt_template(_learn_taxonomy(spark, data), ADVANCED).around(
        F.col("review")
    )
    non_blank_reviews = Tables(spark, data)["reviews"].filter(has_text("review"))
    return non_blank_reviews.select("review_id", "review", prompt.alias("prompt"))


def reply_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the generated text from each recorded endpoint response."""
    return recorded.reply_texts(_read_reviews(spark, data))


def parsed_answers(spark: SparkSession, data: str) -> DataFrame:
    """Parse the labels in each recorded answer with the advanced profile, without repairing them."""
    return _parse_recorded_answers(spark, data).selectExpr(
        "review_id", "attempt", "parsed IS NOT NULL AS ok", "parsed.*"
    )


def endpoint_reliability(spark: SparkSession, data: str) -> DataFrame:
    """Count recorded timeouts, errors and unusable answers per provider, to help choose an endpoint."""
    return recorded.endpoint_reliability(
        _read_reviews(spark, data), ADVANCED.read_answer
    )


def category_repair(spark: SparkSession, data: str) -> DataFrame:
    """Return each predicted category with its count and the taxonomy category it maps to."""
    group_exprs = (
        "parsed.category AS raw_category",
        "category",
        "category_repaired AS repaired",
    )
    return (
        _resolved_label_pairs(spark, data)
        .groupBy(*map(F.expr, group_exprs))
        .agg(F.sum("n").alias("n"))
    )


def subcategory_repair(spark: SparkSession, data: str) -> DataFrame:
    """Return each predicted subcategory per repaired category, with its count and the subcategory it maps to."""
    group_exprs = ("category", "parsed.subcategory AS raw_subcategory", "subcategory")
    return (
        _resolved_label_pairs(spark, data)
        .groupBy(*map(F.expr, group_exprs))
        .agg(F.sum("n").alias("n"))
    )


def tag_matches(spark: SparkSession, data: str) -> DataFrame:
    """Return each predicted tag with its count and the known tag it matches."""
    # A plain explode would make Spark add a filter for empty arrays, which parses every answer again.
    raw_tags = (
        _parse_recorded_answers(spark, data)
        .selectExpr("explode_outer(parsed.tags) AS raw_tag")
        .filter("raw_tag <> ''")
    )
    counts, corpus_taxonomy = run_concurrently(
        spark,
        lambda: stage(
            raw_tags.groupBy("raw_tag").agg(F.count("*").alias("n")), "raw-tags"
        ).rows,
        lambda: _count_corpus_labels(spark, data),
    )
    match_kind_sql = "CASE WHEN tag IS NULL THEN 'none' WHEN tag = raw_tag THEN 'exact' ELSE 'contains' END AS match_kind"
    return counts.join(
        repair.match_tags(counts, corpus_taxonomy), "raw_tag", "left"
    ).selectExpr("raw_tag", "tag", match_kind_sql, "n")


def batch_inference(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run inference with up to three attempts per review and return the stored response or failure reason."""
    responses = _annotator(spark, data, ADVANCED, model).ask(
        _read_reviews(spark, data), _output_folder(spark, target)
    )
    return responses.select("review_id", "attempts", "response", "failure")


def annotate_reviews(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Label and save all reviews with the advanced profile: up to three attempts, then repair against the taxonomy."""
    annotator = _annotator(spark, data, ADVANCED, model)
    labelled = results.annotate_table(
        _read_reviews(spark, data), annotator, _output_folder(spark, target)
    )
    return labelled.select("review_id", *OUTCOME_COLUMNS)


def annotate_reviews_basic(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Label reviews with the basic profile and read the accepted ones back from the saved JSON."""
    output_dir = _output_folder(spark, target)
    results.annotate_table(
        _read_reviews(spark, data), _annotator(spark, data, BASIC, model), output_dir
    )
    return results.read_accepted(spark, output_dir)


def annotate_reviews_notebook(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Label reviews with the notebook profile, save the accepted ones as JSON and CSV, and read back the CSV."""
    output_dir = _output_folder(spark, target)
    results.annotate_table(
        _read_reviews(spark, data),
        _annotator(spark, data, NOTEBOOK, model),
        output_dir,
        also_csv=True,
    )
    return results.read_accepted_csv(spark, output_dir)


def annotate_review_files(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Label and save every review in the inbox's text, JSON and CSV files."""
    replay_model = recorded.replay_by_text(Tables(spark, data)["reviews"])
    annotator = Annotator(
        _learn_taxonomy(spark, data),
        model or replay_model,
        ADVANCED,
        _throttle_config(model),
    )
    labelled = results.annotate_files(
        inbox.read_items(_inbox(spark, data)), annotator, _output_folder(spark, target)
    )
    return labelled.select("file_id", "pos", "review", *OUTCOME_COLUMNS)


def annotation_stats(spark: SparkSession, data: str) -> DataFrame:
    """Count labelled reviews in total and per category, subcategory and tag."""
    return insights.annotation_stats(
        _label_reviews(spark, data, _learn_taxonomy(spark, data))
    )


def annotation_accuracy(spark: SparkSession, data: str) -> DataFrame:
    """Compare predicted labels with manual labels for the reviews that have both."""
    corpus_taxonomy = _learn_taxonomy(spark, data)
    return insights.annotation_accuracy(
        _label_reviews(spark, data, corpus_taxonomy), corpus_taxonomy.corpus
    )


def annotation_profile_agreement(spark: SparkSession, data: str) -> DataFrame:
    """Measure agreement between the three profiles on the same reviews."""
    corpus_taxonomy = _learn_taxonomy(spark, data)
    labelled = run_concurrently(
        spark,
        *(
            partial(_label_reviews, spark, data, corpus_taxonomy, profile)
            for profile in PROFILES.values()
        ),
    )
    return insights.profile_agreement(dict(zip(PROFILES, labelled)))


def review_topic_trend(spark: SparkSession, data: str) -> DataFrame:
    """Compute the weekly trend of each review topic, to detect rising complaints."""
    return insights.topic_trend(
        _label_reviews(spark, data, _learn_taxonomy(spark, data))
    )


def _files(spark: SparkSession, data: str, folder: str) -> DataFrame:
    return Tables(spark, data)["review_files"].filter(F.col("folder") == folder)


def _inbox(spark: SparkSession, data: str) -> DataFrame:
    return repartition_if_small(_files(spark, data, "inbox"))


def _learn_taxonomy(spark: SparkSession, data: str) -> Taxonomy:
    return Taxonomy.learn(labelled_corpus(spark, data))


def _count_corpus_labels(spark: SparkSession, data: str) -> Taxonomy:
    return Taxonomy.count_labels(labelled_corpus(spark, data))


def _read_reviews(spark: SparkSession, data: str) -> DataFrame:
    return repartition_if_small(Tables(spark, data)["reviews"])


def _output_folder(spark: SparkSession, target: str | None) -> str:
    return target or create_scratch_folder(spark, "reviews")


def _throttle_config(model: Model | None) -> Pacing:
    return Pacing() if model else REPLAY_PACING


def _annotator(
    spark: SparkSession, data: str, profile: Profile, model: Model | None
) -> Annotator:
    return Annotator(
        _learn_taxonomy(spark, data),
        model or recorded.replay_from_row(),
        profile,
        _throttle_config(model),
    )


def _label_reviews(
    spark: SparkSession, data: str, known: Taxonomy, profile: Profile = ADVANCED
) -> DataFrame:
    annotator = Annotator(known, recorded.replay_from_row(), profile, REPLAY_PACING)
    return annotator.label(
        _read_reviews(spark, data), create_scratch_folder(spark, "responses")
    )


def _parse_recorded_answers(spark: SparkSession, data: str) -> DataFrame:
    return ADVANCED.read_answer(reply_texts(spark, data))


def _resolved_label_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Count each distinct (category, subcategory) pair in the usable answers, then repair its labels."""
    label_pair = F.expr("struct(parsed.category, parsed.subcategory) AS parsed")
    pair_counts = (
        _parse_recorded_answers(spark, data)
        .groupBy(label_pair)
        .agg(F.count("parsed").alias("n"))
        .filter("n > 0")
    )
    return resolve_labels(pair_counts, _count_corpus_labels(spark, data), ADVANCED)
