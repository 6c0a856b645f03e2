"""A naive Bayes review category classifier, used as a fallback when the language model fails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import has_text
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.reviews.taxonomy import get_manual_labels
from basketloom.sources.storage import stage

# Additive smoothing applied to every word count in every category.
SMOOTHING = 0.1


def predict_categories(reviews: DataFrame, corpus: DataFrame) -> DataFrame:
    """Predict a category for every non-blank review and attach its manual label, if any.

    Corpus rows whose text appears in `reviews` are held out of training, so the manual labels can measure accuracy.
    """
    valid_corpus = corpus.filter("review IS NOT NULL AND category IS NOT NULL").drop(
        "tags"
    )
    holdout_texts = build_skew_safe_lookup(
        reviews, ["review"], F.lit(True).alias("held_out")
    )
    examples = stage(
        valid_corpus.join(holdout_texts, "review", "left"), "examples"
    ).rows
    non_blank_reviews = reviews.filter(has_text("review")).select("review_id", "review")
    classified = _classify(non_blank_reviews, examples.filter("held_out IS NULL"))
    with_labels = classified.join(
        get_manual_labels(examples.filter("held_out")), "review", "left"
    )
    return with_labels.select("review_id", "predicted_category", "hand_category")


def _classify(reviews: DataFrame, training: DataFrame) -> DataFrame:
    """Add the likeliest of the categories that share a word with the review, or else the most frequent one.

    The model is a table of word counts per category, and scoring is a join, so neither words nor categories are
    limited. Scores are summed as decimals, which gives the same total in any order.
    """
    word = F.explode(
        F.regexp_extract_all(F.lower(F.upper("review")), F.lit(r"\p{L}+"), 0)
    ).alias("word")
    counts = stage(
        training.select("category", word).groupBy("word", "category").count(),
        "word-counts",
    ).rows
    class_sizes = training.groupBy("category").agg(F.count("*").alias("examples"))
    vocab_size = counts.select(F.count_distinct("word")).first()[0]
    unseen_log_prob = F.log(
        SMOOTHING / (F.sum("count") + SMOOTHING * vocab_size)
    ).alias("unseen")
    categories = stage(
        counts.groupBy("category").agg(unseen_log_prob).join(class_sizes, "category"),
        "categories",
    ).rows

    tokens = reviews.select("review_id", word)
    known_counts = (
        tokens.join(counts, "word", "left_semi")
        .groupBy("review_id")
        .agg(F.count("*").alias("known_words"))
    )
    lift = F.sum(F.log1p(F.col("count") / SMOOTHING).cast("decimal(12, 9)")).alias(
        "lift"
    )
    lifts = tokens.join(counts, "word").groupBy("review_id", "category").agg(lift)
    scored = lifts.join(categories, "category").join(known_counts, "review_id")
    argmax_expr = "min(struct(-(ln(examples) + known_words * unseen + lift) AS cost, category)).category AS likeliest"
    most_frequent = class_sizes.selectExpr(
        "min(struct(-examples AS rarity, category)).category"
    ).scalar()
    predicted = reviews.join(
        scored.groupBy("review_id").agg(F.expr(argmax_expr)), "review_id", "left"
    )
    return predicted.withColumn(
        "predicted_category", F.coalesce("likeliest", most_frequent)
    )
