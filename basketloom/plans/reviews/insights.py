"""Label statistics and annotation quality metrics. Each function takes the output of `Annotator.label`."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import safe_divide
from basketloom.functions.dates import week_start
from basketloom.operators.ranking import add_row_number
from basketloom.plans.reviews.taxonomy import get_manual_labels
from basketloom.sources.storage import stage


def label_counts(labelled: DataFrame) -> DataFrame:
    """Return each label's count and `first_seen` position in accepted reviews. A 'total' row is always included."""
    labels_by_kind = labelled.filter("accepted").selectExpr(
        "review_id",
        """explode(map('total', array(''), 'category', array(category), 'subcategory', array(subcategory),
                       'tag', tags)) AS (kind, labels)""",
    )
    occurrences = labels_by_kind.selectExpr(
        "kind", "review_id", "posexplode(labels) AS (index, label)"
    )
    total_placeholder = labelled.sparkSession.range(1).selectExpr(
        "'total' AS kind", "'' AS label"
    )
    return (
        occurrences.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("kind", "label")
        .agg(
            F.count("review_id").alias("n"),
            F.expr("min(struct(review_id, index)) AS first_seen"),
        )
    )


def annotation_stats(labelled: DataFrame) -> DataFrame:
    """Return label counts ranked by frequency within each label kind."""
    counts = stage(label_counts(labelled), "label-counts")
    ranked = add_row_number(
        counts, [F.desc("n"), "first_seen"], "place", within=["kind"]
    )
    return ranked.selectExpr("kind", "label", "n", "int(place) AS place")


def annotation_accuracy(labelled: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute precision and recall per category for accepted reviews whose text was also labelled manually."""
    label_pairs = labelled.filter("accepted").join(get_manual_labels(corpus), "review")
    unpivoted = label_pairs.selectExpr(
        "category = hand_category AS agreed",
        "subcategory = hand_subcategory AS same_subcategory",
        "stack(2, hand_category, true, category, false) AS (category, by_hand)",
    )
    counts = unpivoted.groupBy("category").agg(
        F.expr("count_if(by_hand) AS hand_n"),
        F.expr("count_if(NOT by_hand) AS model_n"),
        F.expr("count_if(by_hand AND agreed) AS agreed_n"),
        F.expr(
            "count_if(by_hand AND agreed AND same_subcategory) AS subcategory_agreed_n"
        ),
    )
    return counts.withColumns(
        {
            "precision_rate": safe_divide("agreed_n", "model_n"),
            "recall_rate": safe_divide("agreed_n", "hand_n"),
        }
    )


def profile_agreement(labelled_by_profile: Mapping[str, DataFrame]) -> DataFrame:
    """Count reviews per category combination across profiles, and those where all profiles agree on the subcategory."""
    profile_dfs = (
        df.selectExpr(
            "review_id",
            f"category AS {name}_category",
            f"subcategory AS {name}_subcategory",
        )
        for name, df in labelled_by_profile.items()
    )
    baseline = next(iter(labelled_by_profile))
    match_condition = " AND ".join(
        f"{name}_subcategory = {baseline}_subcategory" for name in labelled_by_profile
    )
    return (
        reduce(lambda left, right: left.join(right, "review_id"), profile_dfs)
        .groupBy(*(f"{name}_category" for name in labelled_by_profile))
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr(f"count_if({match_condition}) AS same_subcategory"),
        )
    )


def topic_trend(labelled: DataFrame) -> DataFrame:
    """Count reviews per topic and week of `written_at`, with share of the weekly total and week-over-week change."""
    topic_cols = ("category", "subcategory")
    weekly_counts = (
        labelled.filter("accepted AND written_at IS NOT NULL")
        .groupBy(week_start("written_at").alias("week_start"), *topic_cols)
        .agg(F.count("*").alias("review_count"))
    )
    total_reviews = F.sum("review_count")
    previous_week_window = (
        Window.partitionBy(*topic_cols)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trends = weekly_counts.withColumns(
        {
            "share": F.col("review_count")
            / total_reviews.over(Window.partitionBy("week_start")),
            "previous_count": F.coalesce(
                total_reviews.over(previous_week_window), F.lit(0)
            ),
        }
    )
    return trends.withColumn(
        "count_change", F.col("review_count") - F.col("previous_count")
    )
