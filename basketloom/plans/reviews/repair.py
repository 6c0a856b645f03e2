"""Map unknown labels returned by the model onto the taxonomy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import contains_any
from basketloom.operators.containment import containment_join
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.reviews import vocabulary
from basketloom.plans.reviews.taxonomy import TAG, Taxonomy


def repair_category(raw: Column) -> Column:
    """Map an unknown category to a known one using keyword rules."""
    return _match_first_rule(raw, vocabulary.CATEGORY_RULES)


def repair_subcategory(raw: Column, category: Column, most_frequent: Column) -> Column:
    """Map an unknown subcategory using its category's keyword rules, or to `most_frequent` if there are none."""
    repaired = most_frequent
    for rule_category, rules in vocabulary.SUBCATEGORY_RULES.items():
        repaired = F.when(
            category == rule_category, _match_first_rule(raw, rules)
        ).otherwise(repaired)
    return repaired


def sentiment_tag(category: Column) -> Column:
    is_positive = contains_any(F.lower(category), vocabulary.POSITIVE_STEMS)
    return F.when(is_positive, vocabulary.POSITIVE_TAG).otherwise(
        vocabulary.NEGATIVE_TAG
    )


def with_repaired_label(
    df: DataFrame,
    raw: Column,
    known_labels: DataFrame,
    fallback: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` (the raw label if known, otherwise the fallback) and an `<output_col>_repaired` flag."""
    joined = df.join(
        known_labels.selectExpr("label AS _known"), raw == F.col("_known"), "left"
    )
    label_columns = {
        output_col: F.coalesce("_known", fallback),
        f"{output_col}_repaired": F.col("_known").isNull(),
    }
    return joined.withColumns(label_columns).drop("_known")


def exact_tags(raw_tags: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Return an identity mapping from `raw_tag` to `tag` for every known tag, ignoring `raw_tags`."""
    return taxonomy.known(TAG).selectExpr("label AS raw_tag", "label AS tag")


def match_tags(raw_tags: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Map `raw_tag` to a known `tag` by case-insensitive substring match in either direction.

    Prefer an exact match, then the first match by `prominence`. Unmatched tags are omitted.
    """
    distinct_tags = (
        raw_tags.select("raw_tag").distinct().withColumn("raw_text", F.lower("raw_tag"))
    )
    known_tags = taxonomy.known(TAG).selectExpr(
        "label", "prominence", "lower(label) AS known_text"
    )
    matches = containment_join(
        distinct_tags, "raw_text", known_tags, "known_text"
    ).unionByName(containment_join(known_tags, "known_text", distinct_tags, "raw_text"))
    return build_skew_safe_lookup(
        matches,
        ["raw_tag"],
        F.expr("min_by(label, struct(label <> raw_tag, prominence)) AS tag"),
    )


def _match_first_rule(raw: Column, rules: Mapping[str, tuple[str, ...]]) -> Column:
    *keyword_rules, (default, _) = rules.items()
    text = F.lower(raw)
    return F.coalesce(
        *(F.when(contains_any(text, stems), label) for label, stems in keyword_rules),
        F.lit(default),
    )
