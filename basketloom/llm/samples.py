"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.sources.storage import stage


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    features: Column,
    size_expr: str,
    max_rows: int,
    max_size: int,
    seed: int,
) -> DataFrame:
    """Return `key`, `label` and `features` for a seeded sample of labelled documents. Callers should sort by `key`.

    The sample has at most `max_rows` ids. If the SQL expression `size_expr` sums to more than `max_size`, whole
    documents are dropped at random to approximate that limit. Labels with a null id or a value other than 0 or 1 are
    ignored, and conflicting labels resolve to 1. Rows are deduplicated. Only the sampled ids are broadcast; no text
    is shuffled.
    """
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = labelled.select(
        F.xxhash64("doc_id", "text").alias("key"), "label", features.alias("features")
    )
    staged = stage(examples, "examples")

    sizes = staged.rows.selectExpr("key", f"{size_expr} AS size").distinct()
    n_distinct, total_size = sizes.agg(F.count("*"), F.sum("size")).first()
    fraction = min(max_rows / max(n_distinct, 1), max_size / (total_size or 1))
    sample = staged.rows.filter(F.pmod("key", F.lit(2**32)) < fraction * 2**32)
    return sample if n_distinct == staged.count else sample.distinct()
