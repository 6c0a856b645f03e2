"""Turn raw documents into packed training sequences: clean, filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output, and the data folder. All but the last preserve the input
schema. The first stage drops null and empty texts, and the third removes duplicate rows. Every stage accepts an
empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketloom.llm.line_quality import clean_documents
from basketloom.llm.packing import tokenize_and_split, pack_pieces
from basketloom.llm.queries import learn_toxicity, read_table, with_checksum
from basketloom.llm.secret_scan import redact_secrets
from basketloom.llm.simhash import drop_near_duplicates
from basketloom.llm.toxicity import drop_toxic
from basketloom.sources.storage import stage


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate (menus, notices, noise) and drop documents that are short, repetitive or mostly boilerplate."""
    return clean_documents(docs)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the data folder's labelled documents."""
    return drop_toxic(docs, learn_toxicity(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed 2,048-token sequence."""
    packed_df = pack_pieces(with_checksum(tokenize_and_split(docs)))
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_rules", clean_lines),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each result is written as Parquet to shared storage and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name).rows
    return docs
