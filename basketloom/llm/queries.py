"""Queries that run each operator on a full table in a data directory, replacing large outputs with digests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm import line_quality, quality_model, secret_scan
from basketloom.llm.bpe import encode_texts
from basketloom.llm.captures import assemble_captures, resolve_revisits
from basketloom.llm.context_mixing import MixingModel
from basketloom.llm.frames import salted_left_join
from basketloom.llm.lexical_search import SignatureIndex
from basketloom.llm.packing import tokenize_and_split, pack_pieces
from basketloom.llm.pivot_search import PivotIndex
from basketloom.llm.product_codes import Codebooks
from basketloom.llm.simhash import near_duplicate_groups
from basketloom.llm.token_store import read_documents, write_token_store
from basketloom.llm.toxicity import THRESHOLD, ToxicityModel
from basketloom.llm.unigrams import UnigramModel
from basketloom.llm.vectors import quantize
from basketloom.llm.warc import read_records, sha1_base32, write_archives
from basketloom.operators.layout import repartition_if_small
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.sources.storage import create_scratch_folder, stage

# One in every N documents is held out from training.
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = QUALITY_FOLDS = 5
# Vectors whose id is a multiple of QUERY_EVERY are used as queries, each retrieving NEIGHBOURS results.
QUERY_EVERY, NEIGHBOURS = 50, 5
# Scale factor applied to vector components before encoding.
CODE_SCALE = 1024
# Number of documents returned per benchmark item.
SEARCH_TOP_K = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(folds: int) -> Column:
    """Check whether the CRC-32 of the id string is a multiple of `folds`. Null ids hash as "" and are held out."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0
    ).alias("held_out")


def with_checksum(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("ids_crc32", F.crc32("ids"))


def token_planes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tokenized documents as compressed planes, then read them back to return their offsets and checksums."""
    output_dir = output_dir or create_scratch_folder(spark, "token-store")
    write_token_store(read_table(spark, data_dir, "documents"), output_dir)
    return with_checksum(read_documents(spark, output_dir)).drop("ids")


def warc_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC files and return each page's payload metadata and, for revisits, its original."""
    output_dir = output_dir or create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_dir)
    header_digest = F.substring_index("payload_digest", ":", -1)
    digest = F.when(
        F.col("record_type") == "response", sha1_base32("payload")
    ).otherwise(header_digest)
    records = read_records(spark, output_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        F.expr("CAST(try_element_at(fields, 'page-id') AS bigint) AS page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        digest.alias("payload_digest"),
    )
    responses = assemble_captures(records).selectExpr(
        "get(metadata, 0).page_id AS page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
    )
    return resolve_revisits(responses, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "nvl(original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        with_checksum(
            tokenize_and_split(read_table(spark, data_dir, "documents"))
        ).drop("ids")
    )


def context_mixing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a unigram model (`base_score`) and context mixing (`score`)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    # Rows with the same join key have the same text, even when ids are null or duplicated.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("identity")
    costs = MixingModel.learn_and_score(docs, ~held_out, join_key)
    costs = build_skew_safe_lookup(
        costs,
        ["identity"],
        *(F.min(cost).alias(cost) for cost in ("bits", "bits_per_byte")),
    )
    unigrams = UnigramModel.learn(docs.filter(~held_out))
    scored = unigrams.score(docs, "doc_id", held_out, join_key).join(
        costs, "identity", "left"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("log10_p").alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def learn_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data directory's documents, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(TOXICITY_FOLDS))
    return ToxicityModel.learn(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity score (0 to 1) and predicted label."""
    score = learn_toxicity(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(TOXICITY_FOLDS), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the five others with the highest inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, how much the line rules remove, and whether it is kept."""
    assessed = read_table(spark, data_dir, "documents").select(
        "doc_id", line_quality.assess_quality().alias("verdict")
    )
    return assessed.select("doc_id", "verdict.*").drop("clean_text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), name="found"
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), round_trip=True)
    digests = (
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality score (0 to 1) and predicted label, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(QUALITY_FOLDS)
    model = quality_model.QualityModel.learn(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = repartition_if_small(docs).select(
        "doc_id", held_out, model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex product quantization code, its squared error, and the total error for its label."""
    # Wrap the label in a struct to make the join key null-safe.
    group_key = F.struct("label").alias("group")
    vectors = stage(
        quantize(read_table(spark, data_dir, "embeddings"), CODE_SCALE, group_key),
        "vectors",
    ).rows
    codebooks = Codebooks.learn(vectors)
    codes = stage(codebooks.encode(vectors, "vec_id", "group"), "codes")
    totals = codes.rows.groupBy("group").agg(
        F.sum("error").alias("label_error"), F.count("*").alias("uses")
    )
    return salted_left_join(
        codes.rows,
        stage(totals, "label-errors").rows,
        "group",
        F.col("vec_id"),
        codes.count,
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty documents by BM25 score for each benchmark item."""
    index = SignatureIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"), SEARCH_TOP_K)
