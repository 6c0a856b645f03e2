"""Command-line interface for the corpus jobs: `python -m basketloom.llm <job> --source ... --target ...`.

The source is a Parquet table, or a directory of WARC archives for `captures`. The target must not already exist.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketloom.llm import quality_model
from basketloom.llm.bpe import decode_ids, encode_texts
from basketloom.llm.captures import assemble_captures
from basketloom.llm.context_mixing import MixingModel
from basketloom.llm.lexical_search import SignatureIndex
from basketloom.llm.line_quality import clean_documents
from basketloom.llm.packing import (
    SEQUENCE_TOKENS,
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from basketloom.llm.pivot_search import PivotIndex
from basketloom.llm.plane_files import PlaneLayout
from basketloom.llm.product_codes import PARTS, Codebooks
from basketloom.llm.secret_scan import redact_secrets
from basketloom.llm.simhash import MAX_DISTANCE, drop_near_duplicates
from basketloom.llm.token_store import write_token_store
from basketloom.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic
from basketloom.llm.vectors import quantize
from basketloom.llm.warc import read_records, write_archives
from basketloom.session import start_session
from basketloom.sources.storage import stage

Arguments = argparse.Namespace

_OPTIONS = {
    "source": {"required": True},
    "target": {"required": True},
    "labels": {
        "required": True,
        "help": "Parquet table of doc_id and toxic, or quality",
    },
    "training": {
        "required": True,
        "help": "Parquet table of the documents to learn from",
    },
    "queries": {
        "required": True,
        "help": "Parquet table of the embeddings or items to search for",
    },
    "threshold": {"type": float, "default": THRESHOLD},
    "min-quality": {"type": float, "default": quality_model.THRESHOLD},
    "parts": {"type": int, "default": PARTS, "help": "bytes in each code"},
    "scale": {
        "type": float,
        "default": 1024,
        "help": "what components are multiplied by before rounding",
    },
    "max-distance": {
        "type": int,
        "default": MAX_DISTANCE,
        "help": "most differing bits of linked fingerprints",
    },
    "top": {"type": int, "default": 5},
    "tokenizer": {
        "help": "a tokenizer's JSON file; by default byte_bpe_50k.json in $TOKENIZER_DIR"
    },
    "end-id": {"type": int, "default": 0, "help": "the id that ends each document"},
    "id-bits": {"type": int, "default": PlaneLayout.id_bits},
    "plane-bits": {"type": int, "choices": (1, 8), "default": PlaneLayout.plane_bits},
    "sequence-tokens": {"type": int, "default": SEQUENCE_TOKENS},
}


def archive(spark: SparkSession, args: Arguments) -> None:
    """Write pages as WARC archives, storing duplicates as revisit records."""
    write_archives(spark.read.parquet(args.source), args.target)


def captures(spark: SparkSession, args: Arguments) -> None:
    """Assemble the records of WARC archives into one row per capture."""
    assemble_captures(read_records(spark, args.source)).write.parquet(args.target)


def clean(spark: SparkSession, args: Arguments) -> None:
    """Remove boilerplate and noise, and drop documents that lose too much content."""
    clean_documents(spark.read.parquet(args.source)).write.parquet(args.target)


def detox(spark: SparkSession, args: Arguments) -> None:
    """Train a toxicity model on the labelled documents and drop toxic documents."""
    docs = spark.read.parquet(args.source)
    model = ToxicityModel.learn(docs, spark.read.parquet(args.labels))
    drop_toxic(docs, model, args.threshold).write.parquet(args.target)


def select(spark: SparkSession, args: Arguments) -> None:
    """Train a quality model on the labelled documents and drop low-quality documents."""
    docs = spark.read.parquet(args.source)
    model = quality_model.QualityModel.learn(docs, spark.read.parquet(args.labels))
    quality_model.drop_low_quality(docs, model, args.min_quality).write.parquet(
        args.target
    )


def deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(
        spark.read.parquet(args.source), max_distance=args.max_distance
    ).write.parquet(args.target)


def redact(spark: SparkSession, args: Arguments) -> None:
    """Replace credentials with a redaction marker."""
    redact_secrets(spark.read.parquet(args.source)).write.parquet(args.target)


def score(spark: SparkSession, args: Arguments) -> None:
    """Compute each document's bits per byte under a model fitted to the training documents."""
    model = MixingModel.learn(spark.read.parquet(args.training))
    model.score(spark.read.parquet(args.source)).write.parquet(args.target)


def search(spark: SparkSession, args: Arguments) -> None:
    """Find the embeddings with the highest inner product for each query."""
    index = PivotIndex.build(quantize(spark.read.parquet(args.source)))
    index.search(quantize(spark.read.parquet(args.queries)), args.top).write.parquet(
        args.target
    )


def rank(spark: SparkSession, args: Arguments) -> None:
    """Find the documents with the highest BM25 score for the text of each item."""
    index = SignatureIndex.build(spark.read.parquet(args.source))
    index.search(spark.read.parquet(args.queries), args.top).write.parquet(args.target)


def compress(spark: SparkSession, args: Arguments) -> None:
    """Compress embeddings with product quantization and write the `codes` and `codebooks`."""
    vectors = stage(
        quantize(spark.read.parquet(args.source), args.scale), "vectors"
    ).rows
    codebooks = Codebooks.learn(vectors, args.parts)
    codebooks.encode(vectors).write.parquet(f"{args.target}/codes")
    codebooks.as_table(spark).write.parquet(f"{args.target}/codebooks")


def encode(spark: SparkSession, args: Arguments) -> None:
    """Encode texts as token ids."""
    encode_texts(spark.read.parquet(args.source), args.tokenizer).write.parquet(
        args.target
    )


def decode(spark: SparkSession, args: Arguments) -> None:
    """Decode token ids into texts."""
    decode_ids(spark.read.parquet(args.source), args.tokenizer).write.parquet(
        args.target
    )


def store(spark: SparkSession, args: Arguments) -> None:
    """Write the tokenized documents as a single stream in compressed bit or byte planes."""
    layout = PlaneLayout(args.id_bits, args.plane_bits)
    write_token_store(
        spark.read.parquet(args.source),
        args.target,
        args.tokenizer,
        args.end_id,
        layout,
    )


def pack(spark: SparkSession, args: Arguments) -> None:
    """Pack the tokenized documents into training sequences."""
    pieces = tokenize_and_split(
        spark.read.parquet(args.source),
        args.tokenizer,
        args.sequence_tokens,
        args.end_id,
    )
    assemble_sequences(pack_pieces(pieces, args.sequence_tokens)).write.parquet(
        args.target
    )


_JOBS = {
    archive: [],
    captures: [],
    clean: [],
    detox: ["labels", "threshold"],
    select: ["labels", "min-quality"],
    deduplicate: ["max-distance"],
    redact: [],
    score: ["training"],
    search: ["queries", "top"],
    rank: ["queries", "top"],
    compress: ["parts", "scale"],
    encode: ["tokenizer"],
    decode: ["tokenizer"],
    store: ["tokenizer", "end-id", "id-bits", "plane-bits"],
    pack: ["tokenizer", "end-id", "sequence-tokens"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        for option in ("source", "target", *options):
            job_parser.add_argument(f"--{option}", **_OPTIONS[option])
        job_parser.set_defaults(run=job)
    args = parser.parse_args(argv)
    args.run(start_session(), args)
