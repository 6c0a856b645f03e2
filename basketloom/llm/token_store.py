"""Store a tokenized corpus as one token id stream, in shards of compressed byte or bit planes (see `plane_files`).

A store is a directory containing `shards/` and a Parquet table `manifest/`, which has one row per shard and is
written last. A store without a manifest is incomplete.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.llm.plane_files import PlaneLayout, ShardReader, ShardWriter
from basketloom.llm.ragged import split_bytes, lengths_to_offsets
from basketloom.llm.task_files import (
    prepare_output_dir,
    open_file,
    task_file_name,
    whole_file,
)
from basketloom.llm.tokenizing import (
    TOKENIZER_BLOCK_BYTES,
    encode_documents,
    broadcast_tokenizer,
)
from basketloom.llm.workers import (
    Batches,
    map_batches,
    iter_text_blocks,
    sanitized_text,
)
from basketloom.sources.storage import Folder

# Target bytes of input text per shard. Shards are smaller if cores would otherwise be idle.
SHARD_BYTES = 2**25
# Approximate number of token ids read per task and decoded per batch, respectively.
TASK_IDS, READ_IDS = 2**24, 2**20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    layout: PlaneLayout = PlaneLayout(),
    compression_level: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`. Null document ids sort first, and rows with duplicate ids are all
    stored, ordered by text hash. Other columns are ignored. Empty input produces a store with no shards. Texts are
    range-partitioned in a single shuffle, and each partition becomes a shard, compressed with Zstandard at
    `compression_level`. Each text is encoded in one piece and needs about fifty times its size in worker memory.
    """
    folder = prepare_output_dir(docs.sparkSession, path)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def write_shard(batches: Batches) -> Batches:
        blocks = iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        file_name = task_file_name(".planes")
        with whole_file(f"{folder}/shards/{file_name}") as stream:
            writer = ShardWriter(stream, layout, compression_level)
            for block in chain([first_block], blocks):
                writer.add(
                    block["doc_id"],
                    *encode_documents(tokenizer_broadcast.value, block["text"], end_id),
                )
            writer.finish()
        yield pa.record_batch(
            {
                "shard": [file_name],
                "n_documents": [writer.n_documents],
                "n_ids": [writer.n_ids],
            }
        )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    sort_keys = ["doc_id", F.xxhash64("text")]
    (total_bytes,) = docs.select(F.sum(F.octet_length("text"))).first()
    n_shards = max(
        (total_bytes or 0) // shard_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = map_batches(
        sorted_texts, write_shard, "shard string, n_documents bigint, n_ids bigint"
    )
    start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_documents(
    spark: SparkSession, path: str, task_ids: int = TASK_IDS
) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (offset in the token stream), `n_tokens` and `ids`.

    Large shards are split across tasks, each of which uses the chunk index to read only its own chunks.
    """
    folder = Folder(spark, path).address()

    def read_splits(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/shards/{entry['shard']}") as file:
                yield from _documents(
                    ShardReader(file),
                    entry["start"],
                    entry["first"],
                    entry["first"] + task_ids,
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    splits = _repartition_per_row(
        manifest.withColumn(
            "first", F.expr(f"explode(sequence(0L, n_ids - 1, {task_ids}))")
        )
    )
    return map_batches(
        splits, read_splits, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return the token ids at offsets `[start, stop)` as rows of `start` and `ids`, reading only the needed chunks."""
    folder = Folder(spark, path).address()

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            local_start = max(start - entry["start"], 0)
            local_stop = min(stop - entry["start"], entry["n_ids"])
            with open_file(f"{folder}/shards/{entry['shard']}") as file:
                reader = ShardReader(file)
                for low, high in pairwise(
                    [*range(local_start, local_stop, READ_IDS), local_stop]
                ):
                    yield pa.record_batch(
                        {
                            "start": [entry["start"] + low],
                            "ids": [reader.ids(low, high).tobytes()],
                        }
                    )

    overlaps_range = (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    shards = _repartition_per_row(
        spark.read.parquet(f"{folder}/manifest").filter(overlaps_range)
    )
    return map_batches(shards, read_shards, "start bigint, ids binary")


def _repartition_per_row(manifest: DataFrame) -> DataFrame:
    return manifest.repartition(max(manifest.count(), 1))


def _documents(
    reader: ShardReader, shard_start: int, local_start: int, local_stop: int
) -> Batches:
    """Yield batches of the documents whose start offset within the shard is in `[local_start, local_stop)`."""
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    doc_start, doc_stop = np.searchsorted(offsets[:-1], [local_start, local_stop])
    batch_starts = doc_start + np.flatnonzero(
        np.diff(offsets[doc_start:doc_stop] // READ_IDS, prepend=-1)
    )
    for start, stop in pairwise([*batch_starts, doc_stop]):
        documents = reader.documents[start:stop]
        bounds = offsets[start : stop + 1]
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": shard_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": split_bytes(
                reader.ids(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
            ),
        }
        yield pa.record_batch(columns)
