"""Pack documents into fixed-length training sequences without splitting any document that fits in one sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.llm.bin_search import pack
from basketloom.llm.ragged import split_bytes, lengths_to_offsets, concat_ranges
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
from basketloom.shipping import ship_package
from basketloom.sources.storage import stage

SEQUENCE_TOKENS = 2048
# Number of pieces per bin-packing group. Each group wastes half a sequence on average.
PIECES_PER_GROUP = 8192


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into pieces: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` tokens are split, and every piece after the first is full. A null or empty
    text yields one piece containing the EOS token. Rows with null or duplicate ids are all processed, and extra columns
    are ignored. Empty input returns no rows. Each text is tokenized whole, using about 50x its size in worker memory.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, TOKENIZER_BLOCK_BYTES):
            ids, offsets = encode_documents(
                tokenizer_broadcast.value, block["text"], eos_id
            )
            counts = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(block)), counts)
            piece_idx = concat_ranges(0, counts)
            bounds = np.concatenate(
                [
                    [0],
                    offsets[doc_idx + 1] - (counts[doc_idx] - 1 - piece_idx) * capacity,
                ]
            )
            columns = {
                "doc_id": block["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_idx],
                "length": np.diff(bounds),
                "ids": split_bytes(ids, bounds),
            }
            yield pa.record_batch(columns)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack rows contiguously into sequences, adding a `sequence_id` and the `offset` within that sequence.

    Only `length` is read. Other columns pass through, except that existing `sequence_id` and `offset` columns are
    replaced. Rows are randomly assigned to groups of about `group_pieces`, regardless of id, so each group matches the
    corpus's length distribution. Each group is then packed by `bin_search`. Duplicate rows are packed separately. Both
    new columns are null if `length` is null or outside 1 to `capacity`. Empty input returns no rows.
    """
    passthrough_df = pieces.drop("sequence_id", "offset")
    # Materialize the row id so that group membership and row order stay deterministic across task retries.
    staged = stage(
        passthrough_df.withColumn("offset", F.monotonically_increasing_id()), "pieces"
    )
    n_groups = max(-(-staged.count // group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("offset")
        lengths = group["length"].fill_null(0).to_numpy()
        valid_rows = np.flatnonzero((lengths > 0) & (lengths <= capacity))
        bins = pack(lengths[valid_rows].tolist(), capacity)
        rows = valid_rows[[position for bin_items in bins for position in bin_items]]
        counts = np.array([len(bin_items) for bin_items in bins], np.int64)
        global_offsets = lengths_to_offsets(lengths[rows])
        sequence_ids, offsets = np.full((2, len(group)), -1)
        sequence_ids[rows] = (
            np.repeat(np.arange(len(bins)), counts) * n_groups
            + group["sequence_id"][0].as_py()
        )
        offsets[rows] = global_offsets[:-1] - np.repeat(
            global_offsets[lengths_to_offsets(counts)[:-1]], counts
        )
        packed = group.drop_columns(["sequence_id", "offset"])
        packed = packed.append_column(
            "sequence_id", pa.array(sequence_ids, mask=offsets < 0)
        )
        return packed.append_column("offset", pa.array(offsets, mask=offsets < 0))

    schema = (
        StructType(staged.rows.drop("offset").schema.fields)
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    bucketed_df = staged.rows.withColumn(
        "sequence_id", F.pmod(F.xxhash64("offset"), F.lit(n_groups))
    )
    ship_package(pieces.sparkSession)
    return bucketed_df.groupBy("sequence_id").applyInArrow(pack_group, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, `ids`, and per-piece `doc_ids`, `offsets`."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS members"
    )
    sequences_df = (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(members.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "members.doc_id AS doc_ids",
        "members.offset AS offsets",
    )
