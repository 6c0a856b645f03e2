"""Read records from text files of any size, splitting each file into byte ranges processed in parallel.

A task cannot know whether its range starts inside quotes or brackets. It therefore stages the range as small blocks and
tracks two `Framing` parser states per block: one assuming the range starts outside quotes, and one assuming it starts
inside. Composing these state transitions across a file (one row per range) resolves each range's actual start state.
Blocks are then split into records locally. Only records that span a block boundary are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketloom.operators.ranking import add_exclusive_prefix_sum
from basketloom.shipping import ship_package
from basketloom.sources.framing import Framing
from basketloom.sources.storage import stage

# Target block size. A block ends at the first separator after this many bytes.
BLOCK_BYTES = 2**15
# The expression that identifies a file across readers, and the sort key for records within a file.
FILE_KEY = "xxhash64(_metadata.file_path)"
RECORD_ORDER = ("range", "start")

_POSITION_FIELDS = dict.fromkeys(("file", *RECORD_ORDER), pa.int64())
_PARSER_STATES_TYPE = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    _POSITION_FIELDS
    | {
        "end": pa.int64(),
        "file_size": pa.int64(),
        "before": _PARSER_STATES_TYPE,
        "after": _PARSER_STATES_TYPE,
        "text": pa.binary(),
    }
)
_BOUNDARY_FIELDS = dict.fromkeys(("is_first", "is_last", "opens", "closes"), pa.bool_())
_FRAGMENT_SCHEMA = pa.schema(
    _POSITION_FIELDS | _BOUNDARY_FIELDS | {"text": pa.binary()}
)
_BYTE_ORDER_MARK = "\ufeff".encode()

Batches = Iterator[pa.RecordBatch]


def read_records(
    spark: SparkSession,
    path: str,
    framing: Framing,
    file_filter: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `file`, `RECORD_ORDER`, `is_first`, `is_last` and `text` per record of the UTF-8 files at or under `path`.

    Each record includes its separator, and EOF terminates the last one, so concatenating the records reproduces the
    file except for any byte-order mark. Invalid UTF-8 bytes become replacement characters. `file_filter` is an optional
    predicate on `file_name` and `file_size`. Each record must fit in a task's memory.
    """
    ship_package(spark)
    separator = None if framing.any_line_end else framing.separator.decode()
    segments = spark.read.text(
        path, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        f"{FILE_KEY} AS file",
        "_metadata.file_block_start AS range",
        "_metadata.file_name",
        "_metadata.file_size",
        "CAST(value AS binary) AS text",
    )
    segments = (segments if file_filter is None else segments.where(file_filter)).drop(
        "file_name"
    )
    build_blocks = partial(_build_blocks, framing=framing, block_bytes=block_bytes)
    blocks = stage(
        segments.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA)),
        "text-blocks",
    ).rows

    def build_state_expr(states_column: str) -> str:
        return f"{states_column}[int(quoted)] + 2 * depth"

    resolved_blocks = blocks.join(
        stage(_resolve_range_start_states(blocks), "text-ranges").rows,
        ["file", "range"],
    ).selectExpr(
        *_POSITION_FIELDS,
        f"{build_state_expr('before')} AS state",
        "is_first_range AND start = 0 AS is_first",
        "is_last_range AND end = range_bytes AS is_last",
        f"is_first OR state = {framing.between_records} AS opens",
        f"is_last OR {build_state_expr('after')} = {framing.between_records} AS closes",
        "if(is_last AND is_unterminated, substring(text, 1, length(text) - 1), text) AS text",
    )

    def split_blocks(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_split_into_fragments, framing=framing),
            from_arrow_schema(_FRAGMENT_SCHEMA),
        )

    is_complete = F.expr("opens AND closes")
    records = split_blocks(resolved_blocks).where(is_complete).drop("opens", "closes")
    records = records.union(
        _assemble_records(
            split_blocks(resolved_blocks.where(~is_complete)).where(~is_complete)
        )
    )
    return records.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _resolve_range_start_states(blocks: DataFrame) -> DataFrame:
    """Return each range's start state (`quoted` and `depth`) and its position in the file.

    A range either preserves the quote state, flips it, or resets it to a fixed value regardless of its start state.
    Its end state is therefore the value of the most recent reset with all subsequent flips applied.
    """
    ranges = blocks.groupBy("file", "range", "file_size").agg(
        F.max_by("after", "start").alias("after"), F.max("end").alias("range_bytes")
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("range")
    end_if_unquoted, end_if_quoted = (
        F.pmod(F.col("after")[quoted], F.lit(2)) for quoted in (0, 1)
    )
    ranges = ranges.withColumn(
        "flips", F.count_if(end_if_unquoted > end_if_quoted).over(running_window)
    )
    last_reset = F.last(
        F.when(end_if_unquoted == end_if_quoted, end_if_unquoted + F.col("flips")),
        ignorenulls=True,
    ).over(running_window)
    ranges = ranges.withColumn(
        "ends_quoted", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2
    )
    ranges = ranges.withColumn(
        "quoted", F.lag("ends_quoted", default=0).over(running_window)
    )
    depth_delta = F.expr("shiftright(after[int(quoted)], 1)")
    # A separator was appended to every segment, which adds one extra byte if the file has no trailing separator.
    extra_bytes = F.sum("range_bytes").over(file_window) - F.col("file_size")
    return ranges.select(
        *("file", "range", "range_bytes", "quoted"),
        (F.sum(depth_delta).over(running_window) - depth_delta).alias("depth"),
        (F.col("range") == F.min("range").over(file_window)).alias("is_first_range"),
        (F.col("range") == F.max("range").over(file_window)).alias("is_last_range"),
        extra_bytes.isin(1, 1 - len(_BYTE_ORDER_MARK)).alias("is_unterminated"),
    )


def _assemble_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records from partial fragments, grouping by the number of closing fragments that precede each one."""
    staged = stage(
        fragments.withColumn("closes", F.col("closes").cast("int")), "text-fragments"
    )
    numbered = add_exclusive_prefix_sum(
        staged, RECORD_ORDER, "closes", "record", ["file"]
    )
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(range, start, is_first, is_last, text))) AS parts"
    )
    return (
        numbered.groupBy("file", "record")
        .agg(sorted_parts)
        .selectExpr(
            "file",
            *(
                f"parts[0].{column} AS {column}"
                for column in (*RECORD_ORDER, "is_first")
            ),
            "element_at(parts, -1).is_last AS is_last",
            "CAST(array_join(CAST(parts.text AS array<string>), '') AS binary) AS text",
        )
    )


def _build_blocks(batches: Batches, framing: Framing, block_bytes: int) -> Batches:
    """Concatenate delimited segments into blocks. Assumes each range's segments arrive contiguously and in order."""
    current_range, end, states = None, 0, [0, 1]
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        rows = []
        block_keys = np.column_stack(
            [batch["file"], batch["range"], (sizes.cumsum() - sizes) // block_bytes]
        )
        boundaries = np.flatnonzero(np.diff(block_keys, axis=0).any(axis=1)) + 1
        for first, stop in pairwise([0, *boundaries, len(batch)]):
            (file_range,) = (
                batch.slice(first, 1).select(["file", "range", "file_size"]).to_pylist()
            )
            if file_range != current_range:
                current_range, end, states = file_range, 0, [0, 1]
            text = framing.separator.join([*batch["text"][first:stop].to_pylist(), b""])
            start, start_states = end, states
            end = start + len(text)
            states = framing.advance(text, start_states)
            rows.append(
                file_range
                | {
                    "start": start,
                    "end": end,
                    "before": start_states,
                    "after": states,
                    "text": text,
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _split_into_fragments(batches: Batches, framing: Framing) -> Batches:
    """Split each block at record boundaries. Only its first and last fragments can be partial records."""
    for block in (
        batch.slice(row_index, 1).to_pylist()[0]
        for batch in batches
        for row_index in range(len(batch))
    ):
        record_ends, _ = framing.scan(block["text"], block["state"])
        offsets = np.concatenate(
            [[0], record_ends[record_ends < len(block["text"])], [len(block["text"])]]
        ).astype(np.int32)
        indices = np.arange(len(offsets) - 1)
        is_leading = indices == 0
        is_trailing = indices == indices[-1]
        columns = [
            *(np.full(len(indices), block[name]) for name in ("file", "range")),
            block["start"] + offsets[:-1].astype(np.int64),
            *(
                is_leading & block["is_first"],
                is_trailing & block["is_last"],
                ~is_leading | block["opens"],
                ~is_trailing | block["closes"],
            ),
            pa.Array.from_buffers(
                pa.binary(),
                len(indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(block["text"])],
            ),
        ]
        yield pa.record_batch(columns, schema=_FRAGMENT_SCHEMA)
