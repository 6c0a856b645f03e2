"""Score texts by their compressed size under a context-mixing model trained on the corpus.

The model is a staged table of `count_pages`. It holds a count for every observed (hashed context, next byte) pair, so
it grows with the corpus and is never collected or broadcast. Instead, texts are scored in chunks as in Brants et al.
(2007): each chunk sends one batched lookup per page for its distinct contexts, then runs the mixer on the results.

Text is never shuffled: it is spilled to the shared scratch directory until the lookups finish. Chunks follow the
existing row order and contexts are hash-partitioned into pages, so neither duplicates nor frequent contexts cause skew.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from basketloom.llm.bit_mixer import ORDERS, OddsTable, Predictors, Stream, code_lengths
from basketloom.llm.count_pages import (
    KeyCounts,
    split_by_page,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from basketloom.llm.ragged import to_numpy_mask
from basketloom.llm.task_files import prepare_output_dir, open_file, whole_file
from basketloom.llm.workers import (
    Batches,
    map_batches,
    iter_text_blocks,
    sanitized_text,
)
from basketloom.operators.layout import input_bytes, repartition_if_small
from basketloom.sources.storage import StagedTable, create_scratch_folder, stage

BLOCK_BYTES = 3 * 2**20
# A chunk is closed after the block that pushes it over either limit. This bounds task memory without affecting scores.
CHUNK_BYTES = 64 * 2**20
CHUNK_GRAMS = 2**21
# Inputs under FIRST_PAGE_BYTES use one page. The page count tracks distinct contexts, at roughly sqrt(input size).
FIRST_PAGE_BYTES, MAX_PAGES = 2**19, 2**14
# Target number of lookup keys per task. Pages are replicated across enough tasks to stay near it.
TASK_KEYS = 2**24

_FILE_RANGE_TYPE = pa.struct(
    {"file": pa.string(), "start": pa.int64(), "size": pa.int64()}
)
_PAGE_FIELDS = {"page": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
_CHUNK_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        **_PAGE_FIELDS,
        "grams": _FILE_RANGE_TYPE,
        "stream": _FILE_RANGE_TYPE,
    }
)


@dataclass(frozen=True)
class MixingModel:
    """Context-mixing model. `pages` has one row of packed `keys` and `counts` per `page` in use, out of `n_pages`."""

    predictors: Predictors
    n_pages: int
    pages: DataFrame

    @classmethod
    def learn(
        cls, docs: DataFrame, orders: tuple[int, ...] = ORDERS, pages: int | None = None
    ) -> MixingModel:
        """Train a model by counting the contexts in every row, including duplicates. Empty input gives a uniform model.

        Each task holds one page in memory at a time. The number of `pages` is estimated from the input size by default
        and does not affect scores. Increase it if the texts have much higher entropy than natural language.
        """
        predictors = Predictors(orders)
        pages = pages or _estimate_page_count(docs)
        texts = docs.select(
            sanitized_text().alias("text"), F.lit(True).alias("counted")
        )
        count_chunks = partial(_count_chunks, predictors=predictors, n_pages=pages)
        return cls._of(
            predictors,
            pages,
            map_batches(
                texts, count_chunks, from_arrow_schema(pa.schema(_PAGE_FIELDS))
            ),
        )

    @classmethod
    def learn_and_score(
        cls, docs: DataFrame, is_training: Column, *passthrough_cols: Column | str
    ) -> DataFrame:
        """Train on the rows matching `is_training` and `score` all rows, scanning the input only once."""
        predictors = Predictors()
        n_pages = _estimate_page_count(docs)
        chunks = _chunks(
            docs, is_training, passthrough_cols, predictors, n_pages, CHUNK_GRAMS
        )
        model = cls._of(
            predictors,
            n_pages,
            chunks.rows.where("page IS NOT NULL").select(*_PAGE_FIELDS),
        )
        return model._costs(chunks, TASK_KEYS)

    def score(
        self,
        docs: DataFrame,
        *passthrough_cols: Column | str,
        chunk_grams: int = CHUNK_GRAMS,
        task_keys: int = TASK_KEYS,
    ) -> DataFrame:
        """Return `passthrough_cols` (`doc_id` by default), `n_bytes`, `bits` and `bits_per_byte` for every row.

        Before scoring, the words of `text` are joined by single spaces, A-Z is lowercased and an end marker is added.
        Null or empty text costs only the end marker. The probability of a text is 2 ** -bits. The mixer adapts only
        within a text, so identical texts get the same score regardless of row order. Duplicate rows are each scored,
        empty input returns no rows, and other columns are ignored. Each text is processed in one piece and needs about
        30x its size in worker memory, or up to 100x for random data.
        """
        return self._costs(
            _chunks(
                docs,
                F.lit(False),
                passthrough_cols,
                self.predictors,
                self.n_pages,
                chunk_grams,
            ),
            task_keys,
        )

    @classmethod
    def _of(
        cls, predictors: Predictors, n_pages: int, partial_counts: DataFrame
    ) -> MixingModel:
        merged_counts = map_batches(
            partial_counts.repartition("page").sortWithinPartitions("page"),
            _merge_page_counts,
            partial_counts.schema,
        )
        return cls(predictors, n_pages, stage(merged_counts, "context-counts").rows)

    def _costs(self, chunks: StagedTable, task_keys: int) -> DataFrame:
        predictors = self.predictors
        keys_per_page = chunks.count * CHUNK_GRAMS // self.n_pages**2
        n_replicas = max(
            min(keys_per_page // task_keys, chunks.count // self.n_pages), 1
        )
        salt = F.pmod(F.xxhash64("chunk"), F.lit(n_replicas)).alias("copy")
        requests = chunks.rows.where("page IS NOT NULL").select(
            "page", salt, "chunk", "keys"
        )
        replicated_pages = self.pages.withColumn(
            "copy", F.expr(f"explode(sequence(0L, {n_replicas - 1}))")
        )
        lookup_input = requests.unionByName(
            replicated_pages, allowMissingColumns=True
        ).repartition("page", "copy")
        lookup_input = lookup_input.sortWithinPartitions(
            "page", F.asc_nulls_first("chunk")
        )
        lookup_results = map_batches(
            lookup_input, _lookup_log_odds, "chunk bigint, page bigint, odds binary"
        )

        def score_chunk(contents: pa.Table, chunk_odds: pa.Table) -> pa.Table:
            return _mix_chunk(contents, chunk_odds, predictors)

        contents = chunks.rows.where("page IS NULL").select(
            "chunk", "grams", "stream", "carried"
        )
        output_schema = StructType.fromDDL("n_bytes bigint, bits double")
        output_schema.add("carried", contents.schema["carried"].dataType.elementType)
        scores = (
            contents.groupBy("chunk")
            .cogroup(lookup_results.groupBy("chunk"))
            .applyInArrow(score_chunk, output_schema)
        )
        return scores.selectExpr(
            "carried.*", "n_bytes", "bits", "bits / n_bytes AS bits_per_byte"
        )


def _estimate_page_count(docs: DataFrame) -> int:
    return min(math.isqrt(input_bytes(docs) // FIRST_PAGE_BYTES) + 1, MAX_PAGES)


def _chunks(
    docs: DataFrame,
    is_training: Column,
    passthrough_cols: tuple,
    predictors: Predictors,
    n_pages: int,
    chunk_grams: int,
) -> StagedTable:
    """Stage the output of `_write_chunks`. Only rows matching `is_training` contribute to the counts."""
    passthrough = F.struct(*passthrough_cols or ["doc_id"]).alias("carried")
    is_training = is_training.eqNullSafe(True).alias("counted")
    texts = repartition_if_small(
        docs.select(passthrough, sanitized_text().alias("text"), is_training)
    )
    schema = from_arrow_schema(_CHUNK_SCHEMA).add(
        "carried", ArrayType(texts.schema["carried"].dataType)
    )
    folder = prepare_output_dir(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "waiting-texts")
    )
    write_chunks = partial(
        _write_chunks,
        predictors=predictors,
        n_pages=n_pages,
        chunk_grams=chunk_grams,
        folder=folder,
    )
    return stage(map_batches(texts, write_chunks, schema), "chunks")


def _iter_streams(
    batches: Batches, predictors: Predictors, chunk_grams: int
) -> Iterator[tuple[pa.RecordBatch, Stream, KeyCounts | None]]:
    """Yield each block of rows with its byte stream. A chunk's last block also includes the chunk's n-gram counts.

    Only rows flagged as `counted` contribute, so an n-gram's count may be 0.
    """
    blocks = iter_text_blocks(batches, BLOCK_BYTES)
    ngrams = KeyCounts.empty()
    chunk_bytes = 0
    next_block = next(blocks, None)
    while next_block is not None:
        block, next_block = next_block, next(blocks, None)
        stream = Stream.of(block["text"])
        is_training = to_numpy_mask(block["counted"])
        step = 2 * BLOCK_BYTES
        for window_groups in zip(
            stream.in_steps(step, is_training), stream.in_steps(step, ~is_training)
        ):
            training, held_out = (
                KeyCounts.of(predictors.grams(windows)) for windows in window_groups
            )
            ngrams = ngrams.plus(
                training.plus(KeyCounts(held_out.keys, 0 * held_out.counts))
            )
        chunk_bytes += len(stream.data)
        if (
            next_block is None
            or chunk_bytes > CHUNK_BYTES
            or len(ngrams.keys) > chunk_grams
        ):
            yield block, stream, ngrams
            ngrams, chunk_bytes = KeyCounts.empty(), 0
        else:
            yield block, stream, None
        pa.default_memory_pool().release_unused()


def _count_chunks(batches: Batches, predictors: Predictors, n_pages: int) -> Batches:
    for _, _, ngrams in _iter_streams(batches, predictors, CHUNK_GRAMS):
        if ngrams:
            yield pa.RecordBatch.from_pylist(
                _build_page_rows(ngrams, predictors, n_pages)
            )


def _merge_page_counts(batches: Batches) -> Batches:
    for page, rows in _group_rows_by_page(batches):
        page_counts = KeyCounts.merged(map(_unpack_page_counts, rows))
        is_nonzero = page_counts.counts > 0
        yield pa.RecordBatch.from_pylist(
            [
                _pack_page_row(
                    page, page_counts.keys[is_nonzero], page_counts.counts[is_nonzero]
                )
            ]
        )


def _write_chunks(
    batches: Batches,
    predictors: Predictors,
    n_pages: int,
    chunk_grams: int,
    folder: str,
) -> Batches:
    """For each chunk, emit one `stream` row per block, one `grams` row, and one `keys` row per page it uses.

    Streams and n-grams are spilled to a file and the rows hold their byte ranges. Each task attempt has its own file.
    """
    chunk_id, path = (
        TaskContext.get().partitionId() << 32,
        f"{folder}/{uuid.uuid4().hex}.zst",
    )
    with whole_file(path) as file:

        def spill(packed: bytes) -> dict:
            start = file.tell()
            file.write(packed)
            return {"file": path, "start": start, "size": len(packed)}

        for block, stream, ngrams in _iter_streams(batches, predictors, chunk_grams):
            rows = [
                {"chunk": chunk_id, "stream": spill(zstandard.compress(stream.data, 1))}
            ]
            if ngrams:
                rows.append(
                    {"chunk": chunk_id, "grams": spill(pack_sorted(ngrams.keys))}
                )
                rows += (
                    {"chunk": chunk_id} | row
                    for row in _build_page_rows(ngrams, predictors, n_pages)
                )
                chunk_id += 1
            passthrough = pa.ListArray.from_arrays(
                [0] + [len(block)] * len(rows), block["carried"]
            )
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA).append_column(
                "carried", passthrough
            )


def _lookup_log_odds(batches: Batches) -> Batches:
    """Look up the log odds for each request. A page's counts row (null `chunk`) must precede its requests."""
    for page, rows in _group_rows_by_page(batches):
        page_counts = KeyCounts.empty()
        for row in rows:
            if row["chunk"] is None:
                page_counts = _unpack_page_counts(row)
            else:
                odds = zstandard.compress(
                    page_counts.log_odds(unpack_sorted(row["keys"]))
                )
                yield pa.record_batch(
                    {"chunk": [row["chunk"]], "page": [page], "odds": [odds]}
                )


def _mix_chunk(
    contents: pa.Table, chunk_odds: pa.Table, predictors: Predictors
) -> pa.Table:
    pa.default_memory_pool().release_unused()
    (ngram_range,) = contents["grams"].drop_null().to_pylist()
    odds = (
        zstandard.decompress(page_odds.as_buffer())
        for page_odds in chunk_odds.sort_by("page")["odds"]
    )
    odds_table = OddsTable(
        predictors,
        unpack_sorted(_read_file_range(ngram_range)),
        np.frombuffer(b"".join(odds), np.uint64),
    )
    scores = []
    for stream_range, passthrough in zip(
        contents["stream"].to_pylist(), contents["carried"]
    ):
        if stream_range:
            stream = Stream.from_data(
                np.frombuffer(
                    zstandard.decompress(_read_file_range(stream_range)), np.uint8
                )
            )
            bits = code_lengths(stream, odds_table)
            scores.append(
                pa.table(
                    {
                        "n_bytes": stream.lengths,
                        "bits": bits,
                        "carried": passthrough.values,
                    }
                )
            )
    return pa.concat_tables(scores)


def _read_file_range(file_range: dict) -> bytes:
    with open_file(file_range["file"]) as file:
        return file.read_at(file_range["size"], file_range["start"])


def _group_rows_by_page(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    return groupby(rows, itemgetter("page"))


def _build_page_rows(
    ngrams: KeyCounts, predictors: Predictors, n_pages: int
) -> list[dict]:
    keys, counts = predictors.counted_keys(ngrams)
    return [
        _pack_page_row(page, keys[page_slice], counts[page_slice])
        for page, page_slice in split_by_page(keys, n_pages)
    ]


def _pack_page_row(page: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {"page": page, "keys": pack_sorted(keys), "counts": pack(counts)}


def _unpack_page_counts(row: dict) -> KeyCounts:
    return KeyCounts(unpack_sorted(row["keys"]), unpack(row["counts"], np.int64))
