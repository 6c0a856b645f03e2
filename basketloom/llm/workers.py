"""Helpers for running vectorised Python functions over size-bounded blocks of text on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.shipping import ship_package

# Target size of a block of text. A single text that exceeds it is not split.
BLOCK_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 sequences by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices covering `texts`, each at most `block_bytes` in size excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_text_blocks(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split record batches into blocks bounded by the byte size of their `text` column."""
    return (
        batch[block]
        for batch in batches
        for block in iter_block_slices(batch["text"], block_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. It receives a block of full texts and returns one value per text."""
    ship_package(SparkSession.active())

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    def run_task(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(map(apply_in_blocks, batches))

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into a filter on its result.
    return F.arrow_udf(run_task, return_type).asNondeterministic()(sanitized_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` with a function that needs this package on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: release_memory_after(func(batches)), schema)


def release_memory_after(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused memory to the operating system.

    Executors keep idle workers for later stages, and the allocators would otherwise retain each worker's peak memory.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
