"""Repartitioning helpers that adapt to the input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# An input of at most this many bytes on disk fits in a typical single partition.
SMALL_INPUT_BYTES = 64 * 2**20


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables. An input of unknown size is treated as very large."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(inputs.apply(index).stats().sizeInBytes()) for index in range(inputs.size())
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. A large one is already split and is not shuffled."""
    if input_bytes(rows) > SMALL_INPUT_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def cluster_for_write(
    rows: DataFrame, partition_cols: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Cluster rows by output partition, so that a partitioned write produces few, sorted files.

    Rebalancing splits a skewed partition across as many tasks as needed. It would also coalesce a small result
    into a single task that writes every partition sequentially, so small inputs are hash-partitioned instead.
    """
    if input_bytes(rows) > SMALL_INPUT_BYTES:
        repartitioned = rows.hint("rebalance", *partition_cols)
    else:
        repartitioned = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return repartitioned.sortWithinPartitions(*partition_cols, *sort_by)
