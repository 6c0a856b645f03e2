"""Joins and aggregations that stay balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_skew_safe_lookup(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table that may have hot keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle, and a plain
    `groupBy` on the join keys would feed the join without one. Grouping on a hash of the keys as well costs one
    more shuffle of the aggregated rows and keeps the split possible. It also makes any sort for the grouping cheap.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: str, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose `key` occurs in `lookup`, using a skew-safe semi or anti join.

    After a shuffle join on the key alone, a downstream aggregation would reuse that partitioning. A hot key would
    then stay in one task, because adaptive execution does not split a join whose output partitioning is required.
    Joining on a hash of the key as well prevents that reuse.
    """
    condition = (F.xxhash64(key) == F.xxhash64("_listed")) & (
        F.col(key) == F.col("_listed")
    )
    return rows.join(
        lookup.select(F.col(key).alias("_listed")),
        condition,
        "left_semi" if keep else "left_anti",
    )


@dataclass(frozen=True)
class ListUnion:
    """Collects the distinct elements of an array column per group, in the same pass as the other aggregates.

    Collecting the arrays and flattening them would hold every array of a hot group in one task, and exploding
    them would multiply the rows. Instead, arrays are split into chunks of `width` elements, so most rows stay one
    row, and each chunk position has its own set. A group's aggregation state is at most `width` times its result.
    """

    column: str
    width: int = 4

    def cut(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per chunk. Sums and counts must include only the rows where `first_piece` is true."""
        offsets = (
            f"sequence(0, greatest(array_size({self.column}) - 1, 0), {self.width})"
        )
        return rows.selectExpr("*", f"explode({offsets}) AS _offset").selectExpr(
            f"* EXCEPT ({self.column}, _offset)",
            "_offset = 0 AS first_piece",
            *(
                f"get({self.column}, _offset + {index}) AS _element{index}"
                for index in range(self.width)
            ),
        )

    def result(self) -> Column:
        """Return the aggregate expression for the sorted, distinct, non-null elements of the rows from `cut`."""
        sets = ", ".join(f"collect_set(_element{index})" for index in range(self.width))
        return F.expr(f"sort_array(array_distinct(concat({sets})))")
