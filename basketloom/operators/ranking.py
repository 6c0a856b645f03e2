"""Distributed ranking and prefix sums that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.sources.storage import StagedTable, stage

# Maximum row count for which a plain window function is used.
WINDOW_ROWS = 100_000


def add_row_number(
    table: StagedTable,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add `output_col`, a 1-based bigint row number within each group, following the given total order.

    A large table is range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    """
    if table.count <= window_rows:
        window = Window.partitionBy(*within).orderBy(*order_by)
        return table.rows.withColumn(
            output_col, F.row_number().over(window).cast("bigint")
        )

    partitioned = table.rows.repartitionByRange(
        *within, *order_by
    ).sortWithinPartitions(*within, *order_by)
    # Range bounds are sampled, so materialize the positions before anything depends on them.
    staged = stage(
        partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    ).rows
    keys = [*within, "_range"]
    ranges = staged.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_rows")
    offsets = ranges.select(
        F.struct(*keys).alias("_part"),
        (rows_before - F.col("_first") + 1).alias("_shift"),
    )
    joined = staged.withColumn("_part", F.struct(*keys)).join(offsets, "_part")
    return joined.select(
        *table.rows.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def add_exclusive_prefix_sum(
    table: StagedTable,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows of the group in the given total order.

    A large table is summed per range partition, and each partition is offset by the total of the preceding ones.
    """

    def sum_preceding(
        column: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(column).over(window) - F.col(column)

    if table.count <= window_rows:
        return table.rows.withColumn(
            output_col, sum_preceding(value_col, within, order_by)
        )

    partitioned = table.rows.repartitionByRange(*within, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = stage(partitioned, "ranges").rows
    keys = [*within, "_range"]
    ranges = staged.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    offsets = ranges.select(
        F.struct(*keys).alias("_part"),
        sum_preceding("_total", within, ["_range"]).alias("_start"),
    )
    joined = staged.withColumns(
        {"_part": F.struct(*keys), "_own": sum_preceding(value_col, keys, order_by)}
    ).join(offsets, "_part")
    return joined.select(
        *table.rows.columns, (F.col("_start") + F.col("_own")).alias(output_col)
    )


def quantile_score(
    table: StagedTable, column: str, levels: int, window_rows: int = WINDOW_ROWS
) -> Column:
    """Return a quantile score from 1 to `levels`: 1 + floor(`levels` * fraction of rows with a smaller value).

    The score is exact, and ties get the same score. Only the lower bound of each score is collected, so the rows
    are neither sorted nor joined. The column must have no nulls.
    """
    counts = stage(
        table.rows.groupBy(F.col(column).alias("value")).count(), "value-counts"
    )
    cumulative = add_exclusive_prefix_sum(
        counts, ["value"], "count", "below", window_rows=window_rows
    )
    score = F.expr(f"int(1 + {levels} * below DIV {max(table.count, 1)})")
    # Collect the bounds as strings so that values of any type round-trip exactly.
    bounds = cumulative.groupBy(score).agg(F.min("value").cast("string")).collect()
    dtype = table.rows.schema[column].dataType
    cases = (
        F.when(F.col(column) >= F.lit(bound).cast(dtype), level)
        for level, bound in sorted(bounds, reverse=True)
    )
    return F.coalesce(*cases, F.lit(1))


def fraction_sort_key(numerator: str, denominator: str, max_denominator: int) -> Column:
    """Return an exact sort key for fractions from 0 to 1 whose denominators do not exceed `max_denominator`.

    Two such fractions are either equal or differ by at least 1 / max_denominator^2. So their first two digits in base
    `max_denominator` distinguish them, even where doubles lack the precision.
    """
    scaled = f"CAST({numerator} AS decimal(18,0)) * {max_denominator}"
    remainder = f"CAST({scaled} % {denominator} AS decimal(18,0))"
    return F.expr(
        f"struct({scaled} DIV {denominator}, {remainder} * {max_denominator} DIV {denominator})"
    )


def top_per_group(
    rows: DataFrame,
    within: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1.

    Spark also applies this limit in each task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= count)
