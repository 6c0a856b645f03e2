"""A skew-resistant forward as-of join that avoids shuffling all rows of a hot key to one task.

The usual approach sorts each key's rows from both sides in one task. Here rows are split into time buckets, which are
sorted independently. A bucket only needs one value from all later buckets: their earliest target time. That value is
computed from one row per bucket, a count bounded by the time range, and added to the bucket as an extra target row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.dates import interval, time_bucket

# The bucket duration affects only performance, never the result.
BUCKET_DURATION = timedelta(hours=6)


def asof_join_forward(
    df: DataFrame,
    time_col: str,
    targets: DataFrame,
    target_time_col: str,
    keys: Sequence[str],
    tolerance: timedelta | None = None,
    bucket_duration: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Add `target_time_col`: the earliest time at or after `time_col` among the targets with the same keys.

    It is null if there is no such target, if the gap exceeds `tolerance`, or if the row's time is null. Timestamps are
    local times, and keys are compared null-safely. Join on the keys and the new column to complete a forward as-of
    join. Both inputs are read twice.
    """
    partition_cols = [*keys, "_slot"]
    left = df.withColumns({"_at": F.col(time_col), "_asks": F.lit(True)})
    right = targets.select(
        *keys, target_time_col, F.col(target_time_col).alias("_at")
    ).dropna(subset="_at")
    combined = left.unionByName(right, allowMissingColumns=True).withColumn(
        "_slot", time_bucket("_at", bucket_duration)
    )

    bucket_stats = combined.groupBy(*partition_cols).agg(
        F.min(target_time_col).alias("_first"), F.bool_or("_asks").alias("_is_asked")
    )
    later_buckets = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_targets = bucket_stats.withColumn(
        "_at", F.min("_first").over(later_buckets)
    ).filter("_is_asked AND _at IS NOT NULL")
    combined = combined.unionByName(
        next_targets.select(
            *partition_cols, "_at", F.col("_at").alias(target_time_col)
        ),
        allowMissingColumns=True,
    )

    # The window frame includes all rows with the same timestamp, so a target at exactly the row's time matches.
    next_time = F.min(target_time_col).over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("_at"))
    )
    within_tolerance = (
        F.col(time_col).isNotNull()
        if tolerance is None
        else F.col(target_time_col) - F.col(time_col) <= interval(tolerance)
    )
    result = combined.withColumn(target_time_col, next_time).filter("_asks")
    return result.select(
        *df.columns,
        F.when(within_tolerance, F.col(target_time_col)).alias(target_time_col),
    )
