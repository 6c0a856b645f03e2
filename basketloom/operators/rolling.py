"""Exact distinct counts over rolling windows of days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TrailingCount:
    """A distinct count over the `days` days ending on each day, limited to rows matching the SQL predicate `only`."""

    name: str
    days: int
    only: str = "true"


def rolling_distinct(
    rows: DataFrame,
    group_col: str,
    id_col: str,
    date_col: str,
    metrics: Sequence[TrailingCount],
) -> DataFrame:
    """Return one row per group and day present in `rows`, with a rolling distinct count of `id_col` for each metric.

    Instead of exploding rows into every window they fall in, each ID emits +1 on the day it appears and -1 when
    it leaves the window or appears again, whichever is first. The running sum of these deltas is the distinct
    count. The partitions of both window functions hold at most one row per calendar day.
    """
    activity = rows.groupBy(group_col, id_col, date_col).agg(
        *(F.expr(f"bool_or({metric.only}) AS {metric.name}") for metric in metrics)
    )
    later_days = f"PARTITION BY {group_col}, {id_col} ORDER BY {date_col} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    intervals = activity.selectExpr(
        "*",
        *(
            f"least(date_add({date_col}, {metric.days}), min(if({metric.name}, {date_col}, NULL)) OVER ({later_days}))"
            f" AS {metric.name}_end"
            for metric in metrics
        ),
    )
    stack_args = ", ".join(
        f"{index}, {date_col}, int({metric.name}), true, {index}, {metric.name}_end, -int({metric.name}), false"
        for index, metric in enumerate(metrics)
    )
    deltas = intervals.selectExpr(
        group_col,
        f"stack({2 * len(metrics)}, {stack_args}) AS (count_no, {date_col}, change, occurs)",
    )
    daily = deltas.groupBy(group_col, date_col).agg(
        F.expr("bool_or(occurs) AS occurs"),
        *(
            F.expr(f"sum(if(count_no = {index}, change, 0)) AS {metric.name}")
            for index, metric in enumerate(metrics)
        ),
    )
    window = Window.partitionBy(group_col).orderBy(date_col)
    totals = daily.select(
        date_col,
        group_col,
        "occurs",
        *(F.sum(metric.name).over(window).alias(metric.name) for metric in metrics),
    )
    return totals.filter("occurs").drop("occurs")
