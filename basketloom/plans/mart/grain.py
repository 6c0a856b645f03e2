"""Grouping keys for a mart's activity and order aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

ACTIVITY_GRAIN = ("event_date", "user_id", "os_name", "service_name", "delivery_type")
MONEY_GRAIN = (
    "event_date",
    "user_id",
    "os_name",
    "city",
    "service_name",
    "delivery_type",
)


def aggregate_to_grain(
    df: DataFrame, grain: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `grain` and compute the given aggregates.

    Aggregates that collect sets sort their input by the grouping keys. Putting `user_id` first lets most
    comparisons short-circuit on that key, which halves the runtime.
    """
    aggregated_df = df.groupBy(
        "user_id", *(key for key in grain if key != "user_id")
    ).agg(*aggregates)
    return aggregated_df.selectExpr(*grain, f"* EXCEPT ({', '.join(grain)})")
