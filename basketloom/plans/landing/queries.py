"""Entry point for ingesting the fact tables of a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.landing.loads import count_rows_by_day, land
from basketloom.sources.landing import Period
from basketloom.sources.storage import create_scratch_folder
from basketloom.sources.tables import Tables

# Default arrival time at which the latest load starts.
LATEST_LOAD = datetime(2025, 8, 19)


def land_sources(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    cut: datetime = LATEST_LOAD,
) -> DataFrame:
    """Load the rows that arrived before the cutoff `cut`, then the rest, and return row counts per table and day.

    The last window is open-ended, so it is reloaded to pick up rows that arrived meanwhile. This adds no duplicates.
    """
    sources = Tables(spark, data)
    target = target or create_scratch_folder(spark, "landed")
    latest = Period(start=cut)
    for window in (Period(end=cut), latest, latest):
        land(sources, target, window)
    return count_rows_by_day(Tables(spark, target), latest)
