"""A rollup of recent raw events per day, user and service code, so ad-hoc queries avoid scanning the event log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import collect_sorted_set, merge_sets
from basketloom.plans.mart.grain import aggregate_to_grain
from basketloom.sources.bucketed_table import BucketedTable
from basketloom.sources.day_table import DayTable
from basketloom.sources.tables import create_empty_df

RETAINED_DAYS = 30
ROLLUP_GRAIN = ("event_date", "user_id", "service_name")
ROLLUP_SCHEMA = """
    event_date date, user_id string, service_name string, event_count bigint, event_names array<string>"""


def rollup_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(
        spark, path, ROLLUP_SCHEMA, "event_date", ("user_id", "service_name")
    )


def recent_events(events: DataFrame, today: date) -> DataFrame:
    return events.filter(F.col("event_date") >= _retention_start(today))


def event_rollup(events: DataFrame) -> DataFrame:
    """Count events and collect distinct event names per `ROLLUP_GRAIN`, without filtering or mapping codes."""
    event_names = collect_sorted_set("event_name").alias("event_names")
    return aggregate_to_grain(
        events, ROLLUP_GRAIN, F.count("*").alias("event_count"), event_names
    )


def merge_rollups(parts: DataFrame) -> DataFrame:
    """Merge per-batch `event_rollup` results."""
    event_names = merge_sets("event_names").alias("event_names")
    return aggregate_to_grain(
        parts, ROLLUP_GRAIN, F.sum("event_count").alias("event_count"), event_names
    )


def refresh_rollup(table: DayTable, events: DataFrame, today: date) -> None:
    """Rebuild the days within the retention window and clear expired days."""
    table.replace_days(event_rollup(recent_events(events, today)))


def expire_days(table: DayTable | BucketedTable, today: date) -> None:
    """Clear stored days older than the retention window."""
    if expired_days := [
        day for day in table.stored_days() if day < _retention_start(today)
    ]:
        table.replace_days(create_empty_df(table.spark, table.schema), expired_days)


def _retention_start(today: date) -> date:
    return today - timedelta(days=RETAINED_DAYS)
