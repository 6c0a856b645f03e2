"""Date helpers. Jobs take a list of dates to process; `None` means all dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Days = Collection[date] | None


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the last day, {end}, is before the first, {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_filter(column: str, days: Days) -> Column:
    """Build a predicate that matches the given dates and supports partition and row-group pruning."""
    if days is None:
        return F.lit(True)
    sorted_days = sorted(set(days))
    if not sorted_days:
        return F.lit(False)
    if (sorted_days[-1] - sorted_days[0]).days + 1 == len(sorted_days):
        return F.expr(
            f"`{column}` BETWEEN DATE '{sorted_days[0]}' AND DATE '{sorted_days[-1]}'"
        )
    return F.expr(f"`{column}` IN ({_format_date_literals(sorted_days)})")


def day_array(days: Collection[date]) -> Column:
    """Return the dates as a sorted, deduplicated array literal."""
    return F.expr(
        f"CAST(array({_format_date_literals(sorted(set(days)))}) AS array<date>)"
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in a column. The result is bounded by the date range, not by the size of `df`."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be compared with a timestamp difference."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def time_bucket(timestamp_col: str, duration: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a local timestamp, independent of session time zone."""
    return F.call_function(
        "div",
        F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"),
        interval(duration),
    )


def _format_date_literals(days: list[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in days)
