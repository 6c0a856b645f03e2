"""Incremental loads into the landed fact tables, by arrival window."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.session import run_concurrently
from basketloom.sources.landing import LandedTable, Period
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS
from basketloom.sources.tables import Tables

log = logging.getLogger(__name__)

FACT_TABLES = tuple(DATE_PARTITION_COLUMNS)


def land(
    sources: Tables,
    target: str,
    window: Period,
    table_names: Collection[str] = FACT_TABLES,
) -> dict[str, dict[date, int]]:
    """Load the rows that arrived in `window` into `target`, and return the number of rows added per table and day.

    All sources are validated before any is written, because a missing column would be stored permanently as nulls.
    The days with added rows are those whose marts are stale.
    """
    sources.check(*table_names)
    loads = (
        partial(LandedTable(sources.spark, target, name).load, sources[name], window)
        for name in table_names
    )
    added_by_table = dict(zip(table_names, run_concurrently(sources.spark, *loads)))
    for name, counts in added_by_table.items():
        if counts:
            log.info(
                "%s gained %d rows on %d days from %s on",
                name,
                sum(counts.values()),
                len(counts),
                min(counts),
            )
    return added_by_table


def load_pending_arrivals(
    sources: Tables, target: str, until: datetime
) -> dict[str, dict[date, int]]:
    """Load all rows that arrived before `until` and are not covered by a completed load, catching up on missed runs."""
    start = min(
        LandedTable(sources.spark, target, name).complete_until()
        for name in FACT_TABLES
    )
    return land(sources, target, Period(start, until)) if start < until else {}


def count_rows_by_day(landed_tables: Tables, latest_window: Period) -> DataFrame:
    """Return total rows, rows that arrived in `latest_window`, distinct IDs and last arrival per fact table and day."""

    def count_rows(name: str) -> DataFrame:
        rows = landed_tables[name]
        return rows.groupBy(
            F.lit(name).alias("source_table"),
            F.col(DATE_PARTITION_COLUMNS[name]).alias("stored_day"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(latest_window.holds()).alias("added_rows"),
            F.count_distinct(
                "event_id" if "event_id" in rows.columns else "order_id"
            ).alias("id_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return reduce(DataFrame.union, map(count_rows, FACT_TABLES))
