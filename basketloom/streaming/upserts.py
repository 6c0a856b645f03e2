"""Upsert a single stream into a table: funnel activity, the event rollup or the first-order registry.

Each micro-batch is aggregated with the same function that the batch job uses, and only the affected user buckets
and days are rewritten.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.mart import registry, rollup
from basketloom.plans.mart.events import (
    ACTIVITY_INPUT,
    ACTIVITY_SCHEMA,
    funnel_activity,
    merge_activity,
    tracked_events,
)
from basketloom.plans.mart.orders import valid_orders
from basketloom.sources.bucketed_table import BUCKET_BYTES, resolve_bucketed_table
from basketloom.sources.day_table import DayTable
from basketloom.streaming.batches import merge_batch, run_available
from basketloom.streaming.live_registry import LiveRegistry


def activity_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, ACTIVITY_SCHEMA, "event_date", registry.SORT_ORDER)


def upsert_funnel_activity(
    events: DataFrame,
    table: DayTable,
    checkpoint: str,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Upsert a stream of raw events into an `activity_table`."""
    tracked_stream = tracked_events(events).select(*ACTIVITY_INPUT)
    target_table = resolve_bucketed_table(table, "user_id", bucket_bytes)
    run_available(
        tracked_stream,
        checkpoint,
        partial(merge_batch, target_table, funnel_activity, merge_activity),
    )


def upsert_event_rollup(
    events: DataFrame,
    table: DayTable,
    checkpoint: str,
    today: date,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Upsert a stream of raw events into a `rollup_table`, then drop expired days."""
    recent_stream = rollup.recent_events(events, today).select(
        *rollup.ROLLUP_GRAIN, "event_name"
    )
    target_table = resolve_bucketed_table(table, "user_id", bucket_bytes)
    run_available(
        recent_stream,
        checkpoint,
        partial(merge_batch, target_table, rollup.event_rollup, rollup.merge_rollups),
    )
    rollup.expire_days(target_table, today)


def upsert_registry(
    orders: DataFrame,
    table: DayTable,
    checkpoint: str,
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Upsert a stream of raw orders into a `registry_table`. Days may arrive out of order."""
    orders_stream = valid_orders(orders).select(
        *registry.REGISTRY_KEY, "event_date", "order_id"
    )
    run_available(orders_stream, checkpoint, LiveRegistry(table, bucket_bytes).merge)
