"""Incrementally maintain tables that join several streams: orders with their economics, and the daily mart.

A stream-stream join would have to keep every row in the state store indefinitely. Since all of these joins include
the day and a key, each stream is persisted in a `BucketedTable` instead, and each micro-batch recomputes only the
output partitions that it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import MONEY_TYPE
from basketloom.functions.dates import collect_distinct_days
from basketloom.plans.mart import build
from basketloom.plans.mart.events import (
    ACTIVITY_INPUT,
    funnel_activity,
    merge_activity,
    tracked_events,
)
from basketloom.plans.mart.grain import ACTIVITY_GRAIN
from basketloom.plans.mart.orders import (
    MONEY_INPUT,
    ORDER_KEY,
    normalize_economics,
    order_money,
    valid_orders,
)
from basketloom.plans.mart.registry import REGISTRY_KEY, registry_table
from basketloom.plans.mart.user_facts import attach_user_facts, user_facts
from basketloom.session import run_concurrently
from basketloom.sources.bucketed_table import (
    BUCKET_BYTES,
    BucketedTable,
    BucketPartition,
)
from basketloom.sources.day_table import DayTable
from basketloom.sources.key_index import KeyIndex
from basketloom.sources.storage import stage
from basketloom.sources.tables import Tables
from basketloom.streaming.batches import (
    BatchHandler,
    select_feed_rows,
    union_streams,
    run_available,
)
from basketloom.streaming.live_registry import LiveRegistry

KEY_DAYS_SCHEMA = (
    "user_id string, service_name string, delivery_type string, event_date date"
)
PAIRS_SCHEMA = f"""
    order_id string, event_date date, user_id string, service_name string, order_price {MONEY_TYPE},
    has_economics boolean, margin_paid {MONEY_TYPE}, net_revenue {MONEY_TYPE}, cm2_amt {MONEY_TYPE}, coupon_name string"""
_VISIT_KEYS = ["user_id", "event_date"]


@dataclass(frozen=True)
class Feed:
    """A stream with an `event_date`, its bucketing `key`, and the transform applied to each batch before storing it."""

    stream: DataFrame
    key: str
    summarise: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def kept_schema(self) -> str:
        return ", ".join(
            f"{column} {dtype}" for column, dtype in self.summarise(self.stream).dtypes
        )


class FeedState:
    """Stores the full history of several streams, with one append-only table per stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: Mapping[str, Feed],
        bucket_bytes: int,
    ):
        def create_state_table(name: str, feed: Feed) -> BucketedTable:
            day_table = DayTable(
                spark,
                f"{folder}/{name}",
                f"{feed.kept_schema}, batch string",
                "event_date",
            )
            return BucketedTable.like(day_table, feed.key, bucket_bytes)

        self._feeds = feeds
        self._tables = {
            name: create_state_table(name, feed) for name, feed in feeds.items()
        }

    def follow(self, checkpoint: str, handler: BatchHandler) -> None:
        """Stage each new micro-batch of the combined feeds as a scratch table and pass it to `handler`.

        Each feed is selected separately, and staging to files lets a step read only its feed and columns, in splits of
        bounded size. A cached batch would be fully scanned every time, in blocks many times the size of its files.
        """

        def stage_and_handle(batch: DataFrame, name: str) -> None:
            handler(stage(batch, "batch").rows, name)

        run_available(
            union_streams({name: feed.stream for name, feed in self._feeds.items()}),
            checkpoint,
            stage_and_handle,
        )

    def absorb(self, batch: DataFrame, batch_name: str) -> list[date]:
        """Append a micro-batch from `follow` to the state tables and return the affected days."""
        days = collect_distinct_days(batch, "event_date")

        def append_feed(name: str) -> None:
            table = self._tables[name]
            feed_df = select_feed_rows(batch, name)
            table.recover()
            partitions = table.partitions_of(feed_df, days)
            table.append_batch(
                self._feeds[name].summarise(feed_df), partitions, batch_name
            )
            table.tidy(partitions)

        run_concurrently(
            batch.sparkSession, *(partial(append_feed, name) for name in self._feeds)
        )
        return days

    def read(self, name: str, cells: Collection[BucketPartition]) -> DataFrame:
        """Read a feed's rows in the given partitions, which may come from any table bucketed by the feed's key."""
        return self._tables[name].read_within(cells)

    def read_days(self, name: str, days: Collection[date]) -> DataFrame:
        return self.read(name, [BucketPartition(day, 1) for day in days])


class OrderEconomicsStream:
    """Maintains `table` as the left join of valid orders with economics on order id and day."""

    def __init__(
        self,
        orders: DataFrame,
        economics: DataFrame,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        spark = orders.sparkSession
        orders_stream = valid_orders(orders).select(
            *ORDER_KEY, "user_id", "service_name", "order_price"
        )
        economics_stream = normalize_economics(economics).select(
            *ORDER_KEY, "margin_paid", "net_revenue", "cm2_amt", "coupon_name"
        )
        feeds = {
            "orders": Feed(orders_stream, "order_id"),
            "economics": Feed(economics_stream, "order_id"),
        }
        day_table = DayTable(
            spark,
            f"{folder}/order_economics",
            PAIRS_SCHEMA,
            "event_date",
            ("order_id",),
        )
        self.table = BucketedTable.like(day_table, "order_id", bucket_bytes)
        self._state = FeedState(
            spark, f"{folder}/state/order_economics", feeds, bucket_bytes
        )
        self._checkpoint = f"{folder}/checkpoints/order_economics"

    def run(self) -> None:
        self._state.follow(self._checkpoint, self.apply)

    def apply(self, batch: DataFrame, name: str) -> None:
        self.table.recover()
        days = self._state.absorb(batch, name)
        partitions = self.table.partitions_of(
            _union_feed_columns(batch, ["orders", "economics"], ORDER_KEY), days
        )
        economics = self._state.read("economics", partitions).withColumn(
            "has_economics", F.lit(True)
        )
        joined_df = self._state.read("orders", partitions).join(
            economics, ORDER_KEY, "left"
        )
        self.table.replace(joined_df.fillna({"has_economics": False}), partitions)


class DailyMartStream:
    """Maintains `table` as the daily mart of all rows so far. `lookups` provides newcomers and fraud users."""

    def __init__(
        self,
        orders: DataFrame,
        economics: DataFrame,
        events: DataFrame,
        lookups: Tables,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        spark = orders.sparkSession
        feeds = {
            "orders": Feed(valid_orders(orders).select(*MONEY_INPUT), "user_id"),
            "economics": Feed(
                normalize_economics(economics).drop("loaded_at"), "order_id"
            ),
            "activity": Feed(
                tracked_events(events).select(*ACTIVITY_INPUT),
                "user_id",
                funnel_activity,
            ),
        }
        self.table = BucketedTable.like(
            build.DAILY.table(spark, f"{folder}/daily_mart"), "user_id", bucket_bytes
        )
        self.registry = LiveRegistry(
            registry_table(spark, f"{folder}/registry"), bucket_bytes
        )
        self._key_days = KeyIndex(
            spark, f"{folder}/state/key_days", KEY_DAYS_SCHEMA, "user_id"
        )
        self._state = FeedState(
            spark, f"{folder}/state/daily_mart", feeds, bucket_bytes
        )
        self._lookups = lookups.check("fraud_users", "newcomers")
        self._checkpoint = f"{folder}/checkpoints/daily_mart"

    def run(self) -> None:
        self._state.follow(self._checkpoint, self.apply)

    def apply(self, batch: DataFrame, name: str) -> None:
        self.table.recover()
        days, stale_key_days = run_concurrently(
            batch.sparkSession,
            lambda: self._state.absorb(batch, name),
            lambda: self._register(batch, name),
        )
        # Economics rows have no user id, so find their affected partitions through the matching orders.
        matched_orders = self._state.read_days("orders", days).join(
            select_feed_rows(batch, "economics"), ORDER_KEY, "left_semi"
        )
        visits = _union_feed_columns(batch, ["orders", "activity"], _VISIT_KEYS)
        visits = visits.union(matched_orders.select(*_VISIT_KEYS)).union(
            stale_key_days.select(*_VISIT_KEYS)
        )
        partitions = self.table.partitions_of(
            visits, {*days, *collect_distinct_days(stale_key_days, "event_date")}
        )

        orders = self._state.read("orders", partitions)
        activity = self._state.read("activity", partitions)
        financials = order_money(
            orders,
            self._state.read_days(
                "economics", {partition.day for partition in partitions}
            ),
        )
        mart_df = build.merge_activity_money(
            merge_activity(activity), financials, list(ACTIVITY_GRAIN)
        )
        users = stage(
            orders.select("user_id").union(activity.select("user_id")).distinct(),
            "users",
        ).rows
        lookup_tables = self._lookups["newcomers"], self._lookups["fraud_users"]
        facts = user_facts(
            self.registry.entries(users), *lookup_tables, only_users=users
        )
        self.table.replace(attach_user_facts(mart_df, facts), partitions)

    def _register(self, batch: DataFrame, name: str) -> DataFrame:
        """Upsert the orders into the registry and return all mart days for keys with a first order in this batch.

        The days come from a key-to-days index, which returns the same result when a failed batch is retried.
        """
        batch_key_days = _union_feed_columns(
            batch, ["orders", "activity"], [*REGISTRY_KEY, "event_date"]
        ).distinct()
        entries, _ = run_concurrently(
            batch.sparkSession,
            lambda: self.registry.merge(select_feed_rows(batch, "orders"), name),
            lambda: self._key_days.add(batch_key_days),
        )
        return self._key_days.look_up(entries.select(*REGISTRY_KEY))


def _union_feed_columns(
    batch: DataFrame, feeds: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (select_feed_rows(batch, feed).select(*columns) for feed in feeds),
    )
