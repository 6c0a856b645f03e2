"""Entry points for running mart jobs on a data folder. Tables are written to `target`, or else a scratch folder."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import Days, day_range, collect_distinct_days
from basketloom.plans.mart import (
    build,
    events,
    orders,
    refresh,
    registry,
    rollup,
    rules,
    visits,
)
from basketloom.plans.mart.grain import ACTIVITY_GRAIN
from basketloom.plans.mart.user_facts import UserLookups
from basketloom.plans.mart.view import ColumnGroup, mart_view, prune_sources
from basketloom.session import run_concurrently
from basketloom.sources.storage import create_scratch_folder
from basketloom.sources.tables import Tables

# Default dates: the order history range, the cutoff for the registry's initial load, and the backfill range.
FIRST_DAY = date(2023, 9, 1)
LAST_DAY = date(2025, 8, 19)
TODAY = date(2025, 8, 20)
REGISTRY_CUTOFF = date(2023, 9, 30)
BACKFILL_FIRST_DAY = date(2025, 7, 1)
BACKFILL_LAST_DAY = date(2025, 8, 13)


def valid_orders(spark: SparkSession, data: str) -> DataFrame:
    """Return uncancelled own-channel orders for known users, with service, delivery type and price."""
    return _read_valid_orders(spark, data).select(*orders.ORDER_COLUMNS)


def order_money(spark: SparkSession, data: str) -> DataFrame:
    """Return revenue, margin and discounts per user and day."""
    return orders.order_money(
        _read_valid_orders(spark, data), Tables(spark, data)["order_economics"]
    )


def tracked_events(spark: SparkSession, data: str) -> DataFrame:
    """Return funnel events for known users, with step, service and delivery type."""
    tracked = events.tracked_events(Tables(spark, data)["app_events"])
    return tracked.select(
        "event_id", *ACTIVITY_GRAIN, rules.step_name("step_no").alias("step")
    )


def funnel_activity(
    spark: SparkSession, data: str, online_only: bool = False
) -> DataFrame:
    """Return funnel flags, devices, loyalty cards and experiments per user, day, OS, service and delivery type."""
    tracked = events.tracked_events(Tables(spark, data)["app_events"], online_only)
    return events.funnel_activity(tracked).drop("app_version_ts")


def funnel_activity_online_only(spark: SparkSession, data: str) -> DataFrame:
    """Return funnel activity, excluding offline catalogue events."""
    return funnel_activity(spark, data, online_only=True)


def daily_mart(
    spark: SparkSession, data: str, target: str | None = None, days: Days = None
) -> DataFrame:
    """Write and return the daily per-user mart, excluding fraud users."""
    return _stored_mart(spark, data, target, days, "daily_mart", build.DAILY)


def daily_mart_user_launch(
    spark: SparkSession, data: str, target: str | None = None, days: Days = None
) -> DataFrame:
    """Write and return the daily mart with the launch flag computed per user and day."""
    return _stored_mart(
        spark, data, target, days, "daily_mart_user_launch", build.USER_LAUNCH
    )


def darkstore_mart(
    spark: SparkSession, data: str, target: str | None = None, days: Days = None
) -> DataFrame:
    """Write and return the mart for open darkstores, with activity per store."""
    return _stored_mart(spark, data, target, days, "darkstore_mart", build.DARKSTORE)


def darkstore_store_mart(spark: SparkSession, data: str) -> DataFrame:
    """Return the darkstore mart with each order attributed to its own store, so revenue is additive across stores."""
    variant = build.DARKSTORE_BY_STORE
    return mart_view(Tables(spark, data), ColumnGroup.ALL, variant).selectExpr(
        *variant.columns
    )


def registry_bootstrap(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    cutoff: date | None = REGISTRY_CUTOFF,
) -> DataFrame:
    """Write and return the first-order registry built from all orders up to the cutoff."""
    table = _open_mart_store(spark, target).registry
    registry.bootstrap(table, orders.schema_checked_orders(Tables(spark, data)), cutoff)
    return table.read()


def registry_increment(
    spark: SparkSession, data: str, cutoff: date = REGISTRY_CUTOFF
) -> DataFrame:
    """Return the registry after an initial load up to the cutoff and an incremental load of all later days."""
    table = _open_mart_store(spark).registry
    orders_df = orders.schema_checked_orders(Tables(spark, data))
    registry.bootstrap(table, orders_df, cutoff)
    registry.append_new_keys(
        table,
        orders_df,
        collect_distinct_days(
            orders_df.filter(F.col("event_date") > cutoff), "event_date"
        ),
    )
    return table.read()


def loaded_user_lookups(
    spark: SparkSession, data: str, days: Collection[date] | None = None
) -> DataFrame:
    """Return the registry and newcomers rows needed to load `days` (default: the last nightly refresh window)."""
    tables = Tables(spark, data)
    registry_table = _open_mart_store(spark).registry
    _, users = run_concurrently(
        spark,
        lambda: registry.bootstrap(
            registry_table, orders.schema_checked_orders(tables)
        ),
        lambda: build.users_of(
            tables,
            refresh.refresh_window(LAST_DAY, TODAY) if days is None else days,
            build.DAILY,
        ),
    )
    return UserLookups.restricted_to(
        users, registry_table.read(), tables["newcomers"]
    ).rows


def first_order_fallback(
    spark: SparkSession, data: str, cutoff: date = REGISTRY_CUTOFF
) -> DataFrame:
    """Return the source of each mart row's first order when the registry is only loaded up to the cutoff."""
    stale_registry = registry.first_orders(_read_valid_orders(spark, data), cutoff)
    return build.build_mart(
        prune_sources(Tables(spark, data), ColumnGroup.NEWCOMERS), stale_registry
    ).selectExpr(
        "event_date",
        *registry.REGISTRY_KEY,
        "os_name",
        "order_arr",
        "first_order_dt",
        "first_order_id_arr",
        "first_order_origin AS origin",
    )


def mart_backfill(
    spark: SparkSession,
    data: str,
    first_day: date = BACKFILL_FIRST_DAY,
    last_day: date = BACKFILL_LAST_DAY,
) -> DataFrame:
    """Return the daily mart after a full load and a backfill of the date range from the wide event log."""
    tables = Tables(spark, data)
    store = _open_mart_store(spark)
    refresh.rebuild_days(tables, store)
    refresh.backfill(tables, store, first_day, last_day)
    return store.daily_mart.read()


def day_load_counts(
    spark: SparkSession, data: str, days: Collection[date] | None = None
) -> DataFrame:
    """Return row counts per table and calendar day after a full load, to detect missing days."""
    store = _open_mart_store(spark)
    refresh.rebuild_days(Tables(spark, data), store)
    return store.load_counts(day_range(FIRST_DAY, LAST_DAY) if days is None else days)


def daily_event_rollup(
    spark: SparkSession, data: str, target: str | None = None, today: date = TODAY
) -> DataFrame:
    """Write and return the rollup of the last 30 days of raw events."""
    table = rollup.rollup_table(
        spark, target or create_scratch_folder(spark, "event-rollup")
    )
    rollup.refresh_rollup(
        table, Tables(spark, data).check("app_events")["app_events"], today
    )
    return table.read()


def user_day_history(spark: SparkSession, data: str) -> DataFrame:
    """Return the first-seen date and cumulative active days and order days for each user and day in the mart."""
    return visits.user_day_history(visits.visits_in_sources(Tables(spark, data)))


def _read_valid_orders(spark: SparkSession, data: str) -> DataFrame:
    return orders.valid_orders(Tables(spark, data)["order_facts"])


def _open_mart_store(
    spark: SparkSession, target: str | None = None
) -> refresh.MartStore:
    return refresh.MartStore.at(spark, target or create_scratch_folder(spark, "marts"))


def _stored_mart(
    spark: SparkSession,
    data: str,
    target: str | None,
    days: Days,
    name: str,
    variant: build.MartVariant,
) -> DataFrame:
    folder = target or create_scratch_folder(spark, "marts")
    mart = variant.table(spark, f"{folder}/{name}")
    refresh.load_mart(
        Tables(spark, data),
        _open_mart_store(spark, folder).registry,
        mart,
        variant,
        days,
    )
    return mart.read()
