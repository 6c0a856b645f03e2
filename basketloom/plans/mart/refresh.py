"""Load jobs for the registry and the marts: initial load, nightly refresh and backfill.

Loads are idempotent: the target days can be derived from the sources and the registry days outside the load range,
without the data being overwritten. To recover from a failure, rerun the same job. If any file for the target days is
truncated, is missing a column or has a type mismatch, `SchemaMismatchError` is raised before anything is written.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sums
from basketloom.functions.dates import Days, day_range
from basketloom.plans.mart.build import (
    BACKFILL,
    DAILY,
    DARKSTORE,
    MartVariant,
    build_mart,
    users_of,
)
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.outdated import StaleScope
from basketloom.plans.mart.registry import registry_table, restate
from basketloom.plans.mart.user_facts import UserLookups
from basketloom.session import run_concurrently
from basketloom.sources.day_table import DayTable
from basketloom.sources.tables import Tables

log = logging.getLogger(__name__)

LOOKBACK_DAYS = 6

# Called after the registry is updated to find the mart rows to recompute. Returns None to recompute all rows.
StaleScopeFinder = Callable[[], StaleScope | None]


@dataclass(frozen=True)
class MartStore:
    """The three tables maintained by the nightly job."""

    registry: DayTable
    daily_mart: DayTable
    darkstore_mart: DayTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> MartStore:
        return cls(
            registry_table(spark, f"{folder}/registry"),
            DAILY.table(spark, f"{folder}/daily_mart"),
            DARKSTORE.table(spark, f"{folder}/darkstore_mart"),
        )

    def load_counts(self, days: Collection[date]) -> DataFrame:
        """Return the row count and a `loaded` flag for each table and requested day."""
        counts = (
            table.count_days(days).selectExpr(
                f"'{name}' AS table_name", "*", "row_count > 0 AS loaded"
            )
            for name, table in vars(self).items()
        )
        return reduce(DataFrame.union, counts)

    def day_totals(self) -> DataFrame:
        """Return row count, order id count and revenue per table and stored day, for reconciling two loads."""

        def select_measures(name: str, table: DayTable) -> DataFrame:
            orders_col, revenue_expr = (
                ("first_order_id_arr", "0")
                if name == "registry"
                else ("order_arr", "money_paid")
            )
            return table.read().selectExpr(
                f"'{name}' AS table_name",
                f"{table.day} AS stored_day",
                f"size({orders_col}) AS orders",
                f"{revenue_expr} AS money_paid",
            )

        measures = reduce(
            DataFrame.union,
            (select_measures(name, table) for name, table in vars(self).items()),
        )
        return measures.groupBy("table_name", "stored_day").agg(
            F.count("*").alias("row_count"),
            F.sum("orders").alias("order_refs"),
            *exact_sums("money_paid"),
        )


def load_mart(
    tables: Tables,
    registry: DayTable,
    mart: DayTable,
    variant: MartVariant = DAILY,
    days: Days = None,
) -> None:
    """Overwrite the given days in the registry and then in a single mart."""
    _load(tables, registry, [(mart, variant)], days)


def rebuild_days(
    tables: Tables,
    store: MartStore,
    days: Days = None,
    variant: MartVariant = DAILY,
    find_outdated: StaleScopeFinder | None = None,
) -> None:
    """Overwrite the given days in the registry and then in both marts, each in one pass over the whole range.

    If `find_outdated` is given, only the mart rows it reports as stale are recomputed; the rest are reused.
    """
    if days is not None:
        for table_name, day, row_count, _ in sorted(store.load_counts(days).collect()):
            log.info(
                "%s holds %d rows of %s before the load", table_name, row_count, day
            )
    _load(
        tables,
        store.registry,
        [(store.daily_mart, variant), (store.darkstore_mart, DARKSTORE)],
        days,
        find_outdated,
    )


def refresh_window(
    run_day: date, today: date, lookback: int = LOOKBACK_DAYS
) -> list[date]:
    """Return the `lookback` days ending on `run_day`, or only `run_day` if it is earlier than yesterday."""
    num_days = lookback if (today - run_day).days <= 1 else 1
    return day_range(run_day - timedelta(days=num_days - 1), run_day)


def nightly_refresh(
    tables: Tables,
    store: MartStore,
    run_day: date,
    today: date,
    lookback: int = LOOKBACK_DAYS,
) -> None:
    """Rebuild the days in `refresh_window` to pick up late-arriving data."""
    rebuild_days(tables, store, refresh_window(run_day, today, lookback))


def backfill(tables: Tables, store: MartStore, first_day: date, last_day: date) -> None:
    """Rebuild a historical date range, reading the daily mart's activity from the wide event log."""
    rebuild_days(tables, store, day_range(first_day, last_day), BACKFILL)


def _load(
    tables: Tables,
    registry: DayTable,
    marts: list[tuple[DayTable, MartVariant]],
    days: Days,
    find_outdated: StaleScopeFinder | None = None,
) -> None:
    """Validate the source schemas, then overwrite the given days in the registry and the marts.

    An empty registry is built from the full order history; otherwise every buyer on `days` would count as new.
    """
    variants = [variant for _, variant in marts]
    tables.check(*(name for variant in variants for name in variant.sources), days=days)
    registry_days = days if registry.stored_days() else None
    if registry_days is not days:
        tables.check("order_facts")

    def update_registry() -> None:
        restate(
            registry,
            valid_orders(tables.scan_days("order_facts", registry_days)),
            registry_days,
        )

    sources, stale_scope = tables, None
    if find_outdated:
        update_registry()
        if stale_scope := find_outdated():
            sources = stale_scope.sources(tables, days, *variants)
        users = users_of(sources, days, *variants)
    else:
        _, users = run_concurrently(
            tables.spark, update_registry, partial(users_of, tables, days, *variants)
        )
    registry_df = registry.read()
    if users is not None:
        lookups = UserLookups.restricted_to(users, registry_df, tables["newcomers"])
        sources, registry_df = (
            sources.replacing(newcomers=lookups.newcomers),
            lookups.registry,
        )

    def rebuild_mart(mart: DayTable, variant: MartVariant) -> None:
        mart_df = build_mart(sources, registry_df, variant, days)
        if stale_scope:
            mart_df = mart_df.select(*mart.columns).union(stale_scope.kept_rows(mart))
        mart.replace_days(mart_df, days)

    run_concurrently(tables.spark, *(partial(rebuild_mart, *mart) for mart in marts))
