"""Incremental refresh of the registry and both marts from the landed tables, including late-arriving data.

The nightly refresh rebuilds a fixed window. This one reads the landed tables' change logs instead, so it rebuilds a day
of any age, but only if it has new rows or a first order was reattributed to an earlier day. A few late rows affect many
days, so within those it recomputes only the rows of users whose facts or lookups have changed, and reuses the rest.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.dates import Days, collect_distinct_days
from basketloom.operators.key_marks import KeyBitmap
from basketloom.plans.mart.lookups import open_darkstores
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.outdated import LookupChangeLog, StaleScope
from basketloom.plans.mart.refresh import MartStore, rebuild_days
from basketloom.plans.mart.registry import REGISTRY_KEY, compare_orders
from basketloom.session import run_concurrently
from basketloom.sources.day_log import DayLog
from basketloom.sources.landing import LandedTable
from basketloom.sources.storage import Folder
from basketloom.sources.tables import Tables

log = logging.getLogger(__name__)

FEEDS = ("order_facts", "order_economics", "app_events")


def refresh_arrivals(
    spark: SparkSession,
    data: str,
    landing_dir: str,
    target: str,
    full_history: bool = False,
) -> Days:
    """Rebuild the days in `target` made stale by loads since the last run, and return them.

    The first run builds all days and returns None. Afterwards the registry, and each day's activity and financial
    metrics, match a full rebuild. Rows of other days keep the first order they were built with. `full_history` updates
    those too, at the cost of scanning the marts' keys and rebuilding every day on which a new buyer had been active.

    Run it between loads. The next run recovers from an interrupted one. Activity comes from `app_events`, even for
    backfilled days, and a change to the lookups in `data` does not make any day stale.
    """
    tables = Tables(spark, data, landing_dir)
    store = MartStore.at(spark, target)
    refresh_log = DayLog(Folder(spark, f"{target}/_refreshes"))
    lookup_log = LookupChangeLog(spark, f"{target}/_refreshes/lookups")
    feeds = {name: LandedTable(spark, landing_dir, name) for name in FEEDS}
    end_offsets = {name: feed.changes.settled() for name, feed in feeds.items()}

    days = None
    if checkpoint := json.loads(refresh_log.remark() or "{}"):
        changed_days = {
            name: feed.changes.days(checkpoint[name], end_offsets[name])
            for name, feed in feeds.items()
        }
        # An interrupted run may already have reattributed first orders; only its log entry records their previous days.
        stale_days = refresh_log.unsettled_days().union(*changed_days.values())
        if order_days := changed_days["order_facts"]:
            tables.check("order_facts", days=order_days)
            new_orders = feeds["order_facts"].added_after(
                checkpoint["order_facts"], order_days
            )
            stale_days |= _reattributed_days(
                store, valid_orders(new_orders), full_history
            )
        days = sorted(stale_days)
        log.info("%d days are out of date", len(days))
        if not days:
            return days
    build_log = _DayBuildLog(tables, store, checkpoint.get("builds", {}))
    run_id = refresh_log.announce(days or ())

    def find_stale_scope() -> StaleScope | None:
        lookup_log.record(tables, store.registry.read(), run_id)
        if not (reusable_days := build_log.intact(days or ())):
            return None
        bitmaps = run_concurrently(
            spark,
            lambda: KeyBitmap.of(
                lookup_log.users_changed_after(min(reusable_days.values()))
            ),
            lambda: KeyBitmap.of(
                _user_days_with_arrivals(tables, feeds, checkpoint, set(reusable_days))
            ),
        )
        return StaleScope(set(reusable_days), *bitmaps)

    rebuild_days(tables, store, days, find_outdated=find_stale_scope)
    refresh_log.settle(
        json.dumps(end_offsets | {"builds": build_log.after(run_id, days)})
    )
    return days


class _DayBuildLog:
    """Tracks the run that last built each day, with a fingerprint of its output files and of the open darkstores.

    An interrupted run or another job leaves different files. Their contents are unknown, so their rows are not reused.
    """

    def __init__(self, tables: Tables, store: MartStore, builds: dict[str, dict]):
        self._marts = (store.daily_mart, store.darkstore_mart)
        self._noted = builds
        darkstores = open_darkstores(tables.check("stores")["stores"]).distinct()
        (self._darkstores,) = darkstores.selectExpr(
            "bit_xor(xxhash64(store_id))"
        ).first()

    def intact(self, days: Collection[date]) -> dict[date, int]:
        """Return the days whose fingerprint still matches, each mapped to the run that built it."""
        builds = {day: self._noted[str(day)] for day in days if str(day) in self._noted}
        return {
            day: build["run"]
            for day, build in builds.items()
            if build["stamp"] == self._stamp(day)
        }

    def after(self, run_id: int, days: Days) -> dict[str, dict]:
        """Return the build records to checkpoint once the run has built the given days."""
        built_days = {day for mart in self._marts for day in mart.stored(days)}
        return self._noted | {
            str(day): {"run": run_id, "stamp": self._stamp(day)}
            for day in sorted(built_days)
        }

    def _stamp(self, day: date) -> str:
        state = [self._darkstores, *(mart.file_names(day) for mart in self._marts)]
        return hashlib.blake2b(json.dumps(state).encode(), digest_size=16).hexdigest()


def _user_days_with_arrivals(
    tables: Tables, feeds: dict[str, LandedTable], checkpoint: dict, days: set[date]
) -> DataFrame:
    """Return the user and day of each event, order and order economics row in `days` added after `checkpoint`."""
    orders, economics, events = (
        feeds[name].added_after(checkpoint[name], days) for name in FEEDS
    )
    economics_keys = economics.selectExpr("order_id", "create_date AS created_dt")
    affected_orders = tables.scan_days("order_facts", days).join(
        economics_keys, economics_keys.columns, "left_semi"
    )
    buyers = orders.unionByName(affected_orders).select("user_id", "created_dt")
    return events.select("user_id", "event_date").union(buyers)


def _reattributed_days(
    store: MartStore, new_orders: DataFrame, full_history: bool
) -> set[date]:
    """Return days with a superseded first order, plus, with `full_history`, all that use a changed registry entry."""
    changes = compare_orders(store.registry, new_orders).filter(
        "change_kind <> 'unchanged'"
    )
    days = changes.selectExpr("stored_dt AS event_date")
    if full_history:
        for mart in (store.daily_mart, store.darkstore_mart):
            # Deduplicate to one row per key and day, so a high-volume account is not a hot key in the join.
            keys = mart.read().select(*REGISTRY_KEY, "event_date").distinct()
            days = days.union(keys.join(changes, REGISTRY_KEY).select("event_date"))
    return set(collect_distinct_days(days, "event_date"))
