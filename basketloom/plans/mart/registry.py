"""The first-order registry: the first order date and its order ids per user, service and delivery type.

All `orders` arguments must be valid orders. Fraud users are not excluded from the registry.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.aggregates import collect_sorted_set
from basketloom.functions.dates import Days, date_filter
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.sources.day_table import DayTable
from basketloom.sources.partitioned_table import PartitionedTable
from basketloom.sources.storage import stage

REGISTRY_KEY = ["user_id", "service_name", "delivery_type"]
REGISTRY_SCHEMA = """
    user_id string, service_name string, delivery_type string, first_order_dt date,
    first_order_id_arr array<string>"""
SORT_ORDER = ("service_name", "delivery_type", "user_id")


def registry_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, REGISTRY_SCHEMA, "first_order_dt", SORT_ORDER)


def first_orders(orders: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return each key's earliest order date up to the cutoff, with all order ids from that date.

    The date is computed first to avoid collecting a hot account's order ids from other dates.
    """
    if cutoff is not None:
        orders = orders.filter(F.col("event_date") <= cutoff)
    candidates = orders.selectExpr(
        *REGISTRY_KEY, "event_date AS first_order_dt", "order_id"
    )
    min_order_date = F.expr("min(first_order_dt) AS first_order_dt")
    first_order_dates = build_skew_safe_lookup(candidates, REGISTRY_KEY, min_order_date)
    return (
        candidates.join(
            first_order_dates, [*REGISTRY_KEY, "first_order_dt"], "left_semi"
        )
        .groupBy(*REGISTRY_KEY)
        .agg(min_order_date, collect_sorted_set("order_id").alias("first_order_id_arr"))
    )


def filter_unregistered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows whose (user, service, delivery type) key is not in the registry."""
    return df.join(registry, REGISTRY_KEY, "left_anti")


def bootstrap(table: DayTable, orders: DataFrame, cutoff: date | None = None) -> None:
    """Rebuild the entire registry from all orders up to and including the cutoff."""
    table.replace_days(first_orders(orders, cutoff))


def append_new_keys(table: DayTable, orders: DataFrame, days: Days) -> None:
    """Append the keys that have orders on the given days and are not yet in the registry.

    A single pass is equivalent to loading the days in chronological order. The load is append-only, so an
    interrupted or repeated run cannot lose or modify existing rows.
    """
    table.recover()
    table.append(
        filter_unregistered(
            first_orders(orders.filter(date_filter("event_date", days))), table.read()
        )
    )


def restate(table: DayTable, orders: DataFrame, days: Days) -> None:
    """Rebuild the given days. Keys registered under any other day, even a later one, are left unchanged."""
    table.recover()
    other_days = set() if days is None else set(table.stored_days()).difference(days)
    candidates = first_orders(orders.filter(date_filter("event_date", days)))
    table.replace_days(filter_unregistered(candidates, table.read(other_days)), days)


def merge_orders(
    table: PartitionedTable,
    orders: DataFrame,
    revision: str = "repair",
    lookup_entries: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert orders from any date into the registry, rewriting only the affected partitions.

    Returns the registry rows that contain any of these orders after the merge, with `change_kind` set to 'inserted',
    'moved', 'extended' or 'unchanged'. Pass `lookup_entries` to fetch existing rows by key without a full table scan.
    """
    merged_df = compare_orders(table, orders, lookup_entries)
    changes = merged_df.filter("change_kind <> 'unchanged'")
    affected_dates = F.explode(F.array("first_order_dt", "stored_dt"))
    affected_partitions = table.partitions_of(
        changes.withColumn("first_order_dt", affected_dates)
    )
    unchanged_df = filter_unregistered(table.read(affected_partitions), changes)
    table.revise(
        unchanged_df.unionByName(changes.select(*table.columns)),
        affected_partitions,
        revision,
    )
    table.tidy(affected_partitions)
    return merged_df.drop("stored_dt")


def compare_orders(
    table: PartitionedTable,
    orders: DataFrame,
    lookup_entries: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the result of `merge_orders` without applying the merge, with each key's existing date as `stored_dt`."""
    table.recover()
    incoming_df = stage(first_orders(orders), "arrived-orders").rows
    keys = incoming_df.select(*REGISTRY_KEY)
    # Staging gives Spark the size of the incoming keys, so it can broadcast a small set and avoid shuffling the registry.
    existing_df = (
        lookup_entries(keys)
        if lookup_entries
        else table.read().join(keys, REGISTRY_KEY, "left_semi")
    )
    return stage(_compare_entries(existing_df, incoming_df), "registry-changes").rows


def with_change_type(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the `change_kind` from `merge_orders` to every registry row, defaulting to 'unchanged'."""
    change_types = changes.select(*REGISTRY_KEY, "change_kind")
    return registry.join(change_types, REGISTRY_KEY, "left").fillna(
        {"change_kind": "unchanged"}
    )


def _compare_entries(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    prior_df = existing_df.selectExpr(
        *REGISTRY_KEY, "first_order_dt AS stored_dt", "first_order_id_arr AS stored_ids"
    )
    candidates = incoming_df.join(prior_df, REGISTRY_KEY, "left").filter(
        "stored_dt IS NULL OR first_order_dt <= stored_dt"
    )
    return candidates.selectExpr(
        *REGISTRY_KEY,
        "first_order_dt",
        """if(first_order_dt = stored_dt, sort_array(array_union(stored_ids, first_order_id_arr)),
              first_order_id_arr) AS first_order_id_arr""",
        """CASE WHEN stored_dt IS NULL THEN 'inserted'
                WHEN first_order_dt < stored_dt THEN 'moved'
                WHEN size(array_except(first_order_id_arr, stored_ids)) > 0 THEN 'extended'
                ELSE 'unchanged' END AS change_kind""",
        "stored_dt",
    )
