"""Event transformations for the marts: filter tracked events and aggregate activity per user and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import (
    min_known_value,
    collect_sorted_set,
    latest_value,
    merge_sets,
)
from basketloom.functions.text import is_known
from basketloom.operators.skew import ListUnion
from basketloom.plans.mart import rules
from basketloom.plans.mart.grain import ACTIVITY_GRAIN, aggregate_to_grain

# Tracked event columns required by `funnel_activity`.
ACTIVITY_INPUT = (
    *ACTIVITY_GRAIN,
    *("step_no", "ts", "city", "appsflyer_id", "app_version_name"),
    *("appmetrica_device_id", "card_number", "ab", "order_id"),
)
ACTIVITY_SETS = (
    "appmetrica_device_id_arr",
    "loyalty_card_id_arr",
    "ab_arr",
    "order_id_app_arr",
)
ACTIVITY_SCHEMA = f"""
    event_date date, user_id string, os_name string, service_name string, delivery_type string, city string,
    appsflyer_id string, app_version_name string, appmetrica_device_id_arr array<decimal(20,0)>,
    loyalty_card_id_arr array<string>, ab_arr array<string>, order_id_app_arr array<string>,
    {", ".join(f"{flag} int" for flag in rules.FLAGS)}, app_version_ts timestamp_ntz"""

_EXPERIMENTS = ListUnion("ab")


def tracked_events(events: DataFrame, online_only: bool = False) -> DataFrame:
    """Return non-marketplace funnel events for known users, with `step_no` and mapped codes.

    Events without a service code are excluded. `online_only` also excludes offline catalogue events.
    """
    condition = is_known("user_id") & rules.is_tracked() & ~rules.is_marketplace()
    if online_only:
        condition &= ~rules.is_offline_catalogue()
    return events.filter(condition).withColumns(
        {
            "service_name": rules.event_service(),
            "delivery_type": rules.event_delivery_type(),
            "step_no": rules.event_step_no(),
        }
    )


def funnel_activity(
    tracked: DataFrame, grain: Sequence[str] = ACTIVITY_GRAIN
) -> DataFrame:
    """Aggregate tracked events to `grain`, collecting funnel flags, devices, loyalty cards and experiments.

    All aggregates are combined map-side before a single shuffle, so a hot account contributes only a few shuffled
    rows. `app_version_ts` records when the app version was seen and is required by `merge_activity`.
    """
    purchase_order_id = (
        f"if(step_no = {rules.STEP_NO_BY_EVENT[rules.PURCHASE_EVENT]}, order_id, NULL)"
    )
    aggregated_df = aggregate_to_grain(
        _EXPERIMENTS.cut(tracked),
        grain,
        min_known_value("city").alias("city"),
        min_known_value("appsflyer_id").alias("appsflyer_id"),
        latest_value("app_version_name", "ts", is_known("app_version_name")).alias(
            "version"
        ),
        collect_sorted_set("appmetrica_device_id").alias("appmetrica_device_id_arr"),
        collect_sorted_set("card_number").alias("loyalty_card_id_arr"),
        _EXPERIMENTS.result().alias("ab_arr"),
        collect_sorted_set(purchase_order_id).alias("order_id_app_arr"),
        rules.steps_bitmask().alias("steps"),
    )
    return _select_activity_columns(
        aggregated_df, grain, rules.flags_from_bitmask("steps")
    )


def merge_activity(parts: DataFrame) -> DataFrame:
    """Merge per-batch `funnel_activity` results. Equivalent to aggregating all events in a single batch."""
    merged_df = aggregate_to_grain(
        parts,
        ACTIVITY_GRAIN,
        F.expr("min(city) AS city"),
        F.expr("min(appsflyer_id) AS appsflyer_id"),
        latest_value(
            "app_version_name", "app_version_ts", is_known("app_version_name")
        ).alias("version"),
        *(merge_sets(column).alias(column) for column in ACTIVITY_SETS),
        *(F.expr(f"max({flag}) AS {flag}") for flag in rules.FLAGS),
    )
    return _select_activity_columns(merged_df, ACTIVITY_GRAIN, rules.FLAGS)


def _select_activity_columns(
    aggregated_df: DataFrame, grain: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    return aggregated_df.selectExpr(
        *grain,
        "city",
        "appsflyer_id",
        "version.value AS app_version_name",
        *ACTIVITY_SETS,
        *flags,
        "version.seen_at AS app_version_ts",
    )
