"""Visits: the daily mart aggregated to the funnel flags and `ordered` per day, user, service and delivery type.

The audience reports need only these columns. Visits have no array columns, so row size is the same for every user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.plans.mart import rules
from basketloom.plans.mart.events import tracked_events
from basketloom.plans.mart.lookups import exclude_fraud
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.registry import REGISTRY_KEY
from basketloom.sources.tables import Tables

VISIT_GRAIN = ("event_date", *REGISTRY_KEY)


def visits_in_mart(mart: DataFrame) -> DataFrame:
    """Aggregate a materialized daily mart to the visit grain."""
    flags = (F.expr(f"max({flag}) AS {flag}") for flag in rules.FLAGS)
    return mart.groupBy(*VISIT_GRAIN).agg(
        F.bool_or(rules.has_orders()).alias("ordered"), *flags
    )


def visits_in_sources(tables: Tables) -> DataFrame:
    """Compute visits directly from the source tables in one aggregation, without building the daily mart."""
    steps = tracked_events(tables["app_events"]).select(*VISIT_GRAIN, "step_no")
    orders = valid_orders(tables["order_facts"]).select(*VISIT_GRAIN, F.lit(None))
    visits = (
        steps.union(orders)
        .groupBy(*VISIT_GRAIN)
        .agg(
            F.expr("bool_or(step_no IS NULL) AS ordered"),
            rules.steps_bitmask().alias("steps"),
        )
    )
    non_fraud_visits = exclude_fraud(visits, tables["fraud_users"])
    return non_fraud_visits.selectExpr(
        *VISIT_GRAIN, "ordered", *rules.flags_from_bitmask("steps")
    )


def user_day_history(visits: DataFrame) -> DataFrame:
    """Return the first date and cumulative active and order days at each visit, per user, service and delivery type.

    Each window partition has one row per day, so its size is bounded by the date range for any user.
    """
    history_window = (
        Window.partitionBy(*REGISTRY_KEY)
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event_date = F.col("event_date")
    return visits.withColumn("active", rules.has_activity()).select(
        *VISIT_GRAIN,
        F.min(event_date).over(history_window).alias("reg_dt"),
        F.collect_list(F.when(F.col("active"), event_date))
        .over(history_window)
        .alias("active_days_arr"),
        F.collect_list(F.when(F.col("ordered"), event_date))
        .over(history_window)
        .alias("order_days_arr"),
    )
