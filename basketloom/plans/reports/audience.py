"""Audience reports: funnel conversion, active users, retention and adoption.

The reports take visits (see `plans.mart.visits`) or valid orders. Each uses one row per user and period, so
highly active accounts carry the same weight as any other.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import safe_divide
from basketloom.functions.dates import week_start
from basketloom.operators.rolling import TrailingCount, rolling_distinct
from basketloom.plans.mart.registry import REGISTRY_KEY
from basketloom.plans.mart.rules import FLAGS, ORDER_SERVICES, has_activity, step_name

ALL_SERVICES = "all"
SEGMENT = ("event_date", "service_name", "delivery_type")


def funnel_conversion(visits: DataFrame) -> DataFrame:
    """Count the users who reached each funnel step and those who also ordered, per day, service and delivery type."""
    step_structs = ", ".join(
        f"struct({step_no} AS step_no, sum({flag}) AS step_users, count_if(ordered AND {flag} = 1) AS step_buyers)"
        for step_no, flag in enumerate(FLAGS, 1)
    )
    segments = visits.filter(has_activity()).groupBy(*SEGMENT)
    totals = segments.agg(
        F.count("*").alias("active_users"), F.expr(f"array({step_structs}) AS steps")
    )
    return totals.selectExpr(*SEGMENT, "active_users", "inline(steps)").select(
        *SEGMENT,
        "step_no",
        step_name("step_no").alias("step"),
        "active_users",
        "step_users",
        "step_buyers",
        safe_divide("step_users", "active_users").alias("reach"),
        safe_divide("step_buyers", "step_users").alias("conversion"),
    )


def active_users(visits: DataFrame) -> DataFrame:
    """Compute exact rolling distinct counts of users (1, 7 and 30 days) and buyers (30 days), per service and overall."""
    with_rollup = visits.withColumn(
        "service_name", F.explode(F.array("service_name", F.lit(ALL_SERVICES)))
    )
    metrics = [
        TrailingCount("users_1d", 1),
        TrailingCount("users_7d", 7),
        TrailingCount("users_30d", 30),
        TrailingCount("buyers_30d", 30, only="ordered"),
    ]
    totals = rolling_distinct(
        with_rollup, "service_name", "user_id", "event_date", metrics
    )
    return totals.withColumn("stickiness", safe_divide("users_1d", "users_30d"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly buyer retention by service, delivery type and first-order cohort week."""
    buyers = orders.groupBy(*REGISTRY_KEY).agg(
        F.collect_set(week_start("event_date")).alias("weeks")
    )
    cohort_cols = ["service_name", "delivery_type", "cohort_week"]
    retained = (
        buyers.selectExpr(
            "*", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            *cohort_cols, F.expr("int(datediff(week, cohort_week) / 7) AS week_offset")
        )
        .agg(F.count("*").alias("retained_users"))
    )
    # Every cohort member orders in week 0, so the maximum count is the cohort size.
    with_cohort_size = retained.withColumn(
        "cohort_size", F.max("retained_users").over(Window.partitionBy(*cohort_cols))
    )
    retention = safe_divide("retained_users", "cohort_size").alias("retention")
    return with_cohort_size.select(
        *cohort_cols, "week_offset", "cohort_size", "retained_users", retention
    )


def service_adoption(orders: DataFrame) -> DataFrame:
    """Count the buyers of each service who first ordered from another on a later day, with the median days to adoption.

    The service list is fixed, so first-order dates are pivoted to one row per user to avoid a self-join.
    """
    first_order_cols = {
        service: f"start{index}" for index, service in enumerate(ORDER_SERVICES)
    }
    first_order_dates = orders.groupBy("user_id").agg(
        *(
            F.expr(f"min(if(service_name = '{service}', event_date, NULL)) AS {column}")
            for service, column in first_order_cols.items()
        )
    )
    transition_structs = ", ".join(
        f"""struct('{from_service}' AS from_service, '{to_service}' AS to_service, {first_order_cols[from_service]} AS started,
                   nullif(greatest(datediff({first_order_cols[to_service]}, {first_order_cols[from_service]}), 0), 0) AS wait)"""
        for from_service, to_service in permutations(ORDER_SERVICES, 2)
    )
    return (
        first_order_dates.selectExpr(f"inline(array({transition_structs}))")
        .filter("started IS NOT NULL")
        .groupBy("from_service", "to_service")
        .agg(
            F.count("wait").alias("adopters"),
            F.count("*").alias("from_users"),
            safe_divide("count(wait)", "count(*)").alias("adoption"),
            # Spark's exact median stores a count per distinct value, and the date range bounds the cardinality of `wait`.
            F.median("wait").alias("median_days"),
        )
        .filter("adopters > 0")
    )
