"""Data-quality checks for the raw feeds: dropped rows, late-arriving data and cross-feed reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum, safe_divide
from basketloom.functions.text import is_known
from basketloom.operators.skew import build_skew_safe_lookup
from basketloom.plans.mart import rules
from basketloom.plans.mart.lookups import mark_fraud
from basketloom.plans.mart.orders import ORDER_KEY, normalize_economics
from basketloom.plans.mart.refresh import LOOKBACK_DAYS
from basketloom.session import run_concurrently
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS
from basketloom.sources.tables import Tables

KEPT = "kept"


def label_drop_reasons(tables: Tables, table_name: str) -> DataFrame:
    """Label each row of `order_facts` or `app_events` with the first `reason` the mart drops it, or 'kept'."""
    if table_name == "order_facts":
        checks = {
            "cancelled": rules.is_uncancelled(),
            "other_source": rules.is_own_source(),
            "unknown_user": is_known("user_id"),
        }
    else:
        checks = {
            "untracked": rules.is_tracked(),
            "unknown_user": is_known("user_id"),
            "no_service": F.col("service_name").isNotNull(),
            "market": ~rules.is_marketplace(),
        }
    reason = _first_failed_check({**checks, "fraud": ~F.col("is_fraud")})
    return mark_fraud(tables[table_name], tables["fraud_users"]).select(
        *tables[table_name].columns, reason.alias("reason")
    )


def validate_sources(tables: Tables, quarantine_path: str) -> DataFrame:
    """Validate the order and event schemas, write dropped rows under `quarantine_path`, and count rows by reason."""

    def validate(table_name: str) -> DataFrame:
        tables.check(table_name)
        labeled = label_drop_reasons(tables, table_name)
        labeled.filter(F.col("reason") != KEPT).write.mode("overwrite").parquet(
            f"{quarantine_path}/dropped_{table_name}"
        )
        return labeled.selectExpr(
            f"'{table_name}' AS source_table",
            f"{DATE_PARTITION_COLUMNS[table_name]} AS event_date",
            "reason",
        )

    orders, events = run_concurrently(
        tables.spark, lambda: validate("order_facts"), lambda: validate("app_events")
    )
    return (
        orders.union(events)
        .groupBy("source_table", "event_date", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def late_arrivals(tables: Tables, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Count each feed's rows by arrival lag in days, flagging lags within the nightly refresh's lookback window."""
    lags = (
        tables[table_name].selectExpr(
            f"'{table_name}' AS source_table",
            f"datediff(loaded_at, {DATE_PARTITION_COLUMNS[table_name]}) AS lag_days",
        )
        for table_name in ("order_facts", "order_economics", "app_events")
    )
    counts = (
        reduce(DataFrame.union, lags)
        .groupBy("source_table", "lag_days")
        .agg(F.count("*").alias("row_count"))
    )
    row_count_sum = F.sum("row_count")
    feed_window = Window.partitionBy("source_table")
    return counts.withColumns(
        {
            "cumulative_share": row_count_sum.over(feed_window.orderBy("lag_days"))
            / row_count_sum.over(feed_window),
            "within_lookback": F.col("lag_days") < lookback_days,
        }
    )


def missed_by_refresh(
    orders: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count the valid orders and tracked events that arrived after each day's last nightly refresh.

    These rows are missing from the stored marts until the day is backfilled. Days with no missed rows are omitted.
    """
    combined = orders.selectExpr(
        "event_date", "loaded_at", "true AS is_order", "order_price"
    ).union(events.selectExpr("event_date", "loaded_at", "false", "NULL"))
    return (
        combined.withColumn(
            "missed", F.datediff("loaded_at", "event_date") >= lookback_days
        )
        .groupBy("event_date")
        .agg(
            F.expr("count_if(missed AND is_order) AS missed_orders"),
            F.expr("count_if(missed AND NOT is_order) AS missed_events"),
            exact_sum("if(missed, order_price, NULL)").alias("missed_money"),
            safe_divide(
                "coalesce(sum(if(missed, order_price, NULL)), 0)", "sum(order_price)"
            ).alias("missed_money_share"),
        )
        .filter("missed_orders + missed_events > 0")
    )


def economics_coverage(orders: DataFrame, economics: DataFrame) -> DataFrame:
    """Count the valid orders per day whose economics records are unique, duplicated, misdated or missing."""
    daily_counts = normalize_economics(economics).groupBy(*ORDER_KEY).count()
    rows_by_day = F.expr(
        "map_from_entries(collect_list(struct(event_date, count))) AS rows_by_day"
    )
    return (
        orders.join(
            build_skew_safe_lookup(daily_counts, ["order_id"], rows_by_day),
            "order_id",
            "left",
        )
        .withColumn("same_day", F.try_element_at("rows_by_day", "event_date"))
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS order_rows"),
            F.expr("count_if(same_day = 1) AS single_rows"),
            F.expr("count_if(same_day > 1) AS repeated_rows"),
            F.expr(
                "count_if(same_day IS NULL AND rows_by_day IS NOT NULL) AS misdated_rows"
            ),
            F.expr("count_if(rows_by_day IS NULL) AS missing_rows"),
            exact_sum("order_price").alias("money_ordered"),
            exact_sum("order_price * (same_day - 1)").alias("money_overcounted"),
        )
    )


def event_feed_comparison(live_events: DataFrame, wide_events: DataFrame) -> DataFrame:
    """Count the events per day found in both feeds, in only one, or in both with mismatched service or delivery type.

    Uses a union and aggregation instead of a join, so duplicate events cannot cause fan-out.
    """
    comparison_cols = ("event_date", "event_id", "service_name", "delivery_type")
    combined = live_events.selectExpr(*comparison_cols, "1 AS live", "0 AS wide").union(
        wide_events.selectExpr(*comparison_cols, "0", "1")
    )
    row_counts = [F.sum("live").alias("live"), F.sum("wide").alias("wide")]
    variant_counts = combined.groupBy(*comparison_cols).agg(*row_counts)
    events = variant_counts.groupBy("event_date", "event_id").agg(
        F.expr("bool_or(live > 0 AND wide > 0) AS agreed"), *row_counts
    )
    return events.groupBy("event_date").agg(
        F.expr("sum(live) AS live_rows"),
        F.expr("sum(wide) AS wide_rows"),
        F.expr("count_if(live > 0 AND wide > 0) AS in_both"),
        F.expr("count_if(wide = 0) AS only_live"),
        F.expr("count_if(live = 0) AS only_wide"),
        F.expr("count_if(live > 0 AND wide > 0 AND NOT agreed) AS recoded"),
    )


def _first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or `KEPT` if all pass."""
    failures = (
        F.when(condition, None).otherwise(name) for name, condition in checks.items()
    )
    return F.coalesce(*failures, F.lit(KEPT))
