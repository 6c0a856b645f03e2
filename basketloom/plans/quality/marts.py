"""Data-quality checks for the marts: order-to-app reconciliation and the impact of business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum, exact_sums, safe_divide
from basketloom.plans.mart.lookups import mark_fraud
from basketloom.plans.mart.orders import attach_economics


def purchase_reconciliation(mart: DataFrame) -> DataFrame:
    """Classify each order ID by whether both the order system and the app report it, and in the same mart row."""
    ids_by_source = mart.selectExpr(
        "event_date",
        """explode(map('orders', order_arr, 'app', order_id_app_arr,
                       'both', array_intersect(order_arr, order_id_app_arr))) AS (side, ids)""",
    )
    exploded_ids = ids_by_source.selectExpr(
        "event_date", "side", "explode(ids) AS order_id"
    ).filter("order_id <> ''")
    orders = exploded_ids.groupBy("order_id").agg(
        F.expr("min(if(side = 'orders', event_date, NULL)) AS order_date"),
        F.expr("min(if(side = 'app', event_date, NULL)) AS app_date"),
        F.expr("bool_or(side = 'both') AS met"),
    )
    outcome = F.expr("""
        CASE WHEN met THEN 'matched' WHEN app_date IS NULL THEN 'not_in_app'
             WHEN order_date IS NULL THEN 'not_in_orders' ELSE 'other_row' END""")
    return orders.withColumn("outcome", outcome).drop("met")


def launch_scope_comparison(mart: DataFrame) -> DataFrame:
    """Count rows and users under each launch definition. Expects `build_mart` output with the per-user launch flag."""
    return (
        mart.groupBy("event_date", "service_name")
        .agg(
            F.expr("count(*) AS mart_rows"),
            F.expr("sum(group_launch_flg) AS group_launch_rows"),
            F.expr("sum(app_launch_flg) AS user_launch_rows"),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE group_launch_flg = 1) AS group_launch_users"
            ),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE app_launch_flg = 1) AS user_launch_users"
            ),
        )
        .withColumn(
            "changed_share",
            safe_divide("user_launch_rows - group_launch_rows", "mart_rows"),
        )
    )


def fraud_impact(
    orders: DataFrame, economics: DataFrame, fraud_users: DataFrame
) -> DataFrame:
    """Aggregate buyers, orders, revenue and promotion spend per day and service, overall and for fraud users."""
    return (
        mark_fraud(attach_economics(orders, economics), fraud_users)
        .groupBy("event_date", "service_name")
        .agg(
            F.expr("count(DISTINCT user_id) AS buyers"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            *exact_sums("money_paid", "dct_promo_amt"),
            F.expr("count(DISTINCT user_id) FILTER (WHERE is_fraud) AS fraud_buyers"),
            F.expr(
                "count(DISTINCT order_id) FILTER (WHERE is_fraud) AS fraud_order_count"
            ),
            exact_sum("if(is_fraud, money_paid, NULL)").alias("fraud_money_paid"),
            exact_sum("if(is_fraud, dct_promo_amt, NULL)").alias("fraud_dct_promo_amt"),
        )
        .withColumn(
            "fraud_promo_share", safe_divide("fraud_dct_promo_amt", "dct_promo_amt")
        )
    )
