"""Revenue and cost reports: buyer types, unit economics, coupons, experiments and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum, exact_sums, safe_divide
from basketloom.functions.dates import week_start
from basketloom.plans.mart.orders import attach_economics
from basketloom.plans.mart.registry import REGISTRY_KEY
from basketloom.plans.mart.rules import has_activity, has_orders


def new_buyer_revenue(mart: DataFrame) -> DataFrame:
    """Aggregate daily buyers, orders and amounts by buyer type: new overall, new to the service, or returning."""
    amount_cols = ("money_paid", "margin_paid", "dct_promo_amt")
    buyer_type = F.expr("""
        CASE event_date WHEN min_date_overall THEN 'new_overall' WHEN first_order_dt THEN 'new_to_service'
             ELSE 'returning' END AS buyer_type""")
    return (
        _explode_orders(mart.filter(has_orders()), amount_cols)
        .groupBy("event_date", "service_name", "delivery_type", buyer_type)
        .agg(
            F.count_distinct("user_id").alias("buyer_count"),
            F.count_distinct("order_id").alias("order_count"),
            *exact_sums(*amount_cols),
        )
    )


def unit_economics(orders: DataFrame, economics: DataFrame) -> DataFrame:
    """Aggregate monthly buyers, orders and amounts by service and city, with subtotals per service and per month."""
    month = F.col("month_start")
    service = F.col("service_name")
    city = F.col("city")
    totals = (
        attach_economics(orders, economics)
        .withColumn("month_start", F.trunc("event_date", "month"))
        .groupingSets(
            [[month, service, city], [month, service], [month]], month, service, city
        )
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'service' ELSE 'month' END AS grain"
            ),
            F.count_distinct("user_id").alias("buyer_count"),
            F.count_distinct("order_id").alias("order_count"),
            *exact_sums(
                "money_paid", "net_revenue", "margin_paid", "cm2_amt", "dct_amt"
            ),
        )
    )
    return totals.select(
        "grain",
        *totals.drop("grain").columns,
        safe_divide("money_paid", "order_count").alias("average_order"),
        safe_divide("margin_paid", "net_revenue").alias("margin_rate"),
    )


def coupon_performance(
    orders: DataFrame, economics: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute each coupon's cost and first-order count. An order contributes to the sums once per economics row."""
    first_order_ids = registry.selectExpr(
        *REGISTRY_KEY, "explode(first_order_id_arr) AS order_id", "true AS is_first"
    )
    return (
        attach_economics(orders, economics)
        .filter("coupon_name <> ''")
        .join(first_order_ids, [*REGISTRY_KEY, "order_id"], "left")
        .groupBy("coupon_name")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.expr(
                "count(DISTINCT order_id) FILTER (WHERE is_first) AS first_order_count"
            ),
            *exact_sums("money_paid", "dct_promo_amt", "cm2_amt"),
        )
        .withColumn(
            "promo_per_first_order", safe_divide("dct_promo_amt", "first_order_count")
        )
    )


def experiment_metrics(mart: DataFrame) -> DataFrame:
    """Compute each experiment's conversion and revenue per exposed user, from the first exposure date onwards.

    A single pass over the mart builds a per-user timeline with one row per experiment and one per day with orders.
    Post-exposure revenue is the cumulative sum over that timeline in descending date order.
    """
    exposures_and_orders = mart.selectExpr(
        "user_id",
        "event_date",
        "money_paid",
        "explode(concat(array_remove(ab_arr, ''), if(size(order_arr) > 0, array(NULL), array()))) AS experiment_id",
    )
    timeline = exposures_and_orders.groupBy(
        "user_id",
        "experiment_id",
        F.expr("if(experiment_id IS NULL, event_date, NULL)"),
    ).agg(
        F.expr("min(event_date) AS day"),
        F.expr("sum(money_paid) FILTER (WHERE experiment_id IS NULL) AS spent"),
    )
    post_exposure_window = Window.partitionBy("user_id").orderBy(F.desc("day"))
    return (
        timeline.withColumn("revenue", F.sum("spent").over(post_exposure_window))
        .filter("experiment_id IS NOT NULL")
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("user_count"),
            F.count("revenue").alias("buyer_count"),
            exact_sum("revenue").alias("money_paid"),
            safe_divide("count(revenue)", "count(*)").alias("conversion"),
            safe_divide("coalesce(sum(revenue), 0)", "count(*)").alias("mean_revenue"),
            F.expr("stddev_samp(coalesce(revenue, 0)) AS stddev_revenue"),
        )
    )


def darkstore_scorecard(store_mart: DataFrame) -> DataFrame:
    """Aggregate weekly visitors, cart users, buyers and amounts per darkstore, and rank the stores by revenue."""
    amount_cols = ("money_paid", "margin_paid")
    store_activity = store_mart.withColumns(
        {"week_start": week_start("event_date"), "active": has_activity()}
    )
    stores = (
        _explode_orders(store_activity, amount_cols)
        .groupBy("week_start", "store_id")
        .agg(
            F.expr("count(DISTINCT user_id) FILTER (WHERE active) AS visitors"),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE cart_visit_flg = 1) AS cart_users"
            ),
            F.expr(
                "count(DISTINCT user_id) FILTER (WHERE order_id IS NOT NULL) AS buyers"
            ),
            F.count_distinct("order_id").alias("order_count"),
            *exact_sums(*amount_cols),
        )
    )
    return stores.withColumn(
        "place",
        F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("money_paid"))),
    )


def _explode_orders(mart: DataFrame, amount_cols: tuple[str, ...]) -> DataFrame:
    """Explode each mart row by order ID, keeping amounts only on the first row to avoid double counting."""
    exploded = mart.selectExpr(
        "*", "posexplode_outer(order_arr) AS (copy_no, order_id)"
    )
    return exploded.withColumns(
        {column: F.expr(f"if(copy_no > 0, NULL, {column})") for column in amount_cols}
    )
