"""Product rankings and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import safe_divide
from basketloom.functions.dates import week_start
from basketloom.operators.pairs import frequent_pairs
from basketloom.operators.ranking import fraction_sort_key, top_per_group
from basketloom.session import run_concurrently
from basketloom.sources.storage import stage

# Minimum number of baskets that must contain both products for a pair to be reported.
MIN_SUPPORT = 3


def top_products(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by distinct buyers per week and service, with their share of the group's buyers.

    A sentinel SKU '' is appended to every order. It covers all buyers in its group and sorts before any other SKU,
    so it always ranks first and provides the denominator in the same pass as the product counts.
    """
    group_cols = ["week_start", "service_name"]
    items = orders.select(
        week_start("event_date").alias("week_start"),
        "service_name",
        "user_id",
        F.expr("explode(array_append(coalesce(list_sku, array()), '')) AS sku"),
    )
    counts = (
        items.filter("sku IS NOT NULL")
        .groupBy(*group_cols, "sku")
        .agg(F.count_distinct("user_id").alias("buyers"))
    )
    top_skus = top_per_group(counts, group_cols, [F.desc("buyers"), "sku"], count + 1)
    return (
        top_skus.withColumn(
            "all_buyers", F.max("buyers").over(Window.partitionBy(*group_cols))
        )
        .filter("place > 1")
        .select(
            *group_cols,
            F.expr("place - 1 AS place"),
            "sku",
            "buyers",
            safe_divide("buyers", "all_buyers").alias("penetration"),
        )
    )


def bought_together(
    orders: DataFrame, min_support: int = MIN_SUPPORT, count: int = 10
) -> DataFrame:
    """Return each product's top `count` partners by lift, among pairs that share at least `min_support` baskets.

    A basket is the set of distinct products across all rows of an order ID; empty baskets count towards the total.
    Confidence is the share of the product's baskets that contain the partner. Lift is confidence divided by the
    partner's share of all baskets. Lifts are compared as exact fractions, with ties broken by ascending partner SKU.
    """
    items = orders.selectExpr("order_id AS basket", "explode(list_sku) AS item").filter(
        "item <> ''"
    )
    basket_items, basket_count = run_concurrently(
        orders.sparkSession,
        lambda: stage(items.distinct(), "baskets").rows,
        lambda: orders.select("order_id").distinct().count(),
    )
    column_mapping = {
        "item": "sku",
        "partner": "partner_sku",
        "item_baskets": "sku_baskets",
    }
    pairs = frequent_pairs(basket_items, min_support).withColumnsRenamed(column_mapping)
    # The other two factors of lift are constant for a given product, so they do not affect the ranking.
    lift_sort_key = fraction_sort_key("together", "partner_baskets", basket_count)
    return top_per_group(
        pairs, ["sku"], [lift_sort_key.desc(), "partner_sku"], count
    ).select(
        *("sku", "place", "partner_sku", "together", "sku_baskets", "partner_baskets"),
        safe_divide("together", "sku_baskets").alias("confidence"),
        safe_divide(
            f"double(together) * {basket_count}",
            "double(sku_baskets) * partner_baskets",
        ).alias("lift"),
    )
