"""Order transformations for the marts: filter valid orders, join unit economics and aggregate per user and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import (
    MONEY_TYPE,
    collect_sorted_set,
    exact_sum,
    exact_sums,
    latest_value,
)
from basketloom.functions.dates import Days
from basketloom.functions.text import is_known
from basketloom.operators.skew import ListUnion, build_skew_safe_lookup
from basketloom.plans.mart import rules
from basketloom.plans.mart.grain import MONEY_GRAIN, aggregate_to_grain
from basketloom.sources.tables import Tables

ORDER_KEY = ["order_id", "event_date"]
ORDER_COLUMNS = (
    "order_id",
    "event_date",
    "user_id",
    "os_name",
    "city",
    "service_name",
    "delivery_type",
    "order_price",
)
# Valid order columns required by `order_money`.
MONEY_INPUT = (
    *ORDER_COLUMNS,
    "created_date",
    "app_version",
    "loyalty_card_id",
    "list_sku",
)
ECONOMICS_AMOUNTS = (
    "margin_paid",
    "cm2_amt",
    "dct_amt",
    "dct_promo_amt",
    "net_revenue",
)
AMOUNTS = ("money_paid", *ECONOMICS_AMOUNTS)

_PRODUCTS = ListUnion("list_sku")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return uncancelled own-channel orders for known users, with `ORDER_COLUMNS` added to the source columns."""
    return orders.filter(
        rules.is_uncancelled() & rules.is_own_source() & is_known("user_id")
    ).withColumns(
        {
            "event_date": F.col("created_dt"),
            "os_name": F.lower("os_name"),
            "city": F.col("whs_city"),
            "service_name": rules.order_service(),
            "delivery_type": rules.order_delivery_type(),
            "order_price": rules.order_price(),
        }
    )


def schema_checked_orders(tables: Tables, days: Days = None) -> DataFrame:
    """Validate the source schema and return `valid_orders`, so jobs that write data fail fast on schema drift."""
    return valid_orders(
        tables.check("order_facts", days=days).scan_days("order_facts", days)
    )


def normalize_economics(economics: DataFrame) -> DataFrame:
    """Rename unit economics columns to match the marts and drop rows with a null `order_id`."""
    renamed_df = economics.withColumnsRenamed(
        {"create_date": "event_date", "cm_net_amt": "margin_paid"}
    )
    return renamed_df.filter("order_id IS NOT NULL")


def attach_economics(orders: DataFrame, economics: DataFrame) -> DataFrame:
    """Add `AMOUNTS` to valid orders by joining economics on order id and date, giving one row per order and coupon.

    An order counts once per matching economics row, so duplicate economics rows multiply its price. Economics are
    pre-aggregated, with the row count in `economics_rows`, so duplicates on both sides do not cause join fan-out.
    """
    totals = build_skew_safe_lookup(
        normalize_economics(economics),
        [*ORDER_KEY, "coupon_name"],
        F.expr("int(count(*)) AS economics_rows"),
        *exact_sums(*ECONOMICS_AMOUNTS, result_type=MONEY_TYPE),
    )
    joined_df = orders.join(totals, ORDER_KEY, "left")
    return joined_df.withColumn(
        "money_paid",
        F.expr(f"CAST(order_price * coalesce(economics_rows, 1) AS {MONEY_TYPE})"),
    )


def order_money(
    orders: DataFrame, economics: DataFrame, grain: Sequence[str] = MONEY_GRAIN
) -> DataFrame:
    """Aggregate valid orders to `grain`: sum amounts and collect loyalty cards, order ids, coupons and products."""
    has_version = F.expr("app_version IS NOT NULL AND created_date IS NOT NULL")
    coupons_expr = "if(first_piece AND coupon_name IS NOT NULL, array_repeat(coupon_name, economics_rows), NULL)"
    return aggregate_to_grain(
        _PRODUCTS.cut(attach_economics(orders, economics)),
        grain,
        latest_value("app_version", "created_date", has_version)["value"].alias(
            "app_version_name"
        ),
        *(
            exact_sum(f"if(first_piece, {amount}, NULL)", MONEY_TYPE).alias(amount)
            for amount in AMOUNTS
        ),
        collect_sorted_set("CAST(loyalty_card_id AS string)").alias(
            "loyalty_card_id_arr"
        ),
        collect_sorted_set("order_id").alias("order_arr"),
        F.expr(f"sort_array(flatten(collect_list({coupons_expr}))) AS coupon_arr"),
        _PRODUCTS.result().alias("product_arr"),
    )
