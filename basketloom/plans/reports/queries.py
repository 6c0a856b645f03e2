"""Entry points for running reports on a data folder. Each report builds only the parts of the mart it needs.

Reports that persist a table write to `target`, or to a scratch folder if no target is given.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from basketloom.plans.mart.build import DARKSTORE_BY_STORE
from basketloom.plans.mart.events import tracked_events
from basketloom.plans.mart.lookups import exclude_fraud_rows
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.queries import LAST_DAY
from basketloom.plans.mart.registry import first_orders
from basketloom.plans.mart.view import ColumnGroup, mart_view
from basketloom.plans.mart.visits import visits_in_sources
from basketloom.plans.reports import (
    accounts,
    audience,
    buyers,
    journeys,
    products,
    revenue,
    sketches,
)
from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.storage import create_scratch_folder, store
from basketloom.sources.tables import Tables, create_empty_df

_AMOUNTS = ColumnGroup.ECONOMICS | ColumnGroup.NEWCOMERS


def funnel_conversion(spark: SparkSession, data: str) -> DataFrame:
    """Count users who reach each funnel step, and those of them who order, per day, service and delivery type."""
    return audience.funnel_conversion(visits_in_sources(Tables(spark, data)))


def active_users(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active users and buyers."""
    return audience.active_users(visits_in_sources(Tables(spark, data)))


def cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Count users in each weekly first-order cohort who order again in each subsequent week."""
    return audience.cohort_retention(_non_fraud_orders(Tables(spark, data)))


def service_adoption(spark: SparkSession, data: str) -> DataFrame:
    """Count buyers of one service who later adopt another, and measure the time to adoption."""
    return audience.service_adoption(_non_fraud_orders(Tables(spark, data)))


def new_buyer_revenue(spark: SparkSession, data: str) -> DataFrame:
    """Compute daily revenue by buyer type: new overall, new to the service, or returning."""
    # Skip reading events: they neither add nor duplicate mart rows that have orders.
    orders_only = Tables(
        spark, data, app_events=create_empty_df(spark, SCHEMAS["app_events"])
    )
    return revenue.new_buyer_revenue(
        mart_view(orders_only, _AMOUNTS | ColumnGroup.FIRST_ORDERS)
    )


def unit_economics(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly revenue, margin and average order value by service and city, with subtotals."""
    tables = Tables(spark, data)
    return revenue.unit_economics(_non_fraud_orders(tables), tables["order_economics"])


def coupon_performance(spark: SparkSession, data: str) -> DataFrame:
    """Compute the cost and first-order count of each coupon, including fraud users."""
    tables = Tables(spark, data)
    orders = valid_orders(tables["order_facts"])
    return revenue.coupon_performance(
        orders, tables["order_economics"], first_orders(orders)
    )


def experiment_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute conversion and revenue per exposed user for each experiment group."""
    return revenue.experiment_metrics(
        mart_view(Tables(spark, data), _AMOUNTS | ColumnGroup.EXPERIMENTS)
    )


def darkstore_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Rank open darkstores by weekly revenue, with visitor, cart user and buyer counts."""
    return revenue.darkstore_scorecard(
        mart_view(Tables(spark, data), _AMOUNTS, DARKSTORE_BY_STORE)
    )


def top_products(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten products by distinct buyers per week and service."""
    return products.top_products(_non_fraud_orders(Tables(spark, data)))


def bought_together(
    spark: SparkSession, data: str, minimum: int = products.MIN_SUPPORT
) -> DataFrame:
    """Return the top ten co-purchased products for each product, ranked by lift."""
    return products.bought_together(_non_fraud_orders(Tables(spark, data)), minimum)


def app_sessions(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    gap: timedelta = journeys.SESSION_GAP,
) -> DataFrame:
    """Write and return sessions per user and device, with the checkout funnel depth of each."""
    tables = Tables(spark, data).check("app_events", "fraud_users")
    events = exclude_fraud_rows(
        tracked_events(tables["app_events"]), tables["fraud_users"]
    )
    return store(journeys.app_sessions(events, gap), target, "app_sessions")


def cart_attribution(
    spark: SparkSession,
    data: str,
    target: str | None = None,
    window: timedelta = journeys.ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Write and return each checkout's revenue, attributed to the screens where items were added to the cart."""
    tables = Tables(spark, data).check("order_facts", "app_events", "fraud_users")
    attribution = journeys.cart_attribution(
        _non_fraud_orders(tables), tracked_events(tables["app_events"]), window
    )
    return store(attribution, target, "cart_attribution")


def customer_value(
    spark: SparkSession, data: str, target: str | None = None, as_of: date = LAST_DAY
) -> DataFrame:
    """Write and return each buyer's lifetime totals through `as_of`, with recency, frequency and spending scores."""
    tables = Tables(spark, data).check("order_facts", "order_economics", "fraud_users")
    scored_buyers = buyers.customer_value(
        _non_fraud_orders(tables), tables["order_economics"], as_of
    )
    return store(scored_buyers, target, "customer_value")


def linked_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Group accounts that share devices or loyalty cards, and report the known fraud users in each group."""
    tables = Tables(spark, data)
    events = tracked_events(tables["app_events"])
    orders = valid_orders(tables["order_facts"])
    return accounts.linked_accounts(events, orders, tables["fraud_users"])


def approx_active_users(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per day and service, and use them to estimate rolling distinct users and devices."""
    table = sketches.sketch_table(
        spark, target or create_scratch_folder(spark, "sketches")
    )
    table.replace_days(
        sketches.daily_sketches(tracked_events(Tables(spark, data)["app_events"]))
    )
    return sketches.rolling_estimates(table.read())


def approx_order_value_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per week, service and delivery type."""
    return sketches.order_value_quantiles(
        valid_orders(Tables(spark, data)["order_facts"])
    )


def approx_frequent_products(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each service's most frequently ordered products over all history, with bounded error."""
    return sketches.frequent_products(valid_orders(Tables(spark, data)["order_facts"]))


def _non_fraud_orders(tables: Tables) -> DataFrame:
    return exclude_fraud_rows(
        valid_orders(tables["order_facts"]), tables["fraud_users"]
    )
