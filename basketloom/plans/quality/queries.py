"""Entry points for running the data-quality checks against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.mart.build import USER_LAUNCH
from basketloom.plans.mart.events import tracked_events
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.rules import PURCHASE_EVENT
from basketloom.plans.mart.view import ColumnGroup, mart_view
from basketloom.plans.quality import feeds, marts
from basketloom.sources.storage import create_scratch_folder
from basketloom.sources.tables import Tables


def source_validation(
    spark: SparkSession, data: str, target: str | None = None
) -> DataFrame:
    """Count kept and dropped order and event rows by reason, and quarantine the dropped rows."""
    return feeds.validate_sources(
        Tables(spark, data), target or create_scratch_folder(spark, "quarantine")
    )


def late_arrivals(spark: SparkSession, data: str) -> DataFrame:
    """Report the arrival lag of source rows and the share missed by the nightly refresh."""
    return feeds.late_arrivals(Tables(spark, data))


def missed_by_refresh(spark: SparkSession, data: str) -> DataFrame:
    """List the days whose stored marts are missing late orders or events, and the revenue a backfill would add."""
    tables = Tables(spark, data)
    return feeds.missed_by_refresh(
        valid_orders(tables["order_facts"]), tracked_events(tables["app_events"])
    )


def economics_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Report daily orders with missing, misdated or duplicate unit economics, and revenue overcounted by duplicates."""
    tables = Tables(spark, data)
    return feeds.economics_coverage(
        valid_orders(tables["order_facts"]), tables["order_economics"]
    )


def event_feed_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Compare the near-real-time and wide event feeds by day to identify the days that need a backfill."""
    tables = Tables(spark, data)
    return feeds.event_feed_comparison(tables["app_events"], tables["app_events_wide"])


def purchase_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile orders with app purchase events and check whether both appear in the same mart row."""
    tables = Tables(spark, data)
    purchases = tables["app_events"].filter(F.col("event_name") == PURCHASE_EVENT)
    return marts.purchase_reconciliation(
        mart_view(tables.replacing(app_events=purchases), ColumnGroup.NONE)
    )


def launch_scope_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Compare the launch flags of the two daily mart variants."""
    return marts.launch_scope_comparison(
        mart_view(Tables(spark, data), ColumnGroup.NEWCOMERS, USER_LAUNCH)
    )


def fraud_impact(spark: SparkSession, data: str) -> DataFrame:
    """Report the daily orders, revenue and promotion spend removed by the fraud filter."""
    tables = Tables(spark, data)
    orders = valid_orders(tables["order_facts"])
    return marts.fraud_impact(orders, tables["order_economics"], tables["fraud_users"])
