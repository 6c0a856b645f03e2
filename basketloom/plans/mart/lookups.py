"""Fraud user and store lookups for orders, events and mart rows.

These joins have no broadcast hints. Spark broadcasts a lookup table if its measured size is small; otherwise it
uses a shuffle join and splits partitions skewed by a hot user or store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.text import is_known
from basketloom.operators.skew import filter_by_keys, build_skew_safe_lookup
from basketloom.plans.mart.rules import DARKSTORE_MARKER


def exclude_fraud(visits: DataFrame, fraud_users: DataFrame) -> DataFrame:
    """Exclude visits by fraud users.

    Visits per user are bounded by the number of days, which limits skew, so later steps can reuse this shuffle.
    """
    return visits.join(fraud_users.filter(is_known("user_id")), "user_id", "left_anti")


def exclude_fraud_rows(df: DataFrame, fraud_users: DataFrame) -> DataFrame:
    """Exclude orders or events from fraud users. Unlike visits, these can be heavily skewed towards one account."""
    return filter_by_keys(
        df, fraud_users.filter(is_known("user_id")), "user_id", keep=False
    )


def mark_fraud(df: DataFrame, fraud_users: DataFrame) -> DataFrame:
    """Add a boolean `is_fraud` column."""
    lookup = build_skew_safe_lookup(
        fraud_users.filter(is_known("user_id")),
        ["user_id"],
        F.lit(True).alias("is_fraud"),
    )
    return df.join(lookup, "user_id", "left").withColumn(
        "is_fraud", F.col("is_fraud").isNotNull()
    )


def open_darkstores(stores: DataFrame) -> DataFrame:
    """Return the `store_id` of darkstores with an opening date and no closing date. May contain duplicates."""
    is_open = F.expr("open_dt IS NOT NULL AND close_dt IS NULL")
    return stores.filter(
        F.col("subfrmt").contains(DARKSTORE_MARKER) & is_open
    ).selectExpr("code AS store_id")


def restrict_to_darkstores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Filter orders or events to open darkstores."""
    return filter_by_keys(df, open_darkstores(stores), "store_id", keep=True)
