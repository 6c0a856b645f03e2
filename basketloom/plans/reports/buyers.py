"""Customer lifetime value and recency, frequency and monetary (RFM) scores."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sums
from basketloom.operators.ranking import quantile_score
from basketloom.plans.mart.orders import attach_economics
from basketloom.session import run_concurrently
from basketloom.sources.storage import stage

# Maps each score column to the metric it is computed from.
SCORE_SOURCE_COLUMNS = {
    "recency_score": "last_order_dt",
    "frequency_score": "order_count",
    "spending_score": "money_paid",
}
SCORE_LEVELS = 5


def customer_value(orders: DataFrame, economics: DataFrame, as_of: date) -> DataFrame:
    """Aggregate each buyer's valid orders, revenue and margin through `as_of` (inclusive) and add RFM scores.

    Each score is the buyer's exact quintile (1 to 5) among all buyers. Tied values get the lowest quintile they span.
    """
    economics_to_date = economics.filter(F.col("create_date") <= as_of)
    enriched_orders = attach_economics(
        orders.filter(F.col("event_date") <= as_of), economics_to_date
    )
    totals = enriched_orders.groupBy("user_id").agg(
        F.min("event_date").alias("first_order_dt"),
        F.max("event_date").alias("last_order_dt"),
        F.count_distinct("order_id").alias("order_count"),
        *exact_sums("money_paid", "margin_paid", "cm2_amt"),
    )
    buyers = stage(totals, "buyers")
    score_tasks = (
        partial(quantile_score, buyers, column, SCORE_LEVELS)
        for column in SCORE_SOURCE_COLUMNS.values()
    )
    return buyers.rows.withColumns(
        dict(
            zip(
                SCORE_SOURCE_COLUMNS,
                run_concurrently(orders.sparkSession, *score_tasks),
            )
        )
    )
