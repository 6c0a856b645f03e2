"""Approximate reports with known error bounds, computed in a single pass with fixed memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import week_start
from basketloom.plans.reports.audience import ALL_SERVICES
from basketloom.sources.day_table import DayTable

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_SCHEMA = "event_date date, service_name string, event_count bigint, users binary, devices binary"
# The quantile rank error is at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000
# With this many counters, the error in a product's count is below 0.04% of the total item count.
TRACKED_PRODUCTS = 10_000
FREQUENT_SHARE = 0.0015


def sketch_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, SKETCH_SCHEMA, "event_date")


def daily_sketches(events: DataFrame) -> DataFrame:
    """Count tracked events and build HyperLogLog sketches of users and devices per day and service."""
    return events.groupBy("event_date", "service_name").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg(
            F.col("appmetrica_device_id").cast("string"), SKETCH_BITS
        ).alias("devices"),
    )


def rolling_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct users and 30-day distinct devices using only `daily_sketches`."""

    def estimate_distinct(sketch_col: str, days: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col(sketch_col)))
        return F.hll_sketch_estimate(merged).alias(f"{sketch_col}_{days}d")

    return (
        sketches.withColumn(
            "service_name", F.explode(F.array("service_name", F.lit(ALL_SERVICES)))
        )
        .withColumn("age", F.expr("explode(sequence(0, 29))"))
        .groupBy(F.date_add("event_date", "age").alias("event_date"), "service_name")
        .agg(
            F.expr("sum(if(age = 0, event_count, NULL)) AS event_count"),
            *(estimate_distinct("users", days) for days in (1, 7, 30)),
            estimate_distinct("devices", 30),
        )
        .filter("event_count IS NOT NULL")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order price per week, service and delivery type."""
    quantiles = F.percentile_approx("order_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        orders.filter("order_price IS NOT NULL")
        .groupBy(
            week_start("event_date").alias("week_start"),
            "service_name",
            "delivery_type",
        )
        .agg(
            F.count("*").alias("order_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def frequent_products(orders: DataFrame) -> DataFrame:
    """Return products whose estimated count is at least `FREQUENT_SHARE` of their service's total item count."""
    items = orders.selectExpr("service_name", "explode(list_sku) AS sku").filter(
        "sku <> ''"
    )
    service_top_k = items.groupBy("service_name").agg(
        F.count("*").alias("total_items"),
        F.expr(f"approx_top_k(sku, {TRACKED_PRODUCTS}, {TRACKED_PRODUCTS}) AS leaders"),
    )
    products = service_top_k.selectExpr(
        "service_name", "inline(leaders) AS (sku, estimated_items)", "total_items"
    )
    return products.filter(
        F.col("estimated_items") >= F.col("total_items") * FREQUENT_SHARE
    )
