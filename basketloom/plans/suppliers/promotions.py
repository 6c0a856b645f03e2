"""Promotion periods and sales lift per supplier and article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum, safe_divide

BASELINE_DAYS = 28
_ARTICLE_KEYS = ("cntr_kis_id", "art_id")


def promotion_lift(sales: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Return one row per supplier, article and promotion period, with its baseline sales and lift.

    A promo day is one where more than half of the rows are promotional. A non-promo day ends a period; a day without
    sales does not. `lift` is the average quantity per promo day divided by the average per non-promo day in the
    `baseline_days` before the period, or null unless that baseline is positive. Sales are aggregated by day first, so
    each window partition sorts at most one row per calendar day.
    """
    if baseline_days < 1:
        raise ValueError("the baseline needs at least one day")
    daily_sales = sales.dropna(subset=list(_ARTICLE_KEYS)).groupBy(
        *_ARTICLE_KEYS, "calc_dt"
    )
    is_promo = F.expr("2 * count_if(is_promo_from_aum = 1) > count(*) AS promoted")
    daily_sales = daily_sales.agg(is_promo, exact_sum("qnty").alias("qnty"))

    running_window = Window.partitionBy(*_ARTICLE_KEYS).orderBy("day_no")
    baseline_window = running_window.rangeBetween(-baseline_days, -1)
    is_non_promo = ~F.col("promoted")
    baseline = F.struct(
        F.count_if(is_non_promo)
        .over(baseline_window)
        .cast("int")
        .alias("baseline_days"),
        F.coalesce(
            F.sum(F.when(is_non_promo, F.col("qnty"))).over(baseline_window), F.lit(0)
        ).alias("baseline_qnty"),
    )
    enriched_df = daily_sales.withColumn("day_no", F.unix_date("calc_dt"))
    enriched_df = enriched_df.withColumns(
        {"period": F.count_if(is_non_promo).over(running_window), "baseline": baseline}
    )
    promo_periods = enriched_df.filter("promoted").groupBy(*_ARTICLE_KEYS, "period")
    promo_periods = promo_periods.agg(
        F.min("calc_dt").alias("start_dt"),
        F.max("calc_dt").alias("end_dt"),
        F.count("*").cast("int").alias("promo_days"),
        exact_sum("qnty").alias("promo_qnty"),
        F.min_by("baseline", "calc_dt").alias("baseline"),
    )
    lift = safe_divide("promo_qnty", "promo_days") / safe_divide(
        "baseline_qnty", "baseline_days"
    )
    flattened_df = promo_periods.selectExpr("* EXCEPT (period, baseline)", "baseline.*")
    return flattened_df.withColumn("lift", F.when(F.col("baseline_qnty") > 0, lift))
