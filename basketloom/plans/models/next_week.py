"""Predict which recently active users will order in the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.sources.storage import stage

RECENT_DAYS = 28
HORIZON_DAYS = 7
TRAINING_WEEKS = 4

# Aggregates over a user's daily rows, where `age` is the number of days before the cutoff and `recent` marks the
# lookback window. Amounts and first-order dates are excluded because later source rows can change them.
_FEATURES = {
    "active_days": "log1p(count_if(recent))",
    "active_days_last_week": "log1p(count_if(recent AND age < 7))",
    "order_days": "log1p(count_if(recent AND bought))",
    "order_days_last_week": "log1p(count_if(recent AND bought AND age < 7))",
    "cart_days": "log1p(count_if(recent AND saw_cart))",
    "days_since_visit": "log1p(min(if(recent, age, NULL)))",
    "days_since_order": f"log1p(min(if(recent AND bought, age, {RECENT_DAYS})))",
}


def predict_next_week(visits: DataFrame, cutoff: date) -> DataFrame:
    """Return next week's order `probability` and the `ordered` label for users active in the 28 days up to the cutoff.

    The model is trained on earlier weekly snapshots, whose labels are all known by the cutoff.
    """
    snapshots = stage(_build_feature_snapshots(visits, cutoff), "snapshots").rows
    probability = _fit(snapshots.filter("weeks_back > 0")).alias("probability")
    return snapshots.filter("weeks_back = 0").select(
        "user_id", "recent_days", "ordered", probability
    )


def _build_feature_snapshots(visits: DataFrame, cutoff: date) -> DataFrame:
    """Compute each user's features and label as of the cutoff and each earlier training week, in one pass."""
    start_date = cutoff - timedelta(
        days=TRAINING_WEEKS * HORIZON_DAYS + RECENT_DAYS - 1
    )
    daily_activity = (
        visits.filter(
            F.col("event_date").between(
                start_date, cutoff + timedelta(days=HORIZON_DAYS)
            )
        )
        .groupBy("user_id", "event_date")
        .agg(
            F.bool_or("ordered").alias("bought"),
            F.expr("max(cart_visit_flg) = 1 AS saw_cart"),
        )
    )
    return (
        daily_activity.withColumn(
            "weeks_back", F.expr(f"explode(sequence(0, {TRAINING_WEEKS}))")
        )
        .withColumn(
            "age",
            F.datediff(F.lit(cutoff), "event_date")
            - F.col("weeks_back") * HORIZON_DAYS,
        )
        .withColumn("recent", F.col("age").between(0, RECENT_DAYS - 1))
        .groupBy("user_id", "weeks_back")
        .agg(
            F.expr("int(count_if(recent)) AS recent_days"),
            F.expr(
                f"int(bool_or(bought AND age BETWEEN -{HORIZON_DAYS} AND -1)) AS ordered"
            ),
            *(
                F.expr(f"{feature_expr} AS {name}")
                for name, feature_expr in _FEATURES.items()
            ),
        )
        .filter("recent_days > 0")
    )


def _fit(training: DataFrame) -> Column:
    """Fit the model and return the order probability as a column expression over the features."""
    n_obs, n_positive = training.selectExpr("count(*)", "count_if(ordered = 1)").first()
    if n_positive in (0, n_obs):
        return F.lit((n_positive + 1) / (n_obs + 2))
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training)
    model = LogisticRegression(labelCol="ordered", regParam=0.01).fit(vectors)
    # Round off floating-point noise from nondeterministic summation order so reruns are reproducible.
    terms = (
        round(float(weight), 5) * F.col(name)
        for weight, name in zip(model.coefficients, _FEATURES)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 5)))))
