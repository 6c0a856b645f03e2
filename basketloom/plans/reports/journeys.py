"""User journey reports: sessionization and click-to-order revenue attribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.aggregates import exact_sum
from basketloom.operators.asof import asof_join_forward
from basketloom.operators.sessions import sessionize
from basketloom.plans.mart import rules
from basketloom.session import run_concurrently
from basketloom.sources.storage import stage

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ("user_id", "appmetrica_device_id")
CHECKOUT_STEPS = (
    "cart_visit",
    "cart_2_checkout",
    "checkout_visit",
    "pay_button_pushed",
    "purchase",
)

ATTRIBUTION_WINDOW = timedelta(hours=168)
# Maps each screen to its add-to-cart funnel step.
CART_SCREENS = {
    "search": "search_screen_to_cart",
    "listing": "listing_to_cart",
    "product": "product_screen_to_cart",
}


def app_sessions(tracked_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize tracked events by user and device. A session ends only after inactivity longer than `gap`.

    `checkout_depth` is the number of `CHECKOUT_STEPS` completed in order. `purchased_at` is the time of the first
    purchase, regardless of depth. A user's events with no device ID are treated as coming from a single device.
    """
    events = tracked_events.withColumn("step", _step_position(CHECKOUT_STEPS))
    return sessionize(events, SESSION_KEY, gap, len(CHECKOUT_STEPS)).selectExpr(
        *SESSION_KEY,
        "started_at",
        "ended_at",
        "event_count",
        "depth AS checkout_depth",
        "element_at(first_seen, -1) AS purchased_at",
    )


def cart_attribution(
    orders: DataFrame, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each checkout's revenue to the `CART_SCREENS` in proportion to their add-to-cart clicks.

    A checkout groups valid orders by user, service and timestamp. Clicks are deduplicated and matched to the user's
    next checkout in the same service within `window`. Revenue from checkouts with no clicks is unattributed.
    """
    buyer_keys = ["user_id", "service_name"]
    checkout_keys = [*buyer_keys, "ordered_at"]
    totals = F.count_distinct("order_id").alias("order_count"), exact_sum(
        "order_price"
    ).alias("money_paid")
    checkouts = orders.groupBy(
        *buyer_keys, F.col("created_date").alias("ordered_at")
    ).agg(*totals)
    clicks = events.select(
        *buyer_keys,
        "ts",
        "event_id",
        _step_position(list(CART_SCREENS.values())).alias("screen"),
    )
    count_exprs = {
        f"{name}_clicks": F.count_if(F.col("screen") == pos)
        for pos, name in enumerate(CART_SCREENS, 1)
    }
    click_counts = clicks.dropna(subset="screen").distinct().groupBy(*buyer_keys, "ts")
    click_counts = click_counts.agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    checkouts, click_counts = run_concurrently(
        orders.sparkSession,
        lambda: stage(checkouts, "checkouts").rows,
        lambda: stage(click_counts, "clicks").rows,
    )

    matched = asof_join_forward(
        click_counts, "ts", checkouts, "ordered_at", buyer_keys, window
    ).dropna(subset="ordered_at")
    checkout_clicks = matched.groupBy(*checkout_keys).agg(
        *(F.sum(name).alias(name) for name in count_exprs)
    )
    revenue = F.col("money_paid").cast("double")
    total_clicks = F.expr(" + ".join(count_exprs))

    def attribute_revenue(screen: str) -> Column:
        return F.coalesce(
            F.try_divide(revenue * F.col(f"{screen}_clicks"), total_clicks), F.lit(0.0)
        )

    return (
        checkouts.join(checkout_clicks, checkout_keys, "left")
        .fillna(0, list(count_exprs))
        .withColumns(
            {f"{screen}_revenue": attribute_revenue(screen) for screen in CART_SCREENS}
        )
        .withColumn(
            "unattributed_revenue", F.when(total_clicks == 0, revenue).otherwise(0.0)
        )
    )


def _step_position(steps: Sequence[str]) -> Column:
    """Return the 1-based position of a tracked event's step in `steps`, or null if it is not listed."""
    position = F.array_position(F.lit(list(steps)), rules.step_name("step_no"))
    return F.nullif(position, F.lit(0)).cast("int")
