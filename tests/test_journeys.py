"""Tests for sessionization, forward as-of joins and cart attribution, against pure Python and hand-computed cases."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketloom.operators.asof import asof_join_forward
from basketloom.operators.sessions import sessionize
from basketloom.plans.mart.rules import FUNNEL_STEPS
from basketloom.plans.reports import queries
from basketloom.sources.tables import create_small_df
from tests.rows import event, order
from tests.support import (
    assert_same_rows,
    largest_shuffle_read,
    collect_sorted_rows,
    session_settings,
    write_tables,
)

# Daylight saving time starts in Berlin on this night, which must not affect timezone-naive timestamps.
START = datetime(2025, 3, 29, 22)
BERLIN_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Berlin"}
EVENTS_SCHEMA = "user string, device int, ts timestamp_ntz, step int, event_id bigint"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def reference_sessions(
    events: list[tuple], gap: timedelta, num_steps: int
) -> list[tuple]:
    sessions_by_key = defaultdict(list)
    for *key, ts, step, event_id in sorted(
        (row for row in events if row[2]), key=lambda row: row[2]
    ):
        sessions = sessions_by_key[tuple(key)]
        if not sessions or ts - sessions[-1][-1][0] > gap:
            sessions.append([])
        sessions[-1].append((ts, step, event_id))

    def summarize(session: list[tuple]) -> tuple:
        def find_first_ts(step: int, since: datetime) -> datetime | None:
            return min(
                (
                    ts
                    for ts, event_step, _ in session
                    if event_step == step and ts >= since
                ),
                default=None,
            )

        depth, since = 0, datetime.min
        while since := find_first_ts(depth + 1, since):
            depth += 1
        first_seen = [
            find_first_ts(step, datetime.min) for step in range(1, num_steps + 1)
        ]
        return (
            session[0][0],
            session[-1][0],
            len({event_id for *_, event_id in session}),
            depth,
            first_seen,
        )

    return [
        (*key, *summarize(session))
        for key, sessions in sessions_by_key.items()
        for session in sessions
    ]


@pytest.mark.parametrize("minutes", [10, 30, 7 * 24 * 60])
def test_sessionize_handles_ties_exact_gaps_null_keys_and_duplicate_ids(spark, minutes):
    rng = random.Random(minutes)

    def random_ts() -> datetime | None:
        ts = at(10 * rng.randrange(150)) + timedelta(microseconds=rng.random() < 0.1)
        return ts if rng.random() < 0.99 else None

    keys = [(user, device) for user in ("a", "b", None) for device in (1, None)]
    events = [
        (
            *rng.choices(keys, [12, 5, 2, 2, 1, 1])[0],
            random_ts(),
            rng.choice([1, 2, 3, 4, None]),
            rng.randrange(40),
        )
        for _ in range(1200)
    ]
    gap = timedelta(minutes=minutes)
    with session_settings(spark, BERLIN_TIMEZONE_CONF):
        sessions_df = sessionize(
            create_small_df(spark, events + events[:200], EVENTS_SCHEMA).repartition(5),
            ["user", "device"],
            gap,
            4,
        )
        assert_same_rows(sessions_df, reference_sessions(events, gap, 4))


def test_sessionize_distributes_long_hot_key_session_across_tasks(spark):
    events_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "'terminal' AS user",
        "TIMESTAMP_NTZ '2025-08-01' + make_dt_interval(0, 0, 0, id * 7919 % 90000 * 20) AS ts",
        "int(id % 5 + 1) AS step",
        "id AS event_id",
    )
    with largest_shuffle_read(spark) as max_metrics:
        actual = collect_sorted_rows(
            sessionize(events_df, ["user"], timedelta(minutes=30), 5),
            "event_count",
            "depth",
        )
    assert actual == [(90_000, 5)] and max_metrics.rows < 90_000 / 4


def test_checkout_depth_matches_hand_computed_cases(spark, tmp_path):
    def make_step(user: str, name: str, minutes: float, **overrides) -> dict:
        return event(
            FUNNEL_STEPS[name][0],
            user,
            ts=at(minutes),
            event_id=int(minutes),
            **overrides,
        )

    funnel = [
        "cart_visit",
        "cart_2_checkout",
        "checkout_visit",
        "pay_button_pushed",
        "purchase",
    ]
    events = [
        *(make_step("at once", name, 0) for name in reversed(funnel)),
        *(make_step("backwards", name, 4 - i) for i, name in enumerate(funnel)),
        *(
            make_step("past midnight", name, 100 + 30 * i, service_name="apteka" * i)
            for i, name in enumerate(funnel)
        ),
        *(make_step("too slow", name, 30.5 * i) for i, name in enumerate(funnel[:2])),
        *(
            make_step("two devices", name, 0, appmetrica_device_id=Decimal(i))
            for i, name in enumerate(funnel[:2])
        ),
        make_step("cheat", "purchase", 0),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        app_events=events,
        fraud_users=[{"user_id": "cheat"}, {"user_id": None}],
    )
    for _ in range(2):
        sessions_df = queries.app_sessions(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(sessions_df) == [
        ("at once", None, at(0), at(0), 1, 5, at(0)),
        ("backwards", None, at(0), at(4), 5, 1, at(0)),
        ("past midnight", None, at(100), at(220), 5, 5, at(220)),
        ("too slow", None, at(0), at(0), 1, 1, None),
        ("too slow", None, at(30.5), at(30.5), 1, 0, None),
        ("two devices", 0, at(0), at(0), 1, 1, None),
        ("two devices", 1, at(0), at(0), 1, 0, None),
    ]


@pytest.mark.parametrize("within, slot", [(None, 25), (90, 10), (0, 10_000)])
def test_asof_join_forward_matches_brute_force_search(spark, within, slot):
    rng, within = random.Random(slot), (
        None if within is None else timedelta(minutes=within)
    )
    times = [None, *(at(10 * step) for step in range(120))]
    rows, targets = (
        [(rng.choice(["a", "b", None]), rng.choice(times)) for _ in range(size)]
        for size in (400, 30)
    )

    def find_next_ts(key: str | None, ts: datetime | None) -> datetime | None:
        candidates = (
            target
            for target_key, target in targets
            if target_key == key and ts and target and target >= ts
        )
        return min(
            (
                target
                for target in candidates
                if within is None or target - ts <= within
            ),
            default=None,
        )

    left_df = create_small_df(
        spark, [*rows, ("alone", at(0))], "key string, ts timestamp_ntz"
    )
    right_df = create_small_df(
        spark, [*targets, *targets, ("unasked", at(0))], "key string, due timestamp_ntz"
    )
    with session_settings(spark, BERLIN_TIMEZONE_CONF):
        joined_df = asof_join_forward(
            left_df, "ts", right_df, "due", ["key"], within, timedelta(minutes=slot)
        )
        assert_same_rows(
            joined_df,
            [*((*row, find_next_ts(*row)) for row in rows), ("alone", at(0), None)],
        )


def test_asof_join_forward_distributes_hot_key_across_tasks(spark):
    ts = F.expr("TIMESTAMP_NTZ '2025-06-01' + make_dt_interval(0, 0, int(id))").alias(
        "ts"
    )
    left_df = spark.range(0, 90_000, numPartitions=8).select(
        F.lit("terminal").alias("key"), ts
    )
    right_df = create_small_df(
        spark, [("terminal", datetime(2026, 1, 1))], "key string, due timestamp_ntz"
    )
    with largest_shuffle_read(spark) as max_metrics:
        actual = collect_sorted_rows(
            asof_join_forward(left_df, "ts", right_df, "due", ["key"])
            .groupBy("due")
            .count()
        )
    assert actual == [(datetime(2026, 1, 1), 90_000)] and max_metrics.rows < 90_000 / 4


def test_revenue_is_attributed_to_same_service_clicks_since_previous_checkout(
    spark, tmp_path
):
    def click(screen: str, minutes: int, **overrides) -> dict:
        return event(FUNNEL_STEPS[f"{screen}_to_cart"][0], ts=at(minutes), **overrides)

    orders = [
        order(name, created_date=at(minutes), price=60)
        for name, minutes in [("a", 0), ("b", 0), ("c", 200)]
    ]
    clicks = [
        click("listing", -61),
        click("listing", -60),
        click("search_screen", 0),
        click("search_screen", 0),
    ]
    clicks += [
        click("search_screen", 0, event_id=2),
        click("listing", 1),
        click("listing", 199, service_name="apteka"),
    ]
    data_dir = write_tables(
        tmp_path,
        order_facts=[*orders, order("d", created_date=None)],
        app_events=clicks,
    )
    attribution_df = queries.cart_attribution(
        spark, data_dir, window=timedelta(hours=1)
    )
    assert collect_sorted_rows(attribution_df.drop("user_id", "service_name")) == [
        (None, 1, 100, 0, 0, 0, 0.0, 0.0, 0.0, 100.0),
        (at(0), 2, 120, 2, 1, 0, 80.0, 40.0, 0.0, 0.0),
        (at(200), 1, 60, 0, 0, 0, 0.0, 0.0, 0.0, 60.0),
    ]
