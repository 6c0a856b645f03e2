"""Test that the approximate reports match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from basketloom.plans.mart.events import tracked_events
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.reports import queries, sketches
from basketloom.sources.tables import Tables
from tests.support import collect_sorted_rows


def test_active_user_estimates(spark, data):
    events_df = tracked_events(Tables(spark, data)["app_events"])
    events = defaultdict(list)
    for day, service, *ids in collect_sorted_rows(
        events_df, "event_date", "service_name", "user_id", "appmetrica_device_id"
    ):
        events[day, service].append(ids)
        events[day, "all"].append(ids)

    def count_distinct(day, service, window_days, id_index):
        window_events = (
            events.get((day - timedelta(offset), service), [])
            for offset in range(window_days)
        )
        return len(
            {ids[id_index] for daily_events in window_events for ids in daily_events}
            - {None}
        )

    rows = collect_sorted_rows(queries.approx_active_users(spark, data))
    assert {row[:3] for row in rows} == {
        (*key, len(group)) for key, group in events.items()
    }
    for day, service, _, *estimates in rows:
        exact_counts = [
            count_distinct(day, service, *metric_args)
            for metric_args in ((1, 0), (7, 0), (30, 0), (30, 1))
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_stay_compact_and_accurate_for_many_users_with_null_device_ids(spark):
    events_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-08-01', int(id % 2)) AS event_date",
        "'s' AS service_name",
        "string(id) AS user_id",
        "CAST(NULL AS decimal(20,0)) AS appmetrica_device_id",
    )
    daily_df = sketches.daily_sketches(events_df)
    assert all(len(row.users) < 17_000 for row in daily_df.collect())
    last_row = collect_sorted_rows(sketches.rolling_estimates(daily_df))[-1]
    assert last_row[3:] == pytest.approx((200_000, 400_000, 400_000, 0), rel=0.03)


def test_order_value_quantiles(spark, data):
    prices = defaultdict(list)
    for row in (
        valid_orders(Tables(spark, data)["order_facts"])
        .filter("order_price IS NOT NULL")
        .collect()
    ):
        week_start = row.event_date - timedelta(row.event_date.weekday())
        prices[week_start, row.service_name, row.delivery_type].append(row.order_price)

    rows = collect_sorted_rows(queries.approx_order_value_quantiles(spark, data))
    assert {row[:4] for row in rows} == {
        (*key, len(group)) for key, group in prices.items()
    }
    for row in rows:
        sorted_prices = sorted(prices[row[:3]])
        count = row[3]
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(sorted_prices, value) + 1
            max_rank = bisect_right(sorted_prices, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def assert_frequent_products(orders_df):
    exact_counts = Counter(
        (row.service_name, sku)
        for row in orders_df.collect()
        for sku in row.list_sku or []
        if sku
    )
    service_totals = Counter(service for service, _ in exact_counts.elements())
    actual = {
        (service, sku): counts
        for service, sku, *counts in sketches.frequent_products(orders_df).collect()
    }
    assert (
        set(actual)
        >= {
            key
            for key, count in exact_counts.items()
            if count >= 0.002 * service_totals[key[0]]
        }
        != set()
    )
    for key, (estimate, total) in actual.items():
        assert (
            total == service_totals[key[0]]
            and exact_counts[key] >= 0.001 * total
            and abs(estimate - exact_counts[key]) <= 0.0005 * total
        )


def test_frequent_products(spark, data):
    assert_frequent_products(valid_orders(Tables(spark, data)["order_facts"]))


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    sku_list_expr = (
        "array(concat('rare', id), string(int(sqrt(id * 7919 % 40000)))) AS list_sku"
    )
    assert_frequent_products(
        spark.range(150_000).selectExpr("'s' AS service_name", sku_list_expr)
    )
