"""Test incremental loads, reruns and failure recovery for the registry and the marts."""

from __future__ import annotations

import dataclasses
import logging
import os

import pyarrow.parquet as pq
import pytest

from basketloom.functions.dates import day_range
from basketloom.plans.mart import refresh, registry
from basketloom.plans.mart.orders import valid_orders
from basketloom.plans.mart.refresh import MartStore
from basketloom.sources.day_table import DayTable
from basketloom.sources.tables import SchemaMismatchError, Tables
from tests.rows import august, event, order, make_tables
from tests.support import (
    make_arrow_table,
    list_data_files,
    make_df,
    collect_sorted_rows,
    write_tables,
)


def make_valid_orders(spark, *orders):
    return valid_orders(make_df(spark, "order_facts", list(orders)))


def entries(table):
    return [
        (user_id, day.day, order_ids)
        for user_id, day, order_ids in collect_sorted_rows(
            table.read(), "user_id", *table.columns[-2:]
        )
    ]


def collect_all_tables(store):
    return [collect_sorted_rows(table.read()) for table in vars(store).values()]


@pytest.fixture
def table(spark, tmp_path):
    return registry.registry_table(spark, str(tmp_path))


def test_lookback_applies_only_to_current_runs():
    assert refresh.refresh_window(august(19), august(20)) == day_range(
        august(14), august(19)
    )
    assert refresh.refresh_window(august(19), august(19), lookback=2) == [
        august(18),
        august(19),
    ]
    assert refresh.refresh_window(august(18), august(20)) == [august(18)]


def test_incremental_loads_match_full_bootstrap_and_are_append_only(
    spark, odd_data, table
):
    orders_df = valid_orders(Tables(spark, odd_data)["order_facts"])
    registry.bootstrap(table, orders_df, august(3))
    for start_day, end_day in [(4, 12), (4, 13), (14, 19), (14, 19)]:
        files_before = list_data_files(table.path)
        registry.append_new_keys(
            table, orders_df, day_range(august(start_day), august(end_day))
        )
        assert files_before <= list_data_files(table.path)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        registry.first_orders(orders_df)
    )


def test_restate_preserves_keys_outside_the_range_even_with_later_dates(spark, table):
    registry.bootstrap(
        table,
        make_valid_orders(
            spark, order("a", "later", 9), order("b", "gone", 2), order("c", "moves", 3)
        ),
    )
    updated_orders_df = make_valid_orders(
        spark, order("d", "later", 2), order("c", "moves", 3), order("e", "moves", 1)
    )
    registry.restate(table, updated_orders_df, day_range(august(1), august(3)))
    assert entries(table) == [("later", 9, ["a"]), ("moves", 1, ["e"])]


def test_merge_upserts_late_arriving_orders(spark, table):
    existing_orders = [
        order("a", "moved", 5),
        order("b", "extended", 6),
        order("c", "again", 7),
        order("d", "after", 7),
    ]
    registry.bootstrap(table, make_valid_orders(spark, *existing_orders))
    unchanged_partition_files = {
        file for file in list_data_files(table.path) if file.parent.name.endswith("07")
    }
    new_orders = [
        order("e", "moved", 1),
        order("a", "extended", 6),
        order("f", "after", 8),
        order("g"),
    ]
    late_orders_df = make_valid_orders(spark, existing_orders[2], *new_orders)

    changes_df = registry.merge_orders(table, late_orders_df)
    change_kinds = dict(collect_sorted_rows(changes_df, "user_id", "change_kind"))
    assert change_kinds == {
        "again": "unchanged",
        "extended": "extended",
        "moved": "moved",
        "u": "inserted",
    }
    assert (
        collect_sorted_rows(registry.merge_orders(table, late_orders_df), "change_kind")
        == [("unchanged",)] * 4
    )
    assert entries(table) == [
        ("after", 7, ["d"]),
        ("again", 7, ["c"]),
        ("extended", 6, ["a", "b"]),
        ("moved", 1, ["e"]),
        ("u", 1, ["g"]),
    ]
    assert unchanged_partition_files <= list_data_files(table.path)


def test_initial_date_range_load_uses_historical_first_orders_and_writes_sorted_rows(
    spark, tmp_path
):
    orders = [
        order("old", "b"),
        *(order(user, user, day=5) for user in "cba"),
        order("d", "d", day=5, whs_frmt="МА"),
    ]
    store = MartStore.at(spark, str(tmp_path))
    refresh.load_mart(
        make_tables(spark, order_facts=orders),
        store.registry,
        store.daily_mart,
        days=[august(5)],
    )
    (file,) = list_data_files(store.daily_mart.path)
    written_rows = pq.read_table(f"{store.daily_mart.path}/{file}").to_pylist()
    assert [(row["user_id"], row["first_order_dt"].day) for row in written_rows] == [
        ("d", 5),
        ("a", 5),
        ("b", 1),
        ("c", 5),
    ]


def test_nightly_refresh_loads_late_rows_only_within_lookback_window(
    spark, tmp_path, caplog
):
    store = MartStore.at(spark, str(tmp_path))
    refresh.rebuild_days(
        make_tables(
            spark, order_facts=[order("old", day=2), order("cancelled", "v", day=15)]
        ),
        store,
    )
    old_files = {
        file for file in list_data_files(tmp_path) if file.parent.name.endswith("-02")
    }

    updated_sources = make_tables(
        spark,
        order_facts=[
            order("old", day=2),
            order("too late", day=13),
            order("late", "w", day=14),
        ],
    )
    with caplog.at_level(logging.INFO, "basketloom"):
        refresh.nightly_refresh(updated_sources, store, august(19), august(20))
    assert collect_sorted_rows(store.daily_mart.read(), "order_arr") == [
        (["late"],),
        (["old"],),
    ]
    assert entries(store.registry) == [("u", 2, ["old"]), ("w", 14, ["late"])]
    assert len(old_files) == 2 and old_files <= list_data_files(tmp_path)
    assert "daily_mart holds 1 rows of 2025-08-15 before the load" in caplog.messages


def test_nightly_refresh_bootstraps_empty_registry_from_full_history(spark, tmp_path):
    store = MartStore.at(spark, str(tmp_path))
    sources = make_tables(
        spark, order_facts=[order("first", day=1), order("second", day=18)]
    )
    refresh.nightly_refresh(sources, store, august(19), august(20))
    assert entries(store.registry) == [("u", 1, ["first"])]
    assert collect_sorted_rows(
        store.daily_mart.read(), "event_date", "first_order_dt"
    ) == [(august(18), august(1))]


@pytest.mark.parametrize(
    "name, column", [("order_facts", "is_cancelled"), ("stores", "subfrmt")]
)
def test_schema_drift_fails_the_load_before_writing(spark, tmp_path, name, column):
    data_dir = write_tables(tmp_path / "data", order_facts=[order("o", day=18)])
    store = MartStore.at(spark, f"{tmp_path}/marts")
    refresh.rebuild_days(Tables(spark, data_dir), store)
    files_before = list_data_files(tmp_path / "marts")
    source_table = pq.read_table(f"{data_dir}/{name}.parquet")
    retyped_table = source_table.drop_columns(column).append_column(
        column, source_table[column].cast("double")
    )
    for drifted_table in (
        source_table.rename_columns({column: "renamed"}),
        retyped_table,
    ):
        pq.write_table(drifted_table, f"{data_dir}/{name}.parquet")
        with pytest.raises(SchemaMismatchError, match=column):
            refresh.nightly_refresh(
                Tables(spark, data_dir), store, august(19), august(20)
            )
    assert files_before and list_data_files(tmp_path / "marts") == files_before


@pytest.mark.parametrize("days", [2, 4])
def test_schema_check_detects_column_missing_only_from_latest_file(
    spark, tmp_path, days
):
    data_dir = tmp_path / "a folder"
    for day in range(1, days + 1):
        file = data_dir / f"order_facts.parquet/created_dt={august(day)}/part.parquet"
        file.parent.mkdir(parents=True)
        dropped_columns = (
            ["created_dt", "is_cancelled"] if day == days else ["created_dt"]
        )
        pq.write_table(
            make_arrow_table("order_facts", [order("o")]).drop_columns(dropped_columns),
            file,
        )
        os.utime(file, (day, day))
        if day < days:
            Tables(spark, str(data_dir)).check("order_facts")
    with pytest.raises(
        SchemaMismatchError,
        match="order_facts: is_cancelled should be int but is missing$",
    ):
        Tables(spark, str(data_dir)).check("order_facts")


def test_date_range_backfill_matches_daily_backfills(spark, tmp_path):
    sources = make_tables(
        spark,
        order_facts=[order("o", day=2)],
        app_events=[event(day=day, service_name="market") for day in (1, 3)],
        app_events_wide=[event("cart_cartScreen_view", day=day) for day in (1, 2, 3)],
    )
    range_store, daily_store = (
        MartStore.at(spark, str(tmp_path / name)) for name in ("at_once", "daily")
    )
    for store, ranges in [(range_store, [(1, 2)]), (daily_store, [(1, 1), (2, 2)])]:
        refresh.rebuild_days(sources, store)
        for start_day, end_day in ranges:
            refresh.backfill(sources, store, august(start_day), august(end_day))
    assert collect_all_tables(range_store) == collect_all_tables(daily_store)
    assert collect_sorted_rows(
        daily_store.daily_mart.read(), "event_date", "app_launch_flg"
    ) == [(august(1), 1), (august(2), 0)]


def test_failed_refresh_raises_and_recovers_on_rerun(spark, odd_data, tmp_path):
    class FailingDayTable(DayTable):
        def replace_days(self, df, days=None):
            super().replace_days(df, days[:2])
            raise RuntimeError("made-up failure")

    sources = Tables(spark, odd_data)
    baseline_store, interrupted_store = (
        MartStore.at(spark, str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    failing_table = FailingDayTable(
        spark,
        interrupted_store.daily_mart.path,
        interrupted_store.daily_mart.schema,
        "event_date",
    )
    with pytest.raises(RuntimeError, match="made-up failure"):
        refresh.nightly_refresh(
            sources,
            dataclasses.replace(interrupted_store, daily_mart=failing_table),
            august(19),
            august(20),
        )
    for store in (baseline_store, interrupted_store):
        refresh.nightly_refresh(sources, store, august(19), august(20))
    assert collect_all_tables(interrupted_store) == collect_all_tables(baseline_store)
