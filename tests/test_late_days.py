"""Tests for rebuilding partitions made stale by late-arriving rows. All orders, events and crashes are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from basketloom.cli import main
from basketloom.crosscheck import load_sql
from basketloom.plans.landing.arrivals import FEEDS, refresh_arrivals
from basketloom.plans.landing.loads import land
from basketloom.plans.mart import refresh
from basketloom.sources.day_log import DayLog
from basketloom.sources.day_table import DayTable
from basketloom.sources.landing import LandedTable, Period
from basketloom.sources.storage import Folder
from basketloom.sources.tables import Tables
from tests.rows import august, event, order
from tests.support import (
    assert_matches_sql,
    list_data_files,
    make_df,
    collect_sorted_rows,
    write_tables,
)

CUT = datetime(2025, 8, 25)
LATE = datetime(2025, 8, 30)


def crash(*_):
    raise RuntimeError("made-up crash")


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str, str]:
    """Build the marts, then land a late event and a late order that supersedes day 5's as the user's first order."""
    orders = [
        order("a", day=5),
        order("b", "v", day=7),
        order("late", day=2, loaded_at=LATE),
    ]
    events = [event(day=9), event(user_id="w", day=3, loaded_at=LATE)]
    data_dir = write_tables(tmp_path / "data", order_facts=orders, app_events=events)
    landed_dir = str(tmp_path / "landed")
    marts_dir = str(tmp_path / "marts")
    land(Tables(spark, data_dir), landed_dir, Period(end=CUT), FEEDS)
    assert refresh_arrivals(spark, data_dir, landed_dir, marts_dir) is None
    land(Tables(spark, data_dir), landed_dir, Period(start=CUT), FEEDS)
    return data_dir, landed_dir, marts_dir


def test_rebuilds_only_stale_partitions_despite_crash_after_registry_update(
    spark, folders, monkeypatch
):
    data_dir, _, marts_dir = folders
    store = refresh.MartStore.at(spark, marts_dir)
    files_before = list_data_files(store.daily_mart.path)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(refresh, "build_mart", crash)
        refresh_arrivals(spark, *folders)
    assert_matches_sql(store.registry.read(), load_sql("first_orders"), data_dir)

    assert refresh_arrivals(spark, *folders) == [august(2), august(3), august(5)]
    unchanged_partitions = sorted(
        file.parent.name
        for file in files_before & list_data_files(store.daily_mart.path)
    )
    assert unchanged_partitions == ["event_date=2025-08-07", "event_date=2025-08-09"]
    buyer_rows = collect_sorted_rows(
        store.daily_mart.read().filter("user_id = 'u'"), "event_date", "first_order_dt"
    )
    assert buyer_rows == [
        (august(2), august(2)),
        (august(5), august(2)),
        (august(9), august(5)),
    ]
    assert_matches_sql(store.registry.read(), load_sql("first_orders"), data_dir)

    mart_files = list_data_files(marts_dir)
    assert (
        refresh_arrivals(spark, *folders) == []
        and list_data_files(marts_dir) == mart_files
    )


def test_whole_history_refresh_matches_full_rebuild(spark, folders):
    data_dir, landed_dir, marts_dir = folders
    mart = refresh.MartStore.at(spark, marts_dir).daily_mart
    files_before = list_data_files(mart.path)
    main(
        [
            "refresh-arrivals",
            "--data",
            data_dir,
            "--landed",
            landed_dir,
            "--target",
            marts_dir,
            "--whole-history",
        ]
    )
    assert_matches_sql(mart.read(), load_sql("daily_mart"), data_dir)
    assert [file.parent.name for file in files_before & list_data_files(mart.path)] == [
        "event_date=2025-08-07"
    ]


def test_partitions_of_failed_load_are_logged_even_if_retry_adds_no_rows(
    spark, tmp_path, monkeypatch
):
    landed = LandedTable(spark, str(tmp_path), "order_facts")
    original_append = DayTable.append
    source_df = make_df(spark, "order_facts", [order("a", day=4)])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(
            DayTable, "append", lambda table, df: crash(original_append(table, df))
        )
        landed.load(source_df, Period())
    assert landed.changes.settled() == 0
    assert landed.load(source_df, Period()) == {}
    assert landed.changes.days(0, landed.changes.settled()) == {august(4)}


def test_change_log_orders_entries_numerically_and_rejects_offset_past_end(
    spark, tmp_path
):
    change_log = DayLog(Folder(spark, str(tmp_path)))
    for day in range(1, 12):
        change_log.announce([august(day)])
    change_log.settle("eleven")
    change_log.announce([august(20)])
    (tmp_path / "announced/13.part").write_text("2025-")
    assert (change_log.settled(), change_log.remark(), change_log.unsettled_days()) == (
        11,
        "eleven",
        {august(20)},
    )
    assert change_log.days(9, 11) == {august(10), august(11)}
    with pytest.raises(ValueError, match="has been read before"):
        change_log.days(12, change_log.settled())
