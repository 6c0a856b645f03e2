"""Tests for recomputing only the stale rows of a rebuilt partition. All orders, events and lookups are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from basketloom.crosscheck import load_sql
from basketloom.operators import key_marks
from basketloom.plans.landing.arrivals import FEEDS, refresh_arrivals
from basketloom.plans.landing.loads import land
from basketloom.plans.mart import refresh
from basketloom.plans.mart.rules import DARKSTORE_MARKER
from basketloom.sources.landing import LandedTable, Period
from basketloom.sources.tables import Tables
from tests.rows import august, event, order
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, write_tables

CUT = datetime(2025, 8, 25)
LATE = datetime(2025, 8, 28)
LATER = datetime(2025, 8, 30)


class Job:
    """Test harness that writes source tables, lands them and refreshes the marts under one directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.rows = {}
        self.store = refresh.MartStore.at(spark, f"{folder}/marts")

    def run(self, period: Period, **changed_tables: list[dict]):
        self.rows |= changed_tables
        data_dir = write_tables(self.folder / "data", **self.rows)
        land(Tables(self.spark, data_dir), f"{self.folder}/landed", period, FEEDS)
        return refresh_arrivals(
            self.spark, data_dir, f"{self.folder}/landed", f"{self.folder}/marts"
        )

    def assert_equals_a_full_rebuild(self) -> None:
        for name in ("daily_mart", "darkstore_mart"):
            assert_matches_sql(
                getattr(self.store, name).read(), load_sql(name), f"{self.folder}/data"
            )


@pytest.fixture
def job(spark, tmp_path) -> Job:
    return Job(spark, tmp_path)


def make_darkstore(code: str) -> dict:
    return {"code": code, "subfrmt": DARKSTORE_MARKER, "open_dt": august(1)}


def economics(order_id: str, loaded_at: datetime = datetime(2025, 8, 1)) -> dict:
    return {
        "order_id": order_id,
        "create_date": august(1),
        "net_revenue": Decimal(7),
        "loaded_at": loaded_at,
    }


def test_recomputes_only_users_with_late_rows(job, monkeypatch):
    users = ("browses", "buys", "costed", "rests")
    orders = [order(user, user, store_id="s") for user in users] + [
        order("more", "buys", store_id="s", loaded_at=LATE)
    ]
    events = [event(user_id=user, store_id="s") for user in users]
    events.append(
        event("cart_cartScreen_view", "browses", store_id="s", loaded_at=LATE)
    )
    economics_rows = [economics("buys"), economics("rests"), economics("costed", LATE)]
    job.run(
        Period(end=CUT),
        order_facts=orders,
        app_events=events,
        order_economics=economics_rows,
        stores=[make_darkstore("s")],
    )
    original_build_mart = refresh.build_mart
    captured_inputs = []

    def spy_build_mart(tables, *args):
        key_columns = {
            "app_events": "user_id",
            "order_facts": "user_id",
            "order_economics": "order_id",
        }
        captured_inputs.append(
            [
                {value for (value,) in collect_sorted_rows(tables[name], key)}
                for name, key in key_columns.items()
            ]
        )
        return original_build_mart(tables, *args)

    monkeypatch.setattr(refresh, "build_mart", spy_build_mart)
    assert job.run(Period(start=CUT)) == [august(1)]
    job.assert_equals_a_full_rebuild()
    assert captured_inputs == 2 * [
        [
            {"browses", "buys", "costed"},
            {"browses", "buys", "costed"},
            {"buys", "costed"},
        ]
    ]


def test_rebuilt_partition_reflects_all_lookup_changes_since_last_build(job):
    events = [
        event(user_id=user, store_id="s")
        for user in ("buys", "cleared", "caught", "twice", "rests")
    ]
    events.append(event(user_id="last", loaded_at=LATER))
    orders = [order("first", "buys", day=2, loaded_at=LATE)]
    newcomer = {"user_id": "twice", "first_date": None}
    lookups = {
        "stores": [make_darkstore("s")],
        "fraud_users": [{"user_id": "cleared"}],
        "newcomers": [newcomer],
    }
    job.run(Period(end=CUT), order_facts=orders, app_events=events, **lookups)
    assert job.run(
        Period(CUT, LATER), fraud_users=[{"user_id": "caught"}, {"user_id": None}]
    ) == [august(2)]
    assert job.run(Period(start=LATER), newcomers=[newcomer, newcomer]) == [august(1)]
    job.assert_equals_a_full_rebuild()


@pytest.mark.parametrize("change", ["another job's rows", "another darkstore"])
def test_recomputes_full_partition_after_external_write_or_darkstore_change(
    job, change
):
    events = [
        event(store_id="s"),
        event(store_id="t"),
        event(user_id="last", loaded_at=LATE),
    ]
    job.run(Period(end=CUT), app_events=events, stores=[make_darkstore("s")])
    if change == "another darkstore":
        job.rows["stores"] = [make_darkstore("t")]
    else:
        job.store.daily_mart.append(job.store.daily_mart.read())
    job.run(Period(start=CUT))
    job.assert_equals_a_full_rebuild()


def test_log_entry_without_arrival_window_treats_all_partition_rows_as_new(
    spark, tmp_path
):
    landed = LandedTable(spark, str(tmp_path), "order_facts")
    source_df = make_df(
        spark,
        "order_facts",
        [order("early"), order("late", loaded_at=LATE), order("other", day=2)],
    )
    landed.load(source_df, Period(end=CUT))
    landed.load(source_df, Period(start=CUT))
    days = {august(1), august(2)}
    assert collect_sorted_rows(landed.added_after(1, days), "order_id") == [("late",)]
    (tmp_path / "order_facts.parquet/_changes/announced/3").write_text("2025-08-01")
    assert collect_sorted_rows(landed.added_after(2, days), "order_id") == [
        ("early",),
        ("late",),
    ]


def test_overloaded_bitmap_has_fixed_size_and_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_marks, "WORDS", 2)
    bitmap = key_marks.KeyBitmap.of(spark.range(100))
    flagged_rows = collect_sorted_rows(bitmap.flag(spark.range(1000), ["id"], "marked"))
    assert bitmap.words.count() == 2 and len(flagged_rows) == 1000
    assert (
        set(range(100))
        < {key for key, is_marked in flagged_rows if is_marked}
        < set(range(1000))
    )
