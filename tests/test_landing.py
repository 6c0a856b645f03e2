"""Tests for landing sources into daily partitions and validating their files. All corrupt files are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketloom.crosscheck import load_sql
from basketloom.functions.dates import day_range
from basketloom.plans.landing.audit import SourceAudit
from basketloom.plans.landing.loads import FACT_TABLES, load_pending_arrivals, land
from basketloom.plans.mart import build, refresh
from basketloom.plans.mart.refresh import MartStore
from basketloom.sources import footers
from basketloom.sources.day_table import DayTable
from basketloom.sources.landing import LandedTable, Period
from basketloom.sources.storage import Folder
from basketloom.sources.tables import SchemaMismatchError, Tables
from tests.rows import august, event, order, make_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    data_folder,
    make_df,
    collect_sorted_rows,
    session_settings,
)


def noon(day: int) -> datetime:
    return datetime(2025, 8, day, 12)


def make_orders_df(spark, *orders):
    return make_df(spark, "order_facts", list(orders))


def stored_ids(landed: LandedTable) -> str:
    return "".join(
        order_id for (order_id,) in collect_sorted_rows(landed.table.read(), "order_id")
    )


def write_file(path: Path, table: pa.Table) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


@pytest.fixture
def landed(spark, tmp_path) -> LandedTable:
    return LandedTable(spark, str(tmp_path / "a folder"), "order_facts")


def test_overlapping_out_of_order_windows_reproduce_sources(spark, odd_data, tmp_path):
    sources = Tables(spark, odd_data)
    for window in (
        Period(noon(10), noon(18)),
        Period(start=noon(15)),
        Period(end=noon(12)),
    ):
        land(sources, str(tmp_path), window)
    for name in FACT_TABLES:
        landed_df = Tables(spark, str(tmp_path))[name]
        assert landed_df.dtypes == sources[name].dtypes and collect_sorted_rows(
            landed_df
        ) == collect_sorted_rows(sources[name])


def test_late_rows_are_appended_to_their_partition_without_rewriting_files(
    spark, landed
):
    duplicate_order = order("b", day=1, loaded_at=noon(9))
    source_df = make_orders_df(
        spark,
        order("a", day=1),
        order("c", day=2),
        order("n", day=2, loaded_at=None),
        duplicate_order,
        duplicate_order,
    )
    assert landed.load(source_df, Period(end=noon(9))) == {august(1): 1, august(2): 2}
    files_before = list_data_files(landed.table.path)
    assert landed.load(source_df, Period(noon(9), noon(10))) == {august(1): 2}
    (new_file,) = list_data_files(landed.table.path) ^ files_before
    assert new_file.parent.name == "created_dt=2025-08-01"
    assert landed.load(source_df, Period(noon(9), noon(10))) == {}
    assert (
        list_data_files(landed.table.path) == files_before | {new_file}
        and stored_ids(landed) == "abbcn"
    )


def test_retry_completes_partially_written_load(spark, landed, monkeypatch):
    source_df = make_orders_df(
        spark, *[order("a", day=1)] * 3, order("b", day=2), order("c", day=3)
    )
    original_append = DayTable.append

    def append_subset_and_fail(table, _):
        original_append(
            table, make_orders_df(spark, order("a", day=1), order("b", day=2))
        )
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(DayTable, "append", append_subset_and_fail)
        landed.load(source_df, Period(end=noon(5)))
    assert landed.complete_until() == datetime.min
    assert landed.load(source_df, Period(end=noon(6))) == {august(1): 2, august(3): 1}
    assert stored_ids(landed) == "aaabc" and landed.complete_until() == noon(6)


def test_reloading_window_picks_up_new_source_rows(spark, landed):
    landed.load(make_orders_df(spark, order("a"), order("b")), Period())
    assert landed.load(make_orders_df(spark, order("a"), order("a")), Period()) == {
        august(1): 1
    }
    assert stored_ids(landed) == "aab"


def test_loading_new_window_does_not_read_existing_rows(spark, landed, monkeypatch):
    source_df = make_orders_df(spark, order("a"), order("b", loaded_at=noon(2)))
    landed.load(source_df, Period(end=noon(1)))
    monkeypatch.setattr(DayTable, "read", None)
    assert landed.load(source_df, Period(noon(1), noon(3))) == {august(1): 1}


def test_null_partition_date_fails_load_before_writing(spark, landed):
    with pytest.raises(ValueError, match="1 rows .* have no created_dt"):
        landed.load(
            make_orders_df(spark, order("a"), order("b", created_dt=None)), Period()
        )
    assert landed.table.stored_days() == []


def test_load_pending_arrivals_backfills_missed_window(spark, tmp_path):
    sources = make_tables(
        spark, order_facts=[order(str(day), day=day) for day in (1, 3, 5, 9)]
    )
    for window in (Period(end=noon(2)), Period(noon(4), noon(6))):
        land(sources, str(tmp_path), window)
    assert load_pending_arrivals(sources, str(tmp_path), noon(7))["order_facts"] == {
        august(3): 1
    }
    assert load_pending_arrivals(sources, str(tmp_path), noon(7)) == {}
    assert Tables(spark, str(tmp_path))["app_events"].count() == 0


def test_refresh_from_landed_tables_reads_six_partitions_and_matches_sql(
    spark, tmp_path
):
    data_dir = data_folder("sf0.001")
    days = day_range(august(14), august(19))
    land(Tables(spark, data_dir), f"{tmp_path}/landed", Period())
    sources = Tables(spark, data_dir, landed=f"{tmp_path}/landed")
    store = MartStore.at(spark, f"{tmp_path}/marts")
    refresh.nightly_refresh(sources, store, august(19), august(20))
    expected_sql = f"FROM ({load_sql('daily_mart')}) WHERE event_date BETWEEN '{days[0]}' AND '{days[-1]}'"
    assert_matches_sql(store.daily_mart.read(), expected_sql, data_dir)

    input_files = map(
        Path, build.build_mart(sources, store.registry.read(), days=days).inputFiles()
    )
    assert {
        file.parent.name[-10:] for file in input_files if "landed" in file.parts
    } == set(map(str, days))


def test_invalid_file_fails_only_loads_that_read_its_partition(spark, tmp_path):
    sources = make_tables(
        spark,
        order_facts=[order(name, day=18) for name in "abc"],
        app_events=[event(day=2)],
    )
    land(sources, str(tmp_path), Period())
    store = MartStore.at(spark, f"{tmp_path}/marts")
    lookups = {name: sources[name] for name in ("newcomers", "fraud_users", "stores")}
    refresh.rebuild_days(Tables(spark, str(tmp_path), **lookups), store)

    (tmp_path / "app_events.parquet/event_date=2025-08-02/cut-off.parquet").write_bytes(
        b"PAR1"
    )
    refresh.nightly_refresh(
        Tables(spark, str(tmp_path), **lookups), store, august(19), august(20)
    )
    mart_files = list_data_files(tmp_path / "marts")
    valid_table = make_arrow_table("order_facts", [order("d")]).drop_columns(
        "created_dt"
    )
    for name, table in {
        "a": valid_table,
        "m": valid_table.rename_columns({"is_cancelled": "cancelled"}),
        "z": valid_table,
    }.items():
        write_file(
            tmp_path / f"order_facts.parquet/created_dt=2025-08-18/{name}.parquet",
            table,
        )
    with pytest.raises(
        SchemaMismatchError,
        match="m.parquet.*is_cancelled should be int but is missing",
    ):
        refresh.nightly_refresh(
            Tables(spark, str(tmp_path), **lookups), store, august(19), august(20)
        )
    with pytest.raises(SchemaMismatchError, match="cut-off.parquet"):
        refresh.backfill(
            Tables(spark, str(tmp_path), **lookups), store, august(1), august(3)
        )
    assert mart_files and list_data_files(tmp_path / "marts") == mart_files


@pytest.fixture
def damaged(tmp_path) -> dict[str, tuple]:
    """Write date-partitioned order economics to `tmp_path` and return each file's expected (fault, bad column, row count)."""
    rows = [{"order_id": str(i) * 30} for i in range(500)]
    valid_table = make_arrow_table("order_economics", rows).drop_columns("create_date")
    string_revenue_table = valid_table.drop_columns("net_revenue").append_column(
        "net_revenue", valid_table["order_id"]
    )
    utc_timestamps = valid_table["loaded_at"].cast(pa.timestamp("us", "UTC"))
    tz_aware_table = valid_table.drop_columns("loaded_at").append_column(
        "loaded_at", utc_timestamps
    )
    file_cases = {
        (1, "sound"): (valid_table, (None, None, 500)),
        (1, "reordered and wider"): (
            valid_table.select(range(7, -1, -1)).append_column("x", valid_table[0]),
            (None, None, 500),
        ),
        (2, "text"): (string_revenue_table, ("wrong_type", "net_revenue", None)),
        (2, "text and lacking"): (
            string_revenue_table.drop_columns("coupon_name"),
            ("missing_column", "coupon_name", None),
        ),
        (3, "zoned"): (tz_aware_table, ("wrong_type", "loaded_at", None)),
        (3, "50% short"): (valid_table.slice(0, 250), (None, None, 250)),
        (5, "no rows"): (valid_table.slice(0, 0), (None, None, 0)),
    }
    table_dir = tmp_path / "order_economics.parquet"
    for (day, name), (table, _) in file_cases.items():
        write_file(table_dir / f"create_date={august(day)}" / name, table)
    valid_bytes = write_file(
        table_dir / f"create_date={august(4)}" / "_hidden", valid_table
    ).read_bytes()
    corrupt_files = {
        "half": valid_bytes[: len(valid_bytes) // 2],
        "no bytes": b"",
        "holed": valid_bytes[:50] + valid_bytes[900:],
        "csv": b"a,b\n" * 9,
    }
    for name, content in corrupt_files.items():
        (table_dir / f"create_date={august(4)}" / name).write_bytes(content)
    readable_reports = {name: report for (_, name), (_, report) in file_cases.items()}
    return readable_reports | dict.fromkeys(corrupt_files, ("unreadable", None, None))


def collect_file_reports(spark, path: str, files_per_task: int) -> dict[str, tuple]:
    schema = "create_date date, net_revenue decimal(18,3), coupon_name string, loaded_at timestamp_ntz"
    reports_df = footers.report_files(spark, schema, [path], files_per_task)
    return {
        Path(path).name: tuple(report)
        for path, *report in collect_sorted_rows(
            reports_df, "path", "fault", "bad_column", "rows"
        )
    }


def test_executors_validate_footers_and_driver_rechecks_only_unreadable_files(
    spark, tmp_path, damaged, monkeypatch
):
    original_read_tail = Folder.read_tail
    rechecked_files = set()

    def spy_read_tail(file, size):
        rechecked_files.add(Path(file.path).name)
        return original_read_tail(file, size)

    monkeypatch.setattr(Folder, "read_tail", spy_read_tail)
    assert collect_file_reports(spark, str(tmp_path), files_per_task=3) == damaged
    assert rechecked_files == {
        name for name, (fault, *_) in damaged.items() if fault == "unreadable"
    }
    assert collect_file_reports(spark, str(tmp_path), files_per_task=100) == damaged


def test_validates_files_accessible_only_through_spark(spark, tmp_path, damaged):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.audit.link./mounted", tmp_path.as_uri()
    )
    assert (
        collect_file_reports(
            spark, "viewfs://audit/mounted/order_economics.parquet", files_per_task=3
        )
        == damaged
    )


def test_audit_reports_most_severe_fault_per_day_and_records_invalid_files(
    spark, tmp_path, damaged
):
    def run_audit(days=None) -> SourceAudit:
        return SourceAudit.run(
            Tables(spark, str(tmp_path)),
            f"{tmp_path}/report",
            days,
            ["order_economics"],
        )

    assert [
        (day.day, *rest) for _, day, *rest in collect_sorted_rows(run_audit().by_day())
    ] == [
        (1, "ok", 0, None, 1000),
        (2, "missing_column", 2, "coupon_name", 0),
        (3, "wrong_type", 1, "loaded_at", 250),
        (4, "unreadable", 4, None, 0),
    ]
    run_audit([august(1), august(3), august(9)])
    ((path, fault),) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report/faulty_files"), "path", "fault"
    )
    assert path.endswith("create_date=2025-08-03/zoned") and fault == "wrong_type"
    assert run_audit([august(9)]).by_day().collect() == []


def test_arrival_windows_use_local_time_regardless_of_session_time_zone(spark, landed):
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    source_df = make_orders_df(
        spark,
        order("a", loaded_at=dst_gap_time),
        order("b", loaded_at=datetime(2025, 3, 30, 3, 10)),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        landed.load(source_df, Period(dst_gap_time, datetime(2025, 3, 30, 3)))
    assert stored_ids(landed) == "a"
