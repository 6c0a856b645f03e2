from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketloom.operators import layout
from basketloom.sources.day_table import DayTable
from tests.rows import august
from tests.support import (
    list_data_files,
    make_df,
    collect_sorted_rows,
    session_settings,
)

SCHEMA = "day date, value string"


@pytest.fixture
def table(spark, tmp_path) -> DayTable:
    table = DayTable(spark, str(tmp_path / "a table"), SCHEMA, "day", ("value",))
    table.replace_days(values(spark, {1: "ba", 2: "c", 3: "d"}))
    return table


def values(spark, letters_by_day: dict[int, str]):
    rows = [
        {"day": august(day), "value": letter}
        for day, letters in letters_by_day.items()
        for letter in letters
    ]
    return make_df(spark, SCHEMA, rows)


def content(table: DayTable) -> str:
    return " ".join(
        f"{day.day}{value}" for day, value in collect_sorted_rows(table.read())
    )


def test_files_are_partitioned_by_day_and_sorted(table):
    assert table.stored_days() == [august(1), august(2), august(3)]
    assert pq.read_table(f"{table.path}/day=2025-08-01")["value"].to_pylist() == [
        "a",
        "b",
    ]


def test_only_listed_partitions_are_overwritten_or_cleared(spark, table):
    untouched_files = {
        file
        for file in list_data_files(table.path)
        if file.parent.name == "day=2025-08-02"
    }
    for _ in range(2):
        table.replace_days(
            values(spark, {1: "xx", 2: "y", 5: "z"}),
            [august(1), august(3), august(5), august(6)],
        )
        assert content(table) == "1x 1x 2c 5z"
    assert untouched_files <= list_data_files(table.path)
    assert collect_sorted_rows(
        table.count_days([august(1), august(3), august(9)]), "row_count"
    ) == [(0,), (0,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    class FailingTable(DayTable):
        def arrange(self, df):
            value = F.when(
                F.col("value") == "z", F.raise_error("made-up failure")
            ).otherwise(F.col("value"))
            return super().arrange(df).withColumn("value", value)

    files_before = list_data_files(table.path)
    with pytest.raises(Exception, match="made-up failure"):
        FailingTable(spark, table.path, SCHEMA, "day").replace_days(
            values(spark, {1: "x", 2: "yz"})
        )
    assert (
        list_data_files(table.path) == files_before and content(table) == "1a 1b 2c 3d"
    )


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, table):
    orphaned_dir = Path(
        table.path, "_temporary/0/task_202508010000_0001_m_000000/day=2025-08-04"
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(pa.table({"value": ["e"]}), orphaned_dir / "part-00000.parquet")
    table.append(values(spark, {4: "e"}))
    assert content(table) == "1a 1b 2c 3d 4e"


def test_recovery_completes_interrupted_revision_from_staged_rows(spark, table):
    class CrashingTable(DayTable):
        def replace_days(self, df, days=None):
            super().replace_days(df.limit(0), days[:1])
            raise RuntimeError("made-up crash after a day was cleared")

    days = [august(1), august(2)]
    revised_df = table.read(days).withColumn("value", F.upper("value"))
    with pytest.raises(RuntimeError):
        CrashingTable(spark, table.path, SCHEMA, "day").revise(revised_df, days, "r1")
    assert content(table) == "2c 3d"
    assert table.recover() == table.recover() == "r1"
    assert content(table) == "1A 1B 2C 3d"


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "SMALL_INPUT_BYTES", 0)
    table = DayTable(spark, str(tmp_path), SCHEMA, "day")
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "DATE '2025-08-01' AS day", "sha(string(id)) AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        table.replace_days(df)
    assert len(list_data_files(tmp_path)) >= 4 and table.read().count() == 50_000
