"""Tests for splitting day partitions into buckets as they grow."""

from __future__ import annotations

import pytest

from basketloom.sources.bucketed_table import (
    BucketedTable,
    BucketPartition,
    resolve_bucketed_table,
)
from basketloom.sources.day_table import DayTable
from tests.rows import august
from tests.support import list_data_files, collect_sorted_rows

SCHEMA = "day date, key bigint, value string"


def values(spark, day: int, num_keys: int):
    return spark.range(num_keys).selectExpr(
        f"DATE '{august(day)}' AS day", "id AS key", "md5(string(id)) AS value"
    )


def make_table(spark, path, bucket_bytes: int) -> BucketedTable:
    table = BucketedTable(
        spark, str(path), SCHEMA, "day", key="key", bucket_bytes=bucket_bytes
    )
    table.replace_days(
        values(spark, 1, 3000).union(values(spark, 2, 10)), [august(1), august(2)]
    )
    return table


def list_used_buckets(table: BucketedTable) -> list[tuple[int, int]]:
    return [
        (partition.day.day, partition.bucket)
        for partition in table.partitions_of(table.read())
    ]


def test_only_large_days_are_split_and_single_key_change_rewrites_one_bucket(
    spark, tmp_path
):
    table = make_table(spark, tmp_path, 80_000)
    assert list_used_buckets(table) == [(1, 4), (1, 5), (1, 6), (1, 7), (2, 1)]
    files_before = list_data_files(tmp_path)
    partitions = table.partitions_of(values(spark, 1, 1))
    table.revise(
        table.read(partitions).filter("key <> 0"), partitions, "without one key"
    )
    table.tidy(partitions)
    assert {str(file.parent) for file in list_data_files(tmp_path) ^ files_before} == {
        f"day={partitions[0]}"
    }
    day_table = DayTable(spark, str(tmp_path), SCHEMA, "day")
    assert collect_sorted_rows(day_table.read([august(1)])) == collect_sorted_rows(
        values(spark, 1, 3000).filter("key <> 0")
    )


def test_partition_reads_are_consistent_across_bucket_layouts(spark, tmp_path):
    tables = [
        make_table(spark, tmp_path / str(size), size)
        for size in (10**9, 80_000, 20_000)
    ]
    for table in tables:
        partitions = table.partitions_of(
            values(spark, 1, 2).union(values(spark, 2, 1)).union(values(spark, 3, 1))
        )
        for other in tables:
            assert collect_sorted_rows(
                other.read_within(partitions)
            ) == collect_sorted_rows(table.read(partitions))
    assert len(tables[2].read_within([BucketPartition(august(1), 5)]).inputFiles()) == 4


def test_recovery_completes_interrupted_split_and_keeps_last_revision_name(
    spark, tmp_path
):
    class CrashingTable(BucketedTable):
        def _replace(self, df, partitions):
            super()._replace(df, partitions[:3])
            raise RuntimeError("made-up crash")

    table = make_table(spark, tmp_path, 10**9)
    partitions = [BucketPartition(august(1), 1)]
    table.revise(table.read(partitions), partitions, "batch 7")
    with pytest.raises(RuntimeError, match="made-up crash"):
        CrashingTable(
            spark, table.path, SCHEMA, "day", key="key", bucket_bytes=80_000
        ).tidy(partitions)
    assert table.read().count() < 3010
    assert (
        table.recover() == "batch 7"
        and table.read().distinct().count() == table.read().count() == 3010
    )


def test_table_created_by_batch_job_stays_unbucketed(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), SCHEMA, "day")
    assert isinstance(resolve_bucketed_table(table, "key"), BucketedTable)
    table.replace_days(values(spark, 1, 3))
    assert resolve_bucketed_table(table, "key") is table
