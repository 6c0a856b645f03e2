"""Tests for key index lookups against an in-memory set, and for I/O cost as the index grows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from basketloom.sources.key_index import RUNS_PER_MERGE, IndexLayout, KeyIndex
from basketloom.sources.storage import Folder
from basketloom.sources.tables import create_small_df
from tests.support import list_data_files, collect_sorted_rows, session_settings

SCHEMA = "key string, value bigint"
TINY_LAYOUT = IndexLayout(
    bucket_rows=300, page_rows=8, small_run_rows=40, max_probes=60
)
# Exclude checksums and read-ahead so that file system metrics count only the bytes Parquet requests.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "512",
}


def users(spark, start: int, stop: int, step: int = 1):
    """Generate rows with hashed keys that are spread across the key space, like real user IDs."""
    return spark.range(start, stop, step).selectExpr(
        "md5(string(id)) AS key", "id AS value"
    )


def file_sizes(folder: Path) -> dict[Path, int]:
    return {file: (folder / file).stat().st_size for file in list_data_files(folder)}


def get_total_bytes_read(spark) -> int:
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def test_page_and_bucket_lookups_match_reference_set_after_merges(spark, tmp_path):
    rng = random.Random(1)
    index = KeyIndex(spark, str(tmp_path), SCHEMA, "key", TINY_LAYOUT)
    added_rows = set()
    assert (
        index.is_empty()
        and index.look_up(create_small_df(spark, [("a",)], "key string")).count() == 0
    )
    for size in (0, 900, 5, 30, 30, 1, 100, 100, 100, 30, 2):
        rows = [(str(rng.randrange(1500)), rng.randrange(2)) for _ in range(size)]
        index.add(create_small_df(spark, rows, SCHEMA))
        added_rows.update(rows)
    for size in (0, 1, 55, 700):
        keys = {str(rng.randrange(1500)) for _ in range(size)}
        matched_df = index.look_up(
            create_small_df(
                spark, [(key,) for key in [*keys, *keys, None]], "key string"
            )
        )
        assert set(collect_sorted_rows(matched_df)) == {
            row for row in added_rows if row[0] in keys
        }
    lookup_rows = [*sorted(added_rows)[:5], ("0", 7)]
    assert set(
        collect_sorted_rows(index.look_up(create_small_df(spark, lookup_rows, SCHEMA)))
    ) == set(lookup_rows[:5])


def test_compaction_bounds_run_count_without_rewriting_much_larger_runs(
    spark, tmp_path
):
    index = KeyIndex(spark, str(tmp_path), SCHEMA, "key", IndexLayout(small_run_rows=1))
    index.add(users(spark, 100, 5000))
    initial_files = list_data_files(tmp_path)
    for i in [*range(19), 18]:
        index.add(users(spark, i, i + 1))
    assert (
        initial_files <= list_data_files(tmp_path)
        and len(list_data_files(tmp_path)) <= 2 * RUNS_PER_MERGE
    )
    assert index.look_up(users(spark, 0, 200).select("key")).distinct().count() == 119


def test_add_that_fails_before_commit_is_not_visible(spark, tmp_path, monkeypatch):
    index = KeyIndex(spark, str(tmp_path), SCHEMA, "key")
    for i in range(RUNS_PER_MERGE - 1):
        index.add(users(spark, i, i + 1))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "write_note", None)
        index.add(users(spark, 7, 8))
    assert collect_sorted_rows(index.look_up(users(spark, 0, 10)), "value") == [
        (0,),
        (1,),
        (2,),
    ]
    index.add(users(spark, 8, 9))
    assert collect_sorted_rows(index.look_up(users(spark, 0, 10)), "value") == [
        (0,),
        (1,),
        (2,),
        (8,),
    ]


def test_lookup_lists_only_buckets_of_requested_keys(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path), "id bigint", "id", TINY_LAYOUT)
    index.add(spark.range(4000))
    matched_df = index.look_up(spark.range(7, 8).selectExpr("int(id) AS id"))
    assert (
        collect_sorted_rows(matched_df) == [(7,)]
        and len(matched_df.inputFiles()) == 1
        and len(list_data_files(tmp_path)) == 16
    )


def test_batch_io_stays_roughly_constant_when_index_grows_tenfold(spark, tmp_path):
    def measure_batch_io(index_size: int) -> tuple[int, int]:
        folder = tmp_path / str(index_size)
        index = KeyIndex(spark, str(folder), SCHEMA, "key")
        index.add(users(spark, 0, index_size))
        batch_df = users(spark, 0, 2 * index_size, index_size // 500)
        sizes_before = file_sizes(folder)
        bytes_read_before = get_total_bytes_read(spark)
        with session_settings(spark, READ_METRICS_CONF):
            assert len(index.look_up(batch_df.select("key")).collect()) == 500
        bytes_read = get_total_bytes_read(spark) - bytes_read_before
        index.add(batch_df)
        return bytes_read, sum(
            size
            for file, size in file_sizes(folder).items()
            if file not in sizes_before
        )

    (read_small, written_small), (read_large, written_large) = measure_batch_io(
        300_000
    ), measure_batch_io(3_000_000)
    assert 0 < read_large < 1.6 * read_small and 0 < written_large < 1.1 * written_small
