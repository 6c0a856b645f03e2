from __future__ import annotations

import csv
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketloom.plans.quality.queries import source_validation
from basketloom.sources.csv_files import read_csv_dump
from basketloom.sources.storage import stage
from basketloom.sources.tables import SchemaMismatchError, Tables
from tests.rows import event, order
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    write_tables,
)


def test_schema_check_fails_on_missing_column_or_type_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": [1], "extra": ["x"]}), tmp_path / "newcomers.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="user_id should be string but is bigint; first_date .* is missing",
    ):
        Tables(spark, str(tmp_path)).check("newcomers")


def test_dropped_rows_are_quarantined_with_a_reason(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        order_facts=[
            order("good"),
            order("void", is_cancelled=None),
            order("bad", "cheat"),
        ],
        app_events=[event(), event(service_name=None), event("other", user_id=None)],
        fraud_users=[{"user_id": "cheat"}] * 2,
    )
    source_validation(spark, data_dir, str(tmp_path))
    dropped_orders_df, dropped_events_df = (
        spark.read.parquet(f"{tmp_path}/dropped_{name}")
        for name in ("order_facts", "app_events")
    )
    assert collect_sorted_rows(dropped_orders_df, "order_id", "reason") == [
        ("bad", "fraud"),
        ("void", "cancelled"),
    ]
    assert collect_sorted_rows(dropped_events_df, "reason") == [
        ("no_service",),
        ("untracked",),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_read_across_many_splits_preserves_embedded_newlines(
    spark, tmp_path, line_end
):
    rng = random.Random(1)
    tokens = ["слово", " ", ",", '"', "\n", "\n\n", "\r\n", "\\", "7,x\n"]
    rows = [
        (key, "".join(rng.choices(tokens, k=rng.choice([1, 3, 8, 8, 900]))))
        for key in range(300)
    ]
    with (tmp_path / "dump.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("key", "text"), *rows, ()]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        assert_same_rows(
            read_csv_dump(spark, str(tmp_path), "key int, text string"), rows
        )


def test_local_mode_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_staging_tables_are_written_to_shared_checkpoint_dir(spark):
    staged = stage(spark.range(5), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged.count == 5 and all(
        checkpoint_dir.removeprefix("file:") in file
        for file in staged.rows.inputFiles()
    )
