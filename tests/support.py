"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.sources.schemas import SCHEMAS
from basketloom.sources.storage import Folder, create_scratch_folder


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts. `schema` is a source table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write the given rows as Parquet source tables and return the folder path. Other tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"\n{row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the columns and rows that DuckDB returns for `sql` over the same files."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(df, cursor.fetchall())


def list_data_files(folder: Path | str) -> set[Path]:
    """Return the paths of a table's data files, relative to its folder."""
    files = (file.relative_to(folder) for file in Path(folder).rglob("part-*"))
    return {
        file
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. Use only for keys not already set, as they are unset on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def largest_shuffle_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's maximum per-task metrics, populated from an event log on exit.

    `rows` and `written` count shuffle records read and written; `input_bytes` counts bytes read from files and caches.
    Partition coalescing is disabled so that a small table is distributed like a large one.
    """
    jvm = spark._jvm
    context = spark._jsc.sc()
    folder = Folder(spark, create_scratch_folder(spark, "event-log"))
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.address()), log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield (max_metrics := SimpleNamespace())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    lines = folder.read_note("events").split("\n")
    tasks = [
        json.loads(line)["Task Metrics"] for line in lines if '"Task Metrics"' in line
    ]
    max_metrics.rows = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    max_metrics.written = max(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    max_metrics.input_bytes = max(task["Input Metrics"]["Bytes Read"] for task in tasks)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is not None, str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
