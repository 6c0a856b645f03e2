"""Readers for the source tables, each a Parquet file or folder named `<table>.parquet` in one data folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.functions.dates import Days, date_filter
from basketloom.session import run_concurrently
from basketloom.sources.footers import find_schema_errors, report_files
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS, SCHEMAS
from basketloom.sources.storage import Folder


class SchemaMismatchError(ValueError):
    """A source table or one of its files is unreadable, lacks a declared column or has a column type mismatch."""


class Tables:
    """The source tables by name, read with their declared schemas on first access.

    The fact tables may be stored in a separate folder, `landed`. DataFrames passed by keyword override the files, so
    catalog tables and test data can be used as well.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        landed: str | None = None,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self._folder, self._landed = folder, landed
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in self._opened:
            self._opened[name] = self._read(name, [self._path(name)])
        return self._opened[name]

    def scan_days(self, name: str, days: Days) -> DataFrame:
        """Read a fact table for the given days, without listing the files of other date partitions."""
        if days is None:
            return self[name]
        paths = None if name in self._given else self._day_folders(name, days)
        df = (
            self[name]
            if paths is None
            else self._read(name, paths, basePath=self._path(name))
        )
        return df.where(date_filter(DATE_PARTITION_COLUMNS[name], days))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return Tables(
            self.spark, self._folder, self._landed, **{**self._given, **overrides}
        )

    def report_files(self, name: str, days: Days = None) -> DataFrame:
        """Run `report_files` on every file that a scan of the given days reads."""
        paths = self._day_folders(name, days)
        return report_files(
            self.spark, SCHEMAS[name], [self._path(name)] if paths is None else paths
        )

    def check(self, *names: str, days: Days = None) -> Tables:
        """Validate every file read for the given days and return `self`, or raise `SchemaMismatchError`.

        A plain read returns nulls for a missing column, so every job that overwrites data validates first.
        """

        def validate_table(name: str) -> None:
            if name not in self._given:
                validate_file_reports(name, self.report_files(name, days))
            elif errors := find_schema_errors(
                dict(create_empty_df(self.spark, SCHEMAS[name]).dtypes),
                dict(self[name].dtypes),
            ):
                raise SchemaMismatchError(f"{name}: {errors['detail']}")

        run_concurrently(
            self.spark,
            *(partial(validate_table, name) for name in dict.fromkeys(names)),
        )
        return self

    def _read(self, name: str, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, SCHEMAS[name])
        schema = StructType.fromDDL(SCHEMAS[name])
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _day_folders(self, name: str, days: Days) -> list[str] | None:
        """Return the existing partition paths for the given days, or None if the whole table must be read."""
        if (
            days is None
            or name not in DATE_PARTITION_COLUMNS
            or (table_dir := Folder(self.spark, self._path(name))).is_file()
        ):
            return None
        prefix = f"{DATE_PARTITION_COLUMNS[name]}="
        entries = set(table_dir.names())
        if not entries or not all(entry.startswith(prefix) for entry in entries):
            return None
        return [
            f"{table_dir.path}/{entry}"
            for entry in sorted(entries.intersection(f"{prefix}{day}" for day in days))
        ]

    def _path(self, name: str) -> str:
        folder = (
            self._landed
            if self._landed and name in DATE_PARTITION_COLUMNS
            else self._folder
        )
        if folder is None:
            raise KeyError(
                f"no DataFrame and no data folder was given for table {name}"
            )
        return f"{folder}/{name}.parquet"


def validate_file_reports(name: str, reports_df: DataFrame) -> None:
    """Raise `SchemaMismatchError` if a table's `report_files` output contains an error."""
    invalid_df = reports_df.where("fault IS NOT NULL")
    if not invalid_df.isEmpty():
        first_error = invalid_df.orderBy("path").first()
        raise SchemaMismatchError(
            f"{first_error.path}, the first of {invalid_df.count()} faulty files of {name}: {first_error.detail}"
        )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return create_small_df(spark, [], schema)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, without needing Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
