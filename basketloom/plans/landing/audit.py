"""Audit of the source files that would fail a load, with valid row counts per day."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.dates import Days
from basketloom.plans.landing.loads import FACT_TABLES
from basketloom.session import run_concurrently
from basketloom.sources.footers import FAULTS
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS
from basketloom.sources.storage import store
from basketloom.sources.tables import Tables


@dataclass(frozen=True)
class SourceAudit:
    """`files` reports on every file, with its `source_table` and `stored_day`. `faulty` is the saved invalid subset."""

    files: DataFrame
    faulty: DataFrame

    @classmethod
    def run(
        cls,
        tables: Tables,
        target: str | None = None,
        days: Days = None,
        table_names: Collection[str] = FACT_TABLES,
    ) -> SourceAudit:
        """Validate the footer of every file for `days`, and list the invalid files in `faulty_files` under `target`.

        For a table that is not partitioned by date, all files are validated and `stored_day` is null.
        """

        def audit_table(name: str) -> DataFrame:
            day = F.regexp_extract(
                "path", f".*/{DATE_PARTITION_COLUMNS[name]}=([^/]*)/", 1
            ).try_cast("date")
            source_cols = F.lit(name).alias("source_table"), day.alias("stored_day")
            return tables.report_files(name, days).select(*source_cols, "*")

        files = reduce(
            DataFrame.union,
            run_concurrently(
                tables.spark, *(partial(audit_table, name) for name in table_names)
            ),
        )
        return cls(
            files,
            store(
                files.filter("fault IS NOT NULL").drop("rows"), target, "faulty_files"
            ),
        )

    def by_day(self) -> DataFrame:
        """Summarize each day with rows or invalid files: most severe fault or 'ok', its column, and valid row count."""
        severity_rank = F.array_position(F.lit(list(FAULTS)), F.col("fault"))
        most_severe = F.min(
            F.when(severity_rank > 0, F.struct(severity_rank, "fault", "bad_column"))
        )
        daily_summary = self.files.groupBy("source_table", "stored_day").agg(
            F.coalesce(most_severe["fault"], F.lit("ok")).alias("outcome"),
            F.count("fault").alias("bad_files"),
            most_severe["bad_column"].alias("bad_column"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("sound_rows"),
        )
        return daily_summary.filter("bad_files > 0 OR sound_rows > 0")
