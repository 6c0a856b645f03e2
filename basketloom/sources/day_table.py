"""A Parquet table with one partition per day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.dates import (
    Days,
    day_array,
    collect_distinct_days,
    date_filter,
)
from basketloom.sources.partitioned_table import PartitionedTable


class DayTable(PartitionedTable[date]):
    """A `PartitionedTable` whose partition column is a date."""

    @property
    def day(self) -> str:
        return self.partition_column

    def stored_days(self) -> list[date]:
        """Return the days that have a partition, even an empty one."""
        return self.stored()

    def count_days(self, days: Collection[date]) -> DataFrame:
        """Return `stored_day` and `row_count` for each given day, with a count of 0 for days without rows."""
        date_spine = self.spark.range(1).select(
            F.explode(day_array(days)).alias("stored_day"), F.lit(0).alias("n")
        )
        stored_df = self.read(days).select(self.day, F.lit(1))
        return (
            date_spine.union(stored_df)
            .groupBy("stored_day")
            .agg(F.sum("n").alias("row_count"))
        )

    def partitions_of(self, df: DataFrame) -> list[date]:
        return collect_distinct_days(df, self.day)

    def replace_days(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions for `days` with the matching rows of `df`, leaving other partitions unchanged.

        A crash may lose a partition being overwritten, so derive `df` from those same partitions only if the caller
        can rebuild them. Otherwise, use `revise`.
        """
        super()._replace(df.filter(date_filter(self.day, days)), days)

    def _replace(self, df: DataFrame, partitions: Days) -> None:
        self.replace_days(df, partitions)

    def _value(self, text: str) -> date:
        return date.fromisoformat(text)
