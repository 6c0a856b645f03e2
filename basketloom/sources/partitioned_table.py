"""A partitioned Parquet table that supports idempotent loads."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.layout import cluster_for_write
from basketloom.sources.storage import Folder, append_writer
from basketloom.sources.tables import create_empty_df

Value = TypeVar("Value")

# A partition with files from more than this many writes is worth compacting.
MAX_WRITES = 8

_PENDING, _APPLIED = "_pending", "_applied"


@dataclass(frozen=True)
class PartitionedTable(ABC, Generic[Value]):
    """A table at `path`, partitioned by one column and sorted by `sort_by` within each file.

    Supports one writer at a time. New files become visible only after the whole write has succeeded.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str
    sort_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return self._empty.columns

    @property
    def folder_columns(self) -> list[str]:
        """The columns that determine a partition's directory path."""
        return [self.partition_column]

    @abstractmethod
    def partitions_of(self, df: DataFrame) -> list[Value]:
        """Return the partitions that the rows belong to."""

    def stored(self, partitions: Collection[Value] | None = None) -> list[Value]:
        """List existing partition values, optionally limited to `partitions`. Includes truncated partitions."""
        values = list(map(self._value, self._folder_values()))
        return (
            values
            if partitions is None
            else sorted(set(partitions).intersection(values))
        )

    def file_names(self, value: Value) -> list[str]:
        """List a partition's file names, which are unique across writes."""
        return self._folder.names(self._partition(value))

    def fragmented(self, partitions: Collection[Value] | None = None) -> list[Value]:
        """List the partitions with files from more than `MAX_WRITES` writes."""

        def get_write_ids(value: Value) -> set[str]:
            return {
                re.sub(r"^part-\d+|c\d+\..*", "", name)
                for name in self._folder.names(self._partition(value))
            }

        return [
            value
            for value in self.stored(partitions)
            if len(get_write_ids(value)) > MAX_WRITES
        ]

    def read(self, partitions: Collection[Value] | None = None) -> DataFrame:
        """Read the given partitions, listing only their directories. A new table reads as empty."""
        paths = [
            f"{self.path}/{self._partition(value)}" for value in self.stored(partitions)
        ]
        if not paths:
            return self._empty
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        append_writer(self.arrange(df)).partitionBy(*self.folder_columns).parquet(
            self.path
        )

    def append_batch(
        self, df: DataFrame, partitions: Collection[Value], batch_id: str
    ) -> None:
        """Idempotently append rows to the given partitions, recording `batch_id` in the table's `batch` column.

        A partition is rewritten first if it already has rows from this batch or needs compaction.
        """
        self.recover()
        replayed = self.partitions_of(
            self.read(partitions).filter(F.col("batch") == batch_id)
        )
        to_rewrite = {*replayed, *self.fragmented(partitions)}
        self.revise(
            self.read(to_rewrite).filter(F.col("batch") != batch_id),
            to_rewrite,
            batch_id,
        )
        self.append(self._placed(df.withColumn("batch", F.lit(batch_id)), partitions))

    def tidy(self, partitions: Collection[Value]) -> None:
        """Post-write hook that lets a subclass reorganize the written partitions."""

    def revise(
        self, df: DataFrame, partitions: Collection[Value], revision: str
    ) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        The rows could not be recomputed after a crash partway through the overwrite, so they are first
        staged beside the table. Call `recover` before reading the table for a revision.
        """
        if not partitions:
            return
        df.selectExpr(*self.columns).write.mode("overwrite").parquet(
            self._revision.path
        )
        self._revision.write_note(
            _PENDING,
            json.dumps({"name": revision, "partitions": sorted(map(str, partitions))}),
        )
        self.recover()

    def recover(self) -> str | None:
        """Finish any revision that was staged but not fully applied, and return the latest revision's name."""
        if self._revision.holds(_PENDING):
            partitions = json.loads(self._revision.read_note(_PENDING))["partitions"]
            staged_df = self.spark.read.schema(self.schema).parquet(self._revision.path)
            self._replace(staged_df, list(map(self._value, partitions)))
            self._revision.rename(_PENDING, _APPLIED)
        if self._revision.holds(_APPLIED):
            return json.loads(self._revision.read_note(_APPLIED))["name"]
        return None

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare rows for writing: select the table's columns, cluster by partition and sort."""
        output_df = df.selectExpr(*dict.fromkeys([*self.columns, *self.folder_columns]))
        return cluster_for_write(output_df, self.folder_columns, self.sort_by)

    @abstractmethod
    def _value(self, text: str) -> Value:
        """Parse the value part of a partition directory name."""

    def _folder_values(self) -> list[str]:
        prefix = f"{self.partition_column}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        ]

    def _placed(self, df: DataFrame, partitions: Collection[Value]) -> DataFrame:
        """Return the rows, which belong to the given partitions, with all `folder_columns` present."""
        return df

    def _replace(self, df: DataFrame, partitions: Collection[Value] | None) -> None:
        """Overwrite the partitions with exactly the given rows, all of which must belong to them."""
        partition_dirs = [self._partition(value) for value in self.stored(partitions)]
        old_files = {
            directory: self._folder.names(directory)[:1] for directory in partition_dirs
        }
        writer = (
            self.arrange(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*self.folder_columns).parquet(self.path)
        # Dynamic overwrite skips partitions without new rows, so truncate those that still have an old file.
        for directory, files in old_files.items():
            if any(self._folder.holds(f"{directory}/{file}") for file in files):
                self._empty.drop(self.partition_column).write.mode("overwrite").parquet(
                    f"{self.path}/{directory}"
                )

    def _partition(self, value: Value) -> str:
        return f"{self.partition_column}={value}"

    @cached_property
    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _revision(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_revisions/latest")
