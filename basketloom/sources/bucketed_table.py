"""A date-partitioned table that hash-buckets large days by key, so small updates rewrite only part of a day.

Each day has 1, 2, 4 or more buckets, depending on its size. With n buckets, IDs run from n to 2n - 1 and a row is
assigned to bucket n + hash mod n. A day's bucket count can therefore be inferred from the highest ID in its folder
names. Readers can treat the table as a `DayTable`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.dates import collect_distinct_days, date_filter
from basketloom.sources.day_table import DayTable
from basketloom.sources.partitioned_table import PartitionedTable

# A day is rebucketed when its average bucket size exceeds this threshold.
BUCKET_BYTES = 128 * 2**20

_BUCKET_PREFIX = "bucket="


class BucketPartition(NamedTuple):
    """A partition identified by day and bucket ID."""

    day: date
    bucket: int

    def __str__(self) -> str:
        return f"{self.day}/{_BUCKET_PREFIX}{self.bucket}"

    @property
    def siblings(self) -> int:
        """The day's total bucket count, as implied by this bucket ID."""
        return 1 << self.bucket.bit_length() - 1


@dataclass(frozen=True)
class BucketedTable(PartitionedTable[BucketPartition]):
    """A `PartitionedTable` partitioned by date and bucketed by a hash of the `key` column."""

    key: str = field(kw_only=True)
    bucket_bytes: int = field(default=BUCKET_BYTES, kw_only=True)

    @classmethod
    def like(
        cls, table: DayTable, key: str, bucket_bytes: int = BUCKET_BYTES
    ) -> BucketedTable:
        """Create a bucketed table with the same path, schema and sort order as `table`."""
        return cls(
            table.spark,
            table.path,
            table.schema,
            table.day,
            table.sort_by,
            key=key,
            bucket_bytes=bucket_bytes,
        )

    @property
    def folder_columns(self) -> list[str]:
        return [self.partition_column, "bucket"]

    def stored_days(self) -> list[date]:
        """Return the days that have at least one bucket partition, even an empty one."""
        return list(map(date.fromisoformat, self._folder_values()))

    def stored(
        self, candidates: Collection[BucketPartition] | None = None
    ) -> list[BucketPartition]:
        days = (
            self.stored_days()
            if candidates is None
            else {part.day for part in candidates}
        )
        partitions = {part for day in days for part in self._cells_on(day)}
        return sorted(
            partitions if candidates is None else partitions.intersection(candidates)
        )

    def partitions_of(
        self, df: DataFrame, days: Collection[date] | None = None
    ) -> list[BucketPartition]:
        """Return the partitions that the rows of `df` map to, based on their day and key.

        `df` is not scanned if `days` is given and none of those days has more than one bucket.
        """
        days = (
            collect_distinct_days(df, self.partition_column) if days is None else days
        )
        bucket_counts = self._divisions(days)
        partitions = [
            BucketPartition(day, 1) for day in days if day not in bucket_counts
        ]
        if bucket_counts:
            multi_bucket_df = df.filter(
                date_filter(self.partition_column, bucket_counts)
            )
            partitions_df = multi_bucket_df.select(
                self.partition_column, self._bucket(bucket_counts)
            ).distinct()
            partitions += map(BucketPartition._make, partitions_df.collect())
        return sorted(partitions)

    def read_within(self, partitions: Collection[BucketPartition]) -> DataFrame:
        """Read the rows that map to `partitions` of another table with the same key, even if bucket counts differ."""
        other_counts = _infer_bucket_counts(partitions)
        buckets_by_day = {part.day: [] for part in partitions}
        for part in partitions:
            buckets_by_day[part.day].append(part.bucket)
        bucket_counts = self._divisions(buckets_by_day)
        overlapping = []
        for day, buckets in buckets_by_day.items():
            modulus = min(bucket_counts.get(day, 1), other_counts.get(day, 1))
            remainders = {bucket % modulus for bucket in buckets}
            overlapping += (
                part
                for part in _list_bucket_partitions(day, bucket_counts.get(day, 1))
                if part.bucket % modulus in remainders
            )
        return self._placed(self.read(overlapping), partitions).drop("bucket")

    def replace(self, df: DataFrame, partitions: Collection[BucketPartition]) -> None:
        """Overwrite `partitions` with the matching rows of `df`, then `tidy`. `df` must not be derived from them."""
        self._replace(df, partitions)
        self.tidy(partitions)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite all bucket partitions of the given days using `replace`."""
        self.recover()
        bucket_counts = self._divisions(days)
        self.replace(
            df,
            [
                part
                for day in days
                for part in _list_bucket_partitions(day, bucket_counts.get(day, 1))
            ],
        )

    def tidy(self, partitions: Collection[BucketPartition]) -> None:
        """Rebucket the days in `partitions` whose average bucket size exceeds the limit, leaving 2x headroom.

        A day is therefore fully rewritten at most once each time it doubles in size. A hot key produces an oversized
        bucket, but skew alone does not add buckets.
        """
        days, new_partitions = {part.day for part in partitions}, []
        bucket_counts = self._divisions(days)
        for day in days:
            required_buckets = -(
                -self._folder.size(f"{self.partition_column}={day}")
                // self.bucket_bytes
            )
            if required_buckets > bucket_counts.get(day, 1):
                new_partitions += _list_bucket_partitions(
                    day, 2 << (required_buckets - 1).bit_length()
                )
        if new_partitions:
            old_partitions = [
                part
                for day in _infer_bucket_counts(new_partitions)
                for part in _list_bucket_partitions(day, bucket_counts.get(day, 1))
            ]
            # Reuse the latest revision name, because it is used to detect replayed batches.
            self.revise(
                self.read(old_partitions),
                old_partitions + new_partitions,
                self.recover() or "division",
            )

    def _replace(self, df: DataFrame, partitions: Collection[BucketPartition]) -> None:
        super()._replace(self._placed(df, partitions), partitions)

    def _placed(
        self, df: DataFrame, partitions: Collection[BucketPartition]
    ) -> DataFrame:
        """Add a `bucket` column and filter to `partitions`. A day listed with two bucket counts uses the higher one."""
        bucket_counts = _infer_bucket_counts(partitions)
        day_column = self.partition_column
        partition_filter = date_filter(
            day_column,
            [part.day for part in partitions if part.day not in bucket_counts],
        )
        if bucket_counts:
            partition_literals = ", ".join(
                f"'{part}'" for part in partitions if part.day in bucket_counts
            )
            partition_filter |= F.expr(
                f"concat(`{day_column}`, '/{_BUCKET_PREFIX}', bucket) IN ({partition_literals})"
            )
        return df.withColumn("bucket", self._bucket(bucket_counts)).filter(
            partition_filter
        )

    def _bucket(self, bucket_counts: dict[date, int]) -> Column:
        if not bucket_counts:
            return F.lit(1)
        entries = ", ".join(
            f"DATE '{day}', {num_buckets}" for day, num_buckets in bucket_counts.items()
        )
        num_buckets = F.expr(
            f"coalesce(try_element_at(map({entries}), `{self.partition_column}`), 1)"
        )
        return num_buckets + F.pmod(F.xxhash64(self.key), num_buckets).cast("int")

    def _divisions(self, days: Iterable[date]) -> dict[date, int]:
        return _infer_bucket_counts(
            part for day in days for part in self._cells_on(day)
        )

    def _cells_on(self, day: date) -> list[BucketPartition]:
        return [
            self._value(f"{day}/{name}")
            for name in self._folder.names(f"{self.partition_column}={day}")
        ]

    def _value(self, text: str) -> BucketPartition:
        day, separator, bucket = text.partition(f"/{_BUCKET_PREFIX}")
        if not separator:
            raise NotBucketedError(
                f"{self.path} has files that lie in no bucket, such as {text}"
            )
        return BucketPartition(date.fromisoformat(day), int(bucket))


class NotBucketedError(ValueError):
    """Raised when the table was written with unbucketed day partitions."""


def resolve_bucketed_table(
    table: DayTable, key: str, bucket_bytes: int = BUCKET_BYTES
) -> BucketedTable | DayTable:
    """Return a bucketed table for streaming writes, or `table` itself if a batch job already wrote it unbucketed."""
    bucketed = BucketedTable.like(table, key, bucket_bytes)
    try:
        bucketed.stored([BucketPartition(day, 1) for day in table.stored_days()[:1]])
    except NotBucketedError:
        return table
    return bucketed


def _list_bucket_partitions(day: date, num_buckets: int) -> list[BucketPartition]:
    return [
        BucketPartition(day, bucket) for bucket in range(num_buckets, 2 * num_buckets)
    ]


def _infer_bucket_counts(partitions: Iterable[BucketPartition]) -> dict[date, int]:
    """Return the highest bucket count that `partitions` imply for each day, omitting single-bucket days."""
    return {part.day: part.siblings for part in sorted(partitions) if part.bucket > 1}
