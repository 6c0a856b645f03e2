"""Incremental ingestion of fact tables into date partitions, so downstream jobs read only the days they need.

A landed table has exactly its source's rows and columns. Identical rows may be legitimate duplicates, and an
interrupted write may have committed some of its files, so load progress cannot be inferred from the data. A ledger
beside the table tracks it instead: an arrival window is marked as begun before the first write and as finished after
the last. A window that overlaps no begun window is simply appended. Otherwise, only the missing rows are added.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.dates import date_filter
from basketloom.sources.day_log import DayLog
from basketloom.sources.day_table import DayTable
from basketloom.sources.schemas import DATE_PARTITION_COLUMNS, SCHEMAS
from basketloom.sources.storage import Folder, stage

_BEGUN, _FINISHED = "begun", "finished"


@dataclass(frozen=True, order=True)
class Period:
    """The half-open interval [`start`, `end`) of arrival times. A null arrival time counts as the earliest."""

    start: datetime = datetime.min
    end: datetime = datetime.max

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo or self.end <= self.start:
            raise ValueError(
                f"from {self.start} to {self.end} is no period of local time"
            )

    @classmethod
    def named(cls, name: str) -> Period:
        return cls(*map(datetime.fromisoformat, name.split("_")))

    @property
    def name(self) -> str:
        """The window formatted as a file name that is valid on any file system."""
        return "_".join(
            bound.isoformat().replace("-", "").replace(":", "")
            for bound in (self.start, self.end)
        )

    def meets(self, other: Period) -> bool:
        return self.start < other.end and other.start < self.end

    def holds(self) -> Column:
        """Return a predicate for rows that arrived in this window, in a form that allows row-group pruning."""
        end_predicate = (
            "true"
            if self.end == datetime.max
            else f"loaded_at < TIMESTAMP_NTZ '{self.end}'"
        )
        if self.start == datetime.min:
            return F.expr(f"loaded_at IS NULL OR {end_predicate}")
        return F.expr(f"loaded_at >= TIMESTAMP_NTZ '{self.start}' AND {end_predicate}")


class LandedTable:
    """The fact table `name` in a data folder, readable through `Tables`. Supports one writer at a time.

    The `changes` log tells downstream jobs which date partitions each load appended to.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.table = DayTable(
            spark,
            f"{folder}/{name}.parquet",
            SCHEMAS[name],
            DATE_PARTITION_COLUMNS[name],
            ("loaded_at",),
        )
        self._ledger = Folder(spark, f"{self.table.path}/_loads")
        self.changes = DayLog(Folder(spark, f"{self.table.path}/_changes"))

    def load(self, source_df: DataFrame, window: Period) -> dict[date, int]:
        """Append the window's source rows to their date partitions, however old, and return the count added per day.

        Existing files are never modified. Windows may repeat, overlap or be out of order, and any load that covers an
        interrupted load's window recovers it. The source must not change while it is read. A null date fails the load.
        """
        df = source_df.filter(window.holds()).selectExpr(*self.table.columns)
        if any(map(window.meets, self._noted(_BEGUN))):
            df = self._not_yet_stored(df, window)
        counts_by_day = dict(df.groupBy(self.table.day).count().collect())
        if None in counts_by_day:
            raise ValueError(
                f"{counts_by_day[None]} rows for {self.table.path} have no {self.table.day}"
            )
        self._note(_BEGUN, window)
        if counts_by_day:
            self.changes.announce(counts_by_day, window.name)
            self.table.append(df)
        self.changes.settle()
        self._note(_FINISHED, window)
        return counts_by_day

    def added_after(self, offset: int, days: set[date]) -> DataFrame:
        """Return the days' rows loaded after `offset` in `changes`, plus any older rows in the same arrival range."""
        loads = self.changes.entries(offset)
        windows = [
            Period.named(label) if label else Period() for _, label in loads
        ] or [Period()]
        span = Period(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )
        return self.table.read(
            days & {day for changed_days, _ in loads for day in changed_days}
        ).filter(span.holds())

    def complete_until(self) -> datetime:
        """Return the watermark up to which finished loads leave no gaps. Open-ended windows do not advance it."""
        watermark = datetime.min
        for window in self._noted(_FINISHED):
            if window.start <= watermark < window.end < datetime.max:
                watermark = window.end
        return watermark

    def _not_yet_stored(self, df: DataFrame, window: Period) -> DataFrame:
        """Return the missing rows. To limit shuffling, only days with mismatched checksums are compared row by row."""

        def compute_checksums(input_df: DataFrame) -> set[tuple]:
            checksum = F.sum(F.xxhash64(*self.table.columns).cast("decimal(38,0)"))
            return set(
                input_df.groupBy(self.table.day).agg(F.count("*"), checksum).collect()
            )

        def read_existing(checksums: set[tuple]) -> DataFrame:
            return self.table.read({day for day, *_ in checksums}).filter(
                window.holds()
            )

        source_checksums = compute_checksums(df)
        mismatches = source_checksums - compute_checksums(
            read_existing(source_checksums)
        )
        needs_diff = date_filter(
            self.table.day, [day for day, *_ in mismatches if day]
        ) | F.isnull(self.table.day)
        missing_df = df.filter(needs_diff).exceptAll(read_existing(mismatches))
        return stage(missing_df, "missing-rows").rows if mismatches else df.limit(0)

    def _noted(self, state: str) -> list[Period]:
        return sorted(
            Period.named(name)
            for name in self._ledger.names(state)
            if not name.endswith(".part")
        )

    def _note(self, state: str, window: Period) -> None:
        if not self._ledger.holds(f"{state}/{window.name}"):
            self._ledger.write_note(
                f"{state}/{window.name}", f"{datetime.now():%Y-%m-%d %H:%M:%S}\n"
            )
