"""A narrow secondary index that lets a stream look up a batch's keys without scanning the full history table.

Rows are stored in a few sorted runs. A run is an immutable Parquet directory, sorted by a hash of the key and bucketed
by the leading bits of that hash. Larger runs have more buckets, so bucket size stays stable as history grows.

- An insert writes one new run, using size-tiered compaction: older runs are merged in only when enough of them share
  its tier, so a row is rewritten once each time history grows by a factor of `RUNS_PER_MERGE`.
- A lookup lists only the requested keys' buckets, and Parquet's page index prunes the scan to one small page per key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.layout import cluster_for_write
from basketloom.sources.storage import Folder, with_row_count
from basketloom.sources.tables import create_empty_df

# Number of runs in the same size tier that are compacted into one.
RUNS_PER_MERGE = 4
HASH_BITS = 63
# Hashes per scan, and the longest IN list for which Spark pushes each individual value down to Parquet.
SCAN_HASHES, LISTED_HASHES = 500, 10

_MANIFEST_NAME = "_contents"


@dataclass(frozen=True)
class IndexLayout:
    """Size settings that affect performance only. They may change over the life of an index."""

    bucket_rows: int = 2**17
    group_rows: int = 2048
    page_rows: int = 128
    # Runs with at most this many rows share the lowest size tier and are scanned in full.
    small_run_rows: int = 2**14
    # Maximum number of hashes collected for page pruning. A batch with more keys scans whole buckets.
    max_probes: int = 4096

    @property
    def options(self) -> dict[str, object]:
        """Parquet writer options. Reading one page also reads its row group's whole page index and any dictionary."""
        return {
            "parquet.block.row.count.limit": self.group_rows,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.enable.dictionary": False,
            "parquet.size.statistics.enabled": False,
        }


class _IndexRun(NamedTuple):
    slot: int
    rows: int
    bits: int


class KeyIndex:
    """An append-only set of rows indexed by `key`. Supports one writer at a time.

    Each new run includes a manifest of all active runs. The manifest is written last, which makes inserts atomic.
    A new run takes the first slot not used by an active run, overwriting any already compacted run there.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        layout: IndexLayout = IndexLayout(),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._layout = layout
        self._empty = create_empty_df(spark, schema)
        self._hash = F.shiftrightunsigned(
            F.xxhash64(F.col(key).cast(self._empty.schema[key].dataType)), 1
        )

    def is_empty(self) -> bool:
        return not self._contents()[1]

    def add(self, df: DataFrame) -> None:
        """Insert rows, which may already exist. `df` is evaluated twice and must not lazily read from this index."""
        if not (row_count := df.count()):
            return
        (version, active_runs), merged_runs = self._contents(), []
        slot = next(
            slot for slot in count() if all(run.slot != slot for run in active_runs)
        )
        while (
            len(
                tier_runs := [
                    run
                    for run in active_runs
                    if self._tier(run.rows) == self._tier(row_count)
                ]
            )
            >= RUNS_PER_MERGE - 1
        ):
            merged_runs, active_runs = merged_runs + tier_runs, [
                run for run in active_runs if run not in tier_runs
            ]
            row_count += sum(run.rows for run in tier_runs)

        df = reduce(
            DataFrame.union,
            (
                part.select(*self._empty.columns)
                for part in [df, *map(self._read, merged_runs)]
            ),
        )
        bucket_bits = (-(-row_count // self._layout.bucket_rows) - 1).bit_length()
        bucket_columns = {
            "hash": self._hash,
            "bucket": F.shiftright(self._hash, HASH_BITS - bucket_bits),
        }
        bucketed_df = (df.distinct() if merged_runs else df).withColumns(bucket_columns)
        observed_df, observation = with_row_count(
            cluster_for_write(bucketed_df, ["bucket"], ["hash"])
        )
        writer = observed_df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **self._layout.options
        )
        writer.partitionBy("bucket").parquet(f"{self._folder.path}/run-{slot}")
        manifest = [
            version + 1,
            [*active_runs, _IndexRun(slot, observation.get["rows"], bucket_bits)],
        ]
        self._folder.write_note(f"run-{slot}/{_MANIFEST_NAME}", json.dumps(manifest))

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching `lookup_df` on all its columns, which must include the key. May return duplicates."""
        _, active_runs = self._contents()
        large_runs = [
            run for run in active_runs if run.rows > self._layout.small_run_rows
        ]
        scans = [self._read(run) for run in active_runs if run not in large_runs]
        if large_runs:
            scans += self._narrow_scans(
                large_runs, lookup_df.select(self._hash.alias("hash"))
            )
        candidates_df = reduce(
            DataFrame.union,
            (scan.select(*self._empty.columns) for scan in scans),
            self._empty,
        )
        return candidates_df.join(lookup_df, lookup_df.columns, "left_semi")

    def _narrow_scans(
        self, runs: list[_IndexRun], hashes_df: DataFrame
    ) -> Iterator[DataFrame]:
        def collect_sorted(df: DataFrame) -> list[int]:
            return sorted(value for (value,) in df.collect())

        hashes = collect_sorted(hashes_df.distinct().limit(self._layout.max_probes + 1))
        if exceeds_max_probes := len(hashes) > self._layout.max_probes:
            low_bits = HASH_BITS - max(run.bits for run in runs)
            hashes = collect_sorted(
                hashes_df.select(
                    F.shiftleft(F.shiftright("hash", low_bits), low_bits)
                ).distinct()
            )
        for run in runs:
            if (
                exceeds_max_probes
                or len(hashes) * self._layout.page_rows > 2 * run.rows
            ):
                yield self._read(run, hashes)
            else:
                for chunk in _split_into_chunks(hashes, SCAN_HASHES):
                    yield self._read(run, chunk).filter(_build_hash_filter(chunk))

    def _read(self, run: _IndexRun, hashes: Sequence[int] | None = None) -> DataFrame:
        """Read a run with its `hash` column, optionally pruned to the buckets of the given hashes."""
        bucket_names = set(self._folder.names(f"run-{run.slot}"))
        if hashes is not None:
            bucket_names &= {
                f"bucket={value >> HASH_BITS - run.bits}" for value in hashes
            }
        paths = (
            f"{self._folder.path}/run-{run.slot}/{name}"
            for name in sorted(bucket_names)
        )
        return self._spark.read.schema(f"{self._schema}, hash bigint").parquet(*paths)

    def _contents(self) -> tuple[int, list[_IndexRun]]:
        """Return the latest manifest's version (the number of inserts so far) and active runs."""
        manifests = filter(
            self._folder.holds,
            (f"{name}/{_MANIFEST_NAME}" for name in self._folder.names()),
        )
        version, runs = max(
            (json.loads(self._folder.read_note(manifest)) for manifest in manifests),
            default=(0, []),
        )
        return version, [_IndexRun(*run) for run in runs]

    def _tier(self, row_count: int) -> int:
        return max(
            math.ceil(
                math.log(row_count / self._layout.small_run_rows, RUNS_PER_MERGE)
            ),
            0,
        )


def _build_hash_filter(hashes: Sequence[int]) -> Column:
    """Combine one long IN list for fast row filtering with short ones, as only those are used for page pruning."""

    def build_in_clause(values: Sequence[int]) -> str:
        return f"hash IN ({', '.join(f'{value}L' for value in values)})"

    return F.expr(
        f"{build_in_clause(hashes)} AND ({' OR '.join(map(build_in_clause, _split_into_chunks(hashes, LISTED_HASHES)))})"
    )


def _split_into_chunks(values: Sequence[int], size: int) -> list[Sequence[int]]:
    return [values[start : start + size] for start in range(0, len(values), size)]
