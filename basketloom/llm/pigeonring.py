"""Exact Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into m segments arranged in a ring. If two fingerprints differ in at most t bits, there is a start
segment from which every chain of l consecutive segments contains at most l * t / m differing bits. Some of the leading
segments of such a chain must match exactly, and these form the blocking keys used to generate candidate pairs.
Candidates are filtered on increasingly long chains, and the full distance is computed only for those that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.workers import Batches, map_batches
from basketloom.sources.storage import StagedTable, stage

BITS = 64
# Blocking keys are sized so that a bucket holds at most this many unrelated fingerprints on average.
CHANCE_MATCHES = 32
# Skewed buckets are split into blocks of about this many rows, and each pair of blocks is compared separately.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Ring:
    """Ring of `2 * max_distance` segments, in which a chain is allowed one differing bit for every two segments."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2}")

    @property
    def segments(self) -> int:
        return max(2 * self.max_distance, 1)

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: tuple[int, ...] | range) -> int:
        """Return the bitmask of the segments at the given offsets from `start`, wrapping around the ring."""
        indices = [(start + offset) % self.segments for offset in offsets]
        return sum(
            (1 << BITS * (n + 1) // self.segments) - (1 << BITS * n // self.segments)
            for n in indices
        )

    def key_segments(self, n_fingerprints: int) -> int:
        """Return the number of segments per blocking key for this input size. Affects performance, not results."""
        max_segments = self.segments - self.max_distance
        sizes = (
            n
            for n in range(1, max_segments)
            if n_fingerprints <= CHANCE_MATCHES << n * BITS // self.segments
        )
        return next(sizes, max_segments)

    def equal_steps(
        self, n_matches: int, matched: tuple[int, ...] = (), offset: int = 0
    ) -> Iterator[tuple[int, ...]]:
        """Yield all possible offsets of the first `n_matches` matching segments of a chain that stays within budget."""
        if len(matched) == n_matches:
            yield matched
            return
        yield from self.equal_steps(n_matches, (*matched, offset), offset + 1)
        if offset - len(matched) < self.budget(offset + 1):
            yield from self.equal_steps(n_matches, matched, offset + 1)


def find_spanning_edges(
    fingerprints: StagedTable,
    max_distance: int,
    key_segments: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges `a`, `b` spanning the connected components of distinct `fingerprint` values within `max_distance`.

    Each task merges its matches with union-find and emits only the resulting tree edges, so the output for a dense
    cluster grows with its size rather than with its number of pairs.
    """
    ring = Ring(max_distance)
    patterns = list(
        ring.equal_steps(key_segments or ring.key_segments(fingerprints.count))
    )
    keys = [
        (start, ring.mask(start, offsets))
        for start in range(ring.segments)
        for offsets in patterns
    ]
    keys_sql = ", ".join(
        f"struct({start}Y AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in keys
    )
    keyed_df = fingerprints.rows.selectExpr("fingerprint", f"inline(array({keys_sql}))")
    keyed_df = keyed_df.selectExpr(
        "xxhash64(start, mask, fingerprint & mask) AS bucket", "start", "fingerprint"
    )

    block_counts_df = keyed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    skewed_buckets_df = stage(block_counts_df.filter("blocks > 2"), "crowded").rows
    blocked_df = keyed_df.join(skewed_buckets_df, "bucket", "left").fillna(
        {"blocks": 1}
    )
    blocked_df = blocked_df.withColumn(
        "block", F.expr("pmod(xxhash64(fingerprint), blocks)")
    )
    block_pairs_df = blocked_df.withColumn(
        "other", F.expr("explode(sequence(0L, blocks - 1))")
    )
    cell_sql = "xxhash64(bucket, least(block, other), greatest(block, other)) AS cell"
    cells_df = block_pairs_df.filter("block <> other OR blocks = 1").selectExpr(
        cell_sql, "start", "fingerprint"
    )
    cells_df = cells_df.repartition("cell").sortWithinPartitions("cell", "fingerprint")

    def find_edges(batches: Batches) -> Batches:
        return (_link_cells(batch, ring) for batch in _rebatch_by_cell(batches))

    return map_batches(cells_df, find_edges, "a bigint, b bigint")


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch sorted rows so that no cell is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        pending = [rows[last_cell_start:]]
        yield rows[:last_cell_start]
    yield from pending


def _link_cells(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Return spanning edges by comparing rows in each cell at increasing lags, vectorized across all cells."""
    cells, starts, values = (
        batch[column].to_numpy() for column in ("cell", "start", "fingerprint")
    )
    distinct, nodes = np.unique(values, return_inverse=True)
    # The budget increases at even chain lengths, so only odd lengths can prune a pair.
    lengths = range(3, ring.segments, 2)
    chains = {
        n: np.array(
            [ring.mask(start, range(n)) for start in range(ring.segments)], np.uint64
        )
        for n in lengths
    }

    roots = np.arange(len(distinct))
    rows_after = np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    lag, active = 1, np.arange(len(cells))
    while len(active := active[rows_after[active] >= lag]):
        left = active
        diff_bits = (values[active] ^ values[active + lag]).view(np.uint64)
        for length, masks in chains.items():
            within_budget = np.bitwise_count(
                diff_bits & masks[starts[left]]
            ) <= ring.budget(length)
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_sets(roots, nodes[left], nodes[left + lag])
        lag += 1
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch({"a": distinct[roots[non_roots]], "b": distinct[non_roots]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each left/right pair, compressing paths so every node points directly to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
