"""Equal-average nearest-neighbour search in a codebook (Guan and Kamel, 1992; Ra and Kim, 1993).

If the component sums of two d-dimensional vectors differ by g, their squared distance is at least g^2 / d. Entries are
sorted by sum, and the search expands in both directions from the query point's sum. A direction is pruned only when
g^2 / d strictly exceeds the best distance so far, so entries that tie with the best are never skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketloom.llm.vectors import select_exact_dtype

# Adjacent entries scanned per step, batched so that all points in the step share one matrix multiplication.
STEP_ENTRIES = 16


@dataclass
class Nearest:
    """Each point's nearest entry and squared distance, plus the total number of distances computed."""

    indexes: np.ndarray
    distances: np.ndarray
    computed: int = 0

    def offer(
        self, rows: np.ndarray, indexes: np.ndarray, distances: np.ndarray
    ) -> None:
        """Update the best match of each point in `rows` if a candidate improves on it. `indexes` must be ascending."""
        min_positions = distances.argmin(axis=1)
        min_distances = distances[np.arange(len(rows)), min_positions]
        candidates = indexes[min_positions]
        best_indexes = self.indexes[rows]
        best_distances = self.distances[rows]
        is_better = (
            (best_indexes < 0)
            | (min_distances < best_distances)
            | (min_distances == best_distances) & (candidates < best_indexes)
        )
        self.indexes[rows[is_better]], self.distances[rows[is_better]] = (
            candidates[is_better],
            min_distances[is_better],
        )
        self.computed += distances.size


def nearest_entries(
    points: np.ndarray, entries: np.ndarray, step: int = STEP_ENTRIES
) -> Nearest:
    """Find the nearest codebook entry for each point, breaking ties by the lowest index.

    `points` and `entries` are integer matrices with one vector per row. `entries` must not be empty.
    """
    n_dims = points.shape[1]
    max_abs = max(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (points, entries)
    )
    exact_dtype = np.promote_types(
        select_exact_dtype((2 * max_abs * n_dims) ** 2), np.int32
    )
    points, entries = points.astype(exact_dtype), entries.astype(exact_dtype)
    point_sums = points.sum(axis=1)
    squared_norms = (points * points).sum(axis=1)
    entry_sums = entries.sum(axis=1)

    sum_order = np.argsort(entry_sums, kind="stable")
    blocks = [
        np.sort(sum_order[start : start + step])
        for start in range(0, len(entries), step)
    ]
    min_sums, max_sums = (
        np.array([agg(entry_sums[block]) for block in blocks], exact_dtype)
        for agg in (min, max)
    )
    nearest = Nearest(np.full(len(points), -1), np.zeros(len(points), exact_dtype))

    def scan_block(rows: np.ndarray, block_index: int) -> np.ndarray:
        """Prune points by the block's distance lower bound, then search the block for the rest and return them."""
        if not 0 <= block_index < len(blocks):
            return rows[:0]
        gaps = np.maximum(
            np.maximum(
                min_sums[block_index] - point_sums[rows],
                point_sums[rows] - max_sums[block_index],
            ),
            0,
        )
        rows = rows[
            (nearest.indexes[rows] < 0)
            | (gaps * gaps <= n_dims * nearest.distances[rows])
        ]
        block = entries[blocks[block_index]]
        distances = (
            squared_norms[rows, None]
            - 2 * (points[rows] @ block.T)
            + (block * block).sum(axis=1)
        )
        nearest.offer(rows, blocks[block_index], distances)
        return rows

    start_blocks = np.searchsorted(max_sums[:-1], point_sums)
    for start_block in np.unique(start_blocks):
        active_up = active_down = scan_block(
            np.flatnonzero(start_blocks == start_block), start_block
        )
        radius = 1
        while len(active_up) or len(active_down):
            active_up = scan_block(active_up, start_block + radius)
            active_down = scan_block(active_down, start_block - radius)
            radius = radius + 1
    return nearest
