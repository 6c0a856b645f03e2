"""Bagged regression trees on sparse rows, grown level by level from histograms aggregated in Spark.

Each row has a `fold` and sparse feature `indices` and `values`. Training rows also have a `win_rate` and a row hash,
`draw`. One pass adds a level to every tree of every fold: each task aggregates its rows by tree, node and candidate
split, and the partial histograms are grouped by tree to select the splits. Only the splits are collected to the driver.

The cost per row scales with its stored features, not the vocabulary size. Bootstrap weights are derived from the row
hash rather than stored, and all sums are integers, so the trees do not depend on partitioning or row order.

With more rows, the trees tend to choose the same splits. The rows of a node shared by many trees are then selected
once and aggregated once per bootstrap sample, instead of being routed through every tree.

Few sparse rows exceed a split threshold, so only the right child is aggregated. The left child is derived from its
parent by histogram subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from itertools import groupby, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.ranking import add_exclusive_prefix_sum
from basketloom.shipping import ship_package
from basketloom.sources.storage import scratch_root, stage
from basketloom.sources.tables import create_small_df

# Fold ID for prediction-only rows. Training folds are numbered from 1.
NO_HOLDOUT = 0
# Number of quantile thresholds per numeric feature, computed over both all its values and its distinct values.
QUANTILES = 32
# Fixed-point unit for summing win rates. Sums are exact for up to 2^25 builds per task and 2^35 overall.
RATE_UNIT = 2.0**-28
# Histogram cell budget per task and pass. Trees that do not fit are processed in additional passes.
PASS_CELLS = 2**23
# Number of feature values that a task densifies at a time to route rows through the trees.
BLOCK_CELLS = 2**22
# Aggregating by distinct node is faster with at least MIN_SHARING open nodes per distinct node and at most MAX_NODES
# distinct nodes per tree.
MIN_SHARING, MAX_NODES = 6, 6
# Number of entries per chunk when a task assigns entries to all distinct nodes.
RUN_ENTRIES = 2**16

# Bootstrap weights are Poisson with mean 1. This is the inverse CDF lookup table, indexed by a 16-bit hash.
_POISSON_WEIGHTS = np.cumsum(
    [2**16 / math.e / math.factorial(k) for k in range(12)]
).searchsorted(np.arange(2**16) + 0.5)
_SUMS_SCHEMA = "cells array<bigint>, weights array<bigint>, totals array<bigint>"
_HISTOGRAM_SCHEMA = f"tree bigint, {_SUMS_SCHEMA}"
_LEVEL_SCHEMA = f"""sample bigint, held_out bigint, features array<bigint>, thresholds array<double>, children array<bigint>,
             gains array<double>, means array<double>, {_SUMS_SCHEMA}"""

Batches = Iterator[pa.RecordBatch]
# A node is identified by the unordered split conditions on its path: (feature, threshold, is above threshold).
Node = frozenset[tuple[int, float, bool]]


class SplitCandidates(NamedTuple):
    """Candidate splits, sorted by feature and threshold.

    `sole_folds` holds the only fold that proposes each split, -1 if several do, or `NO_HOLDOUT` if none does. `pooled`
    marks the splits proposed by the full dataset.
    """

    features: np.ndarray
    thresholds: np.ndarray
    sole_folds: np.ndarray
    pooled: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, n_tokens: int, has_numbers: bool) -> SplitCandidates:
        """Build candidates from every observed count of the first `n_tokens` features and the quantiles of the rest."""
        entries = rows.selectExpr(
            "fold", "inline(arrays_zip(indices, values)) AS (feature, value)"
        )
        candidates = entries.filter(f"feature < {n_tokens}")
        if has_numbers:
            candidates = candidates.unionByName(
                _quantiles(entries.filter(f"feature >= {n_tokens}"))
            )
        distinct_candidates = candidates.groupBy("feature", "value").agg(
            F.expr(f"if(min(nullif(fold, {NO_HOLDOUT})) < max(fold), -1, max(fold))"),
            F.expr(f"feature < {n_tokens} OR min(fold) = {NO_HOLDOUT}"),
        )
        cuts = sorted(
            [
                *map(tuple, distinct_candidates.collect()),
                *((token, 0.0, -1, True) for token in range(n_tokens)),
            ]
        )
        return cls(*map(np.array, zip(*cuts)))

    def open_to(self, held_out: int) -> np.ndarray:
        """Return a mask of the splits that a tree can use without leaking data from the held-out fold."""
        return (
            self.pooled
            if held_out == NO_HOLDOUT
            else ~np.isin(self.sole_folds, (NO_HOLDOUT, held_out))
        )

    def slots(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's bin: the 1-based index of its feature's highest split that it exceeds, or 0 if none."""
        # Complex numbers sort by their real part first.
        insertion_points = (self.features + 1j * self.thresholds).searchsorted(
            features + 1j * values
        )
        return insertion_points * (
            insertion_points > self.features.searchsorted(features)
        )


class TreeLevel(NamedTuple):
    """The split, left child index and squared-error reduction of each node in a level. `means` is per child.

    Rows above the threshold go to the right child. An unsplit node has an infinite threshold and a single child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    gains: np.ndarray
    means: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A regression tree trained on bootstrap sample number `sample`, excluding the fold `held_out`."""

    sample: int
    held_out: int
    levels: list[TreeLevel] = field(default_factory=list)

    @property
    def width(self) -> int:
        return len(self.levels[-1].means) if self.levels else 1

    def open_nodes(self) -> list[Node]:
        """Return the current leaves, which are the children of the last level."""
        nodes = [frozenset()]
        for level in self.levels:
            parents, nodes = nodes, []
            for parent, feature, threshold in zip(
                parents, level.features.tolist(), level.thresholds.tolist()
            ):
                children = [
                    parent | {(feature, threshold, is_above)}
                    for is_above in (False, True)
                ]
                nodes += children if threshold < math.inf else [parent]
        return nodes

    def totalled(self) -> np.ndarray:
        """Return the indices of the open nodes aggregated directly from rows: the root, or the right children."""
        if not self.levels:
            return np.zeros(1, np.int64)
        return self.levels[-1].children[self.levels[-1].thresholds < math.inf] + 1

    def totalled_nodes(self) -> list[Node]:
        nodes = self.open_nodes()
        return [nodes[index] for index in self.totalled()]


def grow_trees(
    rows: DataFrame,
    cuts: SplitCandidates,
    samples: int,
    held_out: Sequence[int],
    depth: int,
) -> list[Tree]:
    """Train one tree per bootstrap sample and held-out fold, omitting empty samples (possible with very few rows)."""
    ship_package(rows.sparkSession)
    active_trees = trees = [
        Tree(sample, fold) for sample in range(samples) for fold in held_out
    ]
    cuts = cuts if depth else SplitCandidates(*(column[:0] for column in cuts))
    with scratch_root(rows.sparkSession).passing_subfolder("levels") as folder:
        for _ in range(max(depth, 1)):
            cells_per_tree = max((tree.width for tree in active_trees), default=1) * (
                len(cuts.features) + 1
            )
            trees_per_pass = max(PASS_CELLS // cells_per_tree, 1)
            for start in range(0, len(active_trees), trees_per_pass):
                _add_level(
                    rows, cuts, active_trees[start : start + trees_per_pass], folder
                )
            active_trees = [
                tree for tree in active_trees if tree.levels[-1].gains.any()
            ]
    return [tree for tree in trees if not np.isnan(tree.levels[0].means[0])]


def with_predictions(rows: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Replace each row's features with `prediction`, averaged over the trees that hold out its fold."""
    ship_package(rows.sparkSession)

    def predict(batches: Batches) -> Batches:
        for block in _iter_blocks(batches, trees):
            fold_trees, row_indices = [
                tree for tree in trees if tree.held_out == block.fold
            ], np.arange(len(block.rows))
            predictions = (
                tree.levels[-1].means.take(block.nodes(tree, row_indices))
                for tree in fold_trees
            )
            mean = sum(predictions, np.zeros(len(row_indices))) / max(
                len(fold_trees), 1
            )
            yield pa.record_batch(
                [*block.rows.select(passthrough_cols).columns, pa.array(mean)],
                [*passthrough_cols, "prediction"],
            )

    passthrough_cols = rows.drop("indices", "values").columns
    return rows.mapInArrow(
        predict,
        rows.select(
            *passthrough_cols, F.lit(None).cast("double").alias("prediction")
        ).schema,
    )


def importances(trees: Sequence[Tree], n_features: int) -> np.ndarray:
    """Return each feature's share of a tree's total gain, averaged over the trees with at least one split."""
    scores = np.zeros(n_features)
    for tree in trees:
        if total_gain := sum(level.gains.sum() for level in tree.levels):
            for level in tree.levels:
                np.add.at(scores, level.features, level.gains / total_gain)
    return scores / (scores.sum() or 1)


def _quantiles(entries: DataFrame) -> DataFrame:
    """Compute exact quantiles per fold and overall (under `NO_HOLDOUT`). A quantile sketch would depend on row order."""
    with_pooled = entries.withColumn(
        "fold", F.explode(F.array("fold", F.lit(NO_HOLDOUT)))
    )
    counts = with_pooled.groupBy("fold", "feature", "value").count()
    group_cols = ["fold", "feature", "once"]
    # Rank equal values as one row, weighted by their count for all-value quantiles and by 1 for distinct-value quantiles.
    weighted_values = counts.selectExpr(
        "* EXCEPT (count)", "stack(2, false, count, true, 1L) AS (once, count)"
    )
    staged = stage(weighted_values, "numbers")
    group_sizes = staged.rows.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    ranked = add_exclusive_prefix_sum(
        staged, ["value"], "count", "below", group_cols
    ).join(F.broadcast(group_sizes), group_cols)
    is_quantile_boundary = (
        f"(below + count) * {QUANTILES} DIV size > below * {QUANTILES} DIV size"
    )
    return ranked.filter(is_quantile_boundary).select("fold", "feature", "value")


class _FeatureBlock:
    """Rows from a single fold, with `used_features` stored in a dense matrix for fast lookup."""

    def __init__(self, rows: pa.RecordBatch, used_features: np.ndarray):
        self.rows = rows
        self.fold = rows["fold"][0].as_py()
        self._used = used_features
        self.features, self.values = (
            rows[name].flatten().to_numpy() for name in ("indices", "values")
        )
        self.owners = np.arange(len(rows)).repeat(
            rows["indices"].value_lengths().to_numpy()
        )
        self._dense, is_used = np.zeros((len(used_features), len(rows))), np.isin(
            self.features, used_features
        )
        self._dense[
            used_features.searchsorted(self.features[is_used]), self.owners[is_used]
        ] = self.values[is_used]

    def nodes(self, tree: Tree, places: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf index for each row index in `places`."""
        nodes = np.zeros(len(places), np.int64)
        for level in tree.levels:
            feature_offsets = self._used.searchsorted(level.features) * len(self.rows)
            is_above = _take(
                self._dense, _take(feature_offsets, nodes) + places
            ) > _take(level.thresholds, nodes)
            nodes = _take(level.children, nodes) + is_above
        return nodes

    def exceeds(self, feature: int, threshold: float) -> np.ndarray:
        return self._dense[self._used.searchsorted(feature)] > threshold

    def entries(self, cuts: SplitCandidates) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bin of each histogram entry. Bin 0 includes every row."""
        bins = cuts.slots(self.features, self.values)
        row_indices = np.arange(len(self.rows))
        return np.append(row_indices, self.owners[bins > 0]), np.append(
            0 * row_indices, bins[bins > 0]
        )

    def outcomes(self) -> np.ndarray:
        """Pack each row's weight (real part) and win rate (imaginary part) so that one addition accumulates both."""
        return 1 + 1j * np.rint(self.rows["win_rate"].to_numpy() / RATE_UNIT)


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `values[places]` for indices known to be in bounds. Wrap mode is about twice as fast."""
    return values.take(places, mode="wrap")


def _iter_blocks(batches: Batches, trees: Sequence[Tree]) -> Iterator[_FeatureBlock]:
    used_features = np.unique(
        np.concatenate(
            [[0], *(level.features for tree in trees for level in tree.levels)]
        )
    )
    block_size = max(BLOCK_CELLS // len(used_features), 1)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for rows in (
            batch.filter(pa.array(folds == fold)) for fold in np.unique(folds)
        ):
            yield from (
                _FeatureBlock(rows.slice(start, block_size), used_features)
                for start in range(0, len(rows), block_size)
            )


def _add_level(
    rows: DataFrame, cuts: SplitCandidates, trees: Sequence[Tree], folder: str
) -> None:
    """Add a level to trees of equal depth. `folder` stores each level with its node histograms, indexed by left child."""
    spark = rows.sparkSession
    depth = len(trees[0].levels)
    tree_specs = [
        (tree.sample, tree.held_out, tree.width, tree.totalled()) for tree in trees
    ]
    tree_keys = [
        (tree_id, tree.sample, tree.held_out) for tree_id, tree in enumerate(trees)
    ]
    tree_lookup = F.broadcast(
        create_small_df(spark, tree_keys, "tree bigint, sample bigint, held_out bigint")
    )

    def read_level(depth: int) -> DataFrame:
        return (
            spark.read.schema(_LEVEL_SCHEMA)
            .parquet(f"{folder}/{depth}")
            .join(tree_lookup, ["sample", "held_out"])
        )

    def select_splits(partials: pa.Table) -> pa.Table:
        sample, held_out, width, aggregated_nodes = tree_specs[
            partials["tree"][0].as_py()
        ]
        sums = np.zeros((2, width, len(cuts.features) + 1), np.int64)
        for batch in partials.to_batches():
            for total, name in zip(sums.reshape(2, -1), ("weights", "totals")):
                np.add.at(
                    total,
                    batch["cells"].flatten().to_numpy(),
                    batch[name].flatten().to_numpy(),
                )
        if depth:
            sums[:, aggregated_nodes - 1] -= sums[:, aggregated_nodes]
        level = _find_best_splits(sums, cuts, held_out)
        parent_sums = np.zeros((2, len(level.means), sums.shape[2]), np.int64)
        parent_sums[:, level.children] = sums
        splits = {name: [values] for name, values in level._asdict().items()}
        return pa.table(
            {"sample": [sample], "held_out": [held_out]}
            | splits
            | _to_sparse_histogram(*parent_sums.reshape(2, -1))
        )

    histograms = rows.mapInArrow(
        partial(_histograms, cuts=cuts, trees=trees), _HISTOGRAM_SCHEMA
    )
    if depth:
        histograms = histograms.union(read_level(depth - 1).select(*histograms.columns))
    histograms.groupBy("tree").applyInArrow(select_splits, _LEVEL_SCHEMA).write.mode(
        "append"
    ).parquet(f"{folder}/{depth}")
    for tree_id, *level in (
        read_level(depth).select("tree", *TreeLevel._fields).collect()
    ):
        trees[tree_id].levels.append(TreeLevel(*map(np.array, level)))


def _histograms(
    batches: Batches, cuts: SplitCandidates, trees: Sequence[Tree]
) -> Batches:
    """Yield each tree's weight and win-rate sums by directly aggregated node and bin. Bin 0 holds the node total."""
    n_distinct_nodes = len({node for tree in trees for node in tree.totalled_nodes()})
    aggregate_by_node = n_distinct_nodes <= min(
        sum(tree.width for tree in trees) / MIN_SHARING, MAX_NODES * len(trees)
    )
    for tree_id, (tree, sums) in enumerate(
        zip(
            trees,
            (_histograms_by_node if aggregate_by_node else _histograms_by_tree)(
                batches, cuts, trees
            ),
        )
    ):
        histogram = np.zeros((tree.width, len(cuts.features) + 1), complex)
        histogram[tree.totalled()] = sums
        yield pa.RecordBatch.from_pydict(
            {"tree": [tree_id]}
            | _to_sparse_histogram(histogram.real.ravel(), histogram.imag.ravel())
        )


def _to_sparse_histogram(
    weights: np.ndarray, totals: np.ndarray
) -> dict[str, pa.ListArray]:
    """Return the histogram cells with nonzero weight as the list columns of a single row."""
    cells = np.flatnonzero(weights)
    columns = {"cells": cells, "weights": weights[cells], "totals": totals[cells]}
    return {
        name: pa.ListArray.from_arrays([0, len(cells)], np.int64(values))
        for name, values in columns.items()
    }


def _histograms_by_tree(
    batches: Batches, cuts: SplitCandidates, trees: Sequence[Tree]
) -> list[np.ndarray]:
    """Build the histograms of each tree's directly aggregated nodes by routing its sampled rows through it."""
    n_bins = len(cuts.features) + 1
    histograms = [np.zeros(tree.width * n_bins, complex) for tree in trees]
    for block in _iter_blocks(batches, trees):
        (row_indices, bins), outcomes, node_offsets = (
            block.entries(cuts),
            block.outcomes(),
            np.empty(len(block.rows), np.int64),
        )
        training_pairs = (
            pair for pair in zip(trees, histograms) if pair[0].held_out != block.fold
        )
        for sample, sample_pairs in groupby(
            training_pairs, lambda pair: pair[0].sample
        ):
            weights = _bootstrap_weights(block.rows["draw"].to_numpy(), sample)
            sampled_rows = np.flatnonzero(weights > 0)
            sampled_entries = np.flatnonzero(_take(weights > 0, row_indices))
            entry_rows = _take(row_indices, sampled_entries)
            entry_bins = _take(bins, sampled_entries)
            weighted_outcomes = _take(weights * outcomes, entry_rows)
            for tree, histogram in sample_pairs:
                node_offsets[sampled_rows] = block.nodes(tree, sampled_rows) * n_bins
                np.add.at(
                    histogram,
                    _take(node_offsets, entry_rows) + entry_bins,
                    weighted_outcomes,
                )
    return [
        histogram.reshape(-1, n_bins)[tree.totalled()]
        for tree, histogram in zip(trees, histograms)
    ]


def _histograms_by_node(
    batches: Batches, cuts: SplitCandidates, trees: Sequence[Tree]
) -> list[np.ndarray]:
    """Build the same histograms as `_histograms_by_tree` from per-fold sums by sample and distinct node."""
    n_bins = len(cuts.features) + 1
    node_ids = {}
    nodes_by_sample = {}
    nodes_by_tree = [
        [node_ids.setdefault(node, len(node_ids)) for node in tree.totalled_nodes()]
        for tree in trees
    ]
    for tree, nodes in zip(trees, nodes_by_tree):
        nodes_by_sample[tree.sample] = sorted(
            {*nodes_by_sample.get(tree.sample, ()), *nodes}
        )
    histograms = [np.zeros((len(nodes), n_bins), complex) for nodes in nodes_by_tree]
    for fold, blocks in groupby(_iter_blocks(batches, trees), lambda block: block.fold):
        fold_sums = {
            sample: np.zeros((len(nodes), n_bins), complex)
            for sample, nodes in nodes_by_sample.items()
        }
        for block in blocks:
            outcomes = block.outcomes()
            row_hashes = block.rows["draw"].to_numpy()
            for node_chunks in _iter_node_chunks(block, cuts, node_ids):
                for sample, nodes in nodes_by_sample.items():
                    row_indices, bins, bin_counts = zip(
                        *(node_chunks[node] for node in nodes)
                    )
                    cells = np.arange(len(nodes)).repeat(
                        [*map(len, bins)]
                    ) * n_bins + np.concatenate(bins)
                    weighted_outcomes = _take(
                        _bootstrap_weights(row_hashes, sample) * outcomes,
                        np.concatenate(row_indices),
                    )
                    bin_counts = np.concatenate(bin_counts)
                    np.add.at(
                        fold_sums[sample].ravel(),
                        cells,
                        np.add.reduceat(
                            weighted_outcomes, bin_counts.cumsum() - bin_counts
                        ),
                    )
        for tree, nodes, histogram in zip(trees, nodes_by_tree, histograms):
            if tree.held_out != fold:
                histogram += fold_sums[tree.sample][
                    np.searchsorted(nodes_by_sample[tree.sample], nodes)
                ]
    return histograms


def _iter_node_chunks(
    block: _FeatureBlock, cuts: SplitCandidates, nodes: Collection[Node]
) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """Yield each node's row indices (sorted by bin), bins and bin counts, in chunks of up to `RUN_ENTRIES` entries."""
    all_row_indices, all_bins = block.entries(cuts)
    for chunk in np.array_split(
        all_bins.argsort(kind="stable"), math.ceil(len(all_bins) / RUN_ENTRIES)
    ):
        row_indices, (bins, bin_starts) = all_row_indices[chunk], np.unique(
            all_bins[chunk], return_index=True
        )
        bin_offsets = np.append(bin_starts, len(chunk))
        root_mask = np.ones(len(chunk), bool)
        node_chunks = []
        get_split_mask = cache(
            lambda feature, threshold, is_above: _take(
                block.exceeds(feature, threshold) == is_above, row_indices
            )
        )
        for node in nodes:
            (entries,) = reduce(
                np.logical_and, starmap(get_split_mask, node), root_mask
            ).nonzero()
            bin_counts = np.diff(entries.searchsorted(bin_offsets))
            node_chunks.append(
                (
                    _take(row_indices, entries),
                    bins[bin_counts > 0],
                    bin_counts[bin_counts > 0],
                )
            )
        yield node_chunks


def _bootstrap_weights(row_hashes: np.ndarray, sample: int) -> np.ndarray:
    """Return how many times each row appears in the bootstrap sample, using SplitMix64 seeded with the row hash."""
    mixed = row_hashes.view(np.uint64) + np.uint64(sample * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return _POISSON_WEIGHTS.take((mixed >> 48).view(np.int64))


def _find_best_splits(
    sums: np.ndarray, cuts: SplitCandidates, held_out: int
) -> TreeLevel:
    """Select each node's split with the largest positive squared-error reduction, if any. Ties go to the first."""
    cumulative_sums = sums.cumsum(axis=2)
    node_sums = sums[:, :, :1]
    right_sums = (
        cumulative_sums[:, :, cuts.features.searchsorted(cuts.features, "right")]
        - cumulative_sums[:, :, :-1]
    )
    # Prepend a "no split" candidate with an empty right child.
    right_sums = np.concatenate([0 * node_sums, right_sums], axis=2)
    (left_weights, left_totals), (right_weights, right_totals) = (
        node_sums - right_sums,
        right_sums,
    )
    with np.errstate(invalid="ignore"):
        left_means = left_totals / left_weights * RATE_UNIT
        right_means = right_totals / right_weights * RATE_UNIT
        gains = np.nan_to_num(
            (left_means - right_means) ** 2
            * left_weights
            * right_weights
            / node_sums[0]
        )
    gains[:, 1:] *= cuts.open_to(held_out)
    nodes = np.arange(len(gains))
    best = gains.argmax(axis=1)
    has_child = np.column_stack([best >= 0, best > 0])
    return TreeLevel(
        np.append(0, cuts.features)[best],
        np.append(math.inf, cuts.thresholds)[best],
        nodes + np.cumsum(best > 0) - (best > 0),
        gains[nodes, best],
        np.column_stack([left_means[nodes, best], right_means[nodes, best]])[has_child],
    )
