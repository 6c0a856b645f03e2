"""Exact top-k search by integer inner product, with pivot-table pruning (Mico, Oncina and Vidal, 1994).

The index stores each vector's Euclidean distance to a few dozen pivots. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance d between them. Since
q.x = (|q|^2 + |x|^2 - d^2) / 2, this gives an upper bound on their score. Candidates are scored in descending order of
that bound until the next bound falls below the k-th best score.

The same bound can be computed for a whole region of the index from its min/max pivot distances, so vectors are
clustered by nearest pivot. Each query first probes one nearby block, then searches only the regions that could improve
on those results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from basketloom.llm.vectors import as_bigints, as_matrix, select_exact_dtype
from basketloom.llm.workers import Batches, map_batches
from basketloom.operators.ranking import add_row_number, top_per_group
from basketloom.sources.storage import StagedTable, stage

PIVOTS = 32
# Sample size for pivot selection. The choice of pivots affects performance, not results.
PIVOT_SAMPLE = 2048
# Approximate number of queries, and of candidates, that a task compares at a time.
BLOCK_ROWS = 4096
# Blocks are grouped into at most this many regions. Only their distance ranges are collected to the driver.
MAX_REGIONS = 4096
# Relative tolerance used to widen the bounds, well above any floating-point rounding error.
ROUNDING_MARGIN = 1e-6

_PIVOT_DISTANCES_SCHEMA = (
    "vec_id bigint, vector array<bigint>, norm double, distances array<float>"
)


@dataclass(frozen=True)
class RegionStats:
    """Maximum squared norm and min/max pivot distances for each (region, nearest pivot) group of vectors."""

    regions: np.ndarray
    norms: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def nearest(self, distances: np.ndarray) -> np.ndarray:
        """Return the region that best matches these pivot distances, or an empty array if there are no regions."""
        deviations = np.maximum(
            self.highs - distances[:, None], distances[:, None] - self.lows
        ).sum(axis=0)
        return self.regions[np.argsort(deviations)[:1]]

    def reaching(
        self, norm: float, distances: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the regions whose score upper bound for the query is at least `min_score`."""
        closest = distances[:, None].clip(self.lows, self.highs)
        return np.unique(
            self.regions[
                score_bounds(norm, distances, self.norms, closest) >= min_score
            ]
        )


@dataclass(frozen=True)
class PivotIndex:
    """The pivots and a materialized table of all vectors with their pivot distances and `block`."""

    pivots: np.ndarray
    table: DataFrame
    directory: RegionStats
    block_rows: int
    region_blocks: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = PIVOTS,
        sample_rows: int = PIVOT_SAMPLE,
        block_rows: int = BLOCK_ROWS,
        max_regions: int = MAX_REGIONS,
    ) -> PivotIndex:
        """Index the output of `quantize`, skipping null ids. Shorter vectors are treated as zero-padded."""
        sample = (
            vectors.orderBy(F.xxhash64("vec_id"), "vector")
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        pivots = _farthest_first(
            as_matrix(sample.combine_chunks()).astype(float), n_pivots
        )
        staged = _with_pivot_distances(vectors, pivots)
        region_blocks = max(-(-staged.count // (block_rows * max_regions)), 1)

        # Exclude the origin: it is the nearest pivot for most vectors, so it would be a poor clustering key.
        distances_sql = "slice(distances, 2, size(distances))"
        pivot_id = F.expr(
            f"array_position({distances_sql}, array_min({distances_sql}))"
        )
        sort_keys = [pivot_id, F.expr(f"array_min({distances_sql})"), "row"]
        numbered_df = add_row_number(
            staged, sort_keys, "number", window_rows=block_rows
        )
        blocked_df = numbered_df.selectExpr(
            "* EXCEPT (row, number)", f"(number - 1) DIV {block_rows} AS block"
        )
        table = stage(blocked_df, "index").rows

        mins, maxs = (
            F.array(*(agg(F.col("distances")[p]) for p in range(len(pivots))))
            for agg in (F.min, F.max)
        )
        stats = (
            table.groupBy(pivot_id, F.expr(f"block DIV {region_blocks}"))
            .agg(F.max("norm"), mins, maxs)
            .toArrow()
        )
        _, regions, norms, *bounds = (
            column.combine_chunks() for column in stats.columns
        )
        bounds_by_pivot = (as_matrix(bound, len(pivots)).T.copy() for bound in bounds)
        region_stats = RegionStats(
            regions.to_numpy(), norms.to_numpy(), *bounds_by_pivot
        )
        return cls(pivots, table, region_stats, block_rows, region_blocks)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` matches per row of `quantize` output: `query_id`, 1-based `rank`, `vec_id` and `score`.

        Ties are broken by smaller id, and candidates with the query's own id are excluded. Duplicate candidates are
        ranked separately, and duplicate queries each get their own results. Queries with a null id are skipped. If
        either side is empty, no rows are returned. The job fails if a top score overflows a bigint.
        """
        queries_df = _with_pivot_distances(queries, self.pivots).rows
        probes_df = stage(
            self._visits(queries_df.withColumn("floor", F.lit(None).cast("double"))),
            "home-blocks",
        ).rows
        hits_df = stage(self._search_blocks(probes_df, k), "first-scores").rows

        cutoffs_df = hits_df.groupBy("row").agg(
            F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
        )
        bounded_df = (
            probes_df.drop("floor")
            .withColumnRenamed("block", "home")
            .join(cutoffs_df, "row", "left")
        )
        remaining_probes_df = self._visits(
            bounded_df.fillna({"floor": -np.inf})
        ).filter("block <> home")
        all_hits_df = hits_df.union(self._search_blocks(remaining_probes_df, k))
        top_k_df = top_per_group(
            all_hits_df, ["row"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to every `block` that may score at least `floor`, or to one nearby block if that is null."""
        stats = self.directory

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                rows = zip(
                    batch["norm"].to_pylist(),
                    as_matrix(batch["distances"]),
                    batch["floor"].to_pylist(),
                )
                regions = [
                    (
                        stats.nearest(distances)
                        if min_score is None
                        else stats.reaching(norm, distances, min_score)
                    )
                    for norm, distances, min_score in rows
                ]
                yield batch.append_column(
                    "regions", pa.array(regions, pa.list_(pa.int64()))
                )

        schema = StructType(list(queries.schema)).add("regions", ArrayType(LongType()))
        routed_df = stage(map_batches(queries, route_queries, schema), "routes").rows
        by_region_df = routed_df.selectExpr(
            "* EXCEPT (regions)", "explode(regions) AS region"
        )
        start = f"region * {self.region_blocks}"
        span = f"if(floor IS NULL, 0, {self.region_blocks - 1})"
        return by_region_df.selectExpr(
            "* EXCEPT (region)",
            f"explode(sequence({start}, {start} + {span})) AS block",
        )

    def _search_blocks(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top `k` per probe. Blocks are replicated once per `block_rows` queries, or skipped if unprobed."""
        replicas = stage(
            probes.groupBy("block").agg(
                F.ceil(F.count("*") / self.block_rows).alias("copies")
            ),
            "demand",
        )

        def group_by_tile(df: DataFrame, salt_sql: str) -> GroupedData:
            salted_df = df.join(replicas.rows, "block").selectExpr(
                "* EXCEPT (copies)", f"{salt_sql} AS copy"
            )
            return salted_df.groupBy("block", "copy")

        def search_tile(tile_candidates: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return _search_tile(tile_candidates, tile_queries, k)

        candidate_tiles = group_by_tile(self.table, "explode(sequence(0, copies - 1))")
        cogrouped = candidate_tiles.cogroup(
            group_by_tile(probes, "pmod(xxhash64(row), copies)")
        )
        return cogrouped.applyInArrow(
            search_tile, "row bigint, query_id bigint, vec_id bigint, score bigint"
        )


def scan_in_bound_order(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top `k` row indices, their scores, and the number of rows scored. A bound of -inf excludes a row."""
    order = np.argsort(-bounds)[: np.count_nonzero(bounds > -np.inf)]
    top_rows = order[:0]
    scores = np.zeros(0, vectors.dtype)
    n_scored = 0
    while True:
        rows = order[n_scored : n_scored + max(n_scored, 4 * k)]
        if len(top_rows) == k:
            rows = rows[bounds[rows] >= float(scores[-1])]
        if not len(rows):
            return top_rows, scores, n_scored
        n_scored += len(rows)
        new_scores = vectors.take(rows, axis=0) @ query
        if len(top_rows) == k:
            rows = rows[new_scores >= scores[-1]]
            new_scores = new_scores[new_scores >= scores[-1]]
        top_rows = np.concatenate([top_rows, rows])
        scores = np.concatenate([scores, new_scores])
        top_idx = np.lexsort((ids[top_rows], -scores))[:k]
        top_rows = top_rows[top_idx]
        scores = scores[top_idx]


def score_bounds(
    query_norm: float, query_distances: np.ndarray, norms: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on a query's scores from squared norms and a distance table with one row per pivot."""
    diffs = np.abs(table - query_distances[:, None])
    diffs -= ROUNDING_MARGIN * query_distances[:, None]
    min_distances = np.maximum(
        diffs.max(axis=0).astype(float) * (1 - ROUNDING_MARGIN), 0
    )
    return ((query_norm + norms) * (1 + ROUNDING_MARGIN) - min_distances**2) / 2


def _search_tile(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((0, 4), np.int64)]
    if len(candidates) and len(queries):
        combined = pa.concat_tables(
            [
                side.select(["vector", "norm", "distances"])
                for side in (candidates, queries)
            ]
        )
        # No partial sum of a score exceeds the largest squared norm.
        points = as_matrix(combined["vector"].combine_chunks()).astype(
            select_exact_dtype(combined["norm"].to_numpy().max())
        )
        vectors, query_vectors = np.split(points, [len(candidates)])
        distances, query_distances = np.split(
            as_matrix(combined["distances"].combine_chunks()), [len(candidates)]
        )
        distances = distances.T.copy()
        ids = candidates["vec_id"].to_numpy()
        norms = candidates["norm"].to_numpy()
        for query_idx, query in enumerate(
            queries.select(["row", "vec_id", "norm", "floor"]).to_pylist()
        ):
            bounds = score_bounds(
                query["norm"], query_distances[query_idx], norms, distances
            )
            bounds[
                (ids == query["vec_id"])
                | (query["floor"] is not None and bounds < query["floor"])
            ] = -np.inf
            top_rows, scores, _ = scan_in_bound_order(
                query_vectors[query_idx], vectors, ids, bounds, k
            )
            scores = as_bigints(scores, "a score")
            results.append(
                np.column_stack(
                    np.broadcast_arrays(
                        query["row"], query["vec_id"], ids[top_rows], scores
                    )
                )
            )
    return pa.table(
        list(np.concatenate(results).T), ["row", "query_id", "vec_id", "score"]
    )


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> StagedTable:
    def add_distances(batches: Batches) -> Batches:
        for batch in batches:
            points = as_matrix(batch["vector"], pivots.shape[1]).astype(float)
            padded = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
            distances = np.column_stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded]
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            batch = batch.append_column("norm", pa.array((points**2).sum(axis=1)))
            yield batch.append_column(
                "distances",
                pa.ListArray.from_arrays(offsets, distances.ravel().astype("f4")),
            )

    df = map_batches(
        vectors.select("vec_id", "vector").dropna(subset="vec_id"),
        add_distances,
        _PIVOT_DISTANCES_SCHEMA,
    )
    return stage(df.withColumn("row", F.monotonically_increasing_id()), "pivot-table")


def _farthest_first(points: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(pivots) < count and min_distances.any():
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)
