"""Compress vectors to one byte per subvector using product quantization (Jegou, Douze and Schmid, 2011).

Each subspace (part) has its own codebook of centroids (entries), trained on all vectors with Lloyd's algorithm.
Nearest centroids are found by `equal_average` search. All arithmetic is on integers, so codes are deterministic
regardless of partitioning or task retries.

Vectors are never shuffled. In each pass, tasks compute partial sums per centroid and Spark aggregates them. Only the
result, which is no larger than the codebooks, is collected to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketloom.llm.equal_average import Nearest, nearest_entries
from basketloom.llm.ragged import split_bytes, run_starts
from basketloom.llm.vectors import as_bigints, as_matrix
from basketloom.llm.workers import Batches, map_batches
from basketloom.sources.tables import create_small_df

PARTS = 4
ENTRIES = 256
PASSES = 4
# Approximate maximum number of vector components that a task processes at a time.
BLOCK_COMPONENTS = 2**21

_TOTALS_SCHEMA = pa.schema(
    {"cell": pa.int64(), "total": pa.decimal128(38, 0), "members": pa.int64()}
)


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. `entries` holds integer centroids, indexed by (part, entry, component)."""

    entries: np.ndarray

    @classmethod
    def learn(
        cls,
        vectors: DataFrame,
        parts: int = PARTS,
        entries: int = ENTRIES,
        passes: int = PASSES,
    ) -> Codebooks:
        """Fit codebooks on the output of `quantize`. Every pass scans the input, so it is best materialized first.

        Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by vector). With fewer
        rows than `entries`, there is one centroid per row, or none for empty input. Each pass updates a centroid to the
        floored mean of its assigned subvectors and leaves unused centroids unchanged. Duplicate rows are all counted.
        Vectors are treated as zero-padded to the maximum length, rounded up to a multiple of `parts`.
        """
        if parts < 1 or not 1 <= entries <= 256:
            raise ValueError(
                "a code has at least one part, and each part has from 1 to 256 entries"
            )
        (max_dim,) = vectors.agg(F.max(F.size("vector"))).first()
        sub_dim = -(-(max_dim or 0) // parts)
        seed_rows = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "vector")
            .limit(entries)
            .select("vector")
            .toArrow()
        )
        seeds = as_matrix(seed_rows["vector"].combine_chunks(), parts * sub_dim)
        codebooks = cls(
            seeds.reshape(len(seeds), parts, sub_dim).transpose(1, 0, 2).copy()
        )
        for _ in range(passes if seeds.size else 0):
            codebooks = codebooks._refined(vectors)
        return codebooks

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebooks:
        """Load codebooks from a DataFrame produced by `as_table`."""
        rows = df.toArrow().sort_by([("part", "ascending"), ("entry", "ascending")])
        centroids = as_matrix(rows["components"].combine_chunks())
        parts = len(rows["part"].unique()) or PARTS
        return cls(
            centroids.reshape(parts, len(centroids) // parts, centroids.shape[1])
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the codebooks as a DataFrame of `part`, `entry` and `components`, to store alongside the codes."""
        rows = [
            (*index, self.entries[index].tolist())
            for index in np.ndindex(self.entries.shape[:2])
        ]
        return create_small_df(
            spark, rows, "part int, entry int, components array<bigint>"
        )

    def sha256(self) -> str:
        """Hash the comma-separated decimal components. Used to check that two sets of codes are compatible."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Encode each row, returning `passthrough_cols` (default `vec_id`), the binary `code` and its squared `error`.

        A code holds the nearest centroid index for each subvector, with ties broken by lower index. Duplicate rows are
        preserved, extra columns are ignored, and empty input returns no rows. The job fails if a vector is longer than
        the fitted dimension or its error overflows a bigint.
        """

        def encode_batches(batches: Batches) -> Batches:
            for block, _, assignments in self._assigned(batches):
                codes = np.column_stack(
                    [nearest.indexes for nearest in assignments]
                ).astype(np.uint8)
                errors = sum(
                    as_bigints(nearest.distances, "an error").astype(object)
                    for nearest in assignments
                )
                binary_codes = split_bytes(
                    codes.ravel(), np.arange(len(codes) + 1) * len(assignments)
                )
                yield pa.record_batch(
                    [binary_codes, as_bigints(errors, "an error"), block["carried"]],
                    schema.names,
                )

        input_df = vectors.select(
            F.struct(*passthrough_cols or ["vec_id"]).alias("carried"), "vector"
        )
        schema = StructType.fromDDL("code binary, error bigint").add(
            input_df.schema["carried"]
        )
        return map_batches(input_df, encode_batches, schema).select(
            "carried.*", "code", "error"
        )

    def decode(self, code_col: str = "code") -> Column:
        """Reconstruct approximate vectors from a column of codes by concatenating the referenced centroids."""

        def lookup_centroid(part: int) -> Column:
            codebook = F.from_json(
                F.lit(str(self.entries[part].tolist())), "array<array<bigint>>"
            )
            return codebook[
                F.conv(F.hex(F.substring(code_col, part + 1, 1)), 16, 10).cast("int")
            ]

        return F.concat(*map(lookup_centroid, range(len(self.entries))))

    def _refined(self, vectors: DataFrame) -> Codebooks:
        schema = "cell bigint, total decimal(38,0), members bigint"
        partial_sums_df = map_batches(vectors.select("vector"), self._totals, schema)
        sums_df = partial_sums_df.groupBy("cell").agg(
            F.sum("total").alias("total"), F.sum("members").alias("members")
        )
        means = sums_df.selectExpr(
            "cell", "(total - pmod(total, members)) DIV members AS mean"
        ).toArrow()
        centroids = self.entries.copy()
        centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
        return Codebooks(centroids)

    def _totals(self, batches: Batches) -> Batches:
        """Yield the partition's sum (`total`) and count (`members`) for each component of each used centroid."""
        sums = np.zeros(self.entries.shape, object)
        counts = np.zeros(self.entries.shape, np.int64)
        for _, subvectors, assignments in self._assigned(batches):
            for part, (points, nearest) in enumerate(zip(subvectors, assignments)):
                order = np.argsort(nearest.indexes)
                starts = run_starts(nearest.indexes[order])
                used = nearest.indexes[order[starts]]
                dtype = object if nearest.distances.dtype == object else np.int64
                sums[part, used] += np.add.reduceat(
                    points[order].astype(dtype), starts
                ).astype(object)
                counts[part, used] += np.diff(starts, append=len(order))[:, None]
        flat_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            [flat_idx, sums.flat[flat_idx].tolist(), counts.flat[flat_idx]],
            schema=_TOTALS_SCHEMA,
        )

    def _assigned(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[Nearest]]]:
        """Yield each block of rows with its subvectors and their nearest-centroid assignments."""
        parts, entries, sub_dim = self.entries.shape
        block_rows = BLOCK_COMPONENTS // (parts * sub_dim + 1) + 1
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.slice(start, block_rows)
                points = as_matrix(block["vector"], parts * sub_dim)
                if points.shape[1] > parts * sub_dim or not entries:
                    raise ValueError(
                        f"these codebooks were not fitted on vectors of {points.shape[1]} components"
                    )
                subvectors = np.split(points, parts, axis=1)
                yield block, subvectors, list(
                    map(nearest_entries, subvectors, self.entries)
                )
