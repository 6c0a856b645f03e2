"""Training set preparation for the win-rate models."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from basketloom.plans.models.token_batches import with_sparse_counts
from basketloom.plans.models.tokens import FEATURE_PREFIX, collect_model_tokens
from basketloom.session import run_concurrently

log = logging.getLogger(__name__)

# Default vocabulary size limit. The vocabulary must fit in the memory of the process that trains the model.
MAX_FEATURES = 2**22
# Optional metadata key on a numeric column that overrides its feature name.
HEADING = "heading"
# Training uses all cores unless each would get fewer than MIN_TASK_ROWS rows. Above WAVE_TASK_ROWS rows per core, it
# runs in up to MAX_WAVES waves of tasks. Tasks stream their rows, so memory use does not depend on the row count.
MIN_TASK_ROWS = 5_000
WAVE_TASK_ROWS = 500_000
MAX_WAVES = 8


def has_valid_features(numeric_cols: Sequence[str] = ()) -> Column:
    """Check that a build has non-null `glyph_ids` and a finite value in each of `numeric_cols`."""
    finite_checks = (
        F.coalesce(F.abs(f"`{column}`") < math.inf, F.lit(False))
        for column in numeric_cols
    )
    return reduce(and_, finite_checks, F.col("glyph_ids").isNotNull())


def is_trainable(numeric_cols: Sequence[str] = ()) -> Column:
    """Check that a build has valid features and a win rate in [0, 1]. NaN sorts above 1, so it is excluded."""
    return has_valid_features(numeric_cols) & F.expr(
        "win_rate IS NOT NULL AND win_rate BETWEEN 0 AND 1"
    )


def numbers(numeric_cols: Sequence[str]) -> Column:
    """Combine `numeric_cols` into an array column named `numbers`."""
    return (
        F.array(*(f"`{column}`" for column in numeric_cols))
        .cast("array<double>")
        .alias("numbers")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Trainable builds, their tokens in feature order, summary statistics, and optional `numeric` feature columns.

    `profile` holds `n_obs`, `n_skipped`, and the `lowest`, `highest` and `mean` win rate.
    """

    builds: DataFrame
    tokens: list[Row]
    profile: Row
    numeric: Sequence[str] = ()
    headings: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        builds: DataFrame,
        numeric_cols: Sequence[str] = (),
        max_features: int = MAX_FEATURES,
    ) -> TrainingSet:
        trainable = builds.filter(is_trainable(numeric_cols)).select(
            "build_id", "glyph_ids", numbers(numeric_cols), "win_rate"
        )
        summary = builds.withColumn("usable", is_trainable(numeric_cols)).selectExpr(
            "count_if(usable) AS n_obs",
            "count_if(NOT usable) AS n_skipped",
            "min(win_rate) FILTER (WHERE usable) AS lowest",
            "max(win_rate) FILTER (WHERE usable) AS highest",
            "avg(win_rate) FILTER (WHERE usable) AS mean",
        )
        tokens, profile = run_concurrently(
            builds.sparkSession,
            lambda: collect_model_tokens(trainable, max_features),
            summary.first,
        )
        log.info(
            "learning from %d builds; %d are unusable", profile.n_obs, profile.n_skipped
        )
        numeric_feature_names = [
            builds.schema[column].metadata.get(HEADING, column)
            for column in numeric_cols
        ]
        return cls(trainable, tokens, profile, numeric_cols, numeric_feature_names)

    @property
    def feature_names(self) -> list[str]:
        return [*(FEATURE_PREFIX + row.token for row in self.tokens), *self.headings]

    def with_features(self, builds: DataFrame) -> DataFrame:
        """Encode `glyph_ids` and `numbers` as sparse `values` and `indices` into `feature_names`. Omitted features are 0."""
        return with_sparse_counts(builds, [row.token for row in self.tokens])

    @contextmanager
    def vectors(self, builds_with_folds: DataFrame, seed: int) -> Iterator[DataFrame]:
        """Yield each build's features, `win_rate` and `fold`, cached for reuse across training passes.

        `draw` is a hash of only the build's content and the seed, so sampling is deterministic across runs.
        """
        n_cores = builds_with_folds.sparkSession.sparkContext.defaultParallelism
        n_rows = self.profile.n_obs
        n_waves = min(math.ceil(n_rows / n_cores / WAVE_TASK_ROWS), MAX_WAVES)
        repartitioned = builds_with_folds.repartition(
            min(math.ceil(n_rows / MIN_TASK_ROWS), n_cores * n_waves)
        ).sortWithinPartitions("fold")
        content_cols = ("glyph_ids", "numbers", "win_rate")
        row_hash = F.xxhash64(F.lit(seed), "build_id", *content_cols).alias("draw")
        cached = self.with_features(
            repartitioned.select("fold", row_hash, *content_cols)
        ).persist()
        try:
            yield cached
        finally:
            cached.unpersist()
