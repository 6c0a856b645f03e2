"""Random forest regression of the win rate on token counts, with cross-validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.layout import repartition_if_small
from basketloom.operators.ranking import WINDOW_ROWS, add_row_number
from basketloom.plans.models.training import (
    TrainingSet,
    has_valid_features,
    is_trainable,
    numbers,
)
from basketloom.plans.models.trees import (
    NO_HOLDOUT,
    SplitCandidates,
    Tree,
    grow_trees,
    importances,
    with_predictions,
)
from basketloom.sources.storage import StagedTable, stage
from basketloom.sources.tables import create_empty_df, create_small_df

FOLD_SCHEMA = """fold int, n_train bigint, n_test bigint, first_build_id bigint, last_build_id bigint,
                 test_mean double, r2 double"""


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Every split considers all features; each depth level adds a pass over the builds."""

    trees: int = 100
    depth: int = 6
    seed: int = 1

    def fit(
        self,
        training: TrainingSet,
        builds_with_folds: DataFrame,
        holdout_folds: Sequence[int],
    ) -> list[Tree]:
        """Train one forest per holdout fold on the remaining folds. All forests share the same passes over the data."""
        if self.trees < 1 or self.depth < 0:
            raise ValueError(f"impossible forest: {self}")
        with training.vectors(builds_with_folds, self.seed) as vectors:
            split_candidates = SplitCandidates.of(
                vectors, len(training.tokens), bool(training.numeric)
            )
            return grow_trees(
                vectors, split_candidates, self.trees, holdout_folds, self.depth
            )


@dataclass(frozen=True)
class Forest:
    """A random forest fitted on all trainable builds; `model` is None if there were none."""

    training: TrainingSet
    model: list[Tree] | None

    def predict(self, builds: DataFrame) -> DataFrame:
        """Return `build_id`, `usable` and `prediction` for every build with valid features."""
        if self.model is None:
            return create_empty_df(
                builds.sparkSession,
                "build_id bigint, usable boolean, prediction double",
            )
        numeric = self.training.numeric
        valid_builds = builds.filter(has_valid_features(numeric))
        inputs = valid_builds.select(
            "build_id",
            "glyph_ids",
            numbers(numeric),
            is_trainable(numeric).alias("usable"),
        )
        scored = with_predictions(
            self.training.with_features(inputs).withColumn("fold", F.lit(NO_HOLDOUT)),
            self.model,
        )
        # Clip to the training range, which the average over trees can exceed through floating-point error.
        min_label = F.lit(self.training.profile.lowest)
        max_label = F.lit(self.training.profile.highest)
        prediction = F.least(F.greatest("prediction", min_label), max_label)
        return scored.select("build_id", "usable", prediction.alias("prediction"))

    def importances(self) -> DataFrame:
        """Return each `feature` with its `importance`: its share of the total variance reduction across splits."""
        scores = (
            []
            if self.model is None
            else importances(self.model, len(self.training.feature_names)).tolist()
        )
        rows = list(zip(self.training.feature_names, scores))
        return create_small_df(
            self.training.builds.sparkSession, rows, "feature string, importance double"
        )


def fit_forest(
    training: TrainingSet, settings: ForestSettings = ForestSettings()
) -> Forest:
    if not training.profile.n_obs:
        return Forest(training, None)
    return Forest(
        training,
        settings.fit(
            training, training.builds.withColumn("fold", F.lit(1)), [NO_HOLDOUT]
        ),
    )


def cross_validate(
    training: TrainingSet, settings: ForestSettings = ForestSettings(), n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation over contiguous `build_id` ranges and return each fold's R-squared."""
    if training.profile.n_obs < n_folds:
        return create_empty_df(training.builds.sparkSession, FOLD_SCHEMA)
    builds_with_folds = _with_folds(training, n_folds)
    return _fold_scores(
        training,
        builds_with_folds,
        settings.fit(training, builds_with_folds, range(1, n_folds + 1)),
    )


def fit_and_validate(
    training: TrainingSet, settings: ForestSettings = ForestSettings(), n_folds: int = 5
) -> tuple[Forest, DataFrame]:
    """Return the results of `fit_forest` and `cross_validate`, training all forests in the same passes."""
    if training.profile.n_obs < n_folds:
        return fit_forest(training, settings), cross_validate(
            training, settings, n_folds
        )
    builds_with_folds = _with_folds(training, n_folds)
    trees = settings.fit(
        training, builds_with_folds, [NO_HOLDOUT, *range(1, n_folds + 1)]
    )
    forest = Forest(training, [tree for tree in trees if tree.held_out == NO_HOLDOUT])
    return forest, _fold_scores(training, builds_with_folds, trees)


def _fold_scores(
    training: TrainingSet, builds_with_folds: DataFrame, trees: Sequence[Tree]
) -> DataFrame:
    spark = training.builds.sparkSession
    n_obs = training.profile.n_obs
    repartitioned = (
        repartition_if_small(builds_with_folds)
        if n_obs > WINDOW_ROWS
        else builds_with_folds
    )
    scored = with_predictions(training.with_features(repartitioned), trees)
    metrics = (
        f"{n_obs} - count(*)",
        "count(*)",
        "min(build_id)",
        "max(build_id)",
        "avg(win_rate)",
        """if(min(win_rate) = max(win_rate), NULL,
              1 - try_divide(avg(pow(win_rate - prediction, 2)), var_pop(win_rate)))""",
    )
    return create_small_df(
        spark,
        sorted(scored.groupBy("fold").agg(*map(F.expr, metrics)).collect()),
        FOLD_SCHEMA,
    )


def _with_folds(training: TrainingSet, n_folds: int) -> DataFrame:
    """Assign folds like `ntile`, with the remainder in the first folds, but without a single-partition sort.

    For a large table, only the ids are sorted to find the fold boundaries. Full rows are numbered and staged only
    if the table is small or a boundary falls between duplicate ids.
    """
    builds = training.builds
    n_obs = training.profile.n_obs
    fold_size, remainder = divmod(n_obs, n_folds)
    fold_ends = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]

    def with_row_number(df: DataFrame) -> DataFrame:
        return add_row_number(StagedTable(df, n_obs), ["build_id"], "number")

    def with_fold(df: DataFrame, boundary_checks: Iterable[Column]) -> DataFrame:
        return df.withColumn(
            "fold",
            sum(
                (F.when(is_past, 1).otherwise(0) for is_past in boundary_checks),
                F.lit(1),
            ),
        )

    if n_obs > WINDOW_ROWS:
        is_boundary = F.col("number").isin(*fold_ends, *(end + 1 for end in fold_ends))
        ids = dict(
            with_row_number(builds.select("build_id"))
            .filter(is_boundary)
            .select("number", "build_id")
            .collect()
        )
        if all(ids[end] != ids[end + 1] for end in fold_ends):
            return with_fold(
                builds, (F.col("build_id") >= ids[end + 1] for end in fold_ends)
            )
    return stage(
        with_fold(
            with_row_number(builds), (F.col("number") > end for end in fold_ends)
        ),
        "folds",
    ).rows
