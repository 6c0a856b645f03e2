"""End-to-end win-rate study: feature preparation, logistic regression, random forest and cross-validation."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.models.forest import Forest, ForestSettings, fit_and_validate
from basketloom.plans.models.logit import LogitFit, fit_logit
from basketloom.plans.models.training import HEADING, TrainingSet
from basketloom.session import run_concurrently
from basketloom.sources.csv_files import CsvDump, csv_writer
from basketloom.sources.storage import stage

BUILD_COLUMNS = ("build_id", "glyph_ids", "win_rate")
# These columns identify a build's owner and are not used as features.
EXCLUDED_COLUMNS = ("ability_id", "character_id", "class_id")


def read_builds_csv(
    spark: SparkSession, path: str, left_out: Collection[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Read builds from a CSV file or directory and stage them, so a multi-pass study parses them only once.

    The first column is the build id, regardless of its header. All others except `glyph_ids`, `win_rate` and those in
    `left_out` become `feature_<index>` columns, with the header kept in metadata and non-numeric values set to null.
    """
    dump = CsvDump(spark, path)
    headers = dump.headings()
    positions = {
        header: index
        for index, header in enumerate(headers)
        if index and header not in left_out
    }
    if not {"glyph_ids", "win_rate"} <= positions.keys() or any(
        headers[1:].count(header) > 1 for header in positions
    ):
        raise ValueError(
            f"{path} needs glyph_ids and win_rate after an index, and no heading twice: {headers}"
        )
    raw_df = dump.rows(
        ", ".join(f"c{index} string" for index in range(len(headers))),
        headers,
        keep_empty_text=True,
    )
    builds = raw_df.select(
        F.col("c0").cast("bigint").alias("build_id"),
        F.col(f"c{positions.pop('glyph_ids')}").alias("glyph_ids"),
        F.col(f"c{positions.pop('win_rate')}").try_cast("double").alias("win_rate"),
        *(
            F.col(f"c{index}")
            .try_cast("double")
            .alias(f"feature_{index}", metadata={HEADING: header})
            for header, index in positions.items()
        ),
    )
    return stage(builds, "builds").rows


@dataclass(frozen=True)
class Study:
    logit: LogitFit
    forest: Forest
    folds: DataFrame

    @classmethod
    def run(
        cls, builds: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> Study:
        """Fit all models on the same training set, using token counts and extra columns not in `EXCLUDED_COLUMNS`."""
        training = TrainingSet.of(
            builds,
            [
                name
                for name in builds.columns
                if name not in BUILD_COLUMNS + EXCLUDED_COLUMNS
            ],
        )
        logit, (forest, folds) = run_concurrently(
            builds.sparkSession,
            lambda: fit_logit(training),
            lambda: fit_and_validate(training, settings),
        )
        return cls(logit, forest, folds)

    def headline(self) -> DataFrame:
        """Return `section`, `name` and `value` rows for the coefficients, logit fit and each fold's R-squared."""
        metrics = self.overview().filter(
            "NOT (section = 'fit' AND name = 'n_features')"
        )
        return metrics.selectExpr(
            "section", "name", "if(section = 'fold', r2, value) AS value"
        )

    def overview(self) -> DataFrame:
        """Return `section`, `name` and `value` rows for the coefficients (with `std_error`), the logit fit statistics
        and each fold's mean win rate (with the forest's `r2`).
        """
        coefficients = self.logit.summary().selectExpr(
            "'coefficient'", "feature", "coefficient", "std_error", "NULL"
        )
        fit = self.logit.goodness().unpivot(
            [], ["n_obs", "n_features", "log_likelihood", "pseudo_r2"], "name", "value"
        )
        folds = self.folds.selectExpr(
            "'fold'", "string(fold)", "test_mean", "NULL", "r2"
        )
        combined = coefficients.union(
            fit.selectExpr("'fit'", "*", "NULL", "NULL")
        ).union(folds)
        return combined.toDF("section", "name", "value", "std_error", "r2")

    def save(self, folder: str) -> None:
        """Write the full result tables as CSV. Each has at most one row per feature or fold."""
        tables = {
            "logit_summary": self.logit.summary(),
            "logit_fit": self.logit.goodness(),
            "forest_importances": self.forest.importances(),
            "folds": self.folds,
        }
        for name, table in tables.items():
            csv_writer(table.coalesce(1)).mode("overwrite").save(f"{folder}/{name}")
