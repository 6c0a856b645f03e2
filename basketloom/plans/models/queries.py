"""Entry points that run the modelling jobs against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.layout import repartition_if_small
from basketloom.plans.mart.visits import visits_in_sources
from basketloom.plans.models import tokens
from basketloom.plans.models.forest import cross_validate, fit_forest
from basketloom.plans.models.logit import fit_logit
from basketloom.plans.models.next_week import predict_next_week
from basketloom.plans.models.review_category import predict_categories
from basketloom.plans.models.training import TrainingSet
from basketloom.plans.reviews.queries import labelled_corpus
from basketloom.sources.tables import Tables

FORECAST_CUTOFF = date(2025, 8, 12)


def token_vocabulary(spark: SparkSession, data: str) -> DataFrame:
    """Return the distinct tokens across all builds, in feature column order."""
    return tokens.token_vocabulary(_read_builds(spark, data))


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Encode each build's token list as count features over the vocabulary."""
    return tokens.token_counts(repartition_if_small(_read_builds(spark, data)))


def win_rate_logit(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each token's effect on the win rate, with standard error and confidence interval."""
    return fit_logit(TrainingSet.of(_read_builds(spark, data))).summary()


def win_rate_logit_fit(spark: SparkSession, data: str) -> DataFrame:
    """Return goodness-of-fit statistics for the win-rate logit."""
    return fit_logit(TrainingSet.of(_read_builds(spark, data))).goodness()


def win_rate_forest(spark: SparkSession, data: str) -> DataFrame:
    """Predict each build's win rate with a random forest, including for unlabelled builds."""
    builds = _read_builds(spark, data)
    return fit_forest(TrainingSet.of(builds)).predict(repartition_if_small(builds))


def win_rate_token_importance(spark: SparkSession, data: str) -> DataFrame:
    """Return each token's feature importance in the win-rate forest."""
    return fit_forest(TrainingSet.of(_read_builds(spark, data))).importances()


def win_rate_cross_validation(spark: SparkSession, data: str) -> DataFrame:
    """Return the five-fold cross-validation scores of the win-rate forest."""
    return cross_validate(TrainingSet.of(_read_builds(spark, data)))


def review_category_model(spark: SparkSession, data: str) -> DataFrame:
    """Predict each review's category using only the manually labelled corpus."""
    return predict_categories(
        Tables(spark, data)["reviews"], labelled_corpus(spark, data)
    )


def next_week_order_model(
    spark: SparkSession, data: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active user orders in the week after the cutoff."""
    return predict_next_week(visits_in_sources(Tables(spark, data)), cutoff)


def _read_builds(spark: SparkSession, data: str) -> DataFrame:
    return Tables(spark, data)["glyph_builds"]
