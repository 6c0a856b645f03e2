"""Logistic regression of the win rate on token counts and numeric features, without intercept or regularization."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.models.tokens import with_token_counts
from basketloom.plans.models.training import TrainingSet
from basketloom.sources.storage import stage
from basketloom.sources.tables import create_small_df

log = logging.getLogger(__name__)

MAX_PASSES = 100
# The fit has converged when every coefficient update is smaller than this.
TOLERANCE = 1e-9
# The 97.5th percentile of the standard normal distribution.
Z_95 = 1.959964
# A coefficient is unidentifiable once its variance reaches this multiple of its single-feature variance at p = 0.5.
MAX_VARIANCE_INFLATION = 1e10
# Solving for d features needs at most d * d * SOLVER_BYTES bytes, for the collected aggregates and four matrices.
SOLVER_BYTES = 64


@dataclass(frozen=True)
class LogitFit:
    """Logistic regression estimates, which are None when the likelihood has no unique finite maximum.

    This happens with collinearity (tokens that always co-occur) or separation (a token that occurs only in builds
    that always win, or only in builds that always lose).
    """

    training: TrainingSet
    coefficients: list[float] | None = None
    std_errors: list[float] | None = None
    log_likelihood: float | None = None

    def summary(self) -> DataFrame:
        """Return each feature's coefficient, standard error, z-score, two-sided p-value and 95% confidence interval."""
        features = self.training.feature_names
        if self.coefficients is None:
            rows = [(feature, *[None] * 6, False) for feature in features]
        else:
            rows = [
                (
                    name,
                    b,
                    se,
                    b / se,
                    math.erfc(abs(b / se) / math.sqrt(2)),
                    b - Z_95 * se,
                    b + Z_95 * se,
                    True,
                )
                for name, b, se in zip(features, self.coefficients, self.std_errors)
            ]
        schema = """feature string, coefficient double, std_error double, z double, p_value double,
                    ci_low double, ci_high double, converged boolean"""
        return create_small_df(self.training.builds.sparkSession, rows, schema)

    def goodness(self) -> DataFrame:
        """Return one row with row and feature counts, fitted and null log-likelihoods, and McFadden's R-squared."""
        profile = self.training.profile
        fitted_ll = self.log_likelihood
        null_ll = None
        if profile.n_obs:
            null_ll = float(
                profile.n_obs
                * sum(
                    p * math.log(p) for p in (profile.mean, 1 - profile.mean) if p > 0
                )
            )
        pseudo_r2 = (
            1 - fitted_ll / null_ll if fitted_ll is not None and null_ll else None
        )
        row = (
            profile.n_obs,
            profile.n_skipped,
            len(self.training.feature_names),
            fitted_ll,
            null_ll,
            pseudo_r2,
        )
        schema = """n_obs bigint, n_skipped bigint, n_features bigint, log_likelihood double,
                    null_log_likelihood double, pseudo_r2 double"""
        return create_small_df(self.training.builds.sparkSession, [row], schema)


class _LikelihoodTerms(NamedTuple):
    """The log-likelihood, gradient and information matrix at a given coefficient vector."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def fit_logit(training: TrainingSet, memory_bytes: int | None = None) -> LogitFit:
    """Maximise the likelihood using Newton's method, halving any step that would decrease it.

    Each iteration is one pass over the distinct feature vectors, in which Spark aggregates the gradient and the
    information matrix. Only the linear solve runs on the driver. Raises ValueError up front if the solve would need
    more than `memory_bytes` (default: `spark.driver.memory`): 1 GB allows 4,096 features and 16 GB allows 16,384.
    """
    if not training.profile.n_obs:
        return LogitFit(training)
    dim = len(training.feature_names)
    max_bytes = memory_bytes or _driver_memory_bytes(training.builds.sparkSession)
    if (required_bytes := SOLVER_BYTES * dim**2) > max_bytes:
        raise ValueError(
            f"solving for {dim} features takes {required_bytes} bytes, and {max_bytes} are allowed"
        )
    vectors = _group_by_features(training)
    coefficients = np.zeros(dim)
    step = np.zeros(dim)
    best_ll = -math.inf
    scales = None
    for _ in range(MAX_PASSES):
        terms = _evaluate_likelihood(vectors, coefficients + step)
        if terms.log_likelihood < best_ll * (1 + TOLERANCE):
            step /= 2
            continue
        coefficients = coefficients + step
        best_ll = terms.log_likelihood
        scales = terms.information.diagonal().copy() if scales is None else scales
        if not _is_full_rank(terms.information, scales):
            break
        step = np.linalg.solve(terms.information, terms.gradient)
        if np.abs(step).max() < TOLERANCE:
            std_errors = np.sqrt(np.linalg.inv(terms.information).diagonal())
            return LogitFit(
                training, (coefficients + step).tolist(), std_errors.tolist(), best_ll
            )
    log.warning("the win-rate logit has no unique finite solution")
    return LogitFit(training)


def _driver_memory_bytes(spark: SparkSession) -> int:
    return spark._jsc.getConf().getSizeAsMb("spark.driver.memory", "1g") * 2**20


def _group_by_features(training: TrainingSet) -> DataFrame:
    """Sum `wins` and `losses` per distinct feature vector, stored in sparse form as `indices` and `counts`."""
    sorted_tokens = F.expr(
        "array_join(sort_array(split(glyph_ids, ',')), ',') AS glyph_ids"
    )
    outcomes = F.expr("sum(win_rate) AS wins"), F.expr("sum(1 - win_rate) AS losses")
    grouped = with_token_counts(
        training.builds.groupBy(sorted_tokens, "numbers").agg(*outcomes),
        training.tokens,
    )
    vectors = grouped.withColumn("tokens", F.unwrap_udt("token_counts")).selectExpr(
        "wins",
        "losses",
        f"concat(tokens.indices, transform(numbers, (number, place) -> {len(training.tokens)} + place)) AS indices",
        "concat(tokens.values, numbers) AS counts",
    )
    return stage(vectors, "lists").rows


def _evaluate_likelihood(
    vectors: DataFrame, coefficients: np.ndarray
) -> _LikelihoodTerms:
    beta = F.from_json(F.lit(json.dumps(coefficients.tolist())), "array<double>")
    effects = F.zip_with("indices", "counts", lambda index, count: beta[index] * count)
    scored = vectors.withColumn(
        "eta", F.aggregate(effects, F.lit(0.0), lambda acc, effect: acc + effect)
    )
    scored = scored.selectExpr(
        "*", "1 / (1 + exp(-eta)) AS p", "1 / (1 + exp(eta)) AS q"
    ).selectExpr(
        "indices",
        "counts",
        "wins * least(eta, 0) - losses * greatest(eta, 0) - (wins + losses) * log1p(exp(-abs(eta))) AS fit",
        "wins * q - losses * p AS slope",
        "(wins + losses) * p * q AS curvature",
    )
    exploded = scored.selectExpr("*", "explode(sequence(0, size(indices) - 1)) AS a")
    pairs = exploded.selectExpr("*", "explode(sequence(0, a)) AS b")
    sums = pairs.groupBy(F.expr("indices[a]"), F.expr("indices[b]")).agg(
        F.expr("sum(if(a = 0, fit, 0))"),
        F.expr("sum(if(a = b, slope * counts[a], 0))"),
        F.expr("sum(curvature * counts[a] * counts[b])"),
    )
    rows, columns, ll_terms, gradient_terms, info_terms = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    information = np.zeros((len(coefficients), len(coefficients)))
    information[rows, columns] = information[columns, rows] = info_terms
    return _LikelihoodTerms(
        float(ll_terms.sum()),
        np.bincount(rows, gradient_terms, len(coefficients)),
        information,
    )


def _is_full_rank(information: np.ndarray, scales: np.ndarray) -> bool:
    """Return False if the information matrix is near-singular, e.g. from collinearity or a diverging coefficient."""
    try:
        pivots = np.linalg.cholesky(information).diagonal() ** 2
    except np.linalg.LinAlgError:
        return False
    return bool((pivots * MAX_VARIANCE_INFLATION > scales).all())
