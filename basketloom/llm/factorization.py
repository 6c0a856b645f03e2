"""A second-order factorization machine (Rendle, 2010) over sets of terms, and its training loop.

    logit = bias + sum of weights[i] + sum over pairs i < j of factors[i] . factors[j]

The pairwise sum equals (|sum of factors|^2 - sum of |factors|^2) / 2, so it can be computed in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from basketloom.llm.ragged import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for adaptive dual averaging on the logistic loss, with seeded mini-batch shuffling.

    A parameter keeps its initial value until its normalized cumulative gradient exceeds its `*_evidence` threshold.
    Informative terms and pairs are therefore learned first, and thousands of neutral words in a long text do not
    add up to a confident prediction. Revisiting the same rows adds little information, so the thresholds are scaled
    by the epoch number raised to the power `evidence_growth`.
    """

    rank: int = 4
    epochs: int = 5
    batch_rows: int = 64
    # Small training sets run for extra epochs to reach this many steps.
    min_steps: int = 600
    weight_rate: float = 4.0
    weight_evidence: float = 1.1
    factor_rate: float = 0.03
    factor_evidence: float = 5.0
    evidence_growth: float = 0.25
    # Candidate term dropout rates for the first `dropout_passes` epochs. Dropout helps learn a rare insult even when a
    # co-occurring common one explains the label, but hurts when the label depends on an interaction of two terms.
    dropouts: tuple[float, ...] = (0.0, 0.3)
    dropout_passes: int = 20
    # Each rate is tried with half of `min_steps` on up to `trial_rows` rows, holding out one in every `trial_folds`.
    trial_rows: int = 6000
    trial_folds: int = 4
    # Standard deviation of the initial factors. With zero initialization, no factor would have a gradient.
    factor_noise: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class Examples:
    """Training examples stored as flattened term IDs, row offsets and binary labels."""

    terms: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray

    def take(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened term IDs and the lengths of the selected rows."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return self.terms[concat_ranges(self.offsets[row_indices], lengths)], lengths


@dataclass
class FactorizationMachine:
    """A binary classifier with `weights` of shape (n_terms,) and `factors` of shape (rank, n_terms)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, examples: Examples, n_terms: int, config: TrainingConfig
    ) -> FactorizationMachine:
        """Select the dropout rate on a validation split, then train on all examples.

        Unless both classes are present, the model predicts the smoothed class prior. Terms that stay below the
        evidence thresholds have all-zero parameters.
        """
        labels = examples.labels
        sample_rows = np.random.default_rng(config.seed).permutation(len(labels))[
            : config.trial_rows
        ]
        sample_rows = sample_rows[np.argsort(labels[sample_rows], kind="stable")]
        is_validation = np.arange(1, len(sample_rows) + 1) % config.trial_folds == 0
        val_rows = sample_rows[is_validation]
        trial_config = replace(config, min_steps=config.min_steps // 2)

        def validation_error(dropout: float) -> float:
            model = cls._trained(
                examples, sample_rows[~is_validation], n_terms, trial_config, dropout
            )
            return (
                (model.predict(*examples.take(val_rows))[0] - labels[val_rows]) ** 2
            ).sum()

        dropout = (
            min(config.dropouts, key=validation_error)
            if len(config.dropouts) > 1
            else config.dropouts[0]
        )
        return cls._trained(examples, np.arange(len(labels)), n_terms, config, dropout)

    @classmethod
    def _trained(
        cls,
        examples: Examples,
        train_rows: np.ndarray,
        n_terms: int,
        config: TrainingConfig,
        dropout: float,
    ) -> FactorizationMachine:
        n_positive = examples.labels[train_rows].sum()
        prior = float(np.log((n_positive + 0.5) / (len(train_rows) - n_positive + 1)))
        model = cls(prior, np.zeros(n_terms), np.zeros((config.rank, n_terms)))
        if n_positive in (0, len(train_rows)):
            return model

        rng = np.random.default_rng(config.seed)
        model.factors += rng.normal(0, config.factor_noise, model.factors.shape)
        optimizer = _Optimizer(model, config)
        n_batches = -(-len(train_rows) // config.batch_rows)
        for epoch in range(max(config.epochs, -(-config.min_steps // n_batches))):
            epoch_dropout = dropout * (epoch < config.dropout_passes)
            threshold_scale = (epoch + 1) ** config.evidence_growth
            for batch in np.array_split(rng.permutation(train_rows), n_batches):
                terms, lengths = examples.take(batch)
                keep_mask = rng.random(len(terms)) >= epoch_dropout
                optimizer.step(
                    terms[keep_mask],
                    np.diff(lengths_to_offsets(keep_mask)[lengths_to_offsets(lengths)]),
                    examples.labels[batch],
                    threshold_scale,
                )
        optimizer.clear_unmoved_factors()
        return model

    def predict(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and, for each term, the summed factors of the other terms in its row.

        `terms` holds the flattened term IDs of all rows, and `lengths` holds the number of terms per row.
        """
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        term_factors = self.factors.take(terms, axis=1)
        factor_sums = np.array(
            [np.bincount(row_indices, factor, len(lengths)) for factor in term_factors]
        ).reshape(len(term_factors), len(lengths))
        other_factor_sums = factor_sums.repeat(lengths, axis=1) - term_factors
        contributions = (
            self.weights[terms]
            + np.einsum("kn,kn->n", term_factors, other_factor_sums) / 2
        )
        return (
            np.exp(
                -np.logaddexp(
                    0,
                    -self.bias - np.bincount(row_indices, contributions, len(lengths)),
                )
            ),
            other_factor_sums,
        )


class _Optimizer:
    """Updates a model in place, tracking cumulative gradients and squared gradients."""

    def __init__(self, model: FactorizationMachine, config: TrainingConfig):
        self._machine, self._how = model, config
        self._first_factors = model.factors.copy()
        self._factor_pulls = np.zeros_like(model.factors)
        self._weight_pulls, self._weight_squares, self._factor_squares = np.zeros(
            (3, len(model.weights))
        )
        self._bias_squares = 1.0

    def step(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        threshold_scale: float,
    ) -> None:
        model, config = self._machine, self._how
        weight_threshold = threshold_scale * config.weight_evidence
        factor_threshold = threshold_scale * config.factor_evidence
        probabilities, other_factor_sums = model.predict(terms, lengths)
        errors = labels - probabilities
        term_errors = np.repeat(errors, lengths)
        term_codes, unique_terms = pd.factorize(terms)

        def accumulate(totals: np.ndarray, values: np.ndarray) -> np.ndarray:
            totals[unique_terms] = updated = totals[unique_terms] + np.bincount(
                term_codes, values
            )
            return updated

        self._bias_squares += (errors**2).sum()
        model.bias += config.weight_rate * errors.sum() / np.sqrt(self._bias_squares)

        scores = accumulate(self._weight_pulls, term_errors) / np.sqrt(
            1 + accumulate(self._weight_squares, term_errors**2)
        )
        model.weights[unique_terms] = config.weight_rate * (
            scores - scores.clip(-weight_threshold, weight_threshold)
        )

        if config.rank:
            negative_grads = other_factor_sums * term_errors
            grad_scale = np.sqrt(
                config.factor_noise**2
                + accumulate(self._factor_squares, (negative_grads**2).mean(axis=0))
            )
            scores = (
                np.array(list(map(accumulate, self._factor_pulls, negative_grads)))
                / grad_scale
            )
            shrinkage = 1 - factor_threshold / np.maximum(
                np.linalg.norm(scores, axis=0), factor_threshold
            )
            model.factors[:, unique_terms] = (
                self._first_factors.take(unique_terms, axis=1)
                + config.factor_rate * shrinkage * scores
            )

    def clear_unmoved_factors(self) -> None:
        self._machine.factors[
            :, (self._machine.factors == self._first_factors).all(axis=0)
        ] = 0
