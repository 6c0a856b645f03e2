"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018), and its training loop.

    h = tanh(shape . encoder + mean embedding of the words + offset)      for every passage
    a = softmax over the text's passages of (tanh(h . content) * sigmoid(h . gate)) . attention
    logit = (sum of a * h) . output + bias

Labels exist only at the text level. The passage encoder and the attention over passages are learned jointly.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basketloom.llm.passages import (
    PASSAGE_WORDS,
    NUM_SHAPE_FEATURES,
    WORD_HASH_BUCKETS,
    Bags,
)
from basketloom.llm.ragged import lengths_to_offsets, run_starts


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on the logistic loss, with seeded mini-batch shuffling."""

    width: int = 16
    attention_width: int = 8
    passes: int = 6
    batch_rows: int = 32
    # Small training sets run for extra epochs to reach this many steps.
    min_steps: int = 800
    # Dense layers use Adam. Embeddings use plain SGD, so a rare word cannot memorize its text.
    rate: float = 0.01
    decay: float = 0.01
    embedding_rate: float = 2.0
    # One in every `validation_folds` rows is held out, and the epoch with the lowest validation loss is selected.
    validation_folds: int = 8
    seed: int = 0


class ForwardResult(NamedTuple):
    """Outputs of a forward pass. The first four fields are per passage; the rest are per text."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray

    @property
    def probabilities(self) -> np.ndarray:
        return _sigmoid(self.logits)


@dataclass(frozen=True)
class GatedAttentionNetwork:
    """Shape features are standardized by `mean` and `spread`. `layers` holds all parameters except word `embeddings`."""

    mean: np.ndarray
    spread: np.ndarray
    embeddings: np.ndarray
    layers: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, bags: Bags, labels: np.ndarray, config: TrainingConfig
    ) -> GatedAttentionNetwork:
        """Return a randomly initialized network that predicts the smoothed class prior for every text."""
        rng = np.random.default_rng(config.seed)
        shape_features = (
            bags.shapes if len(labels) else np.zeros((1, NUM_SHAPE_FEATURES))
        )

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        layers = {
            "encoder": init_weights(NUM_SHAPE_FEATURES, config.width),
            "offset": np.zeros(config.width),
            "content": init_weights(config.width, config.attention_width),
            "gate": init_weights(config.width, config.attention_width),
            "attention": init_weights(config.attention_width),
            "output": np.zeros(config.width),
            "bias": np.log(
                [(labels.sum() + 0.25) / (len(labels) - labels.sum() + 0.25)]
            ),
        }
        mean = shape_features.mean(axis=0, dtype=float)
        std = shape_features.std(axis=0, dtype=np.float32) + 0.1
        return cls(
            mean, std, np.zeros((WORD_HASH_BUCKETS, config.width), np.float32), layers
        )

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
    ) -> GatedAttentionNetwork:
        """Train on binary labels. Return the `untrained` network unless both classes are present."""
        network = cls.untrained(bags, labels, config)
        if labels.all() or not labels.any():
            return network
        rng = np.random.default_rng(config.seed)
        optimizer = _Optimizer(network, config)
        label_order = np.argsort(labels, kind="stable")
        is_validation = np.arange(1, len(labels) + 1) % config.validation_folds == 0
        train_rows = label_order[~is_validation]
        val_rows = label_order[is_validation] if is_validation.any() else label_order
        (val_bags,), n_batches = bags.split([val_rows]), -(
            -len(train_rows) // config.batch_rows
        )

        best_network, best_loss = network, np.inf
        for _ in range(max(config.passes, -(-config.min_steps // n_batches))):
            batches = np.array_split(rng.permutation(train_rows), n_batches)
            for row_indices, batch in zip(batches, bags.split(batches)):
                optimizer.step(batch, labels[row_indices])
            if (loss := network.loss(val_bags, labels[val_rows])) < best_loss:
                best_network, best_loss = network.copy(), loss
        return best_network

    def copy(self) -> GatedAttentionNetwork:
        layers = {name: values.copy() for name, values in self.layers.items()}
        return GatedAttentionNetwork(
            self.mean, self.spread, self.embeddings.copy(), layers
        )

    def read(self, bags: Bags) -> ForwardResult:
        layers = self.layers
        bag_starts = lengths_to_offsets(bags.sizes)[:-1]
        inputs = self._standardised(bags) @ layers["encoder"] + layers["offset"]
        has_words = bags.n_words > 0
        embedding_sums = np.add.reduceat(
            self.embeddings.take(bags.words, axis=0),
            lengths_to_offsets(bags.n_words)[:-1][has_words],
        )
        inputs[has_words] += embedding_sums / np.sqrt(PASSAGE_WORDS)
        encoded = np.tanh(inputs)

        content = np.tanh(encoded @ layers["content"])
        gate = _sigmoid(encoded @ layers["gate"])
        attention_scores = (content * gate) @ layers["attention"]
        weights = np.exp(
            attention_scores
            - np.maximum.reduceat(attention_scores, bag_starts).repeat(bags.sizes)
        )
        weights /= np.add.reduceat(weights, bag_starts).repeat(bags.sizes)
        pooled = np.add.reduceat(weights[:, None] * encoded, bag_starts)
        return ForwardResult(
            encoded,
            content,
            gate,
            weights,
            pooled,
            pooled @ layers["output"] + layers["bias"],
        )

    def loss(self, bags: Bags, labels: np.ndarray) -> float:
        return float(np.logaddexp(0, self.read(bags).logits * (1 - 2 * labels)).mean())

    def gradients(
        self, bags: Bags, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the `loss` gradients per layer, the distinct word hash buckets, and their embedding gradients."""
        layers, forward = self.layers, self.read(bags)
        grad_logits = (forward.probabilities - labels) / len(labels)
        weighted_grad = grad_logits.repeat(bags.sizes) * forward.weights
        grad_scores = weighted_grad * (
            (forward.encoded - forward.pooled.repeat(bags.sizes, axis=0))
            @ layers["output"]
        )
        grad_product = np.outer(grad_scores, layers["attention"])
        grad_content = grad_product * forward.gate * (1 - forward.content**2)
        grad_gate = grad_product * forward.content * forward.gate * (1 - forward.gate)
        grad_encoded = (
            np.outer(weighted_grad, layers["output"])
            + grad_content @ layers["content"].T
            + grad_gate @ layers["gate"].T
        )
        grad_inputs = grad_encoded * (1 - forward.encoded**2)
        layer_grads = {
            "encoder": self._standardised(bags).T @ grad_inputs,
            "offset": grad_inputs.sum(axis=0),
            "content": forward.encoded.T @ grad_content,
            "gate": forward.encoded.T @ grad_gate,
            "attention": grad_scores @ (forward.content * forward.gate),
            "output": grad_logits @ forward.pooled,
            "bias": grad_logits.sum(keepdims=True),
        }
        order = np.argsort(bags.words, kind="stable")
        bucket_starts = run_starts(bags.words[order])
        passage_indices = np.arange(len(grad_inputs)).repeat(bags.n_words)[order]
        grad_words = (
            (grad_inputs / np.sqrt(PASSAGE_WORDS))
            .astype(self.embeddings.dtype)
            .take(passage_indices, axis=0)
        )
        return (
            layer_grads,
            bags.words[order[bucket_starts]],
            np.add.reduceat(grad_words, bucket_starts),
        )

    def _standardised(self, bags: Bags) -> np.ndarray:
        return (bags.shapes - self.mean) / self.spread


class _Optimizer:
    """Updates a network in place, tracking Adam's first and second moment estimates for each layer."""

    def __init__(self, network: GatedAttentionNetwork, config: TrainingConfig):
        self._network = network
        self._how = config
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape))
            for name, values in network.layers.items()
        }

    def step(self, bags: Bags, labels: np.ndarray) -> None:
        network, config = self._network, self._how
        layer_grads, buckets, embedding_grads = network.gradients(bags, labels)
        network.embeddings[buckets] -= config.embedding_rate * embedding_grads
        self._steps += 1
        for name, grad in layer_grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )
            network.layers[name] -= config.rate * (
                update + config.decay * network.layers[name]
            )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
