"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Bags are represented by a feature matrix with one row per instance, ordered by bag, and an array of bag sizes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from devigil.llm.arrays import lengths_to_offsets, concat_ranges, sigmoid
from devigil.llm.training import Adam

_ENCODING_SIZE = 32
_ATTENTION_SIZE = 16
_BAGS_PER_STEP = 64
_STEPS = 1_500
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Forward pass activations. `pooled` and `scores` have one row per bag; the others have one row per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Encodes each instance, applies attention pooling within each bag, and scores the pooled encoding."""

    center: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def apply(self, features: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        weights = self.weights
        offsets = lengths_to_offsets(bag_sizes)[:-1]
        inputs = (features - self.center) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss between bag scores and labels."""
        weights = self.weights
        bag_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        inputs, encoded, content, gate, attention, pooled, scores = self.apply(
            features, bag_sizes
        )
        grad_logits = (scores - labels) / len(labels)
        grad_instance_logits = grad_logits[bag_indices] * attention
        grad_attention_logits = grad_instance_logits * (
            (encoded - pooled[bag_indices]) @ weights["output"]
        )
        grad_product = np.outer(grad_attention_logits, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = (
            np.outer(grad_instance_logits, weights["output"]) + grad_via_attention
        ) * (1 - encoded**2)
        return {
            "encoder": inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_attention_logits @ (content * gate),
            "output": grad_logits @ pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def fit_attention(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int = _STEPS
) -> AttentionNetwork:
    """Train deterministically on bag-level labels. With no bags, return a network that always predicts 0.5."""
    rng = np.random.default_rng(0)
    n_features = features.shape[1]

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    weights = {
        "encoder": init_weights(n_features, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": init_weights(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    if not len(labels):
        return AttentionNetwork(np.zeros(n_features), np.ones(n_features), weights)
    # Add an epsilon to the standard deviation so features with low training variance do not dominate at inference.
    network = AttentionNetwork(
        features.mean(axis=0, dtype=float), features.std(axis=0) + 0.05, weights
    )
    optimizer = Adam(weights)
    offsets = lengths_to_offsets(bag_sizes)
    for step in range(steps):
        bag_indices = rng.integers(len(labels), size=_BAGS_PER_STEP)
        gradients = network.gradients(
            features[concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])],
            bag_sizes[bag_indices],
            labels[bag_indices],
        )
        regularized_gradients = {
            name: gradient + _WEIGHT_DECAY * weights[name]
            for name, gradient in gradients.items()
        }
        optimizer.step(regularized_gradients, _LEARNING_RATE * (1 - step / steps))
    return network
