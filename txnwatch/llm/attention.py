"""A multiple-instance classifier that learns per-instance attention from bag-level labels.

Uses gated attention from Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018):

    h = tanh(x E + b)                                 instance encoding
    a = softmax((tanh(h V) * sigmoid(h U)) w)         attention weight within the bag
    score = sigmoid((sum of a h) c + d)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.3

# Prevents a feature with near-zero variance in training from dominating at inference time.
_MIN_STDDEV = 0.05


class Weights(NamedTuple):
    encode: np.ndarray
    encode_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    classify: np.ndarray
    classify_bias: np.ndarray


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    def predict(
        self, instances: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-bag scores and per-instance attention weights. Bags must be non-empty."""
        activations = _forward(
            self.weights, (instances - self.mean) / self.spread, bag_sizes
        )
        return activations.scores, activations.attention


def fit_attention(
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    num_steps: int,
    seed: int,
) -> AttentionModel:
    """Minimise cross-entropy with AdamW. If a class is missing, predict the smoothed label mean."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(num_features, (labels.sum() + 1) / (len(labels) + 2), rng)
    if len(set(labels.tolist())) < 2:
        return AttentionModel(np.zeros(num_features), np.ones(num_features), weights)
    bag_means = np.array([bag.mean(axis=0, dtype=np.float64) for bag in bags])
    mean = bag_means.mean(axis=0)
    stddev = np.maximum(bag_means.std(axis=0), _MIN_STDDEV)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        instances = (np.concatenate([bags[i] for i in batch_indices]) - mean) / stddev
        bag_sizes = np.array([len(bags[i]) for i in batch_indices])
        grads = gradients(weights, instances, bag_sizes, labels[batch_indices])
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (1 - (step - 1) / num_steps) * bias_correction
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * (m / (np.sqrt(v) + 1e-8) + _WEIGHT_DECAY * weight)
    return AttentionModel(mean, stddev, weights)


def initial_weights(
    num_features: int, prior: float, rng: np.random.Generator
) -> Weights:
    """Return random initial weights that give every bag a score of `prior`."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encode=sample_normal(num_features, _ENCODING_SIZE),
        encode_bias=np.zeros(_ENCODING_SIZE),
        content=sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        gate=sample_normal(_ENCODING_SIZE, _ATTENTION_SIZE),
        attend=sample_normal(_ATTENTION_SIZE),
        classify=np.zeros(_ENCODING_SIZE),
        classify_bias=np.log([prior / (1 - prior)]),
    )


def gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag cross-entropy with respect to each weight."""
    encoded, content, gate, attention, pooled, scores = _forward(
        weights, instances, bag_sizes
    )
    grad_logit = (scores - labels) / len(labels)
    grad_instance = np.repeat(grad_logit, bag_sizes) * attention
    grad_attn_logit = grad_instance * (
        (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights.classify
    )
    grad_gated = np.outer(grad_attn_logit, weights.attend)
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = np.outer(grad_instance, weights.classify)
    grad_encoded += grad_content @ weights.content.T + grad_gate @ weights.gate.T
    grad_encoded *= 1 - encoded**2
    return Weights(
        encode=instances.T @ grad_encoded,
        encode_bias=grad_encoded.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attend=grad_attn_logit @ (content * gate),
        classify=grad_logit @ pooled,
        classify_bias=grad_logit.sum(keepdims=True),
    )


def _forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> _Activations:
    offsets = np.cumsum(bag_sizes) - bag_sizes
    encoded = np.tanh(instances @ weights.encode + weights.encode_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    attn_logits = (content * gate) @ weights.attend
    attention = np.exp(
        attn_logits - np.repeat(np.maximum.reduceat(attn_logits, offsets), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = _sigmoid(pooled @ weights.classify + weights.classify_bias)
    return _Activations(encoded, content, gate, attention, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
