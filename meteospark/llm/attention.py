"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, ICML 2018).

Instances are encoded independently and attention-pooled into a bag embedding, which is then scored. Training uses
only bag-level labels; instance importance is learned through the attention weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from meteospark.llm.arrays import lengths_to_offsets, concat_ranges

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 800, 96
_LEARNING_RATE, _PENALTY = 0.02, 2e-4


class _ForwardCache(NamedTuple):
    """The intermediate values of a forward pass."""

    bag: np.ndarray
    inputs: np.ndarray
    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Gated attention model, holding the feature means used to centre inputs followed by the learned weights."""

    centre: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight. Bags must be non-empty."""
        cache = self._forward(instances, offsets)
        return cache.scores, cache.attention

    def gradients(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each learned weight."""
        cache = self._forward(instances, offsets)
        d_logit = (cache.scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, self.output)[cache.bag]
        d_attention_logits = cache.attention * (
            (cache.encoded - cache.pooled[cache.bag]) * d_pooled
        ).sum(axis=1)
        d_gated = np.outer(d_attention_logits, self.focus)
        d_signal = d_gated * cache.gate * (1 - cache.signal**2)
        d_gate = d_gated * cache.signal * cache.gate * (1 - cache.gate)
        d_encoded = (
            cache.attention[:, None] * d_pooled
            + d_signal @ self.signal.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - cache.encoded**2)
        return [
            cache.inputs.T @ d_preactivation,
            d_preactivation.sum(axis=0),
            cache.encoded.T @ d_signal,
            cache.encoded.T @ d_gate,
            (cache.signal * cache.gate).T @ d_attention_logits,
            cache.pooled.T @ d_logit,
            d_logit.sum(keepdims=True),
        ]

    def _forward(self, instances: np.ndarray, offsets: np.ndarray) -> _ForwardCache:
        starts = offsets[:-1]
        bag_indices = np.repeat(np.arange(len(starts)), np.diff(offsets))
        inputs = instances - self.centre
        encoded = np.tanh(inputs @ self.encoder + self.encoder_bias)
        signal = np.tanh(encoded @ self.signal)
        gate = _sigmoid(encoded @ self.gate)
        attention_logits = (signal * gate) @ self.focus
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return _ForwardCache(
            bag_indices, inputs, encoded, signal, gate, attention, pooled, scores
        )


def train(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> GatedAttention:
    """Train a model with Adam on random mini-batches of bags. With no training bags, it always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = instances.shape[1]
    model = GatedAttention(
        centre=instances.sum(axis=0, dtype=np.float64) / max(len(instances), 1),
        encoder=rng.normal(0, num_features**-0.5, (num_features, _HIDDEN)),
        encoder_bias=np.zeros(_HIDDEN),
        signal=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        gate=rng.normal(0, _HIDDEN**-0.5, (_HIDDEN, _ATTENTION)),
        focus=rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    weights, bag_sizes = model[1:], np.diff(offsets)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BAGS_PER_STEP)
        grads = model.gradients(
            instances[concat_ranges(offsets[batch], bag_sizes[batch])],
            lengths_to_offsets(bag_sizes[batch]),
            labels[batch],
        )
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad += _PENALTY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
