"""A gated attention network for multiple instance learning on passages (Ilse et al., 2018).

Each passage is encoded from its ratio features and learned word embeddings. Gated attention
weights the passages in a bag, and a logistic unit scores the weighted mean of their encodings.
Only bags have labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from paysieve.llm.passages import PASSAGE_WORDS, NUM_RATIO_FEATURES, WORD_BUCKETS

# Use one scale for all ratio features to avoid amplifying noise in rare ones.
_RATIO_SCALE = 5.0
_WORD_SCALE = PASSAGE_WORDS**-0.5
_EMBEDDING_DIM = 4
_ENCODING_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4


class ForwardPass(NamedTuple):
    """Forward pass activations. The first five fields are per passage, the last two per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    proposed: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class AttentionNetwork:
    """Feature means and model weights. Bags are passed as concatenated passages and bag sizes."""

    center: np.ndarray
    embeddings: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    proposal: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(
        cls, center: np.ndarray, rng: np.random.Generator
    ) -> AttentionNetwork:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

        return cls(
            center=center,
            embeddings=np.zeros((_EMBEDDING_DIM, WORD_BUCKETS), np.float32),
            encoder=init_weights(NUM_RATIO_FEATURES + _EMBEDDING_DIM, _ENCODING_DIM),
            encoder_bias=np.zeros(_ENCODING_DIM, np.float32),
            proposal=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            gate=init_weights(_ENCODING_DIM, _ATTENTION_DIM),
            relevance=init_weights(_ATTENTION_DIM),
            scorer=init_weights(_ENCODING_DIM),
            scorer_bias=np.zeros(1, np.float32),
        )

    def forward(self, passages: np.ndarray, sizes: np.ndarray) -> ForwardPass:
        offsets = sizes.cumsum() - sizes
        word_features = self.embeddings.take(passages["words"], axis=1).sum(axis=2).T
        inputs = np.hstack(
            [
                (passages["shares"] - self.center) * _RATIO_SCALE,
                word_features * _WORD_SCALE,
            ]
        )
        encoded = np.tanh(inputs @ self.encoder + self.encoder_bias)
        proposed = np.tanh(encoded @ self.proposal)
        gates = _sigmoid(encoded @ self.gate)
        relevance = (proposed * gates) @ self.relevance
        weights = np.exp(
            relevance - np.maximum.reduceat(relevance, offsets).repeat(sizes)
        )
        attention = weights / np.add.reduceat(weights, offsets).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ self.scorer + self.scorer_bias)
        return ForwardPass(inputs, encoded, proposed, gates, attention, pooled, scores)

    def gradients(
        self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy over bags, keyed by parameter name."""
        inputs, encoded, proposed, gates, attention, pooled, scores = self.forward(
            passages, sizes
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit.repeat(sizes), self.scorer)
        d_relevance = attention * (d_pooled * (encoded - pooled.repeat(sizes, 0))).sum(
            axis=1
        )
        d_product = np.outer(d_relevance, self.relevance)
        d_proposal = d_product * gates * (1 - proposed**2)
        d_gate = d_product * proposed * gates * (1 - gates)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_proposal @ self.proposal.T
            + d_gate @ self.gate.T
        )
        d_encoder = d_encoded * (1 - encoded**2)
        d_words = (
            self.encoder[NUM_RATIO_FEATURES:] @ d_encoder.T * _WORD_SCALE
        ).repeat(PASSAGE_WORDS, 1)
        buckets = passages["words"].ravel()
        return {
            "embeddings": np.stack(
                [np.bincount(buckets, row, WORD_BUCKETS) for row in d_words]
            ),
            "encoder": inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "proposal": encoded.T @ d_proposal,
            "gate": encoded.T @ d_gate,
            "relevance": d_relevance @ (proposed * gates),
            "scorer": d_logit @ pooled,
            "scorer_bias": d_logit.sum(keepdims=True),
        }


def fit_network(
    bags: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> AttentionNetwork:
    """Train with Adam on random mini-batches. If all labels are equal, the network always
    predicts that label; if there are no labels, it always predicts 1.
    """
    rng = np.random.default_rng(seed)
    ratio_sum = sum(
        (bag["shares"].mean(axis=0) for bag in bags),
        np.zeros(NUM_RATIO_FEATURES, np.float32),
    )
    network = AttentionNetwork.untrained(ratio_sum / max(len(bags), 1), rng)
    if labels.all() or not labels.any():
        network.scorer_bias[:] = np.inf if labels.all() else -np.inf
        return network
    weights = vars(network)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        passages = np.concatenate([bags[i] for i in batch_indices])
        sizes = np.array([len(bags[i]) for i in batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            passages, sizes, labels[batch_indices]
        ).items():
            gradient = gradient.astype(np.float32) + _WEIGHT_DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
