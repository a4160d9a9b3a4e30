"""Gated attention pooling for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A bag is a document and its instances are passages. Bags are passed as a single matrix of all their
instances plus the number of instances in each bag, which must be at least one.
"""

from dataclasses import dataclass

import numpy as np

from shopvoice.llm.texts import ragged_arange

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    hidden: int = 32
    attention: int = 16
    steps: int = 1000
    bags_per_step: int = 32
    learning_rate: float = 0.01
    weight_decay: float = 0.05
    seed: int = 0


class ForwardPass:
    """A forward pass, holding the per-instance ``attention`` (sums to 1 within a bag) and per-bag ``score``."""

    def __init__(self, weights: Weights, instances: np.ndarray, sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes
        self._encoded = np.tanh(instances @ weights["encode"] + weights["encode_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = _sigmoid(self._encoded @ weights["gate"])
        energy = (self._content * self._gate) @ weights["attend"]
        exp_energy = np.exp(energy - self._per_bag(np.maximum, energy))
        self.attention = exp_energy / self._per_bag(np.add, exp_energy)
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, self._starts
        )
        self.score = _sigmoid(
            self._pooled @ weights["classify"] + weights["classify_bias"]
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to every weight."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        d_logit = (self.score - labels) / len(labels)
        d_pooled = np.outer(np.repeat(d_logit, self._sizes), weights["classify"])
        d_attention = (encoded * d_pooled).sum(axis=1)
        d_energy = self.attention * (
            d_attention - self._per_bag(np.add, self.attention * d_attention)
        )
        d_gated = np.outer(d_energy, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_via_attention = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_preactivation = (
            self.attention[:, None] * d_pooled + d_encoded_via_attention
        ) * (1 - encoded**2)
        return {
            "encode": self._instances.T @ d_preactivation,
            "encode_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": (content * gate).T @ d_energy,
            "classify": self._pooled.T @ d_logit,
            "classify_bias": d_logit.sum(keepdims=True),
        }

    def _per_bag(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, self._starts), self._sizes)


def init_weights(num_features: int, config: TrainingConfig) -> Weights:
    hidden_dim = config.hidden
    attention_dim = config.attention
    rng = np.random.default_rng(config.seed)
    shapes = {
        "encode": (num_features, hidden_dim),
        "content": (hidden_dim, attention_dim),
        "gate": (hidden_dim, attention_dim),
        "attend": (attention_dim,),
        "classify": (hidden_dim,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {"encode_bias": np.zeros(hidden_dim), "classify_bias": np.zeros(1)}


def train(
    instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Weights:
    """Fit all weights to the bag labels using AdamW, with the learning rate decaying linearly to zero."""
    weights = init_weights(instances.shape[1], config)
    rng = np.random.default_rng(config.seed)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    starts = np.cumsum(sizes) - sizes
    for step in range(1, config.steps + 1):
        bags = rng.integers(len(sizes), size=config.bags_per_step)
        rows = np.repeat(starts[bags], sizes[bags]) + ragged_arange(sizes[bags])
        learning_rate = config.learning_rate * (1 - step / config.steps)
        for name, gradient in (
            ForwardPass(weights, instances[rows], sizes[bags])
            .gradients(labels[bags])
            .items()
        ):
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] -= learning_rate * (
                update + config.weight_decay * weights[name]
            )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
