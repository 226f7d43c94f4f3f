"""Multiple-instance learning with gated attention, in NumPy.

See Ilse et al., "Attention-based deep multiple instance learning", 2018. Labels apply to whole bags of passages. Each
passage is encoded, a gated attention layer weights it relative to the others in its bag, and a logistic layer scores
the weighted mean of the encodings.
"""

from typing import NamedTuple

import numpy as np

from candleworks.llm.hashed_words import sizes_to_offsets, positions_within_runs
from candleworks.llm.passages import PassageBags
from candleworks.llm.training import Adam, Weights, iter_minibatches, sigmoid

ENCODING_SIZE = 24
ATTENTION_SIZE = 12

_BATCH_SIZE = 64

# Added to the standard deviation when standardizing, so that near-constant features in the sample are not amplified.
_MIN_STDDEV = 0.1


class ForwardOutput(NamedTuple):
    """Forward pass activations. Fields through `attention` are per passage; the rest are per bag."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def forward(weights: Weights, bags: PassageBags) -> ForwardOutput:
    """Run the forward pass. All bags must be non-empty."""
    offsets = sizes_to_offsets(bags.sizes)[:-1]
    inputs = (bags.features - weights["centre"]) / weights["spread"]
    encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    relevance = (content * gate) @ weights["relevance"]
    attention = np.exp(
        relevance - np.repeat(np.maximum.reduceat(relevance, offsets), bags.sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, offsets), bags.sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return ForwardOutput(inputs, encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, bags: PassageBags, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss by backpropagation."""
    inputs, encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_indices = np.repeat(np.arange(len(labels)), bags.sizes)
    errors = (scores - labels) / len(labels)
    weighted_errors = errors[bag_indices] * attention
    d_relevance = weighted_errors * (
        (encoded - pooled[bag_indices]) @ weights["output"]
    )
    d_product = np.outer(d_relevance, weights["relevance"])
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_errors, weights["output"])
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_encoder = d_encoded * (1 - encoded**2)
    return {
        "encoder": inputs.T @ d_encoder,
        "encoder_bias": d_encoder.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": d_relevance @ (content * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }


def fit(
    bags: PassageBags, labels: np.ndarray, steps: int = 800, seed: int = 0
) -> Weights:
    """Train the weights on bags with labels in [0, 1]. With no training data, every bag scores 0.5."""
    rng = np.random.default_rng(seed)
    num_passages, num_features = bags.features.shape

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "centre": (
            bags.features.mean(axis=0, dtype=float)
            if num_passages
            else np.zeros(num_features)
        ),
        "spread": (
            bags.features.std(axis=0) if num_passages else np.zeros(num_features)
        )
        + _MIN_STDDEV,
        "encoder": init_layer(num_features, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "relevance": init_layer(ATTENTION_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    offsets = sizes_to_offsets(bags.sizes)
    optimizer = Adam(weights, rate=0.01, decay=0.1, steps=steps)
    for batch in iter_minibatches(len(labels), _BATCH_SIZE, steps, rng):
        sizes = bags.sizes[batch]
        row_indices = np.repeat(offsets[batch], sizes) + positions_within_runs(sizes)
        optimizer.descend(
            compute_gradients(
                weights, PassageBags(bags.features[row_indices], sizes), labels[batch]
            )
        )
    return weights
