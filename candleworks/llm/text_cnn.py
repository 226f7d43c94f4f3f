"""A convolutional text classifier in NumPy. See Kim, "Convolutional neural networks for sentence classification", 2014.

Each word embedding is the sum of two hashed rows, so a single collision cannot make two words indistinguishable.
Filters of several widths are convolved over the full text, followed by global max pooling and a logistic output layer.

Max pooling backpropagates to only one window per filter, so it is slow to find the few informative words in a long
text. Two embedding dimensions therefore start from a target encoding: how far the positive rate of documents containing
the word, and of those containing its stem, exceeds the base rate. Training uses leave-one-out counts, so the filters
learn how well this encoding generalises to unseen texts.
"""

from itertools import chain
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candleworks.llm.hashed_words import (
    HashedWords,
    sizes_to_offsets,
    hash_words,
    mix64,
    iter_slices,
    span_hashes,
)
from candleworks.llm.training import Adam, Weights, iter_minibatches, sigmoid

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
EMBEDDING_ROWS = 1 << 18
COUNT_ROWS = 1 << 21
STEM_BYTES = 5

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_BATCH_SIZE = 32
_CHUNK_WORDS = 1 << 15
_EMBEDDING_LEARNING_RATE = 0.05

# Number of pseudo-documents used to smooth each word's positive rate towards the base rate.
_PRIOR_DOCUMENTS = 4


def words_of(texts: pa.Array) -> HashedWords:
    """Lowercase and tokenize texts on whitespace and punctuation, returning a word hash and a stem hash per token."""

    def hash_word_and_stem(
        data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        stem_hashes = ~span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))
        return np.stack([span_hashes(data, starts, ends), stem_hashes], axis=1)

    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]", " "
    )
    return hash_words(normalized, whitespace + punctuation, hash_word_and_stem)


def fit(
    texts: pa.Array, labels: np.ndarray, steps: int = 500, seed: int = 0
) -> Weights:
    """Train on texts with labels in [0, 1] and return the weights. With no training data, all texts score near 0."""
    rng = np.random.default_rng(seed)
    train_indices, counts = _count_examples(texts, labels)
    weights = _init_weights(counts, labels[train_indices], rng)
    optimiser = Adam(weights, rate=0.03, decay=0.01, steps=steps)
    for batch in map(
        train_indices.take,
        iter_minibatches(len(train_indices), _BATCH_SIZE, steps, rng),
    ):
        dense_grads, hashes, word_grads = gradients(
            weights, words_of(texts.take(batch)), labels[batch].astype(np.float32)
        )
        optimiser.descend(dense_grads)
        for rows in _double_hash_indices(hashes, EMBEDDING_ROWS):
            np.subtract.at(
                weights["embeddings"], rows, _EMBEDDING_LEARNING_RATE * word_grads
            )
    return weights


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the positive-class probability of each full text. Long texts are convolved in chunks."""
    words = words_of(texts)
    padded_indices = _pad_word_indices(words)
    text_indices = np.repeat(np.arange(len(texts)), words.sizes + _MAX_KERNEL_WIDTH)
    pooled = np.zeros((len(texts), len(weights["filters"])), np.float32)
    for start in range(0, len(text_indices), _CHUNK_WORDS):
        chunk_text_indices, offsets = np.unique(
            text_indices[start : start + _CHUNK_WORDS], return_index=True
        )
        chunk = padded_indices[start : start + _CHUNK_WORDS + _MAX_KERNEL_WIDTH - 1]
        feature_maps = (
            weights["filters"]
            @ _unfold_windows(
                chunk, _embed(weights, words.hashes.take(chunk[chunk >= 0], 0))
            ).T
        )
        pooled[chunk_text_indices] = np.maximum(
            pooled[chunk_text_indices],
            np.maximum.reduceat(feature_maps, offsets, axis=1).T,
        )
    return _forward_head(weights, pooled)[1]


def gradients(
    weights: Weights, words: HashedWords, labels: np.ndarray
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Backpropagate the mean log loss and return the dense gradients, word hashes and their embedding gradients.

    The examples must already be included in the word counts.
    """
    padded_indices = _pad_word_indices(words)
    offsets = sizes_to_offsets(words.sizes + _MAX_KERNEL_WIDTH)
    windows = _unfold_windows(
        padded_indices, _embed(weights, words.hashes, np.repeat(labels, words.sizes))
    )
    feature_maps = weights["filters"] @ windows.T
    max_indices = np.stack(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    hidden, scores = _forward_head(
        weights, feature_maps[np.arange(len(feature_maps)), max_indices]
    )

    logit_grads = (scores - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * weights["output"] * (hidden > 0)
    dense_grads = {
        "filters": np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices])
        * _build_kernel_mask(),
        "filter_bias": pooled_grads.sum(axis=0),
        "output": logit_grads @ hidden,
        "output_bias": logit_grads.sum(keepdims=True),
    }
    word_indices = padded_indices[
        max_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)
    ].ravel()
    input_grads = (pooled_grads[..., None] * weights["filters"]).reshape(
        -1, EMBEDDING_DIM
    )
    return (
        dense_grads,
        words.hashes[word_indices[word_indices >= 0], 0],
        input_grads[word_indices >= 0],
    )


def _count_examples(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated training indices and the positive and negative document counts per hashed word.

    Near-duplicates would make their rare words look highly predictive. A text is therefore skipped if earlier texts
    with the same label cover at least half of its MinHash sketch, the 16 smallest hashes of its word trigrams.
    """
    train_indices = []
    counts = np.zeros((COUNT_ROWS, 2), np.float32)
    seen_by_label = (set(), set())
    hash_batches = (
        np.split(words.hashes, sizes_to_offsets(words.sizes)[1:])[:-1]
        for words in map(words_of, iter_slices(texts))
    )
    for index, (hashes, label) in enumerate(
        zip(chain.from_iterable(hash_batches), labels)
    ):
        trigram_hashes = mix64(HashedWords(hashes[:, 0], [len(hashes)]).ngrams(3))
        sketch = set(np.sort(trigram_hashes)[:16].tolist())
        seen_hashes = seen_by_label[round(label)]
        if 2 * len(sketch & seen_hashes) < max(len(sketch), 1):
            train_indices.append(index)
            counts[np.concatenate(_double_hash_indices(hashes, COUNT_ROWS))] += (
                label,
                1 - label,
            )
        seen_hashes.update(sketch)
    return np.array(train_indices, np.int64), counts


def _init_weights(
    counts: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Weights:
    base_rate = (labels.sum() + 0.01) / (len(labels) + 1)
    filters = rng.normal(0, 0.1, _build_kernel_mask().shape)
    filters[:, ::EMBEDDING_DIM] = rng.uniform(
        0.5, 1.5, (len(filters), _MAX_KERNEL_WIDTH)
    )
    weights = {
        "counts": counts,
        "base_rate": base_rate,
        "embeddings": np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32),
        "filters": filters * _build_kernel_mask(),
        "filter_bias": -rng.uniform(0, 2, len(filters)),
        "output": np.zeros(len(filters)),
        "output_bias": [np.log(base_rate / (1 - base_rate))],
    }
    return {name: np.asarray(value, np.float32) for name, value in weights.items()}


def _build_kernel_mask() -> np.ndarray:
    """Return a mask over the widest window that restricts each filter to its kernel width."""
    return (
        np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
        < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
    )


def _double_hash_indices(
    hashes: np.ndarray, rows: int
) -> tuple[np.ndarray, np.ndarray]:
    signed_hashes = hashes.view(np.int64)
    return signed_hashes & (rows - 1), (signed_hashes >> 32) & (rows - 1)


def _embed(
    weights: Weights, hashes: np.ndarray, own_labels: np.ndarray | None = None
) -> np.ndarray:
    pos_counts, neg_counts = np.minimum(
        *(
            weights["counts"].take(rows, 0)
            for rows in _double_hash_indices(hashes, COUNT_ROWS)
        )
    ).T
    if own_labels is not None:
        pos_counts = pos_counts - own_labels
        neg_counts = neg_counts - (1 - own_labels)
    doc_counts = pos_counts + neg_counts
    target_encoding = (
        _PRIOR_DOCUMENTS
        * (pos_counts - weights["base_rate"] * doc_counts)
        / (doc_counts + _PRIOR_DOCUMENTS)
    )
    embeddings = np.add(
        *(
            weights["embeddings"].take(rows, 0)
            for rows in _double_hash_indices(hashes[:, 0], EMBEDDING_ROWS)
        )
    )
    embeddings[:, :2] += target_encoding.T
    return embeddings


def _pad_word_indices(words: HashedWords) -> np.ndarray:
    """Return word indices padded with -1, so no window spans two texts and every text has an all-padding window."""
    padded_indices = np.full(
        len(words.hashes) + _MAX_KERNEL_WIDTH * (len(words.sizes) + 1) - 1, -1
    )
    word_indices = np.arange(len(words.hashes))
    padded_indices[word_indices + _MAX_KERNEL_WIDTH * (words.owners() + 1)] = (
        word_indices
    )
    return padded_indices


def _unfold_windows(padded_indices: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
    """Return one row of concatenated embeddings per sliding window, with zeros for padding."""
    padded = np.zeros((len(padded_indices), EMBEDDING_DIM), embeddings.dtype)
    padded[padded_indices >= 0] = embeddings
    return np.lib.stride_tricks.sliding_window_view(
        padded.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM
    )[::EMBEDDING_DIM].copy()


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["filter_bias"], 0)
    return hidden, sigmoid(
        hidden @ weights["output"].astype(np.float64) + weights["output_bias"]
    )
