"""Shared text classifier utilities for training on a bounded sample of labelled texts and scoring all texts."""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from candleworks.llm.hashed_words import iter_slices
from candleworks.llm.rows import select_keyed_texts, text_or_empty

Weights = dict[str, np.ndarray]
# Fitted weights, serialized as a compressed NumPy archive for transfer and storage.
Model = bytes

_EMPTY_BATCH = pa.record_batch(
    {"text": pa.array([], pa.string()), "label": pa.array([], pa.float64())}
)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample.

    Texts larger than 1/16 of the byte limit are excluded so they cannot dominate the sample. They are still scored.
    """

    rows: int = 20_000
    bytes: int = 48 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> DataFrame:
    """Return a seeded sample of distinct, untruncated texts within `limits`: `text_hash`, `text` and mean `label`.

    Labels (0 or 1) are joined on `doc_id`; those with a null id or value are ignored.
    """
    texts = select_keyed_texts(docs)
    text_sizes = texts.select(
        "doc_id", "text_hash", octet_length("text").alias("bytes")
    )
    labelled = text_sizes.join(average_labels_by_document(labels), "doc_id").filter(
        col("bytes") <= limits.bytes // 16
    )
    sort_key = xxhash64("text_hash", lit(seed))
    candidates = (
        labelled.groupBy("text_hash", "bytes")
        .agg(avg("label").alias("label"))
        .orderBy(sort_key)
        .limit(limits.rows)
    )
    sample = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(sort_key))
    ).filter(col("bytes") <= limits.bytes)
    return (
        texts.join(broadcast(sample), "text_hash")
        .select("text_hash", "text", "label")
        .distinct()
    )


def fit_model(
    sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Weights]
) -> Model:
    """Run `fit` on the output of `sample_labelled_texts` in a single task, sorted so retries are deterministic."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = pa.concat_batches(list(batches) or [_EMPTY_BATCH]).columns
        np.savez_compressed(archive := io.BytesIO(), **fit(texts, labels.to_numpy()))
        yield pa.record_batch({"model": [archive.getvalue()]})

    sorted_sample = (
        sample.repartition(1).sortWithinPartitions("text_hash").select("text", "label")
    )
    model_rows = sorted_sample.mapInArrow(fit_partition, "model binary").collect()
    # Spark may not launch any task for an empty sample.
    return (
        bytes(model_rows[0].model)
        if model_rows
        else next(fit_partition(iter([])))["model"][0].as_py()
    )


def average_labels_by_document(labels: DataFrame) -> DataFrame:
    """Return the mean `label` for each labelled `doc_id`."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def score_text(
    spark: SparkSession,
    predict: Callable[[Weights, pa.Array], np.ndarray],
    model: Model,
) -> Column:
    """Return a column that scores each document's full text. The model has fixed-size layers and is broadcast."""
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = dict(np.load(io.BytesIO(broadcast_model.value)))
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [predict(weights, chunk) for chunk in iter_slices(texts)]
                ),
                pa.float64(),
            )

    return F.round(score(text_or_empty()), 5)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def iter_minibatches(
    n_examples: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a minibatch of example indices for each step, reshuffling every epoch."""
    remaining = np.arange(0)
    for _ in range(steps if n_examples else 0):
        if len(remaining) < batch_size:
            remaining = rng.permutation(n_examples)
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


class Adam:
    """Adam with decoupled weight decay and a learning rate that decays linearly to zero over `steps`."""

    def __init__(self, weights: Weights, rate: float, decay: float, steps: int) -> None:
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._steps = steps
        self._means: Weights = {}
        self._squares: Weights = {}
        self._step = 0

    def descend(self, gradients: Weights) -> None:
        """Apply one in-place optimiser step to the weights named in `gradients`."""
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name] = (
                0.9 * self._means.get(name, 0) + 0.1 * gradient
            )
            second_moment = self._squares[name] = (
                0.99 * self._squares.get(name, 0) + 0.01 * gradient**2
            )
            update = (
                first_moment
                / (1 - 0.9**self._step)
                / (np.sqrt(second_moment / (1 - 0.99**self._step)) + 1e-6)
            )
            self._weights[name] -= learning_rate * (
                update + self._decay * self._weights[name]
            )
