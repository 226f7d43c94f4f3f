"""Document quality scoring with attention over all passages, trained on document-level labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleworks.llm import attention
from candleworks.llm.hashed_words import iter_slices
from candleworks.llm.passages import PassageBags, passage_bags
from candleworks.llm.rows import row_key_columns
from candleworks.llm.training import (
    Model,
    SampleLimits,
    Weights,
    fit_model,
    sample_labelled_texts,
    score_text,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> Model:
    """Fit the quality model on a bounded sample of the documents covered by `labels` (doc_id, label).

    Null labels are ignored and duplicate labels are averaged. With no labels, the model scores every text 0.5.
    """

    def fit(texts: pa.Array, targets: np.ndarray) -> Weights:
        bags = PassageBags(
            *map(np.concatenate, zip(*map(passage_bags, iter_slices(texts))))
        )
        return attention.fit(bags, targets, seed=seed)

    return fit_model(sample_labelled_texts(docs, labels, limits, seed), fit)


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's `ROW_KEY` and a `score` from 0 to 1 that depends only on its full text.

    A null or empty text is treated as one empty passage, and identical texts get the same score. Ids are only passed
    through, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        *row_key_columns(),
        score_text(docs.sparkSession, _predict, model).alias("score")
    )


def _predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    return attention.forward(weights, passage_bags(texts)).scores
