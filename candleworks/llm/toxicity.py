"""Toxicity scores from a convolutional classifier, with a rejection threshold calibrated for each language."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, xxhash64

from candleworks.llm import text_cnn
from candleworks.llm.rows import join_null_safe, row_key_columns, drop_by_row_key
from candleworks.llm.scratch import materialize
from candleworks.llm.training import (
    Model,
    SampleLimits,
    fit_model,
    average_labels_by_document,
    sample_labelled_texts,
    score_text,
)

DEFAULT_THRESHOLD = 0.3

# One in N labelled documents is held out from training, so thresholds are calibrated on unseen texts.
_CALIBRATION_MODULUS = 10

# Thresholds are multiples of 1 / _THRESHOLD_STEPS. Moving 0.1 from the default must avoid at least one error.
_THRESHOLD_STEPS = 100
_THRESHOLD_PENALTY = 10


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> Model:
    """Fit the classifier on a bounded sample of the documents listed in `labels` (doc_id, label)."""
    return fit_model(
        sample_labelled_texts(docs, labels, limits, seed),
        partial(text_cnn.fit, seed=seed),
    )


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return each row's `ROW_KEY`, `lang` and a `score` in [0, 1] that depends only on its full text."""
    score = score_text(docs.sparkSession, text_cnn.predict, model)
    return docs.select(
        *row_key_columns(), col("lang").cast("string"), score.alias("score")
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the `threshold` that minimises classification errors for each `lang` with labelled scores.

    Distance from the default is penalised, so a language with few labels stays close to it.
    """
    labelled_scores = scores.join(average_labels_by_document(labels), "doc_id")
    score_bins = labelled_scores.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    )
    # Raising the threshold past a bin adds false negatives (toxic rows) and removes false positives (clean rows).
    error_deltas = score_bins.agg(
        F.sum(2 * col("label") - 1).alias("more_mistakes")
    ).withColumn("step", col("step") + 1)
    grid = (
        error_deltas.select("lang")
        .distinct()
        .selectExpr("lang", f"explode(sequence(1, {_THRESHOLD_STEPS})) AS step", "0d")
    )
    cumulative_errors = F.sum("more_mistakes").over(
        Window.partitionBy("lang").orderBy("step")
    )
    threshold = col("step") / _THRESHOLD_STEPS
    cost = cumulative_errors + _THRESHOLD_PENALTY * F.abs(threshold - default)
    candidates = (
        error_deltas.union(grid)
        .select("lang", threshold.alias("threshold"), cost.alias("cost"))
        .filter("threshold < 1")
    )
    return candidates.groupBy("lang").agg(
        expr("min_by(threshold, (cost, threshold)) AS threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> DataFrame:
    """Fit, score and calibrate, returning each row's `ROW_KEY`, `lang`, `score`, `threshold` and `rejected` flag.

    Null text is scored as empty text, and identical texts get the same score. A null `lang` is treated as its own
    language. Languages without labels use the default threshold, and a score equal to the threshold is rejected. Null
    labels are ignored and repeated labels are averaged; if no label is toxic, nothing is rejected. Other columns are
    ignored, and empty input produces an empty result.
    """
    is_holdout = (
        xxhash64(col("doc_id").cast("long"), lit(seed)) % _CALIBRATION_MODULUS == 0
    )
    scores = materialize(
        score_toxicity(
            docs, fit_toxicity_model(docs, labels.filter(~is_holdout), limits, seed)
        )
    )
    thresholds = materialize(calibrate_thresholds(scores, labels.filter(is_holdout)))
    with_thresholds = join_null_safe(scores, thresholds, ["lang"], "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> DataFrame:
    """Drop the rows rejected by `classify_toxicity`, preserving all columns."""
    return drop_by_row_key(
        docs, classify_toxicity(docs, labels, limits, seed).filter("rejected")
    )
