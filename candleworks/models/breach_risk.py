"""Early-warning model for the probability that a symbol currently above its floor will soon close at or below it."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    ln,
)

from candleworks.functions.numbers import clamp, is_positive
from candleworks.models.features import assemble_features
from candleworks.operators.series import symbol_date_window
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.schemas import DAILY, SYMBOL

# Volatility (`usual_move`) is the rolling mean of absolute log returns. Each return is capped so that one bad close
# cannot dominate, and short histories are smoothed towards a typical move.
_LOOKBACK_ROWS = 40
_MAX_MOVE = 0.08
_TYPICAL_MOVE, _TYPICAL_WEIGHT = 0.015, 3


def predict_breach_probabilities(
    series: DataFrame, rules: DataFrame, train_end_date: date, horizon: int = 5
) -> DataFrame:
    """Fit a logistic regression on outcomes known by `train_end_date` and score the examples dated after it.

    An example is a row that closes above its floor and has `horizon` subsequent rows. It is labelled `breached` if any
    of those closes at or below the floor. If the training set is empty or has only one class, every example gets the
    smoothed training breach rate.
    """
    examples = checkpoint_to_shared_folder(_build_examples(series, rules, horizon))
    features = assemble_features(
        examples.withColumn("label", col("breached").cast("double")),
        {
            "moves_away": expr("least(distance / usual_move, 30)"),
            "log_moves_away": expr("log1p(distance / usual_move)"),
            "root_distance": expr("sqrt(least(distance, 1))"),
        },
    )
    training_set = features.filter(col("decided_on") <= train_end_date)
    scoring_set = features.filter(col("event_date") > train_end_date)

    n_examples, n_breached = training_set.agg(count("*"), count_if("breached")).first()
    if n_breached in (0, n_examples):
        return scoring_set.select(
            *DAILY.key,
            "breached",
            lit((n_breached + 1) / (n_examples + 2)).alias("probability"),
        )
    predictions = (
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        .fit(training_set)
        .transform(scoring_set)
    )
    return predictions.select(
        *DAILY.key,
        "breached",
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def _build_examples(series: DataFrame, rules: DataFrame, horizon: int) -> DataFrame:
    close = col("close_price")
    floor = col("min_price")
    lookback_window = symbol_date_window().rowsBetween(1 - _LOOKBACK_ROWS, 0)
    abs_return = clamp(
        F.abs(ln(close) - ln(lag(close).over(symbol_date_window()))), 0.0, _MAX_MOVE
    )
    abs_return_sum = (
        coalesce(F.sum("move").over(lookback_window), lit(0))
        + _TYPICAL_MOVE * _TYPICAL_WEIGHT
    )
    return (
        series.join(rules.filter(is_positive(floor)), SYMBOL)
        .withColumn("move", abs_return)
        .select(
            *DAILY.key,
            (close > floor).alias("above_floor"),
            (ln(close) - ln(floor)).alias("distance"),
            (
                abs_return_sum / (count("move").over(lookback_window) + _TYPICAL_WEIGHT)
            ).alias("usual_move"),
            (
                F.min(close).over(symbol_date_window().rowsBetween(1, horizon)) <= floor
            ).alias("breached"),
            lead("event_date", horizon).over(symbol_date_window()).alias("decided_on"),
        )
        .filter("above_floor AND decided_on IS NOT NULL")
    )
