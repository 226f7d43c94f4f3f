"""Next-day volume forecasts per symbol, used as a baseline for detecting unusual trading and incomplete bars."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag, lit, ln, row_number

from candleworks.models.features import assemble_features
from candleworks.operators.series import symbol_date_window, build_daily_series
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.schemas import DAILY

_TRADING_DAYS_PER_WEEK = 5


def forecast_volumes(bars: DataFrame, train_end_date: date) -> DataFrame:
    """Predict volume from lag and weekday features for rows after `train_end_date` with at least a week of history.

    A single ridge regression across all symbols predicts the deviation of log volume from the symbol's expanding mean.
    If that target is constant or the training set is empty, no model can be fitted: the forecast uses the constant
    deviation (zero without training data), and `fitted` is false.
    """
    examples = checkpoint_to_shared_folder(
        _build_examples(build_daily_series(bars, "trading_volume"))
    )
    weekday_features = {
        f"{date_col}_{weekday}": expr(
            f"CAST(weekday({date_col}) = {weekday} AS DOUBLE)"
        )
        for date_col in ("event_date", "previous_date")
        for weekday in range(_TRADING_DAYS_PER_WEEK)
    }
    lag_features = {
        name: expr(f"{name} - level")
        for name in ("previous", "before_previous", "last_week")
    }
    features = assemble_features(
        examples.withColumn("label", expr("log_volume - level")),
        lag_features | weekday_features,
    )
    training_set = features.filter(col("event_date") <= train_end_date)
    scoring_set = features.filter(col("event_date") > train_end_date)

    mean_label, can_fit = training_set.agg(
        expr("nvl(avg(label), 0)"), expr("nvl(stddev_pop(label), 0) > 1e-9")
    ).first()
    if can_fit:
        # Unlike `LinearRegression`, this does not scan the data a second time to compute a training summary.
        predictions = (
            GeneralizedLinearRegression(family="gaussian", regParam=0.01)
            .fit(training_set)
            .transform(scoring_set)
        )
    else:
        predictions = scoring_set.withColumn("prediction", lit(mean_label))
    forecast = expr("exp(level + prediction) AS predicted_volume")
    return predictions.select(
        *DAILY.key, "trading_volume", forecast, lit(can_fit).alias("fitted")
    )


def _build_examples(volumes: DataFrame) -> DataFrame:
    window_columns = {
        "entry_no": row_number().over(symbol_date_window()),
        "level": avg("log_volume").over(
            symbol_date_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last_week": avg("log_volume").over(
            symbol_date_window().rowsBetween(-_TRADING_DAYS_PER_WEEK, -1)
        ),
        "previous": lag("log_volume").over(symbol_date_window()),
        "before_previous": lag("log_volume", 2).over(symbol_date_window()),
        "previous_date": lag("event_date").over(symbol_date_window()),
    }
    examples = volumes.withColumn("log_volume", ln("trading_volume")).withColumns(
        window_columns
    )
    return examples.filter(col("entry_no") > _TRADING_DAYS_PER_WEEK)
