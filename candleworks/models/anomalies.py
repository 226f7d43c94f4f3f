"""Per-symbol anomaly scoring for staged bars before they are loaded.

Each bar is compared with its symbol's baseline as of the previous day: recent close, volume and range, plus the open
and weighted prices relative to the close. Historical data determines each symbol's typical deviation from the baseline
and the anomaly threshold. Baselines and standard deviations are median-based, because the history has bad prints too.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    get,
    isnan,
    isnull,
    lag,
    last,
    lit,
    ln,
    log1p,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from candleworks.functions.logic import any_of, filled
from candleworks.functions.numbers import is_positive
from candleworks.operators.joins import join_summary
from candleworks.operators.series import symbol_date_window
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.schemas import DAILY, PRICES, SYMBOL

# Window size, in rows, of the rolling median used as each feature's baseline.
_BASELINE_WINDOW_SIZES = {"price": 3, "volume": 9, "range": 9, "open": 9, "weighted": 9}
_FEATURE_NAMES = tuple(_BASELINE_WINDOW_SIZES)
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Weight, in pseudo-observations, used to shrink a symbol's standard deviation towards the market's.
_MARKET_WEIGHT = 10
_MIN_STDDEV = 1e-4


def score_bars(
    history: DataFrame, batch: DataFrame, threshold_quantile: float = 0.995
) -> DataFrame:
    """Return every batch row with per-feature z-scores, a combined `score` and a `verdict`.

    The verdict is 'impossible' if any of the five prices is infinite or non-positive, the volume is negative or the
    high is below the low; 'unusual' if the score exceeds the `threshold_quantile` of historical scores; 'unscored' if
    the close or its baseline is missing; and 'normal' otherwise.
    """
    baselines = checkpoint_to_shared_folder(_compute_baselines(history))
    history_deviations = _with_deviations(baselines.filter(filled("baseline")))
    stddevs = _estimate_robust_stddevs(history_deviations)
    threshold = (
        _score_deviations(history_deviations, stddevs)
        .agg(percentile_approx("score", threshold_quantile))
        .first()[0]
    )

    batch_with_baselines = join_summary(
        batch.withColumns(_feature_expressions()),
        _lookup_baselines(batch, baselines),
        DAILY.key,
        "left",
    )
    has_invalid_price = any_of(
        ~isnan(price) & ~is_positive(col(price)) & filled(price) for price in PRICES
    )
    verdict = (
        when(
            has_invalid_price
            | expr("trading_volume < 0 OR highest_price < lowest_price"),
            "impossible",
        )
        .when(col("score") > lit(threshold), "unusual")
        .when(isnull("price_z"), "unscored")
        .otherwise("normal")
    )
    return _score_deviations(_with_deviations(batch_with_baselines), stddevs).select(
        *DAILY.columns,
        *(f"{feature}_z" for feature in _FEATURE_NAMES),
        "score",
        verdict.alias("verdict"),
    )


def _feature_expressions() -> dict[str, Column]:
    log_weighted, log_open, log_close, log_high, log_low = (
        when(is_positive(col(price)), ln(price)) for price in PRICES
    )
    return {
        "price": log_close,
        "volume": log1p("trading_volume"),
        "range": when(log_high >= log_low, sqrt(log_high - log_low)),
        "open": log_open - log_close,
        "weighted": log_weighted - log_close,
    }


def _compute_baselines(history: DataFrame) -> DataFrame:
    """Compute rolling medians per symbol and date, excluding (`baseline`) and including (`next_baseline`) that date."""

    def rolling_median(feature: str) -> Column:
        sorted_values = sort_array(
            collect_list(feature).over(
                symbol_date_window().rowsBetween(1 - _BASELINE_WINDOW_SIZES[feature], 0)
            )
        )
        return get(sorted_values, (size(sorted_values) / 2).cast("int")).alias(feature)

    return (
        history.filter(filled(*DAILY.key))
        .groupBy(*DAILY.key)
        .agg(
            *(
                F.max(value).alias(feature)
                for feature, value in _feature_expressions().items()
            )
        )
        .withColumn(
            "next_baseline", struct("event_date", *map(rolling_median, _FEATURE_NAMES))
        )
        .withColumn("baseline", lag("next_baseline").over(symbol_date_window()))
    )


def _lookup_baselines(batch: DataFrame, baselines: DataFrame) -> DataFrame:
    """As-of join each batch key to the latest baseline strictly before its date."""
    batch_keys = (
        batch.filter(filled(*DAILY.key))
        .selectExpr(*DAILY.key, "false AS known")
        .distinct()
    )
    timeline = baselines.withColumn("known", lit(True)).unionByName(
        batch_keys, allowMissingColumns=True
    )
    latest = last("next_baseline", ignorenulls=True).over(
        Window.partitionBy(SYMBOL).orderBy("event_date", "known")
    )
    return (
        timeline.withColumn("baseline", latest)
        .filter("NOT known")
        .select(*DAILY.key, "baseline")
    )


def _with_deviations(df: DataFrame) -> DataFrame:
    deviations = {
        f"{feature}_deviation": col(feature) - col("baseline")[feature]
        for feature in _FEATURE_NAMES
    }
    # Prices follow a random walk, so older baselines allow larger deviations. The median lags its date by about a day.
    deviations["price_deviation"] /= sqrt(
        datediff("event_date", "baseline.event_date") + 1
    )
    return df.withColumns(deviations)


def _estimate_robust_stddevs(deviations: DataFrame) -> DataFrame:
    """Estimate a robust standard deviation around the baseline for each symbol and feature."""
    symbol_stats = checkpoint_to_shared_folder(
        deviations.groupBy(SYMBOL).agg(
            *(
                (_approx_median(F.abs(f"{feature}_deviation")) / _NORMAL_MAD).alias(
                    feature
                )
                for feature in _FEATURE_NAMES
            ),
            *(
                count(f"{feature}_deviation").alias(f"n_{feature}")
                for feature in _FEATURE_NAMES
            ),
        )
    )
    market_stddevs = symbol_stats.agg(
        *(_approx_median(col(feature)).alias(feature) for feature in _FEATURE_NAMES)
    ).first()

    def shrink_stddev(feature: str) -> Column:
        n = col(f"n_{feature}")
        prior = max(market_stddevs[feature] or 0, _MIN_STDDEV)
        return (coalesce(col(feature) * n, lit(0)) + prior * _MARKET_WEIGHT) / (
            n + _MARKET_WEIGHT
        )

    return symbol_stats.select(
        SYMBOL,
        *(
            shrink_stddev(feature).alias(f"{feature}_spread")
            for feature in _FEATURE_NAMES
        ),
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)


def _score_deviations(deviations: DataFrame, stddevs: DataFrame) -> DataFrame:
    z_scores = {
        f"{feature}_z": expr(f"{feature}_deviation / {feature}_spread")
        for feature in _FEATURE_NAMES
    }
    l2_norm = expr(f"sqrt({' + '.join(f'coalesce({z} * {z}, 0)' for z in z_scores)})")
    scored = deviations.join(stddevs, SYMBOL, "left").withColumns(z_scores)
    return scored.withColumn("score", when(any_of(map(filled, z_scores)), l2_norm))
