"""Detect stock splits from daily bars and compute split-adjusted history.

The daily refresh has a nine-day lookback, so older bars keep their pre-split prices. A split appears as an overnight
price jump by a simple ratio, confirmed by the surrounding days. This excludes crashes, which happen intraday, and bad
prints, which do not persist.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    date_sub,
    exp,
    expr,
    lag,
    lead,
    lit,
    ln,
    max_by,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from candleworks.functions.logic import all_of, filled
from candleworks.functions.numbers import is_positive, round_to_bigint
from candleworks.operators.series import symbol_date_window
from candleworks.schemas import DAILY, PRICES, SYMBOL

# Tolerances are natural logarithms of ratios.
_OVERNIGHT_TOLERANCE = 0.06
_LASTING_TOLERANCE = 0.25
_BAD_PRINT_LOG_THRESHOLD = math.log(2)


def detect_splits(bars: DataFrame) -> DataFrame:
    """Return one row per split with its effective date, `ratio` of new to old shares and post-split price `level`.

    Detects 3-for-2 and integer N-for-1 splits and their reverse splits. A split is reported once a second day
    confirms it.
    """
    daily_prices = (
        bars.filter(filled(*DAILY.key))
        .groupBy(*DAILY.key)
        .agg(
            *(
                F.max(when(is_positive(col(price)), col(price))).alias(price)
                for price in PRICES
            )
        )
        .withColumn("prices", array_sort(array_compact(array(*PRICES))))
        .filter("size(prices) > 0")
        .withColumn("level", expr("get(prices, CAST(size(prices) div 2 AS INT))"))
    )
    median_price = col("level")

    def replace_outlier(price: str) -> Column:
        return when(
            _log_distance(col(price), median_price) < _BAD_PRINT_LOG_THRESHOLD,
            col(price),
        ).otherwise(median_price)

    previous_median = lag(median_price).over(symbol_date_window())
    jumps = daily_prices.select(
        *DAILY.key,
        median_price,
        (
            lag(replace_outlier("close_price")).over(symbol_date_window())
            / replace_outlier("open_price")
        ).alias("overnight"),
        (previous_median / lead(median_price).over(symbol_date_window())).alias(
            "to_next_day"
        ),
        (
            coalesce(lag(median_price, 2).over(symbol_date_window()), previous_median)
            / median_price
        ).alias("from_earlier_day"),
    ).withColumn("ratio", _nearest_split_ratio(col("overnight")))
    tolerances = {
        "overnight": _OVERNIGHT_TOLERANCE,
        "to_next_day": _LASTING_TOLERANCE,
        "from_earlier_day": _LASTING_TOLERANCE,
    }
    is_split = all_of(
        _log_distance(col(column), col("ratio")) <= tolerance
        for column, tolerance in tolerances.items()
    )
    return jumps.filter(is_split).select(*DAILY.key, "ratio", median_price)


def adjust_for_splits(
    bars: DataFrame, splits: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return split-adjusted bars joined with each symbol's split-adjusted price limits.

    Prices are divided and volumes multiplied by `split_factor`, the product of all later split ratios; bars with a null
    date are unchanged. Rules have no effective date, so each is assigned to the period between splits whose prices best
    match its limits, and the limits are divided by that period's `limit_factor`.
    """
    split_histories = splits.groupBy(SYMBOL).agg(
        sort_array(collect_list(struct("event_date", "ratio"))).alias("splits"),
        max_by("level", "event_date").alias("level"),
    )
    factor = col("split_factor")
    adjusted_volume = when(factor == 1, col("trading_volume")).otherwise(
        round_to_bigint(col("trading_volume") * factor)
    )
    return (
        bars.join(_with_adjusted_limits(split_histories, rules), SYMBOL, "left")
        .withColumn("split_factor", _split_factor_after(col("event_date")))
        .withColumns(
            {
                "trading_volume": adjusted_volume,
                **{price: col(price) / factor for price in PRICES},
            }
        )
        .select(
            *DAILY.columns, "split_factor", "min_price", "max_price", "limit_factor"
        )
    )


def _with_adjusted_limits(split_histories: DataFrame, rules: DataFrame) -> DataFrame:
    floor, ceiling = (
        when(is_positive(col(limit)), col(limit))
        for limit in ("min_price", "max_price")
    )
    midpoint = coalesce(sqrt(floor * ceiling), floor, ceiling, "level")

    def score_factor(factor: Column) -> Column:
        return struct(
            _log_distance(midpoint / factor, col("level")).alias("distance"),
            factor.alias("factor"),
        )

    factors = transform(
        "splits", lambda split: _split_factor_after(date_sub(split["event_date"], 1))
    )
    best_factor = array_min(transform(array_append(factors, 1.0), score_factor))[
        "factor"
    ]
    return (
        split_histories.join(rules, SYMBOL, "full")
        .withColumn("limit_factor", coalesce(best_factor, lit(1.0)))
        .withColumns(
            {
                limit: col(limit) / col("limit_factor")
                for limit in ("min_price", "max_price")
            }
        )
    )


def _split_factor_after(event_date: Column) -> Column:
    later_splits = F.filter("splits", lambda split: split["event_date"] > event_date)
    return coalesce(
        aggregate(later_splits, lit(1.0), lambda acc, split: acc * split["ratio"]),
        lit(1.0),
    )


def _log_distance(left: Column, right: Column) -> Column:
    return F.abs(ln(left) - ln(right))


def _nearest_split_ratio(price_ratio: Column) -> Column:
    magnitude = exp(F.abs(ln(price_ratio)))
    rounded_ratio = when(magnitude < 1.75, 1.5).otherwise(rint(magnitude))
    return when(price_ratio >= 1, rounded_ratio).otherwise(1 / rounded_ratio)
