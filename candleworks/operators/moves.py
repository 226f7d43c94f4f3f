"""Daily return analytics: top movers, market returns, betas, and per-symbol outliers."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    expr,
    inline,
    median,
    percentile_approx,
    row_number,
    when,
)

from candleworks.functions.numbers import clamp
from candleworks.operators.series import collect_sorted_entries
from candleworks.schemas import SYMBOL

_SKETCH_ACCURACY = 10_000
_MIN_STDDEV = 1e-12


def find_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` gainers and `top_n` losers for each date, breaking ties by ascending symbol.

    Spark also applies the `row_number` limit before the shuffle, so no single task receives all of a date's symbols.
    """
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("event_date", "side").orderBy(
        F.abs(daily_return).desc(), SYMBOL
    )
    return (
        returns.filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("event_date", "side", "place", SYMBOL, "close_price", daily_return)
    )


def compute_market_returns(
    returns: DataFrame, sketch_accuracy: int = _SKETCH_ACCURACY
) -> DataFrame:
    """Compute `market_return`, the exact median return across all symbols, for each date.

    `median` keeps every distinct value of a group in memory. To limit memory use, returns are first clamped to
    approximate quantile bounds around the median, with a margin for the sketch's error. This preserves the median
    while greatly reducing the number of distinct values.
    """
    margin = 3 / sketch_accuracy
    quantiles = percentile_approx(
        "daily_return", [0.5 - margin, 0.5 + margin], sketch_accuracy
    )
    daily_bounds = returns.groupBy("event_date").agg(
        quantiles[0].alias("low"), quantiles[1].alias("high")
    )
    clamped_return = clamp(col("daily_return"), col("low"), col("high"))
    return (
        _broadcast_join_on_date(returns, daily_bounds)
        .groupBy("event_date")
        .agg(median(clamped_return).alias("market_return"))
    )


def compute_betas(returns: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each symbol's beta and correlation with the market. Both are null if either return series is constant."""
    both_vary = "min(daily_return) < max(daily_return) AND min(market_return) < max(market_return)"
    covariance = "covar_pop(daily_return, market_return)"
    stddev_product = "stddev_pop(daily_return) * stddev_pop(market_return)"
    return (
        _broadcast_join_on_date(returns, compute_market_returns(returns))
        .groupBy(SYMBOL)
        .agg(
            F.count("*").alias("n_returns"),
            expr(
                f"if({both_vary}, try_divide({covariance}, var_pop(market_return)), NULL) AS beta"
            ),
            expr(
                f"if({both_vary}, try_divide({covariance}, {stddev_product}), NULL) AS correlation"
            ),
        )
        .filter(col("n_returns") >= min_returns)
    )


def find_outlier_returns(
    returns: DataFrame, n_sigmas: float = 3.0, min_returns: int = 20
) -> DataFrame:
    """Find each symbol's outlier returns by sigma clipping, with the iteration that removed them as `round_no`.

    Each iteration removes all returns more than `n_sigmas` standard deviations from the mean of those remaining, so
    large outliers cannot mask smaller ones. Clipping stops for a symbol when nothing is removed or too few returns
    remain. Symbols are independent, so all iterations run within the task instead of as separate Spark jobs.
    """

    @arrow_udf("array<int>")
    def compute_clip_iterations(return_arrays: pa.Array) -> pa.Array:
        values = np.array(return_arrays.flatten())
        lengths = np.array(return_arrays.value_lengths())
        clip_iterations = _sigma_clip(
            values,
            np.repeat(np.arange(len(return_arrays)), lengths),
            n_sigmas,
            min_returns,
        )
        return pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), clip_iterations)

    return (
        returns.groupBy(SYMBOL)
        .agg(collect_sorted_entries("daily_return").alias("entry"))
        .withColumn("round_no", compute_clip_iterations("entry.daily_return"))
        .select(SYMBOL, inline(arrays_zip("entry", "round_no")))
        .filter("round_no > 0")
        .select(SYMBOL, "entry.*", "round_no")
    )


def _broadcast_join_on_date(df: DataFrame, daily_summary: DataFrame) -> DataFrame:
    """Broadcast join a summary with one row per date. Dates have low cardinality, so this is safe at any volume."""
    return df.join(broadcast(daily_summary), "event_date")


def _sigma_clip(
    values: np.ndarray, group_ids: np.ndarray, n_sigmas: float, min_values: int
) -> np.ndarray:
    """Sigma-clip each group and return the iteration in which each value was removed, or 0 if it was retained."""
    clip_iterations = np.zeros(len(values), dtype=np.int32)
    active_indices = np.arange(len(values))
    for iteration in count(1):
        active_groups = group_ids[active_indices]
        group_size = np.bincount(active_groups)[active_groups]
        abs_deviation = np.abs(
            values[active_indices]
            - np.bincount(active_groups, values[active_indices])[active_groups]
            / group_size
        )
        stddev = np.sqrt(
            np.bincount(active_groups, abs_deviation**2)[active_groups]
            / np.maximum(group_size - 1, 1)
        )
        is_outlier = (
            (group_size >= min_values)
            & (stddev >= _MIN_STDDEV)
            & (abs_deviation > n_sigmas * stddev)
        )
        if not is_outlier.any():
            return clip_iterations
        clip_iterations[active_indices[is_outlier]] = iteration
        active_indices = active_indices[
            ~is_outlier & np.isin(active_groups, active_groups[is_outlier])
        ]
