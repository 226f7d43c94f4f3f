"""Summary statistics for the trade feed. Quantiles and distinct counts use mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from candleworks.functions.logic import filled
from candleworks.functions.times import micros_between
from candleworks.operators.trades import get_distinct_valid_trades
from candleworks.schemas import SYMBOL
from candleworks.sources.request_plans import LOOKBACK_DAYS

# A quantile's relative rank error is at most 1 / accuracy.
_PRICE_QUANTILE_ACCURACY = 500
_DELAY_QUANTILE_ACCURACY = 10_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_DELAY_QUANTILES = {"p50_delay": 0.5, "p99_delay": 0.99, "p999_delay": 0.999}


def compute_price_quantile_limits(
    trades: DataFrame, lower_quantile: float = 0.05, upper_quantile: float = 0.95
) -> DataFrame:
    """Compute each symbol's price floor and ceiling from approximate quantiles of its trade prices."""
    limits = percentile_approx(
        "price", [lower_quantile, upper_quantile], _PRICE_QUANTILE_ACCURACY
    )
    return (
        get_distinct_valid_trades(trades)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("n_trades"),
            limits[0].alias("min_price"),
            limits[1].alias("max_price"),
        )
    )


def compute_delay_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the reporting delay per date, in microseconds."""
    quantiles = percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _DELAY_QUANTILE_ACCURACY
    )
    return (
        _with_event_date(trades)
        .withColumn("delay", micros_between(col("ts"), col("reported_ts")))
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DELAY_QUANTILES)
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def count_active_symbols(
    trades: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the distinct symbol count for each date with trades and for the lookback window ending on that date.

    The feed is scanned once to build one HyperLogLog sketch per date; window counts come from unions of those sketches.
    """
    sketch = hll_sketch_agg(xxhash64(SYMBOL), _HLL_LG_CONFIG_K)
    return (
        _with_event_date(trades)
        .filter(filled(SYMBOL))
        .groupBy("event_date")
        .agg(sketch.alias("sketch"))
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            expr(
                "max(if(age = 0, hll_sketch_estimate(sketch), NULL)) AS symbols_on_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("symbols_in_range"),
        )
        .filter(filled("symbols_on_day"))
    )


def find_dominant_symbols(trades: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the symbols that account for at least `min_percent` of each date's feed rows.

    Map-side partial aggregation shuffles only one row per task and symbol, so `est_rows` is cheap to compute exactly.
    """
    symbol_counts = (
        _with_event_date(trades)
        .filter(filled(SYMBOL))
        .groupBy("event_date", SYMBOL)
        .agg(count("*").alias("est_rows"))
    )
    daily_totals = symbol_counts.groupBy("event_date").agg(
        F.sum("est_rows").alias("day_rows")
    )
    # The totals have one row per date, so they are safe to broadcast.
    counts_with_totals = symbol_counts.join(broadcast(daily_totals), "event_date")
    return counts_with_totals.filter(
        col("est_rows") * 100 >= col("day_rows") * min_percent
    )


def _with_event_date(trades: DataFrame) -> DataFrame:
    return trades.filter(filled("ts")).withColumn("event_date", col("ts").cast("date"))
