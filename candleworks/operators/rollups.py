"""Roll up stored bars to coarser timespans so that each timespan does not need its own fetch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from candleworks.functions.numbers import finite_or_null
from candleworks.functions.times import is_sub_day, explode_periods
from candleworks.operators.merge import aggregate_batch_by_key
from candleworks.schemas import DAILY, PRICES, SYMBOL, Grain

_AGGREGATES = (
    "count(1) AS n_bars",
    "sum(trading_volume) AS trading_volume",
    "sum(volume_weighted_average_price * weight) / sum(weight) AS volume_weighted_average_price",
    "min_by(open_price, if(open_price IS NULL, NULL, bar_time)) AS open_price",
    "max_by(close_price, if(close_price IS NULL, NULL, bar_time)) AS close_price",
    "max(highest_price) AS highest_price",
    "min(lowest_price) AS lowest_price",
    "sum(number_of_transactions) AS number_of_transactions",
)


def roll_up(bars: DataFrame, grain: Grain, timespans: Sequence[str]) -> DataFrame:
    """Aggregate bars to one row per timespan, symbol and period.

    Duplicate bars count once, and keys with conflicting rows are dropped. Each measure ignores null and non-finite
    values. VWAP is computed over the bars that have both a VWAP and a positive volume.
    """
    if grain == DAILY and any(map(is_sub_day, timespans)):
        raise ValueError(
            "daily bars cannot be rolled up to a timespan shorter than a day"
        )
    deduplicated = (
        aggregate_batch_by_key(bars, grain.key)
        .filter("agreed")
        .select(
            SYMBOL,
            col(grain.time_column).alias("bar_time"),
            col("new_trading_volume").alias("trading_volume"),
            *(finite_or_null(col(f"new_{price}")).alias(price) for price in PRICES),
            col("new_number_of_transactions").alias("number_of_transactions"),
        )
    )
    if grain == DAILY:
        # Each symbol now has at most one row per date, so a single shuffle by symbol can serve all timespans.
        deduplicated = deduplicated.repartition(SYMBOL)
    weight = expr(
        "if(trading_volume > 0 AND volume_weighted_average_price IS NOT NULL, trading_volume, NULL)"
    )
    return (
        deduplicated.select(
            "*",
            weight.alias("weight"),
            explode_periods(col("bar_time"), timespans, "period_start"),
        )
        .groupBy("timespan", SYMBOL, "period_start")
        .agg(*map(expr, _AGGREGATES))
    )
