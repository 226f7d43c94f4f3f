"""Aggregate individual trades into OHLCV bars.

Trades are shuffled once, by symbol and period, then deduplicated and aggregated in the same task. Each task holds its
trades in memory, so an upfront row count sets the number of partitions. That count also detects skewed periods, which
would overload a single task. Their trades use regular aggregations instead, which combine map-side before each shuffle.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from candleworks.functions.logic import filled
from candleworks.functions.numbers import is_positive
from candleworks.functions.times import (
    TIMESPANS,
    epoch_micros,
    period_start,
    explode_periods,
)
from candleworks.operators.normalize import get_grain
from candleworks.schemas import (
    ACTION,
    CHANGED,
    DOUBLE,
    INSERTED,
    KEPT,
    MEASURES,
    SYMBOL,
    UPDATED,
    struct_of,
)

TRADE_COLUMNS = ("event_id", SYMBOL, "ts", "price", "qty")

# A (symbol, period) key with more rows than this is skewed. Such keys are listed by hash bucket to bound the list size.
SKEW_THRESHOLD_ROWS = 1_000_000
_PERIOD_HASH_BUCKETS = 1 << 14
# Spark would size tasks by shuffle bytes, but a trade that forms its own bar takes over 20x that much memory.
_ROWS_PER_TASK = 250_000

_TRADE_ORDER_TYPE = DecimalType(38, 0)
# Aggregation state that `combine_bars` needs, in addition to the measures, to merge more trades into a bar.
PARTIAL_BAR_FIELDS = struct_of(
    turnover=DOUBLE, first_trade=_TRADE_ORDER_TYPE, last_trade=_TRADE_ORDER_TYPE
)


def is_valid_trade() -> Column:
    """Check that a trade has a symbol, a timestamp, a finite positive price and a positive quantity."""
    return filled(SYMBOL, "ts") & is_positive(col("price")) & (col("qty") > 0)


def get_distinct_valid_trades(trades: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to valid trades and deduplicate them. Rows that share an `event_id` are assumed to be identical."""
    return trades.filter(is_valid_trade()).select(*TRADE_COLUMNS, *keep).distinct()


def to_single_trade_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade bar for use with `combine_bars`."""
    price_exprs = (
        f"price AS {name}_price"
        for name in ("volume_weighted_average", "open", "close", "highest", "lowest")
    )
    return trades.withColumn("first_trade", _trade_sort_key()).selectExpr(
        "*",
        "qty AS trading_volume",
        *price_exprs,
        "1L AS number_of_transactions",
        "price * qty AS turnover",
        "first_trade AS last_trade",
    )


def combine_bars(
    bars: DataFrame, group_keys: Sequence[str | Column], *extra_aggregates: Column
) -> DataFrame:
    """Aggregate bars that have `PARTIAL_BAR_FIELDS` and cover disjoint trades, breaking timestamp ties by trade ID."""
    aggregates = (
        "sum(trading_volume) AS trading_volume",
        "sum(turnover) / sum(trading_volume) AS volume_weighted_average_price",
        "min_by(open_price, first_trade) AS open_price",
        "max_by(close_price, last_trade) AS close_price",
        "max(highest_price) AS highest_price",
        "min(lowest_price) AS lowest_price",
        "sum(number_of_transactions) AS number_of_transactions",
        "sum(turnover) AS turnover",
        "min(first_trade) AS first_trade",
        "max(last_trade) AS last_trade",
    )
    return bars.groupBy(*group_keys).agg(*map(expr, aggregates), *extra_aggregates)


def merge_partial_bars(
    stored_bars: DataFrame, new_bars: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge stored and new bars with `combine_bars`, adding the merge `action` and a `changed` flag for updates."""
    all_bars = stored_bars.withColumn("is_new", lit(False)).unionByName(
        new_bars.withColumn("is_new", lit(True))
    )
    action = (
        when(bool_and("is_new"), INSERTED)
        .when(bool_or("is_new"), UPDATED)
        .otherwise(KEPT)
    )
    return combine_bars(all_bars, key, action.alias(ACTION)).withColumn(
        CHANGED, col(ACTION) == UPDATED
    )


def aggregate_trades_to_bars(
    trades: DataFrame, timespan: str = "day", crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Aggregate valid trades into one bar per symbol and period, keyed by the period start."""
    bars = _aggregate_trades(
        trades,
        timespan,
        lambda trade_bars: combine_bars(trade_bars, [SYMBOL, "period"]),
        crowded_rows,
    )
    return bars.select(
        SYMBOL, col("period").alias(get_grain(timespan).time_column), *MEASURES
    )


def compute_closes_from_trades(trades: DataFrame) -> DataFrame:
    """Compute only the daily closes of `aggregate_trades_to_bars`.

    Duplicates cannot affect the close, so raw trades do not need to be shuffled for deduplication.
    """
    daily_groups = trades.filter(is_valid_trade()).groupBy(
        SYMBOL, col("ts").cast("date").alias("event_date")
    )
    return daily_groups.agg(max_by("price", _trade_sort_key()).alias("close_price"))


def aggregate_trades_by_timespans(
    trades: DataFrame, timespans: Sequence[str]
) -> DataFrame:
    """Aggregate trades into bars for several timespans of the same grain in one pass, labelled by `timespan`."""
    grains = {get_grain(timespan) for timespan in timespans}
    if len(grains) != 1:
        raise ValueError(
            "the timespans must be all shorter than a day, or all a day or longer"
        )
    (grain,) = grains

    def aggregate_bars(trade_bars: DataFrame) -> DataFrame:
        exploded = trade_bars.select(
            "*", explode_periods(col("ts"), timespans, grain.time_column)
        )
        return combine_bars(exploded, ["period", "timespan", *grain.key])

    # Partition by day or coarser: a date is far cheaper to compute than an hour start, which is done after the shuffle.
    bars = _aggregate_trades(
        trades, max("day", *timespans, key=TIMESPANS.index), aggregate_bars
    )
    if "week" in timespans:
        # Only weeks can cross the boundaries of longer periods, so their partial bars must be merged.
        bars = combine_bars(bars, ["timespan", *grain.key])
    return bars.select("timespan", *grain.key, *MEASURES)


def restate_late_bars(trades: DataFrame) -> DataFrame:
    """Recompute daily bars that have late-arriving trades, i.e. trades reported after their trade date.

    `old_volume` and `old_close` hold the values without the late trades.
    """

    def aggregate_bars(trade_bars: DataFrame) -> DataFrame:
        return combine_bars(
            trade_bars.withColumn("late", expr("CAST(reported_ts AS DATE) > period")),
            [SYMBOL, col("period").alias("event_date")],
            count_if("late").alias("n_late"),
            expr("sum(qty) FILTER (WHERE NOT late) AS old_volume"),
            expr("max_by(price, last_trade) FILTER (WHERE NOT late) AS old_close"),
        )

    restated = _aggregate_trades(trades, "day", aggregate_bars, keep=["reported_ts"])
    return restated.filter("n_late > 0").select(
        SYMBOL, "event_date", "n_late", "old_volume", "old_close", *MEASURES
    )


def _aggregate_trades(
    trades: DataFrame,
    timespan: str,
    aggregate_bars: Callable[[DataFrame], DataFrame],
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid trades, convert them with `to_single_trade_bars` and apply `aggregate_bars`.

    `aggregate_bars` must group by symbol and `period`. Keys with more than `crowded_rows` rows are treated as skewed.
    """
    period = period_start(col("ts"), timespan).alias("period")
    valid_trades = trades.filter(is_valid_trade()).select(*TRADE_COLUMNS, *keep, period)
    hash_bucket = pmod(xxhash64(SYMBOL, "period"), lit(_PERIOD_HASH_BUCKETS))
    period_counts = valid_trades.groupBy(SYMBOL, "period").count()
    counts_by_bucket = dict(
        period_counts.groupBy(when(col("count") > crowded_rows, hash_bucket))
        .agg(F.sum("count"))
        .collect()
    )
    n_partitions = max(
        counts_by_bucket.pop(None, 0) // _ROWS_PER_TASK + 1,
        trades.sparkSession.sparkContext.defaultParallelism,
    )
    is_skewed = hash_bucket.isin(list(counts_by_bucket))
    non_skewed = valid_trades.filter(~is_skewed).repartition(
        n_partitions, SYMBOL, "period"
    )
    skewed = valid_trades.filter(is_skewed)
    return aggregate_bars(to_single_trade_bars(non_skewed.distinct())).union(
        aggregate_bars(to_single_trade_bars(skewed.distinct()))
    )


def _trade_sort_key() -> Column:
    """Return a numeric sort key that orders trades by `ts`, then `event_id`.

    A struct would give the same order, but would force Spark to use sort-based aggregation, which is much slower.
    """
    return epoch_micros(col("ts")) * lit(Decimal(2**64)) + col("event_id")
