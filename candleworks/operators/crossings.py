"""Detect trades where a symbol's price drops to or below its floor, in feed order."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    percentile_approx,
)

from candleworks.operators.alerts import is_at_or_below_floor
from candleworks.operators.joins import join_summary
from candleworks.operators.trades import is_valid_trade, get_distinct_valid_trades
from candleworks.schemas import BOOLEAN, DOUBLE, LONG, STRING, SYMBOL, TIME, struct_of

CROSSING_SCHEMA = struct_of(
    event_id=LONG, exchange_symbol=STRING, ts=TIME, price=DOUBLE, min_price=DOUBLE
)
LAST_TRADE_SCHEMA = struct_of(exchange_symbol=STRING, last_id=LONG, was_low=BOOLEAN)

_MIN_BLOCKS = 8


def flag_low_trades(
    trades: DataFrame, rules: DataFrame, last_trades: DataFrame
) -> DataFrame:
    """Return valid trades newer than their symbol's row in `last_trades`, flagged `low` if at or below the floor.

    Most symbols stay on one side of their floor and cannot produce a crossing, so they are filtered out before sorting.
    """
    price_ranges = (
        trades.filter(is_valid_trade())
        .groupBy(SYMBOL)
        .agg(
            F.min("price").alias("lowest_price"), F.max("price").alias("highest_price")
        )
    )
    candidate_symbols = (
        price_ranges.join(rules, SYMBOL)
        .join(last_trades, SYMBOL, "left")
        .fillna(False, ["was_low"])
        .filter(
            is_at_or_below_floor("lowest_price")
            & ~(is_at_or_below_floor("highest_price") & col("was_low"))
        )
    )
    new_trades = join_summary(trades, candidate_symbols, [SYMBOL]).filter(
        "last_id IS NULL OR event_id > last_id"
    )
    return get_distinct_valid_trades(
        new_trades, keep=["min_price", "was_low"]
    ).withColumn("low", is_at_or_below_floor("price"))


def choose_block_width(trades: DataFrame) -> int:
    """Return the width of an event ID range that holds about sqrt(n) of the n trades, even if IDs are sparse."""
    n_trades, quartiles = trades.agg(
        count("*"), percentile_approx("event_id", [0.25, 0.75], 100)
    ).first()
    return (
        2 * (quartiles[1] - quartiles[0]) // max(math.isqrt(n_trades), _MIN_BLOCKS) + 1
        if n_trades
        else 1
    )


def detect_floor_crossings(flagged_trades: DataFrame, ids_per_block: int) -> DataFrame:
    """Return the `low` trades whose previous trade was not `low`. `ids_per_block` does not affect the result.

    The feed may be skewed toward one symbol, so trades are sorted only within blocks of consecutive IDs. A per-symbol
    window over just the first and last row of each block then finds the previous trade across block boundaries.
    """
    block_window = Window.partitionBy(
        SYMBOL, expr(f"event_id div {ids_per_block}")
    ).orderBy("event_id")
    windowed_trades = flagged_trades.withColumns(
        {
            "before": lag("low").over(block_window),
            "after": lead("low").over(block_window),
        }
    )
    intra_block_crossings = windowed_trades.filter("low AND NOT before")

    previous_boundary_low = lag("low").over(
        Window.partitionBy(SYMBOL).orderBy("event_id")
    )
    boundary_crossings = (
        windowed_trades.filter("before IS NULL OR after IS NULL")
        .withColumn("carried", coalesce(previous_boundary_low, "was_low"))
        .filter("before IS NULL AND low AND NOT carried")
    )
    return intra_block_crossings.select(CROSSING_SCHEMA.names).union(
        boundary_crossings.select(CROSSING_SCHEMA.names)
    )


def update_last_trades(
    trades: DataFrame, rules: DataFrame, last_trades: DataFrame
) -> DataFrame:
    """Return the `last_trades` state updated with the latest valid trade of each symbol that has a rule."""
    latest_trades = (
        trades.filter(is_valid_trade())
        .groupBy(SYMBOL)
        .agg(
            F.max("event_id").alias("last_id"),
            max_by("price", "event_id").alias("price"),
        )
        .join(rules, SYMBOL)
        .select(SYMBOL, "last_id", is_at_or_below_floor("price").alias("was_low"))
    )
    return (
        last_trades.unionByName(latest_trades)
        .groupBy(SYMBOL)
        .agg(
            F.max("last_id").alias("last_id"),
            max_by("was_low", "last_id").alias("was_low"),
        )
    )
