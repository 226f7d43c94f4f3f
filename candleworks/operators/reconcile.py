"""Reconcile a venue's trades against the provider's stored daily bars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnull,
    lead,
    least,
    lit,
    when,
)

from candleworks.functions.logic import filled
from candleworks.functions.times import in_date_range
from candleworks.operators.joins import join_summary, filter_to_matching_dates
from candleworks.operators.series import symbol_date_window, build_close_series
from candleworks.operators.trades import is_valid_trade, get_distinct_valid_trades
from candleworks.schemas import DAILY, SYMBOL
from candleworks.sources.request_plans import LOOKBACK_DAYS


def reconcile_days(
    trades: DataFrame, bars: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a reconciliation `verdict` for each symbol and date present in either the trades or the bars.

    A single venue covers only part of the market, so its volume may be lower than the stored volume but must not exceed
    it. Its prices must lie within the stored low-high range.
    """
    bar_summary = (
        bars.filter(filled(SYMBOL) & col("event_date").between(start_date, end_date))
        .groupBy(*DAILY.key)
        .agg(
            count("*").alias("n_stored"),
            F.max("trading_volume").alias("stored_volume"),
            expr("min(nanvl(lowest_price, NULL)) AS low"),
            expr("max(nanvl(highest_price, NULL)) AS high"),
        )
    )
    valid_trades = get_distinct_valid_trades(
        trades.filter(in_date_range(col("ts"), start_date, end_date))
    ).withColumn("event_date", col("ts").cast("date"))
    trade_summary = (
        join_summary(valid_trades, bar_summary, DAILY.key, "left")
        .groupBy(*DAILY.key)
        .agg(
            F.sum("qty").alias("traded_volume"),
            expr("count_if(price < low OR price > high) AS n_outside"),
        )
    )
    verdict = (
        when(isnull("n_stored"), "no_bar")
        .when(isnull("traded_volume"), "no_trades")
        .when(col("traded_volume") > col("stored_volume"), "volume_exceeded")
        .when(col("n_outside") > 0, "price_outside")
        .otherwise("ok")
    )
    joined = trade_summary.join(bar_summary, DAILY.key, "full").fillna(0, ["n_outside"])
    return joined.select(
        *DAILY.key,
        "traded_volume",
        "stored_volume",
        "n_outside",
        verdict.alias("verdict"),
    )


def find_off_price_trades(
    trades: DataFrame,
    bars: DataFrame,
    tolerance: float = 0.25,
    max_age_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return trades whose price deviates from the latest close before their date by more than the relative `tolerance`.

    Each close is forward-filled for up to `max_age_days`, which turns the as-of join into an equi-join and ignores
    older closes. Trades are never sorted per symbol, and only the flagged ones need to be deduplicated.
    """
    valid_trades = trades.filter(is_valid_trade()).withColumn(
        "event_date", col("ts").cast("date")
    )
    trade_dates = valid_trades.select("event_date").distinct()
    lookback_offsets = trade_dates.selectExpr(
        f"explode(sequence(1, {max_age_days})) AS age", "event_date AS trade_date"
    )
    closes = build_close_series(
        filter_to_matching_dates(
            bars, lookback_offsets.selectExpr("date_sub(trade_date, age) AS event_date")
        )
    )
    forward_fill_days = least(
        datediff(lead("event_date").over(symbol_date_window()), "event_date"),
        lit(max_age_days),
    )
    reference_closes = (
        closes.withColumn("days_served", forward_fill_days)
        .selectExpr("*", "explode(sequence(1, days_served)) AS age")
        .selectExpr(
            SYMBOL,
            "date_add(event_date, age) AS event_date",
            "event_date AS reference_date",
            "close_price AS reference_close",
        )
    )
    return (
        valid_trades.join(reference_closes, DAILY.key)
        .withColumn("price_ratio", col("price") / col("reference_close"))
        .filter(~col("price_ratio").between(1 - tolerance, 1 + tolerance))
        .select(
            "event_id",
            SYMBOL,
            "ts",
            "price",
            "reference_date",
            "reference_close",
            "price_ratio",
        )
        .distinct()
    )
