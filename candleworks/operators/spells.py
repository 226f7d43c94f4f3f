"""Trade sessionization: group each symbol's trades into sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from candleworks.functions.times import slot_start
from candleworks.schemas import LONG, STRING, SYMBOL, TIME, struct_of

SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = struct_of(
    exchange_symbol=STRING,
    first_ts=TIME,
    last_ts=TIME,
    n_trades=LONG,
    trading_volume=LONG,
)


def build_partial_sessions(
    distinct_trades: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate trades by symbol and tumbling window of length `gap`.

    Trades in the same window always belong to the same session, so even a heavily traded symbol produces only one
    partial session per window.
    """
    return (
        distinct_trades.groupBy(SYMBOL, slot_start(col("ts"), gap))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_trades"),
            F.sum("qty").alias("trading_volume"),
        )
        .select(SESSION_SCHEMA.names)
    )


def find_affected_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that `merge_sessions` would merge with any of the partial sessions."""
    symbol, start, end = map(col, ("piece_symbol", "piece_start", "piece_end"))
    is_within_gap = (
        (col(SYMBOL) == symbol)
        & (col("first_ts") <= end + gap)
        & (col("last_ts") >= start - gap)
    )
    partial_bounds = partial_sessions.select(SYMBOL, "first_ts", "last_ts").toDF(
        "piece_symbol", "piece_start", "piece_end"
    )
    return sessions.join(partial_bounds, is_within_gap, "left_semi")


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy(SYMBOL).orderBy("first_ts", "last_ts")
    timeout_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    return (
        sessions.withColumn("starts_anew", col("first_ts") > timeout_ts)
        .withColumn("spell", count_if("starts_anew").over(window))
        .groupBy(SYMBOL, "spell")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("trading_volume").alias("trading_volume"),
        )
        .select(SESSION_SCHEMA.names)
    )
