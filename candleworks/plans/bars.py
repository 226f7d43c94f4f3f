"""Queries that build bars from trades or from finer-grained bars."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.functions.times import CALENDAR_TIMESPANS
from candleworks.operators.normalize import union_sources
from candleworks.operators.rollups import roll_up
from candleworks.operators.splits import adjust_for_splits, detect_splits
from candleworks.operators.trades import (
    aggregate_trades_by_timespans,
    aggregate_trades_to_bars,
    restate_late_bars,
)
from candleworks.schemas import DAILY, INTRADAY, MEASURES, INSERT_TS, SYMBOL
from candleworks.sources.tables import read_table


def trades_to_daily_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate raw trades into daily OHLCV bars."""
    return aggregate_trades_to_bars(read_table(spark, tables, "trades"))


def trades_to_intraday_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate raw trades into minute and hourly bars."""
    return aggregate_trades_by_timespans(
        read_table(spark, tables, "trades"), ["minute", "hour"]
    )


def late_trade_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the daily bars affected by trades reported after their trade date."""
    return restate_late_bars(read_table(spark, tables, "trades"))


def rollup_calendar_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up stored daily bars into weekly, monthly, quarterly and yearly bars."""
    return roll_up(read_table(spark, tables, "daily_bars"), DAILY, CALENDAR_TIMESPANS)


def rollup_minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up stored minute bars into hourly and daily bars."""
    return roll_up(read_table(spark, tables, "minute_bars"), INTRADAY, ["hour", "day"])


def union_bar_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Union the daily, staged and minute bar tables by column name."""
    table_names = ("daily_bars", "staged_bars", "minute_bars")
    all_bars = union_sources(
        {name: read_table(spark, tables, name) for name in table_names}
    )
    return all_bars.select(
        "source_table",
        INSERT_TS,
        SYMBOL,
        DAILY.time_column,
        INTRADAY.time_column,
        *MEASURES
    )


def detected_splits(spark: SparkSession, tables: str) -> DataFrame:
    """Detect stock splits in the stored bars so they can be reviewed before history is adjusted."""
    return detect_splits(read_table(spark, tables, "daily_bars"))


def split_adjusted_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored bars and their price limits, adjusted for stock splits."""
    bars, rules = (
        read_table(spark, tables, name) for name in ("daily_bars", "price_rules")
    )
    return adjust_for_splits(bars, detect_splits(bars), rules)
