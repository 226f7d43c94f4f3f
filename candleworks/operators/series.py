"""Per-symbol daily time series used by all historical analysis.

Bars are aggregated to one row per symbol and date before any partitioning by symbol. This bounds each window partition
or collected array by the number of dates, however many rows the symbol has in the source table.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)

from candleworks.functions.logic import filled
from candleworks.functions.numbers import is_positive
from candleworks.schemas import DAILY, SYMBOL


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy(SYMBOL).orderBy("event_date")


def build_daily_series(bars: DataFrame, measure: str) -> DataFrame:
    """Return the maximum finite, positive value of `measure` per symbol and date."""
    valid_bars = bars.filter(filled(*DAILY.key) & is_positive(col(measure)))
    return valid_bars.groupBy(*DAILY.key).agg(F.max(measure).alias(measure))


def build_close_series(bars: DataFrame) -> DataFrame:
    """Build the daily closing price series with `build_daily_series`."""
    return build_daily_series(bars, "close_price")


def compute_daily_returns(series: DataFrame) -> DataFrame:
    """Add `daily_return` relative to the previous close, regardless of date gaps, and drop each symbol's first row."""
    daily_return = (
        col("close_price") / lag("close_price").over(symbol_date_window()) - 1
    )
    return series.withColumn("daily_return", daily_return).filter(
        "daily_return IS NOT NULL"
    )


def collect_sorted_entries(value_column: str) -> Column:
    """Return an aggregate expression that collects (`event_date`, value) structs into an array sorted by date."""
    return sort_array(collect_list(struct("event_date", value_column)))


def forward_fill_calendar(series: DataFrame) -> DataFrame:
    """Forward-fill closing prices for every calendar day from each symbol's first date to its last."""
    next_date = lead("event_date").over(symbol_date_window())
    fill_ranges = series.withColumn(
        "last_age", coalesce(datediff(next_date, "event_date") - 1, lit(0))
    )
    return fill_ranges.selectExpr(
        "*", "explode(sequence(0, last_age)) AS age_days"
    ).selectExpr(
        SYMBOL,
        "date_add(event_date, age_days) AS event_date",
        "close_price",
        "event_date AS source_date",
        "age_days",
    )
