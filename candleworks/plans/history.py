"""Queries over each symbol's stored closing price history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators.comovement import find_correlated_pairs
from candleworks.operators.moves import (
    compute_betas,
    find_top_movers,
    find_outlier_returns,
)
from candleworks.operators.series import (
    build_close_series,
    compute_daily_returns,
    forward_fill_calendar,
)
from candleworks.operators.trends import (
    compute_max_drawdowns,
    with_emas,
    compute_rolling_bands,
    find_trailing_floor_hits,
)
from candleworks.plans.dates import COMPARE_FROM, COMPARE_TO
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.sources.tables import read_table


def top_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return find_top_movers(compute_daily_returns(_read_close_series(spark, tables)))


def rolling_price_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each close with the mean and standard deviation of the previous 20 closes."""
    return compute_rolling_bands(_read_close_series(spark, tables))


def filled_daily_closes(spark: SparkSession, tables: str) -> DataFrame:
    """Return a close for every calendar day, forward-filling weekends and gaps."""
    return forward_fill_calendar(_read_close_series(spark, tables))


def max_drawdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return compute_max_drawdowns(_read_close_series(spark, tables))


def market_beta(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's beta against the median market return."""
    return compute_betas(
        checkpoint_to_shared_folder(
            compute_daily_returns(_read_close_series(spark, tables))
        )
    )


def smoothed_closes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each symbol's closes."""
    return with_emas(_read_close_series(spark, tables))


def trailing_floor_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return alerts for closes at least 10% below the symbol's running peak."""
    return find_trailing_floor_hits(_read_close_series(spark, tables))


def outlier_return_clipping(spark: SparkSession, tables: str) -> DataFrame:
    """Detect bad closes and price jumps by iteratively removing outlier returns until none remain."""
    return find_outlier_returns(
        compute_daily_returns(_read_close_series(spark, tables))
    )


def comoving_symbol_pairs(
    spark: SparkSession,
    tables: str,
    first_date: date = COMPARE_FROM,
    last_date: date = COMPARE_TO,
) -> DataFrame:
    """Find symbol pairs with a daily return correlation of at least 0.9, whose alerts are likely to be redundant."""
    return find_correlated_pairs(
        _read_close_series(spark, tables), first_date, last_date
    )


def _read_close_series(spark: SparkSession, tables: str) -> DataFrame:
    return build_close_series(read_table(spark, tables, "daily_bars"))
