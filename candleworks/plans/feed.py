"""Queries that profile the trade feed."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators import feed_statistics
from candleworks.sources.tables import read_table


def suggested_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a floor and a ceiling per symbol from the approximate 5th and 95th percentiles of its trade prices."""
    return feed_statistics.compute_price_quantile_limits(
        read_table(spark, tables, "trades")
    )


def active_symbols_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct symbols traded on each day and in its lookback range, for fetch capacity planning."""
    return feed_statistics.count_active_symbols(read_table(spark, tables, "trades"))


def report_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of trade reporting delay, to help decide when a bar is final."""
    return feed_statistics.compute_delay_quantiles(read_table(spark, tables, "trades"))


def busiest_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Return the symbols that account for at least 1% of a day's feed."""
    return feed_statistics.find_dominant_symbols(read_table(spark, tables, "trades"))
