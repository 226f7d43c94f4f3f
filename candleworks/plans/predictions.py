"""Queries that fit models to the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candleworks.models.anomalies import score_bars
from candleworks.models.breach_risk import predict_breach_probabilities
from candleworks.models.clusters import cluster_symbols
from candleworks.models.volume import forecast_volumes
from candleworks.operators.series import build_close_series
from candleworks.plans.dates import TRAIN_END_DATE
from candleworks.sources.tables import read_table


def breach_risk_model(
    spark: SparkSession, tables: str, learn_until: date = TRAIN_END_DATE
) -> DataFrame:
    """Return the probability that a symbol above its floor hits it within five trading days, and the actual outcome."""
    closes = build_close_series(read_table(spark, tables, "daily_bars"))
    return predict_breach_probabilities(
        closes, read_table(spark, tables, "price_rules"), learn_until
    )


def volume_forecast(
    spark: SparkSession, tables: str, learn_until: date = TRAIN_END_DATE
) -> DataFrame:
    """Return one-day-ahead volume forecasts alongside the actual volumes."""
    return forecast_volumes(read_table(spark, tables, "daily_bars"), learn_until)


def symbol_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group symbols into four clusters by price level, activity and daily range."""
    return cluster_symbols(read_table(spark, tables, "daily_bars"))


def bar_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return anomaly scores for each staged bar's price, volume and range, relative to its symbol's history."""
    return score_bars(
        read_table(spark, tables, "daily_bars"),
        read_table(spark, tables, "staged_bars"),
    )
