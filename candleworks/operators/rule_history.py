"""Backtest price rules against each symbol's closing price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    size,
    struct,
)

from candleworks.functions.numbers import is_at_or_below
from candleworks.operators.alerts import is_at_or_below_floor
from candleworks.operators.joins import join_summary
from candleworks.operators.series import symbol_date_window, collect_sorted_entries
from candleworks.schemas import SYMBOL


def find_floor_episodes(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive closes at or below the floor, with its low and recovery date."""
    entries = series.join(rules, SYMBOL).withColumn("low", is_at_or_below_floor())
    return (
        entries.withColumns(
            {
                "episode": count_if(~col("low")).over(symbol_date_window()),
                "next_date": lead("event_date").over(symbol_date_window()),
            }
        )
        .filter("low")
        .groupBy(SYMBOL, "episode")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            count("*").alias("n_dates"),
            F.min("close_price").alias("lowest_close"),
            min_by("event_date", struct("close_price", "event_date")).alias(
                "lowest_date"
            ),
            max_by("next_date", "event_date").alias("recovered_on"),
        )
        .drop("episode")
    )


def backtest_floors(series: DataFrame, rules: DataFrame, horizon: int = 5) -> DataFrame:
    """Count each rule's downward floor crossings and summarize the forward returns `horizon` rows later."""
    entries = series.withColumns(
        {
            "previous_close": lag("close_price").over(symbol_date_window()),
            "later_close": lead("close_price", horizon).over(symbol_date_window()),
        }
    )
    is_signal = (
        (rules[SYMBOL] == entries[SYMBOL])
        & is_at_or_below_floor()
        & (col("previous_close") > col("min_price"))
    )
    forward_return = col("later_close") / col("close_price") - 1
    return (
        rules.join(entries, is_signal, "left")
        .groupBy("rule_pos", rules[SYMBOL])
        .agg(
            count("close_price").alias("n_signals"),
            count("later_close").alias("n_scored"),
            expr("count_if(later_close < close_price) AS n_fell"),
            F.min(forward_return).alias("worst_result"),
            F.max(forward_return).alias("best_result"),
            avg(forward_return + 1).alias("mean_growth"),
        )
    )


def compute_rule_hit_rates(series: DataFrame, config_rules: DataFrame) -> DataFrame:
    """Count the dates on which each price limit would have triggered, per configuration and rule.

    Each symbol's series is collected into an array before the join, so a symbol that many users follow yields one row
    per rule rather than one per rule and date.
    """
    histories = series.groupBy(SYMBOL).agg(
        collect_sorted_entries("close_price").alias("entries")
    )
    entries = coalesce("entries", array())
    floor_hits = F.filter(
        entries, lambda entry: is_at_or_below(entry["close_price"], col("min_price"))
    )
    ceiling_hits = F.filter(
        entries, lambda entry: is_at_or_below(col("max_price"), entry["close_price"])
    )
    return (
        join_summary(config_rules, histories, [SYMBOL], "left")
        .withColumn("low_dates", floor_hits["event_date"])
        .select(
            "config_id",
            SYMBOL,
            size(entries).cast("bigint").alias("n_dates"),
            size("low_dates").cast("bigint").alias("n_low"),
            size(ceiling_hits).cast("bigint").alias("n_high"),
            array_max("low_dates").alias("last_low_date"),
        )
    )
