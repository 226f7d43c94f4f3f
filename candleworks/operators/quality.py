"""Data quality checks and cleanup for stored bars, and schema profiling of provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    struct,
)

from candleworks.functions import json_values
from candleworks.functions.logic import (
    any_of,
    filled,
    concat_matching_labels,
    evaluate_once,
)
from candleworks.functions.numbers import is_below, finite_or_null
from candleworks.functions.times import is_weekend
from candleworks.operators.joins import join_summary
from candleworks.schemas import (
    DAILY,
    MEASURES,
    PRICES,
    PROVIDER_BAR_SCHEMA,
    INSERT_TS,
    Grain,
)
from candleworks.sources.responses import accepted_body, extract_bar_objects


def with_failed_checks(bars: DataFrame, grain: Grain = DAILY) -> DataFrame:
    """Add `faults`, a comma-separated list of the checks that each bar fails. It is empty for valid bars."""
    duplicate_keys = (
        bars.filter(filled(*grain.key))
        .groupBy(*grain.key)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    high = col("highest_price")
    low = col("lowest_price")
    prices = [col(name) for name in PRICES]
    open_close_prices = [col("open_price"), col("close_price")]
    checks = {
        "null_key": ~filled(*grain.key),
        "repeated_key": filled("n_rows"),
        "weekend": is_weekend(col(grain.time_column).cast("date")),
        "missing_measure": ~filled(*MEASURES)
        | any_of(finite_or_null(price).isNull() for price in prices),
        "bad_price": least(*prices) <= 0,
        "negative_count": least("trading_volume", "number_of_transactions") < 0,
        "high_below_low": is_below(high, low),
        "outside_range": any_of(
            is_below(high, price) | is_below(price, low) for price in open_close_prices
        ),
    }
    bars_with_counts = join_summary(bars, duplicate_keys, grain.key, "left")
    return bars_with_counts.select(
        *grain.columns, concat_matching_labels(checks).alias("faults")
    )


def drop_invalid_bars(
    bars: DataFrame, invalid_bars: DataFrame, grain: Grain = DAILY
) -> DataFrame:
    """Return the valid bars, given the complete set of invalid ones.

    An anti join on the key is sufficient because every bar with a duplicate key is itself invalid.
    """
    return join_summary(
        bars.filter(filled(*grain.key)),
        invalid_bars.select(*grain.key).distinct(),
        grain.key,
        "left_anti",
    )


def find_invalid_keys(bars: DataFrame, grain: Grain = DAILY) -> DataFrame:
    """Return the keys that are duplicated or contain nulls."""
    return (
        bars.groupBy(*grain.key)
        .count()
        .filter((col("count") > 1) | ~filled(*grain.key))
        .drop("count")
    )


def deduplicate_bars(bars: DataFrame, grain: Grain = DAILY) -> DataFrame:
    """Return one row per non-null key, with its earliest insert timestamp and the measures of its highest-volume row.

    A bar's volume only grows as trades are reported, so that row is the most complete. The other measures break ties.
    """
    return (
        bars.filter(filled(*grain.key))
        .groupBy(*grain.key)
        .agg(
            F.min(INSERT_TS).alias(INSERT_TS), F.max(struct(*MEASURES)).alias("fullest")
        )
        .select(INSERT_TS, *grain.key, "fullest.*")
    )


def profile_bar_keys(responses: DataFrame) -> DataFrame:
    """Profile the JSON keys and value types in the provider's bars per run, with the share of bars containing each."""
    document = json_values.zero_numbers(json_values.parse_json_object(accepted_body()))
    # Bars have few distinct JSON shapes, so aggregating by shape first leaves few objects to parse.
    shape_counts = (
        responses.select(
            "run_date", explode(extract_bar_objects(document)).alias("shape")
        )
        .groupBy("run_date", "shape")
        .agg(count("*").alias("n_bars"))
    )
    run_totals = shape_counts.groupBy("run_date").agg(F.sum("n_bars").alias("run_bars"))
    members = evaluate_once(
        json_values.extract_members(col("shape")), json_values.last_per_key
    )
    key_counts = (
        shape_counts.select("run_date", "n_bars", inline(members))
        .groupBy(
            "run_date",
            json_values.as_string(col("key")).alias("bar_key"),
            json_values.get_json_type(col("value")).alias("json_type"),
        )
        .agg(F.sum("n_bars").alias("n_bars"))
    )
    # The totals have one row per run date, so they are safe to broadcast.
    return key_counts.join(broadcast(run_totals), "run_date").select(
        *key_counts.columns,
        expr("n_bars / run_bars AS share"),
        col("bar_key").isin(PROVIDER_BAR_SCHEMA.names).alias("known"),
    )
