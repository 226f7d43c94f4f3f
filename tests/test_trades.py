"""Tests for bar aggregation, price floor crossings and summary statistics on the trade feed."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from candleworks.operators.crossings import (
    LAST_TRADE_SCHEMA,
    choose_block_width,
    detect_floor_crossings,
    flag_low_trades,
)
from candleworks.operators.rollups import roll_up
from candleworks.operators.trades import (
    aggregate_trades_by_timespans,
    aggregate_trades_to_bars,
)
from candleworks.plans import feed
from candleworks.runtime import settings
from candleworks.schemas import DAILY, MEASURES
from tests.building import at_minute, bars, make_df, make_rules, make_trade, trades
from tests.comparing import rows_of, fetch_sql_rows

PARAMETRIZE_TABLE_FOLDERS = pytest.mark.parametrize(
    "folder", ["large_tables", "odd_tables"]
)


def test_open_and_close_order_by_timestamp_then_id_at_extreme_values(spark):
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    prev_ts = max_ts.replace(microsecond=999_998)
    ordered_keys = [
        (-5, prev_ts),
        (2**63 - 1, prev_ts),
        (-(2**63), max_ts),
        (-4, max_ts),
    ]
    rows = [
        (event_id, "A", ts, float(price), 1, at_minute(0))
        for price, (event_id, ts) in enumerate(ordered_keys, 1)
    ]
    for input_rows, expected in [(rows, (1, 4)), (rows[1:3], (2, 3))]:
        assert list(
            rows_of(
                aggregate_trades_to_bars(trades(spark, *reversed(input_rows))),
                "open_price",
                "close_price",
            )
        ) == [expected]


def test_excludes_invalid_and_duplicate_trades(spark):
    valid_rows = [make_trade(1, "A", 0, 2.0, 3), make_trade(2, "A", 1, 6.0)]
    invalid_rows = [
        make_trade(3, "A", 0, math.nan),
        make_trade(4, "A", 0, math.inf),
        make_trade(5, "A", 0, 9.0, qty=0),
    ]
    invalid_rows += [make_trade(6, None, 0, 9.0)]
    bars_df = aggregate_trades_to_bars(
        trades(spark, *valid_rows, *valid_rows, *invalid_rows)
    )
    assert rows_of(bars_df, *MEASURES) == {(4, 3, 2, 6, 6, 2, 2): 1}


@pytest.mark.parametrize(
    ("timespan", "start"),
    [
        ("second", datetime(2024, 3, 10, 2, 30, 59)),
        ("minute", datetime(2024, 3, 10, 2, 30)),
        ("hour", datetime(2024, 3, 10, 2)),
        ("day", date(2024, 3, 10)),
        ("week", date(2024, 3, 4)),
        ("month", date(2024, 3, 1)),
        ("quarter", date(2024, 1, 1)),
        ("year", date(2024, 1, 1)),
    ],
)
def test_period_start_uses_utc_during_session_time_zone_dst_gap(spark, timespan, start):
    trades_df = trades(
        spark, (1, "A", datetime(2024, 3, 10, 2, 30, 59, 999_999), 1.0, 1, at_minute(0))
    )
    assert aggregate_trades_to_bars(trades_df, timespan).first()[1] == start


def test_rejects_timespans_incompatible_with_grain(spark):
    with pytest.raises(ValueError, match="unknown timespan"):
        aggregate_trades_to_bars(trades(spark), "fortnight")
    with pytest.raises(ValueError, match="shorter than a day"):
        aggregate_trades_by_timespans(trades(spark), ["hour", "day"])
    with pytest.raises(ValueError, match="shorter than a day"):
        roll_up(bars(spark), DAILY, ["hour"])


@pytest.mark.parametrize("ids_per_block", [1, 7, 10**6])
def test_crossings_are_independent_of_block_width(spark, ids_per_block):
    rng = random.Random(ids_per_block)
    rows = [
        make_trade(n, rng.choice("AAB"), 0, rng.choice([4.0, 6.0]))
        for n in sorted(rng.sample(range(-99, 99), 120))
    ]
    was_low, expected = {}, []
    for event_id, symbol, _, price, *_ in rows:
        expected += [(event_id,)] * (price <= 5 and not was_low.get(symbol))
        was_low[symbol] = price <= 5

    flagged_df = flag_low_trades(
        trades(spark, *rows),
        make_rules(spark, A=(5, 9), B=(5, 9)),
        make_df(spark, LAST_TRADE_SCHEMA, []),
    )
    assert rows_of(
        detect_floor_crossings(flagged_df, ids_per_block), "event_id"
    ) == Counter(expected)


def test_blocks_stay_small_with_sparse_ids_and_outliers(spark):
    ids = [*range(0, 10**13, 10**9), 2**62, -(2**62)]
    width = choose_block_width(
        trades(spark, *(make_trade(n, "A", 0, 1.0) for n in ids))
    )
    block_sizes = Counter(n // width for n in ids)
    assert len(block_sizes) < 150 and max(block_sizes.values()) < 150


def is_quantile(
    value: float, values: list[float], probability: float, tolerance: float
) -> bool:
    n_below = sum(x < value for x in values)
    n_at_or_below = sum(x <= value for x in values)
    within_tolerance = n_below <= (probability + tolerance) * len(
        values
    ) and n_at_or_below >= (probability - tolerance) * len(values)
    return within_tolerance and value in values


@PARAMETRIZE_TABLE_FOLDERS
def test_suggested_thresholds_have_rank_error_within_one_percent(
    spark, request, folder
):
    tables = request.getfixturevalue(folder)
    valid_filter = "exchange_symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 AND qty > 0"
    query = f"SELECT exchange_symbol, list(price) FROM (SELECT DISTINCT * FROM trades WHERE {valid_filter}) GROUP BY ALL"
    prices = dict(fetch_sql_rows(query, tables))
    actual = feed.suggested_thresholds(spark, tables).collect()
    assert {row.exchange_symbol: row.n_trades for row in actual} == {
        symbol: len(values) for symbol, values in prices.items()
    }
    for symbol, _, floor, ceiling in actual:
        assert is_quantile(floor, prices[symbol], 0.05, 0.01) and is_quantile(
            ceiling, prices[symbol], 0.95, 0.01
        )


@PARAMETRIZE_TABLE_FOLDERS
def test_delay_quantiles_have_rank_error_within_tolerance(spark, request, folder):
    tables = request.getfixturevalue(folder)
    query = "SELECT ts::DATE, list(epoch_us(reported_ts) - epoch_us(ts)) FROM trades WHERE ts IS NOT NULL GROUP BY ALL"
    delays = dict(fetch_sql_rows(query, tables))
    actual = feed.report_delay_quantiles(spark, tables).collect()
    assert len(actual) == len(delays)
    for day, n_rows, *quantiles, max_delay in actual:
        assert (n_rows, max_delay) == (len(delays[day]), max(delays[day]))
        assert all(
            is_quantile(value, delays[day], q, 0.0005)
            for value, q in zip(quantiles, (0.5, 0.99, 0.999))
        )


@PARAMETRIZE_TABLE_FOLDERS
def test_distinct_symbol_estimates_are_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    query = "SELECT DISTINCT ts::DATE, exchange_symbol FROM trades WHERE ts IS NOT NULL AND exchange_symbol IS NOT NULL"
    daily_symbols = fetch_sql_rows(query, tables)
    actual = feed.active_symbols_estimate(spark, tables).collect()
    assert sorted(row.event_date for row in actual) == sorted(
        {day for day, _ in daily_symbols}
    )
    for end_date, *estimates in actual:
        exact_counts = [
            len(
                {
                    symbol
                    for day, symbol in daily_symbols
                    if 0 <= (end_date - day).days <= lookback
                }
            )
            for lookback in (0, 8)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_skewed_period_is_distributed_across_tasks_with_same_result(spark, capsys):
    trades_df = trades(
        spark,
        *(make_trade(n // 2, "HOT", n // 2, 1.0 + n // 2) for n in range(40)),
        make_trade(99, "B", 0, 1.0),
    )
    default_df = aggregate_trades_to_bars(trades_df)
    skew_aware_df = aggregate_trades_to_bars(trades_df, crowded_rows=10)
    default_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    skew_aware_df.explain()
    assert re.search(r"hashpartitioning\([^)]*event_id", capsys.readouterr().out)
    assert rows_of(skew_aware_df) == rows_of(default_df)


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    trades_df = spark.range(1_200_000).selectExpr(
        "id AS event_id",
        "string(id % 5000) AS exchange_symbol",
        "TIMESTAMP_NTZ '2024-01-08 15:00:00' + id % 10 * INTERVAL 1 MINUTE AS ts",
        "1D AS price",
        "1L AS qty",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        minute_bars_df = aggregate_trades_by_timespans(
            trades_df, ["minute", "hour"]
        ).filter("timespan = 'minute'")
        trades_per_partition = (
            minute_bars_df.groupBy(spark_partition_id())
            .agg(F.sum("number_of_transactions"))
            .collect()
        )
    sizes = [size for _, size in trades_per_partition]
    assert sum(sizes) == 1_200_000 and max(sizes) < 300_000


def test_week_spanning_month_boundary_produces_one_bar(spark):
    trades_df = trades(
        spark, make_trade(1, "A", 23 * 1440, 1.0), make_trade(2, "A", 24 * 1440, 2.0)
    )
    actual = rows_of(
        aggregate_trades_by_timespans(trades_df, ["week", "month"]),
        "timespan",
        "open_price",
        "close_price",
    )
    assert actual == Counter([("week", 1, 2), ("month", 1, 1), ("month", 2, 2)])
