"""Tests for relationships between symbols, validated against brute-force pairwise comparison."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from candleworks.operators.comovement import find_correlated_pairs, choose_lsh_params
from candleworks.operators.components import connected_components
from candleworks.operators.moves import compute_market_returns
from candleworks.operators.renames import group_linked_symbols
from candleworks.operators.series import build_close_series
from candleworks.plans.history import comoving_symbol_pairs
from candleworks.plans.sql import expand_subqueries
from candleworks.schemas import DATE, DOUBLE, LONG, struct_of
from tests.building import make_bar, bars, day, make_df
from tests.comparing import rows_of, fetch_sql_rows

WEEKDAYS = [day_num for day_num in range(1, 41) if day(day_num).weekday() < 5]


def find_exact_correlated_pairs(
    closes: dict[str, list[float]],
) -> dict[tuple[str, str], float]:
    returns = {
        symbol: np.divide(series[1:], series[:-1]) - 1
        for symbol, series in closes.items()
    }
    symbols = sorted(symbol for symbol in returns if np.ptp(returns[symbol]) > 0)
    corr_matrix = np.triu(np.corrcoef([returns[symbol] for symbol in symbols]), 1)
    return {
        (symbols[i], symbols[j]): corr_matrix[i, j]
        for i, j in np.argwhere(corr_matrix >= 0.9)
    }


def assert_high_recall(rows: list, true_pairs: dict) -> None:
    actual_pairs = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert len(rows) == len(actual_pairs) >= 0.97 * len(true_pairs) > 0
    assert actual_pairs == pytest.approx(
        {pair: true_pairs[pair] for pair in actual_pairs}
    )


def test_comoving_pairs_have_high_recall_on_stored_history(spark, large_tables):
    query = expand_subqueries("""
        SELECT exchange_symbol, list(close_price ORDER BY event_date) FROM {{closes}}
        WHERE event_date BETWEEN DATE '2023-11-01' AND DATE '2023-12-29' AND isodow(event_date) <= 5
        GROUP BY ALL HAVING count(*) = 43
    """)
    true_pairs = find_exact_correlated_pairs(dict(fetch_sql_rows(query, large_tables)))
    assert_high_recall(comoving_symbol_pairs(spark, large_tables).collect(), true_pairs)


def test_skewed_bucket_is_split_into_blocks_without_dropping_or_duplicating_pairs(
    spark,
):
    rng = np.random.default_rng(0)
    log_returns = rng.normal(0, 0.01, (60, len(WEEKDAYS)))
    log_returns[:20] = log_returns[0] + 0.3 * log_returns[20:40]
    closes = {
        f"S{n}": list(np.exp(row.cumsum())) for n, row in enumerate(log_returns)
    } | {"FLAT": [3.0] * len(WEEKDAYS)}
    rows = [
        make_bar(symbol, day_num, close)
        for symbol in closes
        for day_num, close in zip(WEEKDAYS, closes[symbol])
    ]
    rows_with_gap = [
        make_bar("GAPPY", day_num, close)
        for day_num, close in zip(WEEKDAYS[:-1], closes["S0"])
    ]
    series_df = build_close_series(
        bars(
            spark,
            *rows,
            *rows[:50],
            *rows_with_gap,
            make_bar("S1", 6, 99.0),
            make_bar(None, 1, 1.0),
        )
    )

    actual = find_correlated_pairs(series_df, day(1), day(40), block_size=6).collect()

    assert_high_recall(actual, find_exact_correlated_pairs(closes))


def test_lsh_comparisons_scale_subquadratically():
    def estimate_comparisons(n_symbols: int) -> float:
        n_bits, n_bands = choose_lsh_params(n_symbols, 0.9, 0.002)
        return n_bands * n_symbols**2 / 2**n_bits

    assert estimate_comparisons(10**7) / estimate_comparisons(10**4) < 1000**1.35


def find_groups_brute_force(rows: list[tuple]) -> Counter:
    bars_by_symbol = {row[1]: set() for row in rows}
    for _, symbol, event_date, volume, _, *prices, _ in rows:
        if None not in (symbol, event_date, *prices) and volume > 0:
            bars_by_symbol[symbol].add((event_date, volume, *prices))
    groups = {symbol: {symbol} for symbol in bars_by_symbol}
    for symbol_a, symbol_b in combinations(bars_by_symbol, 2):
        if (
            len(
                {
                    shared_bar[0]
                    for shared_bar in bars_by_symbol[symbol_a]
                    & bars_by_symbol[symbol_b]
                }
            )
            >= 3
        ):
            merged_group = groups[symbol_a] | groups[symbol_b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return Counter(
        (symbol, min(group), len(group))
        for symbol, group in groups.items()
        if len(group) > 1
    )


@pytest.mark.parametrize(("n_closes", "n_rows"), [(1, 110), (3, 330)])
def test_groups_renamed_symbols_when_many_share_identical_bars(spark, n_closes, n_rows):
    rng = random.Random(n_closes)
    symbols = [None, *(f"S{n}" for n in range(40))]
    closes = [*map(float, range(n_closes))] * 9 + [None]
    rows = [
        make_bar(rng.choice(symbols), rng.randrange(1, 10), rng.choice(closes))
        for _ in range(n_rows)
    ]
    expected = find_groups_brute_force(rows)
    assert 1 < len(expected) < 40
    assert rows_of(group_linked_symbols(bars(spark, *rows))) == expected


def test_finds_link_despite_partial_matches_with_longer_histories(spark):
    rows = [
        make_bar(symbol, day_num, 1.0)
        for symbol in ("OLD", "NEW")
        for day_num in (1, 2, 3)
    ]
    for n, shared_days in enumerate(combinations((1, 2, 3), 2)):
        rows += [make_bar(f"BUSY{n}", day_num, 1.0) for day_num in shared_days]
        rows += [
            make_bar(f"BUSY{n}", day_num, 2.0 + n) for day_num in range(10, 15)
        ] * 2
    assert rows_of(group_linked_symbols(bars(spark, *rows))) == Counter(
        [("NEW", "NEW", 2), ("OLD", "NEW", 2)]
    )


def test_connected_components_of_long_chain_star_and_triangle(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    triangle = [(501, 500), (501, 502), (502, 500), (500, 501)]
    components_df = connected_components(
        make_df(
            spark, struct_of(one=LONG, other=LONG), [*pairwise(chain), *star, *triangle]
        )
    )
    groups = (range(200), range(300, 400), range(500, 503))
    assert rows_of(components_df) == Counter(
        (node, group[0]) for group in groups for node in group
    )


def test_market_median_is_exact_with_low_sketch_accuracy(spark):
    rng = random.Random(0)
    returns = {
        day(n): [rng.gauss(0, 1) for _ in range(size)]
        for n, size in enumerate([1, 2, 3, 4, 30, 999, 1000])
    }
    rows = [
        (event_date, value) for event_date in returns for value in returns[event_date]
    ]
    returns_df = make_df(
        spark, struct_of(event_date=DATE, daily_return=DOUBLE), rows
    ).repartition(7)
    medians = dict(compute_market_returns(returns_df, sketch_accuracy=20).collect())
    assert medians == pytest.approx(
        {
            event_date: statistics.median(values)
            for event_date, values in returns.items()
        }
    )
