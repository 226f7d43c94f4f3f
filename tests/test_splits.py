"""Tests for stock split detection on synthetic price histories, and split adjustment of bars and price limits."""

from collections import Counter
from datetime import timedelta

import pytest

from candleworks.operators.splits import adjust_for_splits, detect_splits
from candleworks.plans.bars import split_adjusted_history
from candleworks.schemas import DAILY
from candleworks.sources.tables import read_table
from tests.building import make_bar, bars, day, make_history, make_rules
from tests.comparing import assert_same_table, rows_of


def test_distinguishes_splits_from_bad_prints_and_crashes(spark):
    bars_df = bars(
        spark,
        *make_history("TWICE", [120.0, 121.0, 60.0, 61.0, 60.5, 20.0, 20.2]),
        *make_history("REVERSE", [1.0, 1.01, 10.0, 10.1]),
        *make_history("BAD_PRINT", [50.0, 50.5, 5.0, 50.0, 51.0, 505.0, 50.0, 50.0]),
        *make_history("CRASH", [80.0, 80.0]),
        make_bar(
            "CRASH",
            3,
            40.0,
            open_price=79.0,
            highest_price=80.0,
            volume_weighted_average_price=55.0,
        ),
        *make_history("CRASH", [40.0, 41.0], first_day=4),
        *make_history("UNCONFIRMED", [80.0, 80.0, 40.0]),
    )
    assert rows_of(detect_splits(bars_df), *DAILY.key, "ratio") == Counter(
        [("TWICE", day(3), 2), ("TWICE", day(6), 3), ("REVERSE", day(3), 0.1)]
    )


@pytest.mark.parametrize(
    ("limits", "factor"), [((90, 150), 6), ((45, 75), 3), ((15, 25), 1)]
)
def test_adjusts_bars_and_limits_from_any_period_to_current_share_basis(
    spark, limits, factor
):
    bars_df = bars(
        spark, *make_history("A", [120.0, 120.0, 60.0, 60.0, 60.0, 20.0, 20.0])
    )
    adjusted_df = adjust_for_splits(
        bars_df, detect_splits(bars_df), make_rules(spark, A=limits)
    )
    assert rows_of(
        adjusted_df, "close_price", "min_price", "max_price", "limit_factor"
    ) == {(20, 15, 25, factor): 7}
    assert rows_of(adjusted_df, "trading_volume") == {(600,): 2, (300,): 3, (100,): 2}


@pytest.mark.parametrize("folder", ["large_tables", "odd_tables"])
def test_reversing_split_adjustment_restores_original_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    restored_df = split_adjusted_history(spark, tables).selectExpr(
        *DAILY.key, "close_price * split_factor AS close_price"
    )
    assert_same_table(
        restored_df.toArrow(),
        read_table(spark, tables, "daily_bars").select(restored_df.columns).toArrow(),
    )


def test_detected_splits_match_large_announced_splits(spark, large_tables):
    notices = (
        spark.read.parquet(f"{large_tables}/split_notices.parquet")
        .orderBy("notice_id")
        .collect()
    )
    latest_notices = {
        (notice.exchange_symbol, notice.ex_date): notice for notice in notices
    }.values()
    bars_df = read_table(spark, large_tables, "daily_bars")
    bar_keys = rows_of(bars_df, *DAILY.key)

    def is_detectable(notice) -> bool:
        if (
            notice.withdrawn
            or not notice.ex_date
            or min(notice.old_shares or 0, notice.new_shares or 0) <= 0
        ):
            return False
        surrounding_keys = (
            (notice.exchange_symbol, notice.ex_date + timedelta(days))
            for days in (-7, 7)
        )
        return not 2 / 3 < notice.new_shares / notice.old_shares < 1.5 and all(
            key in bar_keys for key in surrounding_keys
        )

    announced = {
        (notice.exchange_symbol, notice.new_shares / notice.old_shares)
        for notice in filter(is_detectable, latest_notices)
    }
    detected = set(rows_of(detect_splits(bars_df), "exchange_symbol", "ratio"))
    assert len(announced & detected) >= 0.9 * len(announced) > 10
    assert len(detected) <= 1.5 * len(announced)
