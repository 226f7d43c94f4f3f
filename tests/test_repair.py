"""Tests for how the repair job reads stored history and handles edge-case rows, using a fake provider and responses."""

import json

import pytest
from candleworks.jobs.repair import repair_bars
from candleworks.operators.merge import upsert
from candleworks.schemas import WATCHLIST_SCHEMA
from candleworks.sinks.store import Store
from candleworks.sources.fetch import FetchPolicy, Provider
from tests.building import (
    LATER,
    make_bar,
    bars,
    day,
    make_df,
    millis,
    make_response,
    make_responses_df,
)
from tests.comparing import rows_of
from tests.made_up_provider import ACCESS_KEY

BAR_SUMMARY_COLUMNS = ("aud_ins_dttm", "exchange_symbol", "event_date", "close_price")
COUNT_COLUMNS = ("n_updated", "n_inserted", "n_kept")


def run_gap_repair(store: Store, *closes: tuple[int | None, float]) -> None:
    """Backfill gaps for symbol A up to day 5. The fake provider returns one bar per (day, close) for every request."""
    body = json.dumps(
        {
            "results": [
                {"t": day_num and millis(day_num), "c": close}
                for day_num, close in closes
            ]
        }
    )
    provider = Provider(
        lambda request, access_key: (200, body), ACCESS_KEY, FetchPolicy(workers=1)
    )
    watchlist_df = make_df(store.spark, WATCHLIST_SCHEMA, [(1, "A")])
    responses_df = make_responses_df(store.spark, make_response(1, "A", 5))
    repair_bars(
        store, provider, watchlist_df, responses_df, day(5), day(5), run_ts=LATER
    )


def test_empty_responses_leave_bars_unchanged(spark, store):
    store.bar_table().seed(bars(spark, make_bar("A", 1, 1.0)))
    run_gap_repair(store)
    assert rows_of(store.bar_table().read()) == {make_bar("A", 1, 1.0): 1}
    assert rows_of(store.run_log.read(), *COUNT_COLUMNS) == {(0, 0, 1): 1}
