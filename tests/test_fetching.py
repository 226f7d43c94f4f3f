"""Tests for request planning and provider API calls, using a fake provider, URL and access key."""

import io
import json
import time
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
import requests

from candleworks.jobs.fetching import (
    fetch_daily,
    fetch_intraday,
    fetch_run,
    get_request_outcomes,
)
from candleworks.schemas import WATCHLIST_SCHEMA
from candleworks.sources.fetch import FetchPolicy, Provider, Worker, fetch
from candleworks.sources.http import HttpTransport
from candleworks.sources.request_plans import (
    get_lookback_range,
    plan_backfill,
    plan_requests,
)
from tests.building import LATER, day, make_df, make_rules
from tests.comparing import rows_of
from tests.made_up_provider import ACCESS_KEY, make_fake_transport

REQUEST = {"ticker": "A", "path": "/bars"}


class FakeClock:
    def __init__(self, now: float = 0) -> None:
        self.now = now

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


@pytest.mark.parametrize(
    ("run_date", "mode", "expected"),
    [
        (date(2024, 1, 1), "scheduled", (date(2023, 12, 24), date(2024, 1, 1))),
        (date(2024, 3, 1), "manual", (date(2024, 2, 22), date(2024, 2, 29))),
    ],
)
def test_lookback_range_starts_eight_days_before_run_date(run_date, mode, expected):
    assert get_lookback_range(run_date, mode) == expected


@pytest.mark.parametrize("last_run", [1, 10, 11])
def test_backfill_requests_each_ticker_and_date_once(spark, last_run):
    planned_requests = plan_backfill(
        make_df(spark, WATCHLIST_SCHEMA, enumerate(["A", "A", None, ""])),
        day(1),
        day(last_run),
    ).collect()
    request_counts = Counter(
        (row.ticker, row.from_date + timedelta(n))
        for row in planned_requests
        for n in range((row.to_date - row.from_date).days + 1)
    )
    assert request_counts == Counter(
        (ticker, day(n)) for ticker in ("A", "") for n in range(-7, last_run + 1)
    )


def test_failures_are_isolated_per_ticker_and_do_not_leak_access_key(spark, store):
    watchlist_df = make_df(
        spark,
        WATCHLIST_SCHEMA,
        enumerate(["A", "LOST", "BUSY", None, "DENIED", "BROKEN", "A"]),
    )
    provider = Provider(
        make_fake_transport(), ACCESS_KEY, FetchPolicy(2, pause_seconds=0)
    )
    landing_dir = store.landing("daily")

    landed_df = fetch_run(
        plan_requests(watchlist_df, day(20)), provider, landing_dir, day(20), LATER
    )

    assert sorted(rows_of(get_request_outcomes(landed_df)).elements()) == [
        (0, "A", 200, "ok", 9),
        (1, "LOST", None, "request_error", None),
        (2, "BUSY", 429, "rate_limited", None),
        (4, "DENIED", 403, "http_error", None),
        (5, "BROKEN", 200, "request_error", None),
        (6, "A", 200, "ok", 9),
    ]
    assert len(rows_of(landed_df, "response_id")) == 6
    stored_text = "".join(
        path.read_text() for path in Path(landing_dir).rglob("*.json")
    )
    assert "TimeoutError" in stored_text and ACCESS_KEY not in stored_text + repr(
        provider
    )

    rerun_df = fetch_run(
        plan_requests(watchlist_df, day(20)),
        provider,
        landing_dir,
        day(20),
        datetime(2030, 1, 1),
    )
    assert rows_of(rerun_df, "run_date", "run_ts") == {(day(20), LATER): 6}


def test_rejects_timespan_incompatible_with_target_table(spark, store):
    provider = Provider(make_fake_transport(), ACCESS_KEY)
    watchlist_df = make_df(spark, WATCHLIST_SCHEMA, [(1, "A")])
    with pytest.raises(ValueError, match="collide"):
        fetch_daily(
            store, provider, watchlist_df, make_rules(spark), day(20), timespan="hour"
        )
    with pytest.raises(ValueError, match="shorter than a day"):
        fetch_intraday(store, provider, watchlist_df, day(20), timespan="week")


def test_scrub_redacts_url_encoded_access_key():
    assert (
        Provider(make_fake_transport(), ACCESS_KEY).scrub(
            "made%20up/key or made+up%2Fkey"
        )
        == "*** or ***"
    )


@pytest.mark.parametrize(
    ("max_retries", "status", "seconds"), [(0, 429, 60), (1, 429, 120), (5, 200, 120)]
)
def test_worker_backs_off_after_each_429(max_retries, status, seconds):
    statuses = iter([429, 429, 200])
    clock = FakeClock()
    provider = Provider(
        lambda request, access_key: (next(statuses), "{}"),
        ACCESS_KEY,
        FetchPolicy(max_retries=max_retries),
    )
    assert Worker(0, provider, clock).answer(REQUEST)["http_status"] == status
    assert clock.now == seconds


def test_workers_saturate_shared_rate_limit_without_exceeding_it():
    call_times = []

    def run_worker(worker_id: int) -> None:
        clock = FakeClock(1000 + 0.37 * worker_id)

        def transport(request, access_key):
            call_times.append(clock.now)
            clock.sleep(0.1 * worker_id)
            return 200, "{}"

        worker = Worker(
            worker_id,
            Provider(transport, ACCESS_KEY, FetchPolicy(workers=4, calls_per_second=5)),
            clock,
        )
        for _ in range(25):
            worker.answer(REQUEST)

    for worker_id in range(4):
        run_worker(worker_id)
    assert min(
        later - earlier for earlier, later in pairwise(sorted(call_times))
    ) == pytest.approx(1 / 5)
    assert max(call_times) - min(call_times) < 100 / 5 + 2


@pytest.mark.parametrize(
    "choice",
    [{"workers": 0}, {"workers": 5000}, {"calls_per_second": 0}, {"max_retries": -1}],
)
def test_rejects_invalid_fetch_policy(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        FetchPolicy(**choice)


def test_http_transport_url_encodes_ticker_and_sets_access_key_and_timeout():
    calls = []

    def fake_get(url, **kwargs):
        calls.append((url, kwargs))
        return SimpleNamespace(status_code=200, content='{"name": "é"}'.encode())

    transport = HttpTransport(
        "https://provider.example/", 7, SimpleNamespace(get=fake_get)
    )
    request = {
        "ticker": "A/B&C",
        "path": "/v2/aggs/ticker/A/B&C/range/1/day/2024-01-01/2024-01-02",
    }

    assert transport(request, ACCESS_KEY) == (200, '{"name": "é"}')
    url = "https://provider.example/v2/aggs/ticker/A%2FB%26C/range/1/day/2024-01-01/2024-01-02"
    assert calls == [(url, {"params": {"apiKey": ACCESS_KEY}, "timeout": 7})]


def test_http_transport_runs_on_executors(spark):
    class EchoAdapter(requests.adapters.BaseAdapter):
        """Return the request URL as the response body, without opening a connection."""

        def send(self, request, **kwargs):
            response = requests.Response()
            response.status_code, response.raw = 200, io.BytesIO(request.url.encode())
            return response

    session = requests.Session()
    session.mount("https://", EchoAdapter())
    provider = Provider(
        HttpTransport("https://provider.example", session=session),
        ACCESS_KEY,
        FetchPolicy(workers=1),
    )

    (response,) = fetch(
        plan_requests(make_df(spark, WATCHLIST_SCHEMA, [(1, "É?")]), day(20)), provider
    ).collect()

    assert response.body.endswith(
        "/v2/aggs/ticker/%C3%89%3F/range/1/day/2024-01-12/2024-01-20?apiKey=***"
    )


def test_spark_tasks_share_rate_limit_across_chunks_and_slow_request_times_out(
    spark, store
):
    class TimestampAdapter(requests.adapters.BaseAdapter):
        """Return the request timestamp as the response body, without opening a connection."""

        def send(self, request, timeout, **kwargs):
            if "SLOW" in request.url:
                raise requests.Timeout(f"gave up after {timeout} s")
            response = requests.Response()
            response.status_code, response.raw = 200, io.BytesIO(
                str(time.time()).encode()
            )
            return response

    session = requests.Session()
    session.mount("https://", TimestampAdapter())
    policy = FetchPolicy(workers=4, calls_per_second=10, requests_per_chunk=20)
    provider = Provider(
        HttpTransport("https://provider.example", 0.25, session), ACCESS_KEY, policy
    )
    watchlist_df = make_df(
        spark, WATCHLIST_SCHEMA, enumerate(["SLOW", *map(str, range(30))])
    )

    landed_rows = fetch_run(
        plan_requests(watchlist_df, day(20)), provider, store.landing("daily"), day(20)
    ).collect()

    call_times = sorted(float(row.body) for row in landed_rows if row.body)
    assert len(call_times) == 30 and all(
        later - earlier > 1 for earlier, later in zip(call_times, call_times[14:])
    )
    assert [row.error_text for row in landed_rows if not row.body] == [
        "Timeout: gave up after 0.25 s"
    ]


def test_crash_recovery_refetches_at_most_one_chunk_and_preserves_run_timestamp(
    spark, store, tmp_path
):
    call_log_path = tmp_path / "calls"

    def crash_on_90th_call(request, access_key):
        with call_log_path.open("a") as log:
            print(request["ticker"], file=log)
        if len(call_log_path.read_text().split()) == 90:
            raise SystemExit("machine lost")
        return 200, "{}"

    requests_df = plan_requests(
        make_df(spark, WATCHLIST_SCHEMA, enumerate(map(str, range(105)))), day(20)
    )
    provider = Provider(
        crash_on_90th_call, ACCESS_KEY, FetchPolicy(workers=1, requests_per_chunk=20)
    )
    with pytest.raises(Exception, match="machine lost"):
        fetch_run(requests_df, provider, store.landing("daily"), day(20), LATER)
    landed_df = fetch_run(requests_df, provider, store.landing("daily"), day(20))

    assert rows_of(landed_df, "run_ts") == {(LATER,): 105}
    assert (
        len(rows_of(landed_df, "ticker"))
        == len(rows_of(landed_df, "response_id"))
        == 105
    )
    assert 105 < len(call_log_path.read_text().split()) <= 105 + 20


def test_paginated_response_is_fully_fetched_or_marked_failed(spark, store):
    def paginated_transport(request, access_key):
        page = int(request.get("next_path", "1")[-1])
        if (request["ticker"], page) == ("BROKEN", 2):
            return 500, None
        next_page = 2 if request["ticker"] == "ENDLESS" else page + 1
        next_url = (
            f"https://elsewhere.example/more?page={next_page}"
            if next_page <= 3
            else None
        )
        return 200, json.dumps({"results": [{"t": page}], "next_url": next_url})

    requests_df = plan_requests(
        make_df(spark, WATCHLIST_SCHEMA, enumerate(["A", "BROKEN", "ENDLESS"])), day(20)
    )
    landed_df = fetch_run(
        requests_df,
        Provider(paginated_transport, ACCESS_KEY, FetchPolicy(workers=2)),
        store.landing("daily"),
        day(20),
    )
    assert rows_of(
        get_request_outcomes(landed_df), "ticker", "outcome", "n_bars"
    ) == Counter(
        [("A", "ok", 3), ("BROKEN", "http_error", 1), ("ENDLESS", "request_error", 2)]
    )


def test_pagination_only_uses_configured_host():
    urls = []

    def fake_get(url, **kwargs):
        urls.append(url)
        body = (
            {"next_url": "https://elsewhere.example/more?cursor=7"}
            if len(urls) == 1
            else {}
        )
        return SimpleNamespace(status_code=200, content=json.dumps(body).encode())

    provider = Provider(
        HttpTransport("https://provider.example", 7, SimpleNamespace(get=fake_get)),
        ACCESS_KEY,
    )
    assert len(list(Worker(0, provider).pages(REQUEST))) == 2
    assert urls == [
        "https://provider.example/bars",
        "https://provider.example/more?cursor=7",
    ]
