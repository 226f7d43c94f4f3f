"""End-to-end CLI tests, from a config file to stored bars, using a fake provider URL."""

from collections import Counter
from pathlib import Path

import pytest

from candleworks import cli
from candleworks.jobs.ingest import ingested_bars
from candleworks.jobs.mail import get_outgoing_messages
from candleworks.jobs.repair import repair_log
from candleworks.schemas import INTRADAY
from candleworks.sources.landing import land_responses, read_landed
from candleworks.streaming.bar_loads import get_live_daily_table
from tests.building import LATER, make_bar, bars, day, make_response, make_responses_df
from tests.comparing import rows_of
from tests.made_up_provider import ACCESS_KEY, make_fake_transport


@pytest.fixture
def config(tmp_path) -> str:
    path = tmp_path / "config.json"
    path.write_text(
        '{"stocks": ["A", "B", "LOST"], "thresholds": {"A": {"min": 5, "max": 9}, "B": {"min": 4}}}'
    )
    return str(path)


@pytest.fixture
def fetching(store, config, monkeypatch) -> list[str]:
    monkeypatch.setenv(cli.ACCESS_KEY_VARIABLE, ACCESS_KEY)
    monkeypatch.setattr(
        cli, "HttpTransport", lambda url, timeout: make_fake_transport()
    )
    return [
        "--store",
        store.root,
        "--config",
        config,
        "--provider-url",
        "https://provider.example",
        "--retries",
        "0",
    ]


def test_daily_command_upserts_overlapping_runs_and_alerts(store, fetching, capsys):
    cli.main(
        [
            "daily",
            *fetching,
            "--run-date",
            "2024-01-20",
            "--mode",
            "manual",
            "--label",
            "by-hand",
        ]
    )
    cli.main(["daily", *fetching, "--run-date", "2024-01-20"])

    assert rows_of(
        store.run_log.read(), "run_id", "n_updated", "n_inserted"
    ) == Counter([("by-hand-2024-01-20", 0, 16), ("daily-2024-01-20", 16, 2)])
    assert rows_of(
        get_outgoing_messages(store).filter("n_alerts > 0"), "n_alerts"
    ) == Counter([(8,), (9,)])
    assert "success" in capsys.readouterr().out


def test_history_and_intraday_commands_load_bars(store, fetching):
    cli.main(
        ["history", *fetching, "--first-run", "2024-01-01", "--last-run", "2024-01-20"]
    )
    cli.main(["intraday", *fetching, "--run-date", "2024-01-20", "--timespan", "hour"])
    assert rows_of(store.bar_table().read(), "event_date") == {
        (day(n),): 2 for n in range(-7, 21)
    }
    assert store.bar_table(INTRADAY).read().count() == 16


def test_exits_with_error_when_all_requests_fail(fetching, config):
    Path(config).write_text('{"stocks": ["LOST", "DENIED"]}')
    with pytest.raises(SystemExit, match="no bar was loaded"):
        cli.main(["daily", *fetching, "--run-date", "2024-01-20"])


def test_fetch_requires_access_key(fetching, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        cli.main(["daily", *fetching, "--run-date", "2024-01-20"])


def test_commands_process_landed_responses(spark, store, config):
    responses_df = make_responses_df(
        spark,
        make_response(1, "A", 1, (1, 4.0), (1, 4.0)),
        make_response(2, "A", 2, (2, 6.0)),
    )
    land_responses(responses_df, store.landing("daily"))

    cli.main(
        [
            "backfill",
            "--store",
            store.root,
            "--first-run",
            "2024-01-01",
            "--last-run",
            "2024-01-01",
        ]
    )
    cli.main(
        [
            "catch-up",
            "--store",
            store.root,
            "--first-run",
            "2024-01-02",
            "--last-run",
            "2024-01-02",
        ]
    )
    assert store.bar_table().read().count() == 3
    cli.main(["compact", "--store", store.root, "--run-id", "tidy"])
    assert store.bar_table().read().count() == 2
    cli.main(["ingest", "--store", store.root])
    assert ingested_bars(store).read().count() == 3
    cli.main(["follow", "--store", store.root, "--config", config])
    assert get_live_daily_table(store).read().count() == 2


def test_lists_catalog_queries_and_saves_result(spark, odd_tables, tmp_path, capsys):
    cli.main(["queries"])
    assert "alerts_low: Every stored close" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "alerts_low",
            "--tables",
            odd_tables,
            "--save",
            str(tmp_path / "alerts"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "alerts")).count() > 0


def test_query_command_passes_and_validates_arguments(odd_tables, capsys):
    query_args = ["query", "request_plan", "--tables", odd_tables]
    cli.main([*query_args, "--set", "run_date=2025-03-09", "--set", "timespan=hour"])
    assert "hour|2025-03-01|2025-03-09" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="it has: run_date, timespan"):
        cli.main([*query_args, "--set", "day=2025-03-09"])


def test_seed_imports_history_once_and_load_upserts_batch(
    spark, store, tmp_path, capsys
):
    history_path = str(tmp_path / "history")
    batch_path = str(tmp_path / "batch")
    bars(spark, make_bar("A", 1, 1.0), make_bar("A", 2, 2.0)).write.parquet(
        history_path
    )
    bars(spark, make_bar("A", 2, 3.0, LATER)).write.parquet(batch_path)

    cli.main(["seed", "--store", store.root, "--bars", history_path])
    cli.main(
        ["load", "--store", store.root, "--bars", batch_path, "--run-id", "by-hand"]
    )
    cli.main(["seed", "--store", store.root, "--bars", history_path])

    assert rows_of(store.bar_table().read()) == Counter(
        [make_bar("A", 1, 1.0), make_bar("A", 2, 3.0)]
    )
    assert "left alone" in capsys.readouterr().out


def test_range_command_splits_long_range_into_multiple_requests(store, fetching):
    cli.main(
        [
            "range",
            *fetching,
            "--timespan",
            "minute",
            "--from-date",
            "2024-01-01",
            "--to-date",
            "2024-01-15",
        ]
    )
    assert store.bar_table(INTRADAY).read().count() == 2 * 15
    assert (
        rows_of(
            read_landed(store.spark, store.landing("range-minute-2024-01-01")), "ticker"
        )[("A",)]
        == 3
    )


def test_repair_fills_gaps_retries_failures_and_logs_each_request(
    spark, store, fetching
):
    store.bar_table().seed(
        bars(spark, make_bar("A", 4, 1.0), make_bar("A", 9, 1.0), make_bar("B", 8, 1.0))
    )
    land_responses(
        make_responses_df(
            spark, make_response(1, "A", 9), make_response(2, "B", 9, status=429)
        ),
        store.landing("daily"),
    )
    for _ in range(2):
        cli.main(["repair", *fetching, "--run-date", "2024-01-09"])

    fetched_rows = [("A", day(n), 5) for n in (5, 6, 7, 8)] + [
        ("B", day(n), 5) for n in range(1, 10)
    ]
    stored_rows = rows_of(
        store.bar_table().read(), "exchange_symbol", "event_date", "close_price"
    )
    assert stored_rows == Counter([("A", day(4), 1), ("A", day(9), 1), *fetched_rows])
    successful_requests = [
        ("A", "gap", "ok", 4),
        ("B", "gap", "ok", 1),
        ("B", "retry", "ok", 9),
    ]
    logged_requests = rows_of(
        repair_log(store).read(), "ticker", "reason", "outcome", "n_bars"
    )
    assert logged_requests == Counter(
        [*successful_requests, ("LOST", "retry", "request_error", None)]
    )
