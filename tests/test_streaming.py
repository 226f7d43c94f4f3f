"""Tests that streaming output is consistent across micro-batch boundaries, restarts and replayed batches."""

import os
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from candleworks.jobs.mail import (
    alert_outbox,
    get_message_bodies,
    get_outgoing_messages,
)
from candleworks.jobs.maintenance import null_key_bars
from candleworks.jobs.staging import response_quarantine
from candleworks.operators.messages import ALERT_INTRO, filter_alert_rows
from candleworks.schemas import INTRADAY, MEASURES, PAYLOAD_SCHEMA, TRADE_SCHEMA
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sources.landing import land_responses, stream_landed
from candleworks.streaming import alerts, bar_loads, fetch_health, trade_feed
from candleworks.streaming.replay import StartJob, replay
from candleworks.streaming.seen_keys import SeenKeys
from tests.building import (
    EARLIER,
    LATER,
    at_minute,
    day,
    make_df,
    make_response,
    make_responses_df,
    make_rules,
    run_timestamp,
    make_trade,
    trades,
)
from tests.comparing import rows_of


class FileStreamHarness:
    """Writes rows to a landing directory and, after each write, runs a streaming job over all available input."""

    def __init__(self, store: Store, start_job: StartJob) -> None:
        self.store = store
        self.start = start_job
        self.folder = store.landing("feed")
        self.rows_read = 0

    def deliver(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.folder)
        self.resume()

    def resume(self) -> None:
        schema = self.store.spark.read.parquet(self.folder).schema
        query = self.start(
            self.store.spark.readStream.schema(schema).parquet(self.folder)
        )
        query.awaitTermination()
        self.rows_read += sum(
            progress.numInputRows for progress in query.recentProgress
        )

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between its writes and its checkpoint commit."""
        commit_file = max(Path(self.store.root).glob("progress/*/commits/[0-9]*"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.resume()
        assert commit_file.exists()


def test_out_of_order_run_does_not_overwrite_newer_bars_or_duplicate_alerts(
    spark, store
):
    harness = FileStreamHarness(
        store,
        lambda stream: bar_loads.start_refresh(
            store, stream, make_rules(spark, A=(5, 9))
        ),
    )
    harness.deliver(
        make_responses_df(
            spark,
            make_response(1, "A", 11, (9, 6.0), (9, 7.0)),
            make_response(2, "B", 11, status=500),
        )
    )
    harness.deliver(
        make_responses_df(
            spark, make_response(3, "A", 10, (9, 4.0), (8, 8.0), (None, 1.0))
        )
    )
    harness.repeat_last_batch()

    assert rows_of(
        bar_loads.get_live_daily_table(store).read(),
        "aud_ins_dttm",
        "event_date",
        "close_price",
    ) == Counter([(run_timestamp(10), day(9), 7), (run_timestamp(10), day(8), 8)])
    assert rows_of(filter_alert_rows(alert_outbox(store).read()), "close_price") == {
        (4,): 1
    }
    assert rows_of(null_key_bars(store).read(), "close_price") == {(1,): 1}
    assert rows_of(response_quarantine(store).read(), "ticker") == {("B",): 1}
    assert rows_of(store.run_log.read(), "status", "n_updated", "n_inserted") == {
        ("success", 0, 1): 2
    }


def test_stream_recovers_after_write_failure(spark, store, monkeypatch):
    def fail_overwrite(table, rows, dates):
        raise OSError("machine lost")

    harness = FileStreamHarness(
        store, lambda stream: bar_loads.start_intraday_load(store, stream)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(DatePartitionedTable, "overwrite_dates", fail_overwrite)
        harness.deliver(
            make_df(
                spark,
                PAYLOAD_SCHEMA,
                [(1, "A", LATER, [{"t": 0, "c": 2.0}, {"c": 9.0}])],
            )
        )
    harness.deliver(
        make_df(
            spark,
            PAYLOAD_SCHEMA,
            [(2, "A", EARLIER, [{"t": 0, "c": 1.0}, {"t": 1, "c": 3.0}])],
        )
    )

    stored_bars = rows_of(
        bar_loads.get_live_intraday_table(store).read(), "aud_ins_dttm", "close_price"
    )
    assert stored_bars == Counter([(EARLIER, 2), (EARLIER, 3)])
    assert rows_of(null_key_bars(store, INTRADAY).read(), "close_price") == {(9,): 1}


def test_breach_alerts_once_on_first_breaching_bar(spark, store):
    harness = FileStreamHarness(
        store,
        lambda stream: alerts.start_first_alerts(
            store, stream, make_rules(spark, A=(5, 9))
        ),
    )
    harness.deliver(
        make_responses_df(
            spark, make_response(1, "A", 10, (9, 6.0), (9, 4.0), (9, 3.0), (8, 7.0))
        )
    )
    harness.deliver(
        make_responses_df(
            spark, make_response(2, "A", 11, (9, 2.0), (8, 5.0), (None, 1.0))
        )
    )
    harness.repeat_last_batch()
    alert_rows = rows_of(
        alerts.get_first_alert_outbox(store).read(),
        "event_date",
        "close_price",
        "response_id",
    )
    assert alert_rows == Counter([(day(9), 4, 1), (day(8), 5, 2)])
    assert rows_of(get_outgoing_messages(store), "n_alerts") == {(1,): 2}


def test_late_response_is_merged_into_existing_run_message(spark, store):
    harness = FileStreamHarness(
        store,
        lambda stream: alerts.start_run_messages(
            store, stream, make_rules(spark, B=(5, 9), A=(5, 9))
        ),
    )
    harness.deliver(
        make_responses_df(
            spark,
            make_response(1, "A", 10, (9, 2.0), (None, 1.0)),
            make_response(2, "A", 11, (9, 4.0)),
        )
    )
    harness.deliver(
        make_responses_df(
            spark,
            make_response(3, "B", 10, (9, 3.0)),
            make_response(4, "B", 12, (9, 6.0)),
        )
    )
    harness.repeat_last_batch()

    messages = rows_of(get_outgoing_messages(store), "message_id", "n_alerts")
    assert messages == Counter(
        [("run/2024-01-10/alerts", 3), ("run/2024-01-11/alerts", 1)]
    )
    body = "".join(
        html
        for message_id, _, html in sorted(get_message_bodies(store).collect())
        if "01-10" in message_id
    )
    assert body.startswith(ALERT_INTRO) and body.endswith("</tr></table>")
    assert re.findall(r"(\d)\.0000", body) == ["3", "2", "1"]


def test_repeat_crossing_alerts_are_suppressed_across_batches_until_price_recovers(
    spark, store
):
    harness = FileStreamHarness(
        store,
        lambda stream: alerts.start_floor_crossings(
            store, stream, make_rules(spark, A=(5, 9), B=(5, 9))
        ),
    )
    harness.deliver(
        trades(
            spark,
            make_trade(1, "A", 0, 6.0),
            make_trade(2, "A", 0, 5.0),
            make_trade(3, "B", 0, 1.0),
        )
    )
    harness.deliver(
        trades(
            spark,
            make_trade(1, "A", 0, 6.0),
            make_trade(4, "A", 0, 4.0),
            make_trade(5, "A", 0, 7.0),
        )
    )
    harness.deliver(
        trades(
            spark,
            make_trade(6, "B", 0, 2.0),
            *[make_trade(7, "A", -99, 3.0)] * 2,
            make_trade(8, "C", 0, 1.0),
        )
    )
    harness.repeat_last_batch()
    assert rows_of(alerts.get_crossing_outbox(store).read(), "event_id") == Counter(
        [(2,), (3,), (7,)]
    )


def test_fetch_health_is_current_after_each_batch(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: fetch_health.start_fetch_health(store, stream)
    )
    harness.deliver(
        make_responses_df(
            spark,
            make_response(1, "A", 10, (9, 1.0)),
            make_response(2, "A", 11, status=429),
        )
    )
    assert rows_of(fetch_health.read_fetch_health(store)) == Counter(
        [(day(10), 1, 0, 0, 0, 0), (day(11), 0, 1, 0, 0, 0)]
    )
    harness.repeat_last_batch()
    harness.deliver(
        make_responses_df(
            spark, make_response(3, "B", 10), make_response(4, "C", 10, status=404)
        )
    )
    assert rows_of(fetch_health.read_fetch_health(store)) == Counter(
        [(day(10), 2, 0, 1, 0, 1), (day(11), 0, 1, 0, 0, 0)]
    )


def test_running_stream_ingests_files_of_any_age_from_initially_empty_dir(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    staging_dir = tmp_path / "elsewhere"
    landing_dir.mkdir()
    land_responses(
        make_responses_df(
            spark, *(make_response(run_day, "A", run_day) for run_day in (10, 11))
        ),
        str(staging_dir),
    )
    for path in staging_dir.glob("run_date=2024-01-10/*"):
        os.utime(path, (1e9, 1e9))

    query = fetch_health.start_fetch_health(
        store, stream_landed(spark, str(landing_dir)), every="100 milliseconds"
    )
    try:
        for partition in ("run_date=2024-01-11", "run_date=2024-01-10"):
            (staging_dir / partition).rename(landing_dir / partition)
            # Wait twice: the first call can return after a file listing that started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(
        fetch_health.read_fetch_health(store), "run_date", "n_ok"
    ) == Counter([(day(10), 1), (day(11), 1)])


def test_minute_bar_updates_across_batches_excluding_duplicate_and_late_trades(
    spark, store
):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_minute_bars(store, stream)
    )
    first_trade = make_trade(5, "A", 0.5, 4.0, 3)
    harness.deliver(trades(spark, first_trade, make_trade(6, "A", 0.5, 0.0)))
    trade_at_cutoff = make_trade(7, "A", 0.25, 8.0, reported=10.25)
    late_trade = make_trade(8, "A", 0.25, 9.0, reported=10.26)
    harness.deliver(
        trades(
            spark,
            first_trade,
            trade_at_cutoff,
            late_trade,
            make_trade(4, "A", 0.5, 5.0, reported=1),
        )
    )
    harness.repeat_last_batch()

    stored_bars = rows_of(
        trade_feed.read_live_minute_bars(store), "event_datetime", *MEASURES
    )
    assert stored_bars == {(at_minute(0), 5, 5, 8, 4, 8, 4, 3): 1}
    quarantined = rows_of(
        trade_feed.get_trade_quarantine(store).read(), "event_id", "reason"
    )
    assert quarantined == Counter([(6, "unusable"), (8, "too_late")])


def test_on_time_trade_is_aggregated_regardless_of_max_event_time(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_minute_bars(store, stream)
    )
    harness.deliver(
        trades(
            spark,
            make_trade(1, "A", 0, 1.0),
            make_trade(2, "A", 1, 2.0),
            make_trade(3, "A", 1e6, 3.0),
        )
    )
    harness.deliver(
        trades(spark, make_trade(4, "A", 0, 4.0), make_trade(6, "A", 22, 6.0))
    )

    stored_bars = rows_of(
        trade_feed.read_live_minute_bars(store),
        "event_datetime",
        "close_price",
        "number_of_transactions",
    )
    assert stored_bars == Counter(
        [
            (at_minute(0), 4, 2),
            (at_minute(1), 2, 1),
            (at_minute(22), 6, 1),
            (at_minute(1e6), 3, 1),
        ]
    )
    assert trade_feed.get_trade_quarantine(store).read().isEmpty()


def test_minute_bars_read_each_input_row_once(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_minute_bars(store, stream)
    )
    first_trade = make_trade(1, "A", 0, 1.0)
    harness.deliver(
        trades(spark, first_trade, first_trade, make_trade(2, "A", 0.1, 0.0))
    )
    harness.deliver(trades(spark, make_trade(3, "A", 0.2, 2.0)))
    harness.deliver(trades(spark, first_trade, make_trade(4, "A", 0.3, 3.0)))
    assert rows_of(
        trade_feed.read_live_minute_bars(store), "number_of_transactions"
    ) == {(3,): 1}
    assert harness.rows_read == 6


def deliver_edge_case_trades(harness: FileStreamHarness) -> None:
    """Deliver synthetic trades with nulls, duplicates and ID collisions, both before and after an empty batch."""
    null_id_trade = make_trade(None, "A", 0.1, 1.0, 10)
    null_reported_ts_trade = (2, "A", at_minute(0.2), 1.0, 100, None)
    invalid_rows = [
        make_trade(3, None, 0, 1.0),
        (4, "A", None, 1.0, 1, at_minute(0)),
        (None,) * 6,
    ]
    edge_cases = [
        make_trade(1, "A", 0, 1.0),
        make_trade(1, "A", 0, 1.0, 2),
        null_id_trade,
        null_reported_ts_trade,
        *invalid_rows,
    ]
    for rows in (
        edge_cases * 2,
        [],
        [
            *edge_cases,
            make_trade(1, "A", 0, 1.0, 4),
            make_trade(1, "A", 0, 1.0, 1000, reported=1),
        ],
    ):
        harness.deliver(trades(harness.store.spark, *rows))


def test_minute_bars_detect_redelivery_only_by_non_null_id_and_reported_ts(
    spark, store
):
    deliver_edge_case_trades(
        FileStreamHarness(
            store, lambda stream: trade_feed.start_minute_bars(store, stream)
        )
    )
    assert rows_of(
        trade_feed.read_live_minute_bars(store),
        "number_of_transactions",
        "trading_volume",
    ) == {(7, 1223): 1}
    assert rows_of(trade_feed.get_trade_quarantine(store).read(), "event_id") == {
        (3,): 1,
        (4,): 1,
        (None,): 2,
    }


def test_trade_reported_days_late_merges_two_sessions_across_midnight(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_trading_sessions(store, stream)
    )
    midnight = 9 * 60
    harness.deliver(
        trades(
            spark,
            *(
                make_trade(n, "A", midnight + offset, 1.0)
                for n, offset in enumerate([-40, 20, 50.001])
            ),
        )
    )
    assert trade_feed.get_session_table(store).read().count() == 3
    harness.deliver(
        trades(spark, make_trade(9, "A", midnight - 10, 1.0, 5, reported=5000))
    )
    harness.repeat_last_batch()
    assert rows_of(trade_feed.get_session_table(store).read()) == Counter(
        [
            ("A", at_minute(midnight - 40), at_minute(midnight + 20), 3, 7),
            ("A", *[at_minute(midnight + 50.001)] * 2, 1, 1),
        ]
    )


def test_very_late_trade_rewrites_only_partition_of_matching_session(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_trading_sessions(store, stream)
    )
    minutes_per_day = 24 * 60
    five_day_session = [make_trade(n, "A", 30 * n, 1.0) for n in range(5 * 48 + 1)]
    harness.deliver(
        trades(
            spark,
            *five_day_session,
            *(
                make_trade(1000 + n, "B", n * minutes_per_day, 1.0)
                for n in range(1, 12)
            ),
        )
    )
    files_before = set(Path(store.root).glob("tables/trading_spells/*/*.parquet"))
    harness.deliver(
        trades(spark, make_trade(2000, "A", 1, 1.0, reported=12 * minutes_per_day))
    )

    assert {path.parent.name for path in files_before if not path.exists()} == {
        "event_date=2024-01-13"
    }
    assert rows_of(trade_feed.get_session_table(store).read(), "n_trades") == {
        (242,): 1,
        (1,): 11,
    }


def test_sessions_read_each_input_row_once(spark, store):
    harness = FileStreamHarness(
        store, lambda stream: trade_feed.start_trading_sessions(store, stream)
    )
    first_trade = make_trade(1, "A", 0, 1.0)
    harness.deliver(trades(spark, first_trade, first_trade, make_trade(2, "A", 1, 1.0)))
    harness.deliver(trades(spark, make_trade(3, "A", 60, 1.0)))
    harness.deliver(
        trades(spark, first_trade, make_trade(4, "A", 30, 1.0, reported=61))
    )
    assert rows_of(trade_feed.get_session_table(store).read()) == {
        ("A", at_minute(0), at_minute(60), 4, 4): 1
    }
    assert harness.rows_read == 6


def test_sessions_detect_redelivery_only_by_non_null_id_and_reported_ts(spark, store):
    deliver_edge_case_trades(
        FileStreamHarness(
            store, lambda stream: trade_feed.start_trading_sessions(store, stream)
        )
    )
    assert rows_of(trade_feed.get_session_table(store).read()) == {
        ("A", at_minute(0), at_minute(0.2), 7, 1223): 1
    }


def test_seen_keys_prunes_partitions_to_batch_dates_despite_1970_outlier(spark, store):
    seen_keys = SeenKeys(store, "trades", TRADE_SCHEMA, "reported_ts")

    def deduplicate_batch(batch_id: int, *days: int) -> DataFrame:
        return seen_keys.admit(
            Run.of_batch("feed", batch_id),
            trades(spark, *(make_trade(n, "A", n * 1440, 1.0) for n in days)),
        )

    for i in range(10):
        deduplicate_batch(i, i)
    for _ in range(2):
        new_df = deduplicate_batch(10, -19_700, 9, 10)
        assert rows_of(new_df, "event_id") == Counter([(-19_700,), (10,)])
    scanned_dates = {
        Path(file).parents[1].name.removeprefix("key_date=")
        for file in new_df.inputFiles()
    }
    assert scanned_dates == {"1970-01-31", "2024-01-17", "2024-01-18"}


def test_batch_joins_seen_keys_only_if_any_fall_in_its_time_range(spark, store):
    seen_keys = SeenKeys(store, "trades", TRADE_SCHEMA, "reported_ts")

    def deduplicate_batch(batch_id: int, *micros: int) -> DataFrame:
        return seen_keys.admit(
            Run.of_batch("feed", batch_id),
            trades(spark, *(make_trade(n, "A", n / 6e7, 1.0) for n in micros)),
        )

    deduplicate_batch(0, 1, 5)
    between_keys_df = deduplicate_batch(1, 2, 3)
    assert (
        rows_of(between_keys_df, "event_id") == Counter([(2,), (3,)])
        and not between_keys_df.inputFiles()
    )
    assert rows_of(deduplicate_batch(2, 5, 6), "event_id") == {(6,): 1}
    assert rows_of(deduplicate_batch(3, 0, 1), "event_id") == {(0,): 1}


def test_replay_runs_multiple_batches_and_is_idempotent(spark, store):
    archive_df = make_responses_df(
        spark, *(make_response(n, "A", 10) for n in range(9))
    )
    for _ in range(2):
        replay(
            archive_df,
            "response_id",
            store.landing("all"),
            lambda stream: fetch_health.start_fetch_health(store, stream),
        )
    assert len(list(Path(store.root).glob("progress/*/commits/[0-9]*"))) == 3
    assert rows_of(fetch_health.read_fetch_health(store), "n_ok") == {(9,): 1}
