"""Tests for batch job side outputs and failure recovery."""

from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from candleworks.jobs import maintenance
from candleworks.jobs.backfill import backfill, catch_up
from candleworks.jobs.ingest import (
    classify_responses,
    ingest_new_files,
    summarize_ingest,
    ingested_bars,
)
from candleworks.jobs.mail import alert_outbox, get_outgoing_messages
from candleworks.jobs.refresh import refresh, retry_refresh
from candleworks.jobs.staging import response_quarantine, filter_run_responses
from candleworks.operators.messages import filter_alert_rows
from candleworks.schemas import (
    DAILY,
    INTRADAY,
    PAYLOAD_SCHEMA,
    RESPONSE_SCHEMA,
    WATCHLIST_SCHEMA,
)
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sources.landing import land_responses, read_landed
from tests.building import (
    EARLIER,
    LATER,
    make_bar,
    bars,
    day,
    make_df,
    make_response,
    make_responses_df,
    make_rules,
    run_timestamp,
)
from tests.comparing import rows_of

RUN = Run.on(day(10))
RESPONSE_ROWS = [
    make_response(1, "A", 10, (9, 4.0), (10, 3.0), (None, 2.0)),
    make_response(2, "B", 10, (9, 7.0), (9, 1.0)),
    make_response(3, "C", 10, (9, 1.0), status=429),
]
NEW_RESPONSES = [
    make_response(4, "A", 11, (10, 3.5), (11, 6.0), (None, 2.0)),
    make_response(0, "A", 13, (11, 6.5)),
]
BAR_SUMMARY_COLUMNS = ("aud_ins_dttm", "exchange_symbol", "event_date", "close_price")
EXPECTED_REFRESHED_BARS = [
    (EARLIER, "A", day(9), 4),
    (EARLIER, "B", day(9), 8),
    (run_timestamp(10), "A", day(10), 3),
    (run_timestamp(10), "A", None, 2),
]
RUN_LOG_COLUMNS = ("status", "n_updated", "n_inserted", "n_kept")


@pytest.fixture
def seeded(spark, store) -> Store:
    store.bar_table().seed(bars(spark, make_bar("A", 9, 9.0), make_bar("B", 9, 8.0)))
    return store


@pytest.fixture
def floors(spark):
    return make_rules(spark, B=(5, 9), A=(3, 9))


def fail_table_writes(patch) -> list:
    attempts = []

    def fail_overwrite(table, rows, dates):
        attempts.append(table)
        raise OSError("machine lost")

    patch.setattr(DatePartitionedTable, "overwrite_dates", fail_overwrite)
    return attempts


def get_alert_closes_by_run(store: Store) -> list[list[float]]:
    alerts = (
        filter_alert_rows(alert_outbox(store).read())
        .orderBy("run_id", "alert_no")
        .collect()
    )
    return [
        [alert.close_price for alert in run_alerts]
        for _, run_alerts in groupby(alerts, lambda alert: alert.run_id)
    ]


def test_empty_refresh_leaves_table_unchanged_and_sends_no_alerts(
    spark, seeded, floors
):
    refresh(seeded, RUN, make_responses_df(spark), floors)
    assert rows_of(seeded.bar_table().read()) == Counter(
        [make_bar("A", 9, 9.0), make_bar("B", 9, 8.0)]
    )
    assert get_alert_closes_by_run(seeded) == []
    assert rows_of(seeded.run_log.read(), *RUN_LOG_COLUMNS) == {("success", 0, 0, 2): 1}


def test_failed_load_is_logged_still_alerts_and_can_be_retried(
    spark, seeded, floors, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        fail_table_writes(patch)
        refresh(seeded, RUN, make_responses_df(spark, *RESPONSE_ROWS), floors)
    assert rows_of(seeded.run_log.read(), "status", "error_text") == {
        ("unexpected_error", "OSError: machine lost"): 1
    }
    assert get_alert_closes_by_run(seeded) == [[1, 3, 2]]

    retry_refresh(Store(spark, seeded.root), RUN, floors, pause_seconds=0)

    assert rows_of(seeded.bar_table().read(), *BAR_SUMMARY_COLUMNS) == Counter(
        EXPECTED_REFRESHED_BARS
    )
    assert rows_of(seeded.run_log.read(), "status") == Counter(
        [("unexpected_error",), ("success",)]
    )
    assert get_alert_closes_by_run(seeded) == [[1, 3, 2]]
    subjects = dict(get_outgoing_messages(seeded).drop("n_alerts").collect())
    assert sorted(subjects.values()) == [
        "ALERTA PICOS DE VALORES",
        "Error inesperado en el Proceso ETL",
        "Estado del Proceso ETL: Exito",
    ]


def test_retry_refresh_raises_after_five_attempts(spark, seeded, floors, monkeypatch):
    attempts = fail_table_writes(monkeypatch)
    with pytest.raises(OSError, match="machine lost"):
        refresh(seeded, RUN, make_responses_df(spark, *RESPONSE_ROWS), floors)
    with pytest.raises(OSError, match="machine lost"):
        retry_refresh(seeded, RUN, floors, pause_seconds=0)
    assert len(attempts) == seeded.run_log.read().count() == 1 + 5


def test_alert_failure_does_not_block_load(spark, seeded, floors):
    with pytest.raises(Exception, match="min_price"):
        refresh(
            seeded,
            RUN,
            make_responses_df(spark, *RESPONSE_ROWS),
            floors.drop("min_price"),
        )
    assert rows_of(seeded.bar_table().read(), *BAR_SUMMARY_COLUMNS) == Counter(
        EXPECTED_REFRESHED_BARS
    )
    assert rows_of(seeded.run_log.read(), "step", "status") == Counter(
        [("alerts", "unexpected_error"), ("load", "success")]
    )


def test_filters_responses_by_run_date_and_watchlist_without_duplicates(spark):
    watchlist_df = make_df(
        spark, WATCHLIST_SCHEMA, enumerate(["A", "A", "b", None, "C"])
    )
    filtered_df = filter_run_responses(
        make_responses_df(spark, *RESPONSE_ROWS, *NEW_RESPONSES), day(10), watchlist_df
    )
    assert rows_of(filtered_df, *RESPONSE_SCHEMA.names) == Counter(
        [RESPONSE_ROWS[0], RESPONSE_ROWS[2]]
    )


def test_incremental_catch_up_matches_backfill(spark, store, tmp_path):
    archive_df = make_responses_df(spark, *RESPONSE_ROWS, *NEW_RESPONSES)
    backfill_store = Store(spark, str(tmp_path / "at-once"))
    backfill(backfill_store, archive_df, day(10), day(13))

    assert catch_up(store, archive_df, day(10), day(13), max_runs=2) == [
        day(10),
        day(11),
    ]
    assert catch_up(Store(spark, store.root), archive_df, day(10), day(13)) == [
        day(12),
        day(13),
    ]
    assert catch_up(store, archive_df, day(10), day(13)) == []

    assert rows_of(store.bar_table().read()) == rows_of(
        backfill_store.bar_table().read()
    )
    assert rows_of(store.run_log.read(), "run_date", *RUN_LOG_COLUMNS[1:]) == Counter(
        [(day(10), 0, 5, 0), (day(11), 1, 2, 4), (day(12), 0, 0, 7), (day(13), 1, 0, 6)]
    )
    assert rows_of(response_quarantine(backfill_store).read(), "ticker") == {("C",): 1}
    assert (
        get_alert_closes_by_run(store) == get_alert_closes_by_run(backfill_store) == []
    )


def test_backfill_rejects_reversed_date_range(spark, store):
    with pytest.raises(ValueError, match="after the last"):
        backfill(store, make_responses_df(spark), day(2), day(1))


def test_landed_responses_round_trip_unchanged(spark, store):
    # Synthetic response body with characters that could break a line-delimited format.
    edge_case_row = (
        9,
        " é\n",
        day(3),
        LATER.replace(microsecond=123_456),
        None,
        '"\r\n\\\x00 😀',
        "",
    )
    land_responses(
        make_responses_df(spark, *RESPONSE_ROWS, edge_case_row), store.landing("files")
    )
    assert rows_of(
        read_landed(spark, store.landing("files")), *RESPONSE_SCHEMA.names
    ) == Counter([*RESPONSE_ROWS, edge_case_row])


def test_ingests_each_landed_file_once_and_quarantines_corrupt_records(spark, store):
    landing_dir = store.landing("files")
    land_responses(make_responses_df(spark, *RESPONSE_ROWS), landing_dir)
    ingest_new_files(store, landing_dir)
    land_responses(
        make_responses_df(spark, make_response(8, "D", 10, (8, 1.0)), NEW_RESPONSES[0]),
        landing_dir,
    )
    # Simulate a record truncated in transit.
    Path(landing_dir, "run_date=2024-01-11", "torn.json").write_text(
        '{"response_id": 9, "tick\n'
    )
    for _ in range(2):
        ingest_new_files(store, landing_dir)

    assert rows_of(summarize_ingest(store).drop("total_volume")) == Counter(
        [(day(10), 4, 1, 6, day(8), day(10)), (day(11), 2, 1, 3, day(10), day(11))]
    )
    assert ingested_bars(store).read().count() == 9
    quarantined_rows = rows_of(response_quarantine(store).read(), "body", "outcome")
    assert ('{"response_id": 9, "tick', "request_error") in quarantined_rows


def test_classify_quarantines_rejected_responses_with_error_text(spark, store):
    timeout_row = (7, "D", day(10), LATER, None, None, "timed out")
    outcomes_df = classify_responses(
        store, RUN, make_responses_df(spark, RESPONSE_ROWS[0], timeout_row)
    )
    assert rows_of(outcomes_df, "outcome", "n_bars") == Counter(
        [("ok", 3), ("request_error", None)]
    )
    assert list(rows_of(response_quarantine(store).read_run(RUN))) == [
        (*timeout_row, "request_error")
    ]


def test_validation_routes_each_row_to_exactly_one_table(spark, store):
    valid_rows = [make_bar("A", 1, 1.0), make_bar("B", 2, 1.0)]
    invalid_rows = [
        (*make_bar("A", 2, 1.0), "repeated_key"),
        (
            *make_bar("A", 2, 1.0, lowest_price=2.0),
            "repeated_key,high_below_low,outside_range",
        ),
        (
            *make_bar(None, 6, 0.0, trading_volume=-1),
            "null_key,weekend,bad_price,negative_count",
        ),
        (*make_bar("A", 3, None), "missing_measure"),
    ]
    maintenance.validate_bars(
        store, RUN, bars(spark, *valid_rows, *(row[:-1] for row in invalid_rows))
    )
    assert rows_of(maintenance.valid_bars(store).read_run(RUN)) == Counter(valid_rows)
    assert rows_of(maintenance.invalid_bars(store).read_run(RUN)) == Counter(
        invalid_rows
    )


def test_compaction_is_crash_safe_and_idempotent(spark, store, monkeypatch):
    null_key_rows = [make_bar(None, 1, 1.0), make_bar("A", None, 1.0)]
    duplicate_rows = [
        make_bar("A", 1, 1.0, EARLIER),
        make_bar("A", 1, 2.0, LATER, trading_volume=101),
        make_bar("A", 1, 3.0, None),
    ]
    store.bar_table().seed(
        bars(spark, *null_key_rows, *duplicate_rows, make_bar("B", 2, 1.0))
    )
    (clean_partition_file,) = Path(store.bar_table().folder.path).glob(
        "event_date=2024-01-02/*.parquet"
    )
    expected = Counter(
        [make_bar("A", 1, 2.0, EARLIER, trading_volume=101), make_bar("B", 2, 1.0)]
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        fail_table_writes(patch)
        maintenance.compact_bars(store, Run("first"))
    assert rows_of(store.bar_table().read()) == expected

    for run_id in ("first", "second"):
        maintenance.compact_bars(store, Run(run_id))
        assert rows_of(store.bar_table().read()) == expected
    assert rows_of(maintenance.null_key_bars(store).read(), *DAILY.columns) == Counter(
        null_key_rows
    )
    assert clean_partition_file.exists()


@pytest.mark.parametrize("name", ["", "../up", "Daily", "a'b", "x" * 65])
def test_run_id_must_be_safe_in_paths_and_sql(name):
    with pytest.raises(ValueError, match="run id"):
        Run(name)
