"""Tests for how catalog queries that write output handle invalid input, new data and failures."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candleworks.jobs.mail import get_message_bodies, get_outgoing_messages
from candleworks.plans import alerts, ingestion, loads
from candleworks.schemas import INTRADAY, SchemaMismatchError
from candleworks.sinks.dated_table import NULL_PARTITION, DatePartitionedTable
from tests.building import LATER, make_bar, day, make_response
from tests.comparing import rows_of
from tests.odd_market import write_tables

TABLES = {
    "daily_bars": [make_bar("A", 1, 1.0)],
    "staged_bars": [make_bar("A", 1, 2.0, LATER)],
    "watchlist": [(1, "A")],
    "price_rules": [(1, "A", 5.0, 9.0)],
    "bar_responses": [make_response(1, "A", 20, (19, 4.0))],
    "watch_configs": [(7, '{"stocks": ["A"], "thresholds": {"A": {"min": 5}}}')],
}
# Deliberately corrupt the batch file's schema.
SCHEMA_CORRUPTIONS = {
    "missing": lambda batch: batch.drop_columns("close_price"),
    "renamed": lambda batch: batch.rename_columns({"close_price": "close"}),
    "retyped": lambda batch: batch.drop_columns("close_price").append_column(
        "close_price", pa.array(["2"])
    ),
}


@pytest.fixture
def tables(tmp_path) -> str:
    return write_tables(tmp_path, TABLES)


@pytest.mark.parametrize(
    "query",
    [
        loads.upsert_bar_table,
        loads.warehouse_load,
        loads.warehouse_mirror,
        alerts.alert_digest,
        ingestion.response_outcomes,
    ],
)
def test_persistent_output_requires_run_id(spark, store, tables, query):
    with pytest.raises(ValueError, match="run_id"):
        query(spark, tables, output=store.root)


def test_second_batch_is_upserted_and_adds_its_own_digest(spark, store, tmp_path):
    for run_id, close in [("first", 2.0), ("second", 3.0), ("second", 3.0)]:
        tables_dir = write_tables(
            tmp_path, TABLES | {"staged_bars": [make_bar("A", 1, close, LATER)]}
        )
        assert rows_of(
            loads.upsert_bar_table(spark, tables_dir, run_id, store.root)
        ) == {make_bar("A", 1, close): 1}
        alerts.alert_digest(spark, tables_dir, run_id, store.root)
    digests = rows_of(get_outgoing_messages(store).filter("n_alerts > 0"), "message_id")
    assert digests == {("first/digest/7",): 1, ("second/digest/7",): 1}
    assert (
        "3.0000"
        in get_message_bodies(store)
        .filter("message_id = 'second/digest/7'")
        .first()
        .html
    )


def test_daily_refresh_alerts_logs_and_raises_when_table_setup_fails(
    spark, store, tables
):
    store.table("daily_bars", INTRADAY.schema, INTRADAY.time_column)
    with pytest.raises(SchemaMismatchError):
        loads.daily_refresh(spark, tables, output=store.root)
    assert rows_of(store.run_log.read(), "step", "status") == {
        ("set-up", "unexpected_error"): 1
    }
    assert rows_of(get_outgoing_messages(store), "n_alerts") == Counter([(1,), (0,)])


def test_late_arriving_response_for_existing_partition_is_ingested_once(
    spark, store, tables, tmp_path
):
    ingestion.ingest_landed_files(spark, tables, output=store.root)
    write_tables(
        tmp_path,
        {
            "bar_responses": [
                *TABLES["bar_responses"],
                make_response(2, "B", 20, (18, 1.0), (19, 1.0)),
            ]
        },
    )
    for _ in range(2):
        summary_df = ingestion.ingest_landed_files(spark, tables, output=store.root)
        assert rows_of(summary_df, "run_date", "n_responses", "n_bars") == {
            (day(20), 2, 3): 1
        }


def test_refresh_with_long_histories_overwrites_only_changed_partitions(
    spark, store, sample_tables
):
    table = loads.import_history(store, sample_tables).bar_table()
    rows_before = rows_of(table.read())
    files_before = list(Path(table.folder.path).glob("event_date=*/*.parquet"))
    rows_after = rows_of(loads.daily_refresh(spark, sample_tables, day(2), store.root))

    row_reprs_after = set(map(repr, rows_after))
    changed_partitions = {
        f"event_date={row[2] or NULL_PARTITION}"
        for row in rows_before
        if repr(row) not in row_reprs_after
    }
    assert {
        file.parent.name for file in files_before if not file.exists()
    } == changed_partitions
    assert store.run_log.read().first().n_updated > 5 * len(changed_partitions)


def test_new_partitions_are_written_once_without_copying_from_staging(
    spark, tables, monkeypatch
):
    overwritten_dates = []
    monkeypatch.setattr(
        DatePartitionedTable,
        "overwrite_dates",
        lambda table, rows, dates: overwritten_dates.extend(dates),
    )
    assert (
        loads.catchup_backfill(spark, tables).count() == 1 and overwritten_dates == []
    )
