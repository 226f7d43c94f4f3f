"""Queries that replay an input table through a streaming job and return the job's output.

A replay runs in several batches, and the job is stopped and resumed from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession

from candleworks.jobs.mail import run_message_outbox
from candleworks.operators.messages import filter_alert_rows
from candleworks.schemas import DAILY, INTRADAY
from candleworks.sinks.store import Store
from candleworks.sources.tables import read_responses, read_table
from candleworks.streaming import alerts, bar_loads, fetch_health, trade_feed
from candleworks.streaming.replay import StartJob, replay


def stream_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the daily refresh on a response stream, updating the bar table and raising alerts, and return the table."""
    store = Store(spark, output)
    rules = read_table(spark, tables, "price_rules")
    _replay_responses(
        store,
        tables,
        lambda responses: bar_loads.start_refresh(store, responses, rules),
    )
    return bar_loads.get_live_daily_table(store).read().select(DAILY.columns)


def stream_intraday_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of minute payloads, treating duplicate keys as corrections, and return the table."""
    store = Store(spark, output)
    payloads = read_table(spark, tables, "minute_payloads")
    replay(
        payloads,
        "payload_id",
        store.landing("replayed_payloads"),
        lambda stream: bar_loads.start_intraday_load(store, stream),
    )
    return bar_loads.get_live_intraday_table(store).read().select(INTRADAY.columns)


def stream_first_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Alert once per breach, on the first response that contains it, and return the outbox."""
    store = Store(spark, output)
    rules = read_table(spark, tables, "price_rules")
    _replay_responses(
        store,
        tables,
        lambda responses: alerts.start_first_alerts(store, responses, rules),
    )
    return alerts.get_first_alert_outbox(store).read().drop("run_id")


def stream_alert_messages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build one HTML alert message per run, extending it as late responses arrive, and return one row per alert."""
    store = Store(spark, output)
    rules = read_table(spark, tables, "price_rules")
    _replay_responses(
        store,
        tables,
        lambda responses: alerts.start_run_messages(store, responses, rules),
    )
    return filter_alert_rows(run_message_outbox(store).read()).select(
        "run_date", "alert_no", "subject", "html"
    )


def stream_fetch_health(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream per-run counts of successful, rate-limited, refused and invalid responses, and return the final counts."""
    store = Store(spark, output)
    _replay_responses(
        store,
        tables,
        lambda responses: fetch_health.start_fetch_health(store, responses),
    )
    return fetch_health.read_fetch_health(store)


def stream_floor_crossings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Alert on each trade at which a symbol's price falls to its floor, and return the outbox."""
    store = Store(spark, output)
    rules = read_table(spark, tables, "price_rules")
    replay(
        read_table(spark, tables, "trades"),
        "event_id",
        store.landing("replayed_trades_by_id"),
        lambda trades: alerts.start_floor_crossings(store, trades, rules),
    )
    return alerts.get_crossing_outbox(store).read().drop("run_id")


def stream_minute_bars(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return minute bars aggregated from the trade stream, excluding duplicates and trades that arrive too late."""
    store = Store(spark, output)
    _replay_reported_trades(
        store, tables, lambda trades: trade_feed.start_minute_bars(store, trades)
    )
    return trade_feed.read_live_minute_bars(store)


def stream_trading_spells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each symbol's trades and return the session table. Gaps indicate trading halts or feed outages."""
    store = Store(spark, output)
    _replay_reported_trades(
        store, tables, lambda trades: trade_feed.start_trading_sessions(store, trades)
    )
    return trade_feed.get_session_table(store).read()


def _replay_responses(store: Store, tables: str, start_job: StartJob) -> None:
    replay(
        read_responses(store.spark, tables),
        "response_id",
        store.landing("replayed_responses"),
        start_job,
    )


def _replay_reported_trades(store: Store, tables: str, start_job: StartJob) -> None:
    trades = read_table(store.spark, tables, "trades")
    replay(trades, "reported_ts", store.landing("replayed_trades_by_report"), start_job)
