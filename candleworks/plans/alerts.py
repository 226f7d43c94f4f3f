"""Queries for current price alerts and price rule backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candleworks.functions.times import in_date_range
from candleworks.jobs.mail import alert_outbox, digest_outbox
from candleworks.jobs.refresh import raise_alerts
from candleworks.jobs.staging import filter_run_responses, stage_responses
from candleworks.operators.alerts import ALERT_COLUMNS, detect_price_alerts
from candleworks.operators.messages import filter_alert_rows, build_config_digests
from candleworks.operators.normalize import RESPONSE_ORDER, normalize
from candleworks.operators.revisions import alert_histories
from candleworks.operators.rule_history import (
    backtest_floors,
    find_floor_episodes,
    compute_rule_hit_rates,
)
from candleworks.operators.series import build_close_series
from candleworks.operators.trades import compute_closes_from_trades
from candleworks.plans.dates import LATEST_RUN
from candleworks.plans.outputs import store_and_run
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sources.configs import parse_rules, parse_watchlists
from candleworks.sources.request_plans import get_lookback_range
from candleworks.sources.responses import decode_responses
from candleworks.sources.tables import read_configs, read_responses, read_table


def daily_alert_run(
    spark: SparkSession,
    tables: str,
    run_date: date = LATEST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run only the alert branch of the daily pipeline and return the numbered alerts from the outbox."""
    store = Store(spark, output)
    run = Run.on(run_date)
    responses = filter_run_responses(
        read_responses(spark, tables), run_date, read_table(spark, tables, "watchlist")
    )
    raise_alerts(
        store, run, stage_responses(store, run, responses), _read_rules(spark, tables)
    )
    return filter_alert_rows(alert_outbox(store).read_run(run)).select(
        "alert_no", *ALERT_COLUMNS
    )


def alerts_low(spark: SparkSession, tables: str) -> DataFrame:
    """Return alerts for stored closes at or below their symbol's floor."""
    alerts = detect_price_alerts(
        read_table(spark, tables, "daily_bars"), _read_rules(spark, tables)
    )
    return alerts.select("rule_pos", *ALERT_COLUMNS)


def alerts_band(spark: SparkSession, tables: str) -> DataFrame:
    """Return alerts for staged closes at or beyond their symbol's floor or ceiling."""
    alerts = detect_price_alerts(
        read_table(spark, tables, "staged_bars"),
        _read_rules(spark, tables),
        mode="band",
    )
    return alerts.select("rule_pos", *ALERT_COLUMNS)


def trades_to_alerts(
    spark: SparkSession, tables: str, run_date: date = LATEST_RUN
) -> DataFrame:
    """Compute closes from raw trades in the run's lookback range and return alerts for those at or below the floor."""
    recent_trades = read_table(spark, tables, "trades").filter(
        in_date_range(col("ts"), *get_lookback_range(run_date))
    )
    return detect_price_alerts(
        compute_closes_from_trades(recent_trades), _read_rules(spark, tables)
    ).select(*ALERT_COLUMNS)


def config_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Parse users' JSON configurations into an ordered table of price limits."""
    return parse_rules(read_configs(spark, tables))


def config_watchlists(spark: SparkSession, tables: str) -> DataFrame:
    """Parse users' JSON configurations into ordered watchlists."""
    return parse_watchlists(read_configs(spark, tables))


def alert_digest(
    spark: SparkSession,
    tables: str,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Check the staged batch against every user's configuration and write one HTML digest per user to the outbox."""
    store, run = store_and_run(spark, output, run_id)
    outbox = digest_outbox(store)
    outbox.write(
        run,
        build_config_digests(
            read_table(spark, tables, "staged_bars"), config_rules(spark, tables)
        ),
    )
    return outbox.read_run(run)


def config_rule_hit_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Count historical hits for each user's price limits, to identify rules that are noisy or never trigger."""
    return compute_rule_hit_rates(
        _read_close_series(spark, tables), config_rules(spark, tables)
    )


def alert_lifecycle(spark: SparkSession, tables: str) -> DataFrame:
    """Report which runs raised each alert and whether a corrected close retracted it."""
    bar_versions = normalize(
        decode_responses(read_responses(spark, tables)), keep=RESPONSE_ORDER
    )
    return alert_histories(bar_versions, _read_rules(spark, tables))


def breach_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Group consecutive floor breaches into episodes with their start, end, lowest close and recovery date."""
    return find_floor_episodes(
        _read_close_series(spark, tables), _read_rules(spark, tables)
    )


def rule_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Count downward crossings of each floor and summarize the returns over the next five trading days."""
    return backtest_floors(
        _read_close_series(spark, tables), _read_rules(spark, tables)
    )


def _read_rules(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "price_rules")


def _read_close_series(spark: SparkSession, tables: str) -> DataFrame:
    return build_close_series(read_table(spark, tables, "daily_bars"))
