"""Incrementally aggregate a trade stream into minute bars and trading sessions.

There is no watermark: an out-of-order trade updates the bar or session it belongs to. Each micro-batch is
pre-aggregated before it is merged with existing results, so no single task has to process all trades of a hot symbol.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.times import period_start
from candleworks.operators.spells import (
    SESSION_GAP,
    SESSION_SCHEMA,
    merge_sessions,
    build_partial_sessions,
    find_affected_sessions,
)
from candleworks.operators.trades import (
    PARTIAL_BAR_FIELDS,
    merge_partial_bars,
    combine_bars,
    is_valid_trade,
    to_single_trade_bars,
)
from candleworks.runtime import cached, run_concurrently
from candleworks.schemas import (
    INT,
    INTRADAY,
    LONG,
    MEASURE_FIELDS,
    MEASURES,
    STRING,
    TIME,
    TRADE_SCHEMA,
    struct_of,
)
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.streaming.batches import start_foreach_batch
from candleworks.streaming.seen_keys import SeenKeys

MAX_REPORT_DELAY = timedelta(minutes=10)

_MINUTE_BAR_SCHEMA = struct_of(
    struct_of(exchange_symbol=STRING, event_datetime=TIME),
    MEASURE_FIELDS,
    PARTIAL_BAR_FIELDS,
)


def read_live_minute_bars(store: Store) -> DataFrame:
    """Read the bars written by `start_minute_bars`."""
    return _get_minute_bar_table(store).read().select(*INTRADAY.key, *MEASURES)


def get_trade_quarantine(store: Store) -> RunOutput:
    """Return the quarantine for trades excluded from the minute bars, with `reason` 'unusable' or 'too_late'."""
    return store.quarantine("trades", struct_of(TRADE_SCHEMA, reason=STRING))


def get_session_table(store: Store) -> DatePartitionedTable:
    """Return the table maintained by `start_trading_sessions`, partitioned by session end date."""
    return store.table("trading_spells", SESSION_SCHEMA, "last_ts")


def start_minute_bars(
    store: Store,
    trades: DataFrame,
    max_delay: timedelta = MAX_REPORT_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Build minute bars from all valid trades reported within `max_delay`, regardless of when they arrive."""
    table = _get_minute_bar_table(store)
    seen = _get_seen_trade_keys(store, "minute_bar_trades")
    is_too_late = col("reported_ts") - col("ts") > lit(max_delay)
    rejection_reason = when(is_valid_trade(), when(is_too_late, "too_late")).otherwise(
        "unusable"
    )

    def upsert_bars(run: Run, accepted_trades: DataFrame) -> None:
        trade_bars = to_single_trade_bars(
            accepted_trades.withColumn(
                "event_datetime", period_start(col("ts"), "minute")
            )
        )
        partial_bars = combine_bars(trade_bars, INTRADAY.key)
        table.rewrite(
            run.id,
            table.dates_of(trade_bars),
            lambda existing: merge_partial_bars(existing, partial_bars, INTRADAY.key),
        )

    def process_batch(batch: DataFrame, run: Run) -> None:
        with _deduplicate_trade_batch(seen, run, batch) as new_trades:
            flagged_trades = new_trades.withColumn("reason", rejection_reason)
            run_concurrently(
                store.spark,
                lambda: upsert_bars(run, flagged_trades.filter("reason IS NULL")),
                lambda: get_trade_quarantine(store).write(
                    run, flagged_trades.filter("reason IS NOT NULL")
                ),
            )

    return start_foreach_batch(
        store, "minute-bars", trades.select(TRADE_SCHEMA.names), process_batch, every
    )


def start_trading_sessions(
    store: Store,
    trades: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each symbol's valid trades. A late trade may extend an existing session or merge two.

    Only the date partitions of the new partial sessions and of the sessions they affect are rewritten. The longest
    session so far bounds how many days later an affected session can end, so partitions outside that range are pruned.
    """
    table = get_session_table(store)
    seen = _get_seen_trade_keys(store, "spell_trades")
    max_duration_state = RunOutput(
        store.spark, store.memory("longest_spell"), struct_of(days=INT)
    )
    margin_days = 2 * gap.days + 2

    def process_batch(batch: DataFrame, run: Run) -> None:
        table.recover()
        (max_duration_days,) = max_duration_state.read_previous(run).first() or (0,)
        with (
            cached(batch.distinct(), fill=False) as distinct_trades,
            cached(
                build_partial_sessions(seen.admit(run, distinct_trades), gap),
                fill=False,
            ) as partial_sessions,
        ):
            date_range_expr = f"explode(sequence(day - {margin_days}, day + {margin_days + max_duration_days})) AS last_ts"
            candidate_dates = table.dates_of(
                partial_sessions.selectExpr("date(last_ts) AS day")
                .distinct()
                .selectExpr(date_range_expr)
            )
            # Collecting the dates materialized the `partial_sessions` cache, so the trades are no longer needed.
            distinct_trades.unpersist()
            affected_dates = table.dates_of(
                find_affected_sessions(
                    table.read_dates(candidate_dates), partial_sessions, gap
                ).unionByName(partial_sessions)
            )
            table.rewrite(
                run.id,
                affected_dates,
                lambda existing: merge_sessions(
                    existing.unionByName(partial_sessions), gap
                ),
            )
        max_duration_expr = expr(
            f"greatest({max_duration_days}, max(datediff(last_ts, first_ts))) AS days"
        )
        max_duration_state.write(
            run, table.read_dates(affected_dates).agg(max_duration_expr)
        )

    return start_foreach_batch(
        store,
        "trading-spells",
        trades.select(TRADE_SCHEMA.names).filter(is_valid_trade()),
        process_batch,
        every,
    )


def _get_minute_bar_table(store: Store) -> DatePartitionedTable:
    return store.table("live_minute_bars", _MINUTE_BAR_SCHEMA, INTRADAY.time_column)


@contextmanager
def _deduplicate_trade_batch(
    seen: SeenKeys, run: Run, batch: DataFrame
) -> Iterator[DataFrame]:
    """Yield the distinct trades not seen in any earlier batch.

    The batch is read once, and only one copy stays cached inside the `with` block.
    """
    with cached(batch.distinct(), fill=False) as distinct_trades:
        new_trades = seen.admit(run, distinct_trades)
        if new_trades is distinct_trades:
            yield new_trades
        else:
            with cached(new_trades):
                distinct_trades.unpersist()
                yield new_trades


def _get_seen_trade_keys(store: Store, name: str) -> SeenKeys:
    """Return the deduplication state for trades.

    The key can include `reported_ts` because a redelivered row is an exact duplicate of the original.
    """
    return SeenKeys(
        store, name, struct_of(event_id=LONG, reported_ts=TIME), "reported_ts"
    )
