"""Streaming jobs that emit each alert once, as soon as the triggering event arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candleworks.jobs.mail import ALERT_ORDER, enqueue_alerts, run_message_outbox
from candleworks.operators.alerts import (
    DELIVERED_ALERT_SCHEMA,
    deduplicate_alerts,
    detect_price_alerts,
)
from candleworks.operators.crossings import (
    CROSSING_SCHEMA,
    LAST_TRADE_SCHEMA,
    update_last_trades,
    choose_block_width,
    detect_floor_crossings,
    flag_low_trades,
)
from candleworks.operators.messages import (
    render_alert_html,
    filter_alert_rows,
    build_message_rows,
)
from candleworks.operators.normalize import RESPONSE_ORDER, normalize
from candleworks.runtime import cached, run_concurrently
from candleworks.schemas import DATE, STRING, struct_of
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.sources.responses import decode_responses
from candleworks.streaming.batches import on_cached_batch, start_foreach_batch
from candleworks.streaming.seen_keys import SeenKeys


def get_first_alert_outbox(store: Store) -> RunOutput:
    """Return the outbox that `start_first_alerts` writes to."""
    return store.outbox("first_alerts", DELIVERED_ALERT_SCHEMA)


def get_crossing_outbox(store: Store) -> RunOutput:
    """Return the outbox that `start_floor_crossings` writes to."""
    return store.outbox("floor_crossings", CROSSING_SCHEMA)


def start_first_alerts(
    store: Store, responses_df: DataFrame, rules_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit alerts deduplicated by symbol and date. Responses must arrive in `response_id` order.

    Each micro-batch's new alerts are also enqueued as a single message.
    """
    outbox = get_first_alert_outbox(store)
    seen_keys = SeenKeys(
        store,
        "alerted_bars",
        struct_of(exchange_symbol=STRING, event_date=DATE),
        "event_date",
    )

    @on_cached_batch
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        outbox.write(run, seen_keys.admit(run, deduplicate_alerts(batch_df)))
        enqueue_alerts(
            store, run, outbox.read_run(run), order=["response_id", "event_date"]
        )

    bars_df = normalize(
        decode_responses(responses_df), keep=["response_id", "bar_pos"]
    ).filter("event_date IS NOT NULL")
    alerts_df = detect_price_alerts(bars_df, rules_df).select(
        *DELIVERED_ALERT_SCHEMA.names, "bar_pos"
    )
    return start_foreach_batch(store, "first-alerts", alerts_df, process_batch, every)


def start_run_messages(
    store: Store, responses_df: DataFrame, rules_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert message per run date, regardless of the order in which responses arrive.

    Late-arriving alerts are merged in rule order, so only the messages for a batch's run dates are renumbered.
    """
    outbox = run_message_outbox(store)

    @on_cached_batch
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        def merge_alerts(existing_df: DataFrame) -> DataFrame:
            return build_message_rows(
                filter_alert_rows(existing_df).select(batch_df.columns).union(batch_df),
                ALERT_ORDER,
                per=["run_date"],
            )

        outbox.rewrite(run.id, outbox.dates_of(batch_df), merge_alerts)

    bars_df = normalize(decode_responses(responses_df), keep=RESPONSE_ORDER)
    alerts_df = detect_price_alerts(bars_df, rules_df).select(
        "run_date", *ALERT_ORDER, render_alert_html()
    )
    return start_foreach_batch(store, "run-messages", alerts_df, process_batch, every)


def start_floor_crossings(
    store: Store, trades_df: DataFrame, rules_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Alert when a price falls to its floor, and not again until it recovers. Trades must arrive in `event_id` order.

    Per-key state would cause skew by routing all trades for a hot symbol through one task. Instead, each micro-batch is
    processed in parallel and persists one state row per symbol for the next batch.
    """
    state = store.results("last_trades", LAST_TRADE_SCHEMA)

    def write_crossings(batch_df: DataFrame, run: Run) -> None:
        with cached(
            flag_low_trades(batch_df, rules_df, state.read_previous(run))
        ) as flagged_df:
            get_crossing_outbox(store).write(
                run, detect_floor_crossings(flagged_df, choose_block_width(flagged_df))
            )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        run_concurrently(
            store.spark,
            lambda: write_crossings(batch_df, run),
            lambda: state.write(
                run, update_last_trades(batch_df, rules_df, state.read_previous(run))
            ),
        )

    return start_foreach_batch(
        store, "floor-crossings", trades_df, process_batch, every
    )
