"""Streaming upserts into the bar tables from API responses and intraday payloads.

A duplicate key is a correction and is accepted however late it arrives, so there is no watermark: the target table
holds the state. In addition to the ten bar columns, it stores ordering columns that identify each row's source
delivery, so stale data cannot overwrite newer data.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candleworks.functions.logic import filled
from candleworks.jobs.mail import enqueue_alerts
from candleworks.jobs.maintenance import null_key_bars
from candleworks.jobs.staging import get_staging_schema, response_quarantine
from candleworks.operators.alerts import detect_price_alerts
from candleworks.operators.merge import upsert_latest
from candleworks.operators.normalize import PAYLOAD_ORDER, RESPONSE_ORDER, normalize
from candleworks.runtime import run_concurrently
from candleworks.schemas import DAILY, INT, INTRADAY, LONG, TIME, Grain, struct_of
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sources.responses import (
    decode_responses,
    filter_rejected_responses,
    clear_decoded_bodies,
)
from candleworks.streaming.batches import on_cached_batch, start_foreach_batch


def get_live_daily_table(store: Store) -> DatePartitionedTable:
    """Return the daily bar table maintained by `start_refresh`."""
    return store.table("live_daily_bars", get_staging_schema(), DAILY.time_column)


def get_live_intraday_table(store: Store) -> DatePartitionedTable:
    """Return the intraday bar table maintained by `start_intraday_load`."""
    schema = struct_of(INTRADAY.schema, run_ts=TIME, payload_id=LONG, bar_pos=INT)
    return store.table("live_intraday_bars", schema, INTRADAY.time_column)


def start_refresh(
    store: Store, responses: DataFrame, rules: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert daily bars from a response stream, with one run log entry and one alert message per micro-batch."""

    @on_cached_batch
    def process_batch(decoded: DataFrame, run: Run) -> None:
        bars = normalize(decoded, keep=RESPONSE_ORDER)
        run_concurrently(
            store.spark,
            lambda: _merge_batch(
                store, run, bars, get_live_daily_table(store), DAILY, RESPONSE_ORDER
            ),
            lambda: enqueue_alerts(
                store, run, detect_price_alerts(bars.filter(filled(*DAILY.key)), rules)
            ),
            lambda: null_key_bars(store).write(run, bars.filter(~filled(*DAILY.key))),
            lambda: response_quarantine(store).write(
                run, filter_rejected_responses(decoded)
            ),
        )

    return start_foreach_batch(
        store,
        "refresh",
        clear_decoded_bodies(decode_responses(responses)),
        process_batch,
        every,
    )


def start_intraday_load(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert minute bars from a payload stream, with one run log entry per micro-batch."""

    def process_batch(batch: DataFrame, run: Run) -> None:
        bars = normalize(batch, INTRADAY, keep=PAYLOAD_ORDER)
        run_concurrently(
            store.spark,
            lambda: _merge_batch(
                store,
                run,
                bars,
                get_live_intraday_table(store),
                INTRADAY,
                PAYLOAD_ORDER,
            ),
            lambda: null_key_bars(store, INTRADAY).write(
                run, bars.filter(~filled(*INTRADAY.key))
            ),
        )

    return start_foreach_batch(store, "intraday-load", payloads, process_batch, every)


def _merge_batch(
    store: Store,
    run: Run,
    bars: DataFrame,
    table: DatePartitionedTable,
    grain: Grain,
    order: Sequence[str],
) -> None:
    valid_bars = bars.filter(filled(*grain.key))

    def upsert_bars() -> Counter[str]:
        return table.rewrite(
            run.id,
            table.dates_of(valid_bars),
            lambda existing: upsert_latest(existing, valid_bars, grain, order),
        )

    store.run_log.load_once(run, upsert_bars)
