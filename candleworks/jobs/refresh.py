"""Daily refresh job: stage the responses, then load bars and raise alerts concurrently."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from candleworks.jobs.load import load_into
from candleworks.jobs.mail import enqueue_alerts
from candleworks.jobs.staging import stage_responses, staged_batches
from candleworks.operators.alerts import detect_price_alerts
from candleworks.runtime import call_with_retries, meanwhile, run_concurrently
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sinks.warehouse import WarehouseTable

MAX_RETRIES = 5
RETRY_DELAY_SECONDS = 5 * 60


def refresh(
    store: Store,
    run: Run,
    responses: DataFrame,
    rules: DataFrame,
    warehouse: WarehouseTable | None = None,
    set_up: Callable[[], object] = lambda: None,
) -> None:
    """Process a run's raw responses into merged bars, an alert message and a load status.

    Bars are written to `warehouse` if given, otherwise to the store's bar table. `set_up` prepares the target table
    while the responses are staged. It runs as part of the load, so its failure is logged and does not block alerts.
    """

    def load() -> None:
        with store.run_log.failures_of(run, "set-up"):
            set_up()
        load_into(store, run, staging_future.result(), warehouse=warehouse)

    with meanwhile(
        store.spark, lambda: stage_responses(store, run, responses)
    ) as staging_future:
        run_concurrently(
            store.spark,
            load,
            lambda: raise_alerts(store, run, staging_future.result(), rules),
        )


def finish_refresh(
    store: Store, run: Run, rules: DataFrame, warehouse: WarehouseTable | None = None
) -> None:
    """Complete the remaining steps of a staged run. The load and alerts run concurrently and fail independently."""
    batch = staged_batches(store).read_run(run)
    run_concurrently(
        store.spark,
        lambda: load_into(store, run, batch, warehouse=warehouse),
        lambda: raise_alerts(store, run, batch, rules),
    )


def retry_refresh(
    store: Store,
    run: Run,
    rules: DataFrame,
    warehouse: WarehouseTable | None = None,
    retries: int = MAX_RETRIES,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Retry a failed run from its stored data up to `retries` times, raising the last error if all attempts fail."""
    call_with_retries(
        lambda: finish_refresh(store, run, rules, warehouse), retries, pause_seconds
    )


def raise_alerts(store: Store, run: Run, batch: DataFrame, rules: DataFrame) -> None:
    """Idempotently add a staged batch's price floor alerts to the outbox, in rule order, then provider order."""
    with store.run_log.failures_of(run, "alerts"):
        enqueue_alerts(store, run, detect_price_alerts(batch, rules))
