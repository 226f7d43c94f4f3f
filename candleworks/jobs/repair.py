"""Repair the stored history by backfilling gaps and retrying a daily run's failed requests."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from candleworks.jobs.fetching import fetch_and_load, get_request_outcomes
from candleworks.operators.coverage import (
    find_missing_weekdays,
    find_unanswered_requests,
)
from candleworks.schemas import DAILY, DATE, LONG, STRING, struct_of
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.sinks.warehouse import WarehouseTable
from candleworks.sources.fetch import Provider
from candleworks.sources.landing import read_landed
from candleworks.sources.responses import decode_responses

_REQUEST_SCHEMA = struct_of(ticker=STRING, from_date=DATE, to_date=DATE, path=STRING)
_REPAIR_PLAN_SCHEMA = struct_of(_REQUEST_SCHEMA, reason=STRING)


def repair_log(store: Store) -> RunOutput:
    """Return the log of repair requests, each with its `reason` ('gap' or 'retry'), `outcome` and bar count."""
    return store.results(
        "repair_log", struct_of(_REPAIR_PLAN_SCHEMA, outcome=STRING, n_bars=LONG)
    )


def repair_bars(
    store: Store,
    provider: Provider,
    watchlist: DataFrame,
    responses: DataFrame,
    as_of: date,
    run_date: date,
    *,
    label: str = "repair",
    warehouse: WarehouseTable | None = None,
    run_ts: datetime | None = None,
) -> Run:
    """Backfill missing weekdays up to `as_of` and retry requests with no valid response in the `run_date` run.

    The request plan is persisted first, because gaps are filled during the repair and a retry must use the same plan.
    """
    run = Run.on(run_date, label)
    plans = store.staging("repair_requests", _REPAIR_PLAN_SCHEMA)
    gaps = find_missing_weekdays(
        watchlist, (warehouse or store.bar_table()).read(), as_of
    )
    retries = (
        find_unanswered_requests(watchlist, decode_responses(responses), run_date)
        .select(_REQUEST_SCHEMA.names)
        .distinct()
    )
    plans.write(
        run,
        gaps.selectExpr(*_REQUEST_SCHEMA.names, "'gap' AS reason").union(
            retries.selectExpr("*", "'retry'")
        ),
    )

    repair_plan = plans.read_run(run)
    requests = repair_plan.drop("reason").distinct()
    fetch_and_load(
        store,
        provider,
        requests,
        run_date,
        label,
        DAILY,
        warehouse,
        run_ts,
        mostly_new=True,
    )
    outcomes = get_request_outcomes(
        read_landed(store.spark, store.landing(label), run_date), by=("path",)
    )
    repair_log(store).write(run, repair_plan.join(outcomes, "path"))
    return run
