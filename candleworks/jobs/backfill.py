"""Backfill jobs for past daily runs. The prices are historical, so these jobs raise no alerts."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candleworks.jobs.load import load_batch
from candleworks.jobs.staging import filter_run_responses, stage_responses
from candleworks.operators.merge import upsert_runs
from candleworks.runtime import run_concurrently
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store


def backfill(
    store: Store, responses: DataFrame, first_run: date, last_run: date
) -> None:
    """Load a range of runs with one merge and one run log entry, producing the same bar table as sequential loads.

    Runs overlap by eight days, so this writes each date once instead of nine times. Conflicting rows within a run
    are skipped as in any load, but remain in the staged batch rather than being quarantined.
    """
    _validate_run_range(first_run, last_run)
    run = Run.on(last_run, f"backfill-{first_run}")
    batches = stage_responses(
        store, run, responses.filter(col("run_date").between(first_run, last_run))
    )

    def upsert_batches() -> Counter[str]:
        table = store.bar_table()
        return table.rewrite(
            run.id,
            table.dates_of(batches),
            lambda existing: upsert_runs(existing, batches),
        )

    store.run_log.load_once(run, upsert_batches)


def catch_up(
    store: Store,
    responses: DataFrame,
    first_run: date,
    last_run: date,
    max_runs: int | None = None,
) -> list[date]:
    """Load the runs not yet marked complete in the run log, in date order, and return their dates.

    Each run gets its own log entry, so the job can resume after an interruption or after reaching `max_runs`.
    A run without responses is also marked complete, so only pass dates whose responses have landed.
    """
    _validate_run_range(first_run, last_run)
    runs = (
        Run.on(first_run + timedelta(offset))
        for offset in range((last_run - first_run).days + 1)
    )
    pending_runs = list(
        islice((run for run in runs if not store.run_log.is_loaded(run)), max_runs)
    )

    def stage_run(run: Run) -> DataFrame:
        return stage_responses(
            store, run, filter_run_responses(responses, run.run_date)
        )

    def load_run(run: Run) -> None:
        load_batch(store, run, stage_run(run))

    # Loads must be sequential, but the next run can be staged concurrently.
    for run, next_run in pairwise(pending_runs):
        run_concurrently(
            store.spark, partial(load_run, run), partial(stage_run, next_run)
        )
    if pending_runs:
        load_run(pending_runs[-1])
    return [run.run_date for run in pending_runs]


def _validate_run_range(first_run: date, last_run: date) -> None:
    if first_run > last_run:
        raise ValueError(f"the first run, {first_run}, is after the last, {last_run}")
