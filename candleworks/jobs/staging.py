"""Decode raw responses once into a staged batch that all downstream steps and retries read."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from candleworks.operators.joins import join_summary
from candleworks.operators.normalize import RESPONSE_ORDER, normalize
from candleworks.runtime import cached, run_concurrently
from candleworks.schemas import DAILY, DATE, INT, LONG, Grain, struct_of
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.sources.request_plans import get_watched_tickers
from candleworks.sources.responses import (
    REJECTED_RESPONSE_SCHEMA,
    decode_responses,
    filter_rejected_responses,
    clear_decoded_bodies,
)


def get_staging_schema(grain: Grain = DAILY) -> StructType:
    """Return the ten-column bar schema followed by lineage columns for the run, response and position."""
    return struct_of(grain.schema, run_date=DATE, response_id=LONG, bar_pos=INT)


def response_quarantine(store: Store) -> RunOutput:
    """Return the quarantine table of rejected responses, with their outcome and error message."""
    return store.quarantine("responses", REJECTED_RESPONSE_SCHEMA)


def staged_batches(store: Store, grain: Grain = DAILY) -> RunOutput:
    """Return the staging table that holds each run's bars as received."""
    return store.staging(f"{grain.name}_bars", get_staging_schema(grain))


def filter_run_responses(
    responses: DataFrame, run_date: date, watchlist: DataFrame | None = None
) -> DataFrame:
    """Filter responses to a single run and, if `watchlist` is given, to its tickers."""
    run_responses = responses.filter(col("run_date") == run_date)
    if watchlist is None:
        return run_responses
    # Bodies are large and can be skewed by ticker, so only response IDs go through the ticker join.
    unwatched_ids = join_summary(
        run_responses, get_watched_tickers(watchlist), ["ticker"], "left_anti"
    ).select("response_id")
    return run_responses.join(unwatched_ids, "response_id", "left_anti")


def stage_responses(
    store: Store, run: Run, responses: DataFrame, grain: Grain = DAILY
) -> DataFrame:
    """Idempotently stage bars from valid responses, quarantine the rest, and return the staged batch."""
    staging = staged_batches(store, grain)
    quarantine = response_quarantine(store)
    if not (staging.has(run) and quarantine.has(run)):
        with (
            store.run_log.failures_of(run, "stage"),
            cached(clear_decoded_bodies(decode_responses(responses))) as decoded,
        ):
            run_concurrently(
                store.spark,
                lambda: staging.write(
                    run, normalize(decoded, grain, keep=RESPONSE_ORDER)
                ),
                lambda: quarantine.write(run, filter_rejected_responses(decoded)),
            )
    return staging.read_run(run)
