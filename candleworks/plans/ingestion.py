"""Queries that plan API requests and decode the provider's responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candleworks.jobs.ingest import (
    classify_responses,
    ingest_new_files,
    summarize_ingest,
)
from candleworks.operators.coverage import (
    find_missing_weekdays,
    find_unanswered_requests,
)
from candleworks.operators.normalize import normalize
from candleworks.plans.dates import (
    FIRST_DELIVERY_END,
    FIRST_RUN,
    LAST_LOADED_RUN,
    LATEST_RUN,
)
from candleworks.plans.outputs import store_and_run
from candleworks.schemas import INTRADAY
from candleworks.sinks.files import Folder
from candleworks.sinks.store import Store
from candleworks.sources.landing import land_responses, read_landed
from candleworks.sources.request_plans import plan_backfill, plan_requests
from candleworks.sources.responses import decode_responses
from candleworks.sources.tables import read_responses, read_table


def request_plan(
    spark: SparkSession, tables: str, run_date: date = LATEST_RUN, timespan: str = "day"
) -> DataFrame:
    """Return the requests that a scheduled run and a manual run would send for the watchlist."""
    watchlist = read_table(spark, tables, "watchlist")
    scheduled, manual = (
        plan_requests(watchlist, run_date, mode, timespan)
        for mode in ("scheduled", "manual")
    )
    return scheduled.unionByName(manual)


def backfill_request_plan(
    spark: SparkSession,
    tables: str,
    first_run: date = FIRST_RUN,
    last_run: date = LATEST_RUN,
) -> DataFrame:
    """Return non-overlapping requests that cover the same data as a range of daily runs."""
    return plan_backfill(read_table(spark, tables, "watchlist"), first_run, last_run)


def gap_refetch_plan(
    spark: SparkSession, tables: str, as_of: date = LAST_LOADED_RUN
) -> DataFrame:
    """Return requests for the weekdays missing from each watchlist symbol's history."""
    return find_missing_weekdays(
        read_table(spark, tables, "watchlist"),
        read_table(spark, tables, "daily_bars"),
        as_of,
    )


def retry_request_plan(
    spark: SparkSession, tables: str, run_date: date = LATEST_RUN
) -> DataFrame:
    """Return the requests a run skipped after a failure. Retrying them avoids delaying alerts until the next run."""
    decoded = decode_responses(read_responses(spark, tables))
    return find_unanswered_requests(
        read_table(spark, tables, "watchlist"), decoded, run_date
    )


def response_outcomes(
    spark: SparkSession,
    tables: str,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return each response's outcome and bar count. Rejected responses are quarantined."""
    return classify_responses(
        *store_and_run(spark, output, run_id), read_responses(spark, tables)
    )


def normalize_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten successful responses into one typed row per bar."""
    return normalize(decode_responses(read_responses(spark, tables)))


def normalize_intraday(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten minute payloads into one typed row per bar."""
    return normalize(read_table(spark, tables, "minute_payloads"), INTRADAY)


def ingest_landed_files(
    spark: SparkSession,
    tables: str,
    first_call_until: date = FIRST_DELIVERY_END,
    output: str | None = None,
) -> DataFrame:
    """Land the response archive as files in two batches, ingest after each, and return a per-run ingestion summary."""
    store = Store(spark, output)
    landing_path = store.landing("archive")
    run_date = col("run_date")
    responses = read_table(spark, tables, "bar_responses")
    if Folder(spark, landing_path).exists():
        responses = responses.join(
            read_landed(spark, landing_path), "response_id", "left_anti"
        )
    for batch_filter in (run_date <= first_call_until, run_date > first_call_until):
        land_responses(responses.filter(batch_filter), landing_path)
        ingest_new_files(store, landing_path)
    return summarize_ingest(store)
