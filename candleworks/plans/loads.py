"""Queries that load bars into a table or preview a load as a dry run."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from candleworks.functions.times import in_date_range
from candleworks.jobs.backfill import backfill, catch_up
from candleworks.jobs.load import (
    load_batch,
    load_payloads,
    load_warehouse,
    seed_warehouse,
)
from candleworks.jobs.mirror import mirror_warehouse
from candleworks.jobs.refresh import refresh
from candleworks.jobs.staging import filter_run_responses
from candleworks.operators import merge
from candleworks.plans.dates import FIRST_RUN, LAST_LOADED_RUN, LATEST_RUN
from candleworks.plans.outputs import store_and_run
from candleworks.runtime import checkpoint_to_shared_folder
from candleworks.schemas import ACTION, DAILY, INTRADAY, INSERT_TS, SYMBOL, Grain
from candleworks.sinks.database import Database, embedded_database
from candleworks.sinks.run_log import SUCCESS
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store
from candleworks.sinks.warehouse import WarehouseTable
from candleworks.sources.tables import (
    read_with_inferred_schema,
    read_responses,
    read_table,
)

_HISTORY_TABLES = {DAILY: "daily_bars", INTRADAY: "minute_bars"}


def import_history(store: Store, tables: str, grain: Grain = DAILY) -> Store:
    """Seed the store's bar table from the input history if the table is new, and return the store."""
    store.bar_table(grain).seed(
        read_with_inferred_schema(store.spark, tables, _HISTORY_TABLES[grain])
    )
    return store


def create_bar_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Create the bar table from the existing history and return a per-date summary.

    Reading the table runs its setup again, which is idempotent and leaves existing rows unchanged.
    """
    store = import_history(Store(spark, output), tables)
    return (
        store.bar_table()
        .read()
        .groupBy("event_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(SYMBOL).alias("n_symbols"),
            F.sum("trading_volume").alias("total_volume"),
            F.min(INSERT_TS).alias("first_stored"),
        )
    )


def daily_refresh(
    spark: SparkSession,
    tables: str,
    run_date: date = LATEST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Run the scheduled daily watchlist refresh, with alerts and load status, and return the merged bar table."""
    store = Store(spark, output)
    run = Run.on(run_date)
    responses = filter_run_responses(
        read_responses(spark, tables), run_date, read_table(spark, tables, "watchlist")
    )
    rules = read_table(spark, tables, "price_rules")
    refresh(store, run, responses, rules, set_up=lambda: import_history(store, tables))
    return store.bar_table().read()


def intraday_load(
    spark: SparkSession,
    tables: str,
    run_date: date = LATEST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Upsert the minute payloads fetched on `run_date` and return the merged minute bar table."""
    store = import_history(Store(spark, output), tables, INTRADAY)
    payloads = read_with_inferred_schema(spark, tables, "minute_payloads").filter(
        in_date_range(col("run_ts"), run_date, run_date)
    )
    load_payloads(store, Run.on(run_date, "intraday"), payloads)
    return store.bar_table(INTRADAY).read()


def upsert_bar_table(
    spark: SparkSession,
    tables: str,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the staged batch into the file-based bar table, once per `run_id`, and return the merged table."""
    store, run = store_and_run(spark, output, run_id)
    with store.run_log.failures_of(run, "set-up"):
        import_history(store, tables)
        batch = read_with_inferred_schema(spark, tables, "staged_bars")
    load_batch(store, run, batch)
    return store.bar_table().read()


def warehouse_load(
    spark: SparkSession,
    tables: str,
    database: Database | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the staged batch into a SQL database's bar table in one transaction and return the merged table.

    If `database` is omitted, an embedded database is used, which only works in local mode.
    """
    store, run = store_and_run(spark, output, run_id, lasting=database is not None)
    if database is None:
        with embedded_database(spark) as embedded_db:
            return checkpoint_to_shared_folder(
                warehouse_load(spark, tables, embedded_db, run.id, store.root)
            )
    target = WarehouseTable(database)
    seed_warehouse(
        store, target, read_with_inferred_schema(spark, tables, "daily_bars")
    )
    load_warehouse(
        store, run, read_with_inferred_schema(spark, tables, "staged_bars"), target
    )
    return target.read()


def warehouse_mirror(
    spark: SparkSession,
    tables: str,
    database: Database | None = None,
    table: str = "market.bars",
    staging_table: str = "market.bars_staging",
    dialect: str = "merge",
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Mirror a warehouse table to files before and after a load, and return the differences per date.

    The table is not indexed. If `database` is omitted, an embedded database is used, which only works in local mode.
    """
    store, run = store_and_run(spark, output, run_id, lasting=database is not None)
    if database is None:
        with embedded_database(spark) as embedded_db:
            table_args = (table, staging_table, dialect)
            return warehouse_mirror(
                spark, tables, embedded_db, *table_args, run.id, store.root
            )
    target = WarehouseTable(
        database, table, indexed=False, dialect=dialect, staging=staging_table
    )
    seed_warehouse(
        store, target, read_with_inferred_schema(spark, tables, "daily_bars")
    )
    mirror_warehouse(store, Run(f"{run.id}-before"), target)
    load_warehouse(
        store, run, read_with_inferred_schema(spark, tables, "staged_bars"), target
    )
    return mirror_warehouse(store, Run(f"{run.id}-after"), target).filter("n_rows > 0")


def catchup_backfill(
    spark: SparkSession,
    tables: str,
    first_run: date = FIRST_RUN,
    last_run: date = LATEST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Backfill the bar table from the responses of all runs in a date range and return the table."""
    store = Store(spark, output)
    backfill(store, read_responses(spark, tables), first_run, last_run)
    return store.bar_table().read()


def catchup_resume(
    spark: SparkSession,
    tables: str,
    first_run: date = LAST_LOADED_RUN + timedelta(1),
    last_run: date = LATEST_RUN,
    runs_per_start: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Load missed runs in batches, resuming from persisted state alone each time, and return the run log."""
    store = import_history(Store(spark, output), tables)
    responses = read_responses(spark, tables)
    while catch_up(store, responses, first_run, last_run, max_runs=runs_per_start):
        store = Store(spark, store.root)
    successful_runs = store.run_log.read().filter(
        (col("status") == SUCCESS) & col("run_date").between(first_run, last_run)
    )
    return successful_runs.select(
        "run_date", "status", "n_updated", "n_inserted", "n_kept"
    )


def update_matched_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run the update step of an upsert: return the stored rows with the staged corrections applied."""
    return merge.update_matched(*_read_stored_and_staged(spark, tables))


def insert_unmatched_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Dry-run the insert step of an upsert: return the staged rows whose key is not stored yet."""
    return merge.insert_unmatched(*_read_stored_and_staged(spark, tables)).drop(ACTION)


def merge_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the staged batch's duplicate keys and whether each is harmless, ambiguous or would insert duplicates."""
    return merge.find_duplicate_batch_keys(*_read_stored_and_staged(spark, tables))


def load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows per date that loading the staged batch would update, insert and keep."""
    return merge.count_merge_actions_by_date(*_read_stored_and_staged(spark, tables))


def merge_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Return the changes that loading the staged batch would make, with old and new values, excluding no-op updates."""
    return merge.build_change_feed(*_read_stored_and_staged(spark, tables))


def _read_stored_and_staged(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "daily_bars"), read_table(
        spark, tables, "staged_bars"
    )
