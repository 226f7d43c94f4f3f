"""Fetch, store, validate and monitor market price bars. Every command that writes is safe to rerun after a failure."""

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from itertools import filterfalse
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, desc

from candleworks.functions.times import TIMESPANS, is_sub_day
from candleworks.jobs.backfill import backfill, catch_up
from candleworks.jobs.fetching import (
    fetch_daily,
    fetch_history,
    fetch_intraday,
    fetch_range,
)
from candleworks.jobs.ingest import ingest_new_files, summarize_ingest
from candleworks.jobs.load import load_into, seed_warehouse
from candleworks.jobs.mail import get_outgoing_messages
from candleworks.jobs.maintenance import compact_bars
from candleworks.jobs.mirror import mirror_warehouse
from candleworks.jobs.refresh import MAX_RETRIES, RETRY_DELAY_SECONDS
from candleworks.jobs.repair import repair_bars
from candleworks.jobs.staging import response_quarantine
from candleworks.operators.normalize import get_grain
from candleworks.plans.catalog import Query, discover_queries
from candleworks.runtime import call_with_retries
from candleworks.schemas import DAILY, INTRADAY, Grain
from candleworks.sinks.database import MAX_CONNECTIONS, Database
from candleworks.sinks.runs import DAILY_LABEL, Run
from candleworks.sinks.store import Store
from candleworks.sinks.warehouse import DIALECTS, WarehouseTable
from candleworks.sources.configs import read_config
from candleworks.sources.fetch import FetchPolicy, Provider
from candleworks.sources.http import TIMEOUT_SECONDS, HttpTransport
from candleworks.sources.landing import read_landed, stream_landed
from candleworks.sources.request_plans import END_LAG_DAYS
from candleworks.streaming.bar_loads import start_refresh

# Secrets come from the environment, because command-line arguments are visible to every user on the host.
ACCESS_KEY_VARIABLE = "CANDLEWORKS_ACCESS_KEY"
WAREHOUSE_VARIABLES = {
    "user": "CANDLEWORKS_WAREHOUSE_USER",
    "password": "CANDLEWORKS_WAREHOUSE_PASSWORD",
}

_GRAINS_BY_NAME = {grain.name: grain for grain in (DAILY, INTRADAY)}
_DATE_ARGUMENT = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FETCH_OPTIONS = {
    "--provider-url": {
        "required": True,
        "help": f"base URL; the access key is read from {ACCESS_KEY_VARIABLE}",
    },
    "--workers": {
        "type": int,
        "default": FetchPolicy.workers,
        "help": "tasks that call the provider",
    },
    "--calls-per-second": {
        "type": float,
        "help": "call budget of all workers together",
    },
    "--timeout": {
        "type": float,
        "default": TIMEOUT_SECONDS,
        "help": "seconds to wait for an answer",
    },
    "--pause": {
        "type": float,
        "default": FetchPolicy.pause_seconds,
        "help": "seconds that a worker rests after a 429",
    },
    "--request-retries": {
        "type": int,
        "default": FetchPolicy.max_retries,
        "help": "repeats of a request after a 429",
    },
    "--chunk": {
        "type": int,
        "default": FetchPolicy.requests_per_chunk,
        "help": "requests between two landings",
    },
    "--retries": {
        "type": int,
        "default": MAX_RETRIES,
        "help": "further attempts at a failed run",
    },
    "--retry-pause": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "help": "seconds between those attempts",
    },
}
_WAREHOUSE_OPTIONS = {
    "--warehouse-url": {
        "help": "use the database at this JDBC URL instead of the store's bar table"
    },
    "--warehouse-table": {
        "help": "TABLE or SCHEMA.TABLE; by default daily_bars or intraday_bars"
    },
    "--dialect": {
        "choices": DIALECTS,
        "default": "merge",
        "help": "how the database updates from another table",
    },
    "--no-index": {
        "action": "store_true",
        "help": "create a missing table without an index",
    },
    "--max-connections": {
        "type": int,
        "default": MAX_CONNECTIONS,
        "help": "tasks that connect at a time",
    },
}
_SHARED_OPTIONS = {
    "--store": {
        "required": True,
        "help": "root folder of all outputs, reachable by every executor",
    },
    "--config": {
        "required": True,
        "help": "JSON file with the stocks and their thresholds",
    },
    "--landing": {
        "help": "folder of landed responses; by default that of the store's daily runs"
    },
    "--bars": {"required": True, "help": "Parquet file or folder with the ten columns"},
    "--grain": {"choices": _GRAINS_BY_NAME, "default": DAILY.name},
    "--run-id": {
        "required": True,
        "help": "a new name for this run, or that of one to finish",
    },
    "--run-date": _DATE_ARGUMENT,
    "--first-run": _DATE_ARGUMENT,
    "--last-run": _DATE_ARGUMENT,
    "--from-date": _DATE_ARGUMENT,
    "--to-date": _DATE_ARGUMENT,
    **_FETCH_OPTIONS,
    **_WAREHOUSE_OPTIONS,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _daily(options: Namespace) -> None:
    """Fetch and load the last nine days of bars for the watchlist, and write price alerts to the outbox."""
    store = _open_store(options)
    provider = _provider(options)
    watchlist, rules = read_config(store.spark, options.config)
    kwargs = {
        "run_mode": options.mode,
        "timespan": options.timespan,
        **_get_destination_kwargs(options, DAILY),
    }
    _run_job(
        store,
        options,
        lambda: fetch_daily(
            store, provider, watchlist, rules, options.run_date, **kwargs
        ),
    )


def _intraday(options: Namespace) -> None:
    """Fetch bars shorter than a day for the eight days before the run date, and load them."""
    store = _open_store(options)
    provider = _provider(options)
    watchlist, _ = read_config(store.spark, options.config)
    kwargs = {
        "timespan": options.timespan,
        **_get_destination_kwargs(options, INTRADAY),
    }
    _run_job(
        store,
        options,
        lambda: fetch_intraday(store, provider, watchlist, options.run_date, **kwargs),
    )


def _history(options: Namespace) -> None:
    """Fetch and load daily bars for a range of past runs, requesting each symbol and date once."""
    store = _open_store(options)
    provider = _provider(options)
    run_range = (options.first_run, options.last_run)
    watchlist, _ = read_config(store.spark, options.config)
    kwargs = _get_destination_kwargs(options, DAILY)
    _run_job(
        store,
        options,
        lambda: fetch_history(store, provider, watchlist, *run_range, **kwargs),
    )


def _range(options: Namespace) -> None:
    """Fetch and load bars for any timespan and date range."""
    store = _open_store(options)
    provider = _provider(options)
    dates = (options.from_date, options.to_date)
    watchlist, _ = read_config(store.spark, options.config)
    kwargs = _get_destination_kwargs(options, get_grain(options.timespan))
    _run_job(
        store,
        options,
        lambda: fetch_range(
            store, provider, watchlist, options.timespan, *dates, **kwargs
        ),
    )


def _repair(options: Namespace) -> None:
    """Fetch and load bars for weekdays missing from the stored history and for a daily run's failed requests."""
    store = _open_store(options)
    provider = _provider(options)
    dates = (options.run_date, options.run_date)
    watchlist, _ = read_config(store.spark, options.config)
    landed = read_landed(
        store.spark, _get_landing_path(store, options), options.run_date
    )
    kwargs = _get_destination_kwargs(options, DAILY)
    _run_job(
        store,
        options,
        lambda: repair_bars(store, provider, watchlist, landed, *dates, **kwargs),
    )


def _seed(options: Namespace) -> None:
    """Seed a new bar table with historical data."""
    store = _open_store(options)
    grain = _GRAINS_BY_NAME[options.grain]
    history = store.spark.read.parquet(options.bars)
    warehouse = _get_warehouse_table(options, grain)
    seeded = (
        seed_warehouse(store, warehouse, history)
        if warehouse
        else store.bar_table(grain).seed(history)
    )
    print(
        "The history has been imported."
        if seeded
        else "The table is not new and has been left alone."
    )


def _load(options: Namespace) -> None:
    """Upsert a batch of bars into a bar table."""
    store = _open_store(options)
    grain = _GRAINS_BY_NAME[options.grain]
    load_into(
        store,
        Run(options.run_id),
        store.spark.read.parquet(options.bars),
        grain,
        _get_warehouse_table(options, grain),
    )
    _status(options)


def _backfill(options: Namespace) -> None:
    """Load the landed responses for a range of daily runs in a single merge."""
    store = _open_store(options)
    backfill(
        store,
        read_landed(store.spark, _get_landing_path(store, options)),
        options.first_run,
        options.last_run,
    )
    _status(options)


def _catch_up(options: Namespace) -> None:
    """Sequentially load the landed responses of each pending daily run in a date range."""
    store = _open_store(options)
    catch_up(
        store,
        read_landed(store.spark, _get_landing_path(store, options)),
        options.first_run,
        options.last_run,
    )
    _status(options)


def _ingest(options: Namespace) -> None:
    """Append bars from newly landed files to the archive of typed bars."""
    store = _open_store(options)
    ingest_new_files(store, _get_landing_path(store, options))
    summarize_ingest(store).orderBy(desc("run_date")).show()


def _follow(options: Namespace) -> None:
    """Stream landed responses into the live bar table and raise alerts."""
    store = _open_store(options)
    _, rules = read_config(store.spark, options.config)
    start_refresh(
        store,
        stream_landed(store.spark, _get_landing_path(store, options)),
        rules,
        options.every,
    ).awaitTermination()


def _compact(options: Namespace) -> None:
    """Deduplicate a bar table to one row per symbol and time."""
    compact_bars(
        _open_store(options), Run(options.run_id), _GRAINS_BY_NAME[options.grain]
    )


def _mirror(options: Namespace) -> None:
    """Sync the Parquet mirror of a warehouse table."""
    if not (warehouse := _get_warehouse_table(options, _GRAINS_BY_NAME[options.grain])):
        raise SystemExit("name the warehouse with --warehouse-url")
    mirror_warehouse(_open_store(options), Run(options.run_id), warehouse).filter(
        "n_added + n_removed > 0"
    ).show()


def _messages(options: Namespace) -> None:
    """List the messages that are ready to send."""
    get_outgoing_messages(_open_store(options)).orderBy(desc("message_id")).show(
        truncate=False
    )


def _status(options: Namespace) -> None:
    """Show the latest run log entries."""
    _open_store(options).run_log.read().drop("subject", "body").orderBy(
        desc("logged_at")
    ).show(truncate=60)


def _query(options: Namespace) -> None:
    """Run a built-in query against a directory of input tables."""
    query = discover_queries()[options.name]
    kwargs = dict(_parse_query_argument(query, text) for text in options.set)
    result = query(_session(), options.tables, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _queries(options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_job(store: Store, options: Namespace, job: Callable[[], Run]) -> None:
    run = call_with_retries(job, options.retries + 1, options.retry_pause)
    log_entries = (
        store.run_log.read().filter(col("run_id") == run.id).drop("subject", "body")
    )
    rejected_counts = (
        response_quarantine(store)
        .read_run(run)
        .groupBy("outcome")
        .agg(count("*").alias("n_rejected"))
    )
    log_entries.show(truncate=60)
    rejected_counts.show()
    if (
        log_entries.filter("n_updated + n_inserted > 0").isEmpty()
        and not rejected_counts.isEmpty()
    ):
        raise SystemExit(
            "requests failed and no bar was loaded; once the cause is gone, run again with a new --label"
        )


def _parse_query_argument(query: Query, text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    params = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in params:
        raise SystemExit(
            f"{query.__name__} has no argument {name!r}; it has: {', '.join(params) or 'none'}"
        )
    return name, {date: date.fromisoformat, int: int}.get(params[name].annotation, str)(
        value
    )


def _session() -> SparkSession:
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("candleworks").getOrCreate()
    )


def _open_store(options: Namespace) -> Store:
    return Store(_session(), options.store)


def _get_landing_path(store: Store, options: Namespace) -> str:
    return options.landing or store.landing(DAILY_LABEL)


def _provider(options: Namespace) -> Provider:
    if ACCESS_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"set {ACCESS_KEY_VARIABLE} to the provider's access key")
    policy_args = (
        options.workers,
        options.calls_per_second,
        options.pause,
        options.request_retries,
        options.chunk,
    )
    policy = FetchPolicy(*policy_args)
    return Provider(
        HttpTransport(options.provider_url, options.timeout),
        os.environ[ACCESS_KEY_VARIABLE],
        policy,
    )


def _get_destination_kwargs(options: Namespace, grain: Grain) -> dict[str, Any]:
    return {"label": options.label, "warehouse": _get_warehouse_table(options, grain)}


def _get_warehouse_table(options: Namespace, grain: Grain) -> WarehouseTable | None:
    if not options.warehouse_url:
        return None
    credentials = {
        key: os.environ[env_var]
        for key, env_var in WAREHOUSE_VARIABLES.items()
        if env_var in os.environ
    }
    database = Database(
        _session(), options.warehouse_url, credentials, options.max_connections
    )
    table_name = options.warehouse_table or f"{grain.name}_bars"
    return WarehouseTable(
        database,
        table_name,
        grain,
        indexed=not options.no_index,
        dialect=options.dialect,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="candleworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return subparser

    run_flags = ("--first-run", "--last-run")
    fetch_flags = ("--store", "--config", *_FETCH_OPTIONS, *_WAREHOUSE_OPTIONS)
    daily = add_command("daily", _daily, "--run-date", *fetch_flags)
    daily.add_argument(
        "--mode",
        choices=END_LAG_DAYS,
        default="scheduled",
        help="'manual' leaves out the run date",
    )
    daily.add_argument(
        "--timespan", choices=list(filterfalse(is_sub_day, TIMESPANS)), default="day"
    )
    intraday = add_command("intraday", _intraday, "--run-date", *fetch_flags)
    intraday.add_argument(
        "--timespan", choices=list(filter(is_sub_day, TIMESPANS)), default="minute"
    )
    history = add_command("history", _history, *run_flags, *fetch_flags)
    date_range = add_command("range", _range, "--from-date", "--to-date", *fetch_flags)
    date_range.add_argument("--timespan", choices=TIMESPANS, required=True)
    repair = add_command("repair", _repair, "--run-date", "--landing", *fetch_flags)
    parsers = {
        DAILY_LABEL: daily,
        "intraday": intraday,
        "history": history,
        "range": date_range,
        "repair": repair,
    }
    for label, fetch_parser in parsers.items():
        fetch_parser.add_argument(
            "--label",
            default=label,
            help="names the run; a new label fetches the same dates anew",
        )

    add_command("seed", _seed, "--store", "--bars", "--grain", *_WAREHOUSE_OPTIONS)
    add_command(
        "load", _load, "--store", "--bars", "--grain", "--run-id", *_WAREHOUSE_OPTIONS
    )
    add_command("backfill", _backfill, "--store", "--landing", *run_flags)
    add_command("catch-up", _catch_up, "--store", "--landing", *run_flags)
    add_command("ingest", _ingest, "--store", "--landing")
    follow = add_command("follow", _follow, "--store", "--config", "--landing")
    follow.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop when caught up",
    )
    add_command("compact", _compact, "--store", "--grain", "--run-id")
    add_command(
        "mirror", _mirror, "--store", "--grain", "--run-id", *_WAREHOUSE_OPTIONS
    )
    add_command("messages", _messages, "--store")
    add_command("status", _status, "--store")

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as run_date=2024-01-19",
    )
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    add_command("queries", _queries)
    return parser
