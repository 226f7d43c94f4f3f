"""Jobs that fetch responses from the provider, write them to the landing directory in chunks and then load them.

A run is identified by its `label` and dates. Rerunning it resumes the remaining work and skips requests whose responses
have landed; use a new label to refetch the same dates. A table does not record the timespan of its bars, so use only
one timespan per table.
"""

import math
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from candleworks.functions.times import is_sub_day
from candleworks.jobs.load import load_into
from candleworks.jobs.refresh import refresh
from candleworks.jobs.staging import stage_responses
from candleworks.operators.normalize import get_grain
from candleworks.operators.numbering import ROW_BITS
from candleworks.runtime import cached
from candleworks.schemas import DAILY, Grain
from candleworks.sinks.files import Folder
from candleworks.sinks.runs import DAILY_LABEL, Run
from candleworks.sinks.store import Store
from candleworks.sinks.warehouse import WarehouseTable
from candleworks.sources.fetch import Provider, fetch
from candleworks.sources.landing import (
    LANDED_RESPONSE_SCHEMA,
    create_landing_writer,
    read_landed,
)
from candleworks.sources.request_plans import (
    get_lookback_range,
    plan_backfill,
    plan_range,
    plan_requests,
)
from candleworks.sources.responses import decode_responses

# Response ID layout, from high to low bits: the run's epoch day, the chunk index and the offset within the chunk.
_DAY_SHIFT, _CHUNK_SHIFT = 44, 26


def fetch_run(
    requests: DataFrame,
    provider: Provider,
    landing_path: str,
    run_date: date,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Send a run's pending requests and return all of its landed responses.

    Failed responses are landed too. `run_ts` is the run's timezone-naive UTC timestamp and defaults to the time of the
    first attempt. A chunk's files are published only once fully written, and contain all pages of a request.
    """
    spark = requests.sparkSession
    folder = Folder(requests.sparkSession, landing_path)
    partition = f"run_date={run_date}"
    base_id = (run_date - date(1970, 1, 1)).days << _DAY_SHIFT
    if folder.has(partition):
        landed = read_landed(spark, landing_path, run_date)
        requests = requests.join(
            landed,
            [c for c in ("list_pos", "path") if c in requests.columns],
            "left_anti",
        )
        max_id, existing_ts = landed.agg(F.max("response_id"), F.max("run_ts")).first()
        if max_id is not None:
            base_id = (max_id >> _CHUNK_SHIFT) + 1 << _CHUNK_SHIFT
            run_ts = existing_ts
    folder.make(partition)

    run_ts_col = lit(
        (run_ts or datetime.now(UTC).replace(tzinfo=None)).isoformat()
    ).cast("timestamp_ntz")
    row_offset = (
        monotonically_increasing_id() % 2**ROW_BITS * provider.policy.workers
        + spark_partition_id()
    )
    with cached(requests, fill=False):
        n_chunks = math.ceil(requests.count() / provider.policy.requests_per_chunk)
        for chunk_no in range(n_chunks):
            chunked_requests = requests.withColumn(
                "chunk_no", pmod(xxhash64("path"), lit(n_chunks))
            )
            responses = fetch(
                chunked_requests.filter(col("chunk_no") == chunk_no), provider
            ).withColumns(
                {
                    "response_id": row_offset + base_id + (chunk_no << _CHUNK_SHIFT),
                    "run_ts": run_ts_col,
                }
            )
            columns = [
                c
                for c in LANDED_RESPONSE_SCHEMA.names
                if c in responses.columns and c != "run_date"
            ]
            temp_dir = folder.new_working_folder("_chunks")
            create_landing_writer(responses.select(columns)).save(
                folder.path_of(temp_dir)
            )
            folder.publish_files(temp_dir, partition)
            folder.discard(temp_dir)
    return read_landed(spark, landing_path, run_date)


def get_request_outcomes(
    responses: DataFrame, by: tuple[str, ...] = ("list_pos", "ticker")
) -> DataFrame:
    """Return each `fetch_run` request's outcome, taken from its last page so a partial response is never 'ok'."""
    last_page_cols = (
        max_by(name, "page_no").alias(name) for name in ("http_status", "outcome")
    )
    return (
        decode_responses(responses)
        .groupBy(*by)
        .agg(*last_page_cols, F.sum(array_size("bars")).alias("n_bars"))
    )


def fetch_daily(
    store: Store,
    provider: Provider,
    watchlist: DataFrame,
    rules: DataFrame,
    run_date: date,
    *,
    run_mode: str = "scheduled",
    timespan: str = "day",
    label: str = DAILY_LABEL,
    warehouse: WarehouseTable | None = None,
) -> Run:
    """Fetch bars for a run's lookback window, upsert them by symbol and date, and raise alerts."""
    if is_sub_day(timespan):
        raise ValueError(
            f"bars of timespan {timespan!r} would collide on their date; use an intraday run"
        )
    run = Run.on(run_date, label)
    requests = plan_requests(watchlist, run_date, run_mode, timespan)
    with store.run_log.failures_of(run, "fetch"):
        landed = fetch_run(requests, provider, store.landing(label), run_date)
    refresh(store, run, landed, rules, warehouse)
    return run


def fetch_intraday(
    store: Store,
    provider: Provider,
    watchlist: DataFrame,
    run_date: date,
    *,
    timespan: str = "minute",
    label: str = "intraday",
    warehouse: WarehouseTable | None = None,
) -> Run:
    """Fetch intraday bars for the days before `run_date` and upsert them by symbol and timestamp."""
    if not is_sub_day(timespan):
        raise ValueError(
            f"an intraday run needs a timespan shorter than a day, not {timespan!r}"
        )
    requests = plan_range(watchlist, *get_lookback_range(run_date, "manual"), timespan)
    return fetch_and_load(
        store, provider, requests, run_date, label, get_grain(timespan), warehouse
    )


def fetch_history(
    store: Store,
    provider: Provider,
    watchlist: DataFrame,
    first_run: date,
    last_run: date,
    *,
    label: str = "history",
    warehouse: WarehouseTable | None = None,
) -> Run:
    """Fetch and load the bars covered by a range of daily runs, requesting each symbol and date only once."""
    requests = plan_backfill(watchlist, first_run, last_run)
    return fetch_and_load(
        store, provider, requests, last_run, f"{label}-{first_run}", DAILY, warehouse
    )


def fetch_range(
    store: Store,
    provider: Provider,
    watchlist: DataFrame,
    timespan: str,
    first_date: date,
    last_date: date,
    *,
    label: str = "range",
    warehouse: WarehouseTable | None = None,
    run_ts: datetime | None = None,
) -> Run:
    """Fetch bars of any timespan for an inclusive date range and upsert them into the table for their grain."""
    requests = plan_range(watchlist, first_date, last_date, timespan)
    run_label = f"{label}-{timespan}-{first_date}"
    return fetch_and_load(
        store,
        provider,
        requests,
        last_date,
        run_label,
        get_grain(timespan),
        warehouse,
        run_ts,
    )


def fetch_and_load(
    store: Store,
    provider: Provider,
    requests: DataFrame,
    run_date: date,
    label: str,
    grain: Grain = DAILY,
    warehouse: WarehouseTable | None = None,
    run_ts: datetime | None = None,
    mostly_new: bool = False,
) -> Run:
    """Send the given requests and upsert the returned bars, dropping exact duplicates."""
    run = Run.on(run_date, label)
    with store.run_log.failures_of(run, "fetch"):
        landed = fetch_run(requests, provider, store.landing(label), run_date, run_ts)
    batch = stage_responses(store, run, landed, grain).select(grain.columns).distinct()
    load_into(store, run, batch, grain, warehouse, mostly_new)
    return run
