"""Build DataFrames of provider requests. Requests store only the URL path, without the host or access key."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    format_string,
    least,
    lit,
    sequence,
)

from candleworks.functions.times import validate_timespan

# Each run refetches this many days before the run date to pick up late-arriving corrections.
LOOKBACK_DAYS = 8
# Days from the end of the range to the run date. Manual runs happen before the run date's data is complete.
END_LAG_DAYS = {"scheduled": 0, "manual": 1}
# The provider's aggregates endpoint: ticker, timespan, start date, end date.
PATH_FORMAT = "/v2/aggs/ticker/%s/range/1/%s/%s/%s"
# Ranges for short timespans are split to limit the impact of a failed request. Longer timespans use a single request,
# because splitting within a week or month would produce two partial bars.
DAYS_PER_REQUEST = {"second": 1, "minute": 7, "hour": 90, "day": 3650}


def get_lookback_range(
    run_date: date, run_mode: str = "scheduled", lookback_days: int = LOOKBACK_DAYS
) -> tuple[date, date]:
    """Return the inclusive start and end dates of a run's lookback window."""
    if run_mode not in END_LAG_DAYS:
        raise ValueError(
            f"unknown run mode {run_mode!r}; choose from {', '.join(END_LAG_DAYS)}"
        )
    return run_date - timedelta(lookback_days), run_date - timedelta(
        END_LAG_DAYS[run_mode]
    )


def build_request_path(timespan: str = "day") -> Column:
    """Build the `path` column from `ticker`, `from_date` and `to_date`. The ticker is not normalized or URL-encoded."""
    validate_timespan(timespan)
    date_bounds = (col(name).cast("string") for name in ("from_date", "to_date"))
    return format_string(PATH_FORMAT, "ticker", lit(timespan), *date_bounds).alias(
        "path"
    )


def get_watched_tickers(watchlist_df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers in a watchlist."""
    return watchlist_df.filter(col("ticker").isNotNull()).select("ticker").distinct()


def plan_requests(
    watchlist_df: DataFrame,
    run_date: date,
    run_mode: str = "scheduled",
    timespan: str = "day",
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one request per watchlist entry with a non-null ticker, keeping duplicates."""
    from_date, to_date = get_lookback_range(run_date, run_mode, lookback_days)
    requests_df = watchlist_df.filter(col("ticker").isNotNull()).select(
        "list_pos",
        lit(run_mode).alias("run_mode"),
        "ticker",
        lit(timespan).alias("timespan"),
        lit(from_date).alias("from_date"),
        lit(to_date).alias("to_date"),
    )
    return requests_df.select("*", build_request_path(timespan))


def plan_backfill(
    watchlist_df: DataFrame,
    first_run_date: date,
    last_run_date: date,
    timespan: str = "day",
    days_per_request: int = LOOKBACK_DAYS + 1,
) -> DataFrame:
    """Build requests for the lookback windows of all runs in the date range, covering each ticker and date once."""
    if first_run_date > last_run_date:
        raise ValueError(
            f"the first run, {first_run_date}, is after the last, {last_run_date}"
        )
    return plan_range(
        watchlist_df,
        get_lookback_range(first_run_date)[0],
        last_run_date,
        timespan,
        days_per_request,
    )


def plan_range(
    watchlist_df: DataFrame,
    start_date: date,
    end_date: date,
    timespan: str,
    days_per_request: int | None = None,
) -> DataFrame:
    """Build requests from `start_date` to `end_date` inclusive, covering each ticker and date once."""
    n_days = (end_date - start_date).days + 1
    step = (
        DAYS_PER_REQUEST.get(timespan, n_days)
        if days_per_request is None
        else days_per_request
    )
    if min(n_days, step) < 1:
        raise ValueError("a range needs at least one date, and so does each request")
    return (
        get_watched_tickers(watchlist_df)
        .withColumn(
            "range_no", explode(sequence(lit(1), lit((n_days - 1) // step + 1)))
        )
        .withColumn(
            "from_date", date_add(lit(start_date), (col("range_no") - 1) * step)
        )
        .withColumn("to_date", least(date_add("from_date", step - 1), lit(end_date)))
        .select("*", build_request_path(timespan))
    )
