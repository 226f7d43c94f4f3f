"""Data coverage checks: gaps in stored history, ingestion outages, and stale symbols."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
    zip_with,
)

from candleworks.functions.times import is_weekend, from_weekday_index, to_weekday_index
from candleworks.operators.joins import join_summary
from candleworks.schemas import INSERT_TS, SYMBOL
from candleworks.sources.request_plans import (
    LOOKBACK_DAYS,
    plan_requests,
    build_request_path,
    get_watched_tickers,
)
from candleworks.sources.responses import OK, RATE_LIMITED


def find_missing_weekdays(
    watchlist: DataFrame, bars: DataFrame, as_of: date
) -> DataFrame:
    """Return one backfill request per watched symbol and range of missing weekdays.

    Each symbol is checked from its first stored date through `as_of`. Gaps are detected by comparing consecutive
    stored dates, which avoids generating a calendar per symbol.
    """
    event_date = col("event_date")
    ticker_window = Window.partitionBy("ticker").orderBy("event_date")
    stored_dates = (
        bars.filter(event_date <= as_of)
        .select(col(SYMBOL).alias("ticker"), event_date)
        .distinct()
    )
    # A weekend row can start a symbol's history, but it does not split a gap.
    boundary_dates = (
        stored_dates.join(get_watched_tickers(watchlist), "ticker", "left_semi")
        .withColumn("is_first", lag(event_date).over(ticker_window).isNull())
        .filter(col("is_first") | ~is_weekend(event_date))
    )
    next_stored_date = coalesce(
        lead(event_date).over(ticker_window), lit(as_of + timedelta(1))
    )
    gaps = boundary_dates.select(
        "ticker",
        to_weekday_index(date_add(event_date, 1)).alias("first_no"),
        (to_weekday_index(next_stored_date) - 1).alias("last_no"),
    ).filter("first_no <= last_no")
    return gaps.select(
        "ticker",
        from_weekday_index(col("first_no")).alias("from_date"),
        from_weekday_index(col("last_no")).alias("to_date"),
        expr("last_no - first_no + 1 AS n_days"),
    ).select("*", build_request_path())


def find_unanswered_requests(
    watchlist: DataFrame, decoded_responses: DataFrame, run_date: date
) -> DataFrame:
    """Return a scheduled run's requests that have no successful response, with their `last_outcome`, if any."""
    response_summary = (
        decoded_responses.filter(col("run_date") == run_date)
        .groupBy("ticker")
        .agg(
            bool_or(col("outcome") == OK).alias("good"),
            max_by("outcome", "response_id").alias("last_outcome"),
        )
    )
    requests = join_summary(
        plan_requests(watchlist, run_date), response_summary, ["ticker"], "left"
    )
    unanswered = requests.filter("good IS NOT TRUE")
    return unanswered.select(
        "list_pos", "ticker", "from_date", "to_date", "path", "last_outcome"
    )


def find_missed_runs(
    decoded_responses: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return one row per ticker and outage, defined as consecutive daily runs with no successful response.

    The next successful run backfills the lookback window; `n_dates_lost` counts the missed dates outside that window.
    """
    lower_bound = lit(first_run - timedelta(1))
    upper_bound = lit(last_run + timedelta(1))
    in_range = col("run_date").between(first_run, last_run)
    runs = decoded_responses.groupBy(
        "ticker", when(in_range, col("run_date")).alias("run")
    ).agg(
        bool_or(col("outcome") == OK).alias("good"),
        count_if(col("outcome") == RATE_LIMITED).alias("n_limited"),
    )
    # Both arrays are bounded: they hold at most one element per run date.
    runs_by_ticker = runs.groupBy("ticker").agg(
        expr("sort_array(collect_list(if(good, run, NULL))) AS good_runs"),
        expr(
            "collect_list(if(n_limited > 0, struct(run, n_limited), NULL)) AS limited_runs"
        ),
    )
    gap_ranges = zip_with(
        array_prepend("good_runs", lower_bound),
        array_append("good_runs", upper_bound),
        lambda start, end: struct(
            date_add(start, 1).alias("first_run"), date_sub(end, 1).alias("last_run")
        ),
    )
    outages = runs_by_ticker.select("*", inline(gap_ranges)).filter(
        "first_run <= last_run"
    )
    return outages.selectExpr(
        "*", "datediff(last_run, first_run) + 1 AS n_runs"
    ).select(
        "ticker",
        "first_run",
        "last_run",
        "n_runs",
        expr(
            "aggregate(limited_runs, 0L, (n, r) -> n + if(r.run BETWEEN first_run AND last_run, r.n_limited, 0))"
        ).alias("n_rate_limited"),
        greatest(col("n_runs") - LOOKBACK_DAYS, lit(0)).alias("n_dates_lost"),
        (col("last_run") == last_run).alias("ongoing"),
    )


def compute_freshness(
    watchlist: DataFrame, bars: DataFrame, rules: DataFrame, as_of: date
) -> DataFrame:
    """Return each watched ticker's freshness at `as_of`, its maximum load lag, and whether it has an alert rule."""
    ticker = col(SYMBOL).alias("ticker")
    history_stats = (
        bars.filter(col("event_date") <= as_of)
        .groupBy(ticker)
        .agg(
            count_distinct("event_date").alias("n_dates"),
            F.max("event_date").alias("last_date"),
            F.max(datediff(col(INSERT_TS).cast("date"), "event_date")).alias(
                "max_lag_days"
            ),
        )
    )
    tickers_with_rules = rules.select(ticker, lit(True).alias("has_rule")).distinct()
    state = (
        when(isnull("last_date"), "never")
        .when(col("last_date") == as_of, "current")
        .otherwise("stale")
    )
    return (
        get_watched_tickers(watchlist)
        .join(history_stats, "ticker", "left")
        .join(tickers_with_rules, "ticker", "left")
        .fillna({"n_dates": 0, "has_rule": False})
        .select(
            "ticker",
            "n_dates",
            "last_date",
            state.alias("state"),
            "max_lag_days",
            "has_rule",
        )
    )
