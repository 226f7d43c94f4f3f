"""Per-symbol indicators over closing prices: rolling bands, moving averages, trailing floors and drawdowns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    when,
)

from candleworks.operators.series import symbol_date_window, collect_sorted_entries
from candleworks.schemas import DAILY, SYMBOL

_ENTRY_TYPE = "struct<event_date: date, close_price: double>"


def compute_rolling_bands(
    series: DataFrame, window_size: int = 20, n_stddevs: float = 2.0
) -> DataFrame:
    """Classify each close as below, inside or above its rolling band.

    The band is the mean of the previous `window_size` closes, plus or minus `n_stddevs` standard deviations.
    """
    trailing_window = symbol_date_window().rowsBetween(-window_size, -1)
    close = col("close_price")
    mean = col("mean_close")
    stddev = col("sd_close")
    band = (
        when(stddev == 0, "inside")
        .when(close < mean - n_stddevs * stddev, "below")
        .when(close > mean + n_stddevs * stddev, "above")
        .otherwise("inside")
    )
    rolling_stats = {
        "entry_no": row_number().over(symbol_date_window()),
        "mean_close": avg(close).over(trailing_window),
        "sd_close": stddev_samp(close).over(trailing_window),
    }
    entries = series.withColumns(rolling_stats).filter(col("entry_no") > window_size)
    return entries.select(*DAILY.key, close, mean, stddev, band.alias("band"))


def with_emas(series: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Add an exponential moving average column `ema_<span>` for each span, seeded with the symbol's first close."""
    ema_names = [f"ema_{span}" for span in spans]
    histories = series.groupBy(SYMBOL).agg(
        collect_sorted_entries("close_price").alias("entry")
    )
    ema_columns = {
        name: _compute_ema(col("entry.close_price"), span)
        for name, span in zip(ema_names, spans)
    }
    entries = histories.withColumns(ema_columns).select(
        SYMBOL, inline(arrays_zip("entry", *ema_names))
    )
    return entries.select(SYMBOL, "entry.*", *ema_names)


def find_trailing_floor_hits(series: DataFrame, floor_ratio: float = 0.9) -> DataFrame:
    """Return closes at or below `floor_ratio` times the running peak. Each hit resets the peak to that close."""

    def make_state(peak: Column, hits: Column) -> Column:
        return struct(peak.alias("peak"), hits.alias("hits"))

    def update_state(state: Column, entry: Column) -> Column:
        peak = state["peak"]
        hits = state["hits"]
        close = entry["close_price"]
        hit = struct(entry.alias("entry"), peak.alias("peak"))
        return (
            when(
                close <= floor_ratio * peak["close_price"],
                make_state(entry, array_append(hits, hit)),
            )
            .when(close <= peak["close_price"], state)
            .otherwise(make_state(entry, hits))
        )

    initial_state = make_state(
        lit(None).cast(_ENTRY_TYPE),
        array().cast(f"array<struct<entry: {_ENTRY_TYPE}, peak: {_ENTRY_TYPE}>>"),
    )
    histories = series.groupBy(SYMBOL).agg(
        collect_sorted_entries("close_price").alias("entries")
    )
    hits = histories.select(
        SYMBOL,
        posexplode(aggregate("entries", initial_state, update_state)["hits"]).alias(
            "pos", "hit"
        ),
    )
    return hits.selectExpr(
        SYMBOL,
        "hit.entry.event_date",
        "pos + 1 AS alert_no",
        "hit.entry.close_price",
        "hit.peak.event_date AS peak_date",
        "hit.peak.close_price AS peak_close",
    )


def compute_max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown and, if it is nonzero, the peak, trough and recovery dates."""
    # The minimum of (negated value, date) selects the largest value and breaks ties by earliest date.
    peak = expr("min(struct(-close_price AS rank, event_date, close_price))").over(
        symbol_date_window()
    )
    drawdown = "1 - close_price / peak.close_price"
    trough = expr(
        f"min(struct(-({drawdown}) AS rank, event_date, {drawdown} AS depth, peak))"
    )
    is_recovered = (
        "event_date > trough.event_date AND close_price >= trough.peak.close_price"
    )
    return (
        series.withColumn("peak", peak)
        .withColumn("trough", trough.over(Window.partitionBy(SYMBOL)))
        .groupBy(SYMBOL)
        .agg(
            F.max("trough.depth").alias("max_drawdown"),
            expr(
                "min(trough.peak.event_date) FILTER (WHERE trough.depth > 0) AS peak_date"
            ),
            expr(
                "min(trough.event_date) FILTER (WHERE trough.depth > 0) AS trough_date"
            ),
            expr(
                f"min(event_date) FILTER (WHERE trough.depth > 0 AND {is_recovered}) AS recovered_on"
            ),
        )
    )


def _compute_ema(closes: Column, span: int) -> Column:
    """Compute the EMA of an array of closes.

    No window function expresses the recurrence, so it runs in NumPy, vectorizing each step across a batch of symbols.
    """

    @arrow_udf("array<double>")
    def ema_udf(close_arrays: pa.Array) -> pa.Array:
        values = np.array(close_arrays.flatten())
        lengths = np.array(close_arrays.value_lengths())
        offsets = np.append(0, lengths.cumsum())
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[:-1][lengths > step] + step
            values[indices] = values[indices - 1] + 2 / (span + 1) * (
                values[indices] - values[indices - 1]
            )
        return pa.ListArray.from_arrays(offsets, values)

    return ema_udf(closes)
