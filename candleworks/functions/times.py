"""Date and time arithmetic on timezone-naive UTC values.

Spark's `date_trunc`, `timestamp_millis` and `timestampdiff` depend on the session time zone. These expressions use
intervals instead, so their results are the same in every session, including across daylight-saving transitions.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_add,
    datediff,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    struct,
    trunc,
    weekday,
    when,
)

CLOCK_TIMESPANS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}
CALENDAR_TIMESPANS = ("week", "month", "quarter", "year")
TIMESPANS = (*CLOCK_TIMESPANS, *CALENDAR_TIMESPANS)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FIRST_MONDAY = "0001-01-01"
# Bounds of the SQL date range (years 1 to 9999) in epoch milliseconds.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def validate_timespan(timespan: str) -> None:
    """Raise `ValueError` if the timespan is unknown."""
    if timespan not in TIMESPANS:
        raise ValueError(
            f"unknown timespan {timespan!r}; choose from {', '.join(TIMESPANS)}"
        )


def is_sub_day(timespan: str) -> bool:
    """Check whether the timespan is shorter than a day."""
    validate_timespan(timespan)
    return TIMESPANS.index(timespan) < TIMESPANS.index("day")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp; null outside the years 1 to 9999."""
    valid_millis = when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis)
    return expr(_EPOCH) + expr("INTERVAL '0.001' SECOND") * valid_millis


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return micros_between(expr(_EPOCH), timestamp)


def in_date_range(timestamp: Column, first_date: date, last_date: date) -> Column:
    """Check whether a timestamp falls within the inclusive date range. Supports predicate pushdown."""
    start, end = (
        lit(day).cast("timestamp_ntz") for day in (first_date, last_date + timedelta(1))
    )
    return (timestamp >= start) & (timestamp < end)


def slot_start(timestamp: Column, width: timedelta) -> Column:
    """Floor a timestamp to the start of its fixed-width bucket. Widths that divide a day are aligned to midnight."""
    origin = lit(_FIRST_MONDAY).cast("timestamp_ntz")
    step = lit(width)
    return origin + step * call_function("div", timestamp - origin, step)


def period_start(timestamp: Column, timespan: str) -> Column:
    """Truncate to the period start: a timestamp for intraday timespans, otherwise a date. Weeks start on Monday."""
    if is_sub_day(timespan):
        return slot_start(timestamp, CLOCK_TIMESPANS[timespan])
    day = timestamp.cast("date")
    return day if timespan == "day" else trunc(day, timespan)


def explode_periods(
    timestamp: Column, timespans: Sequence[str], output_col: str
) -> Column:
    """Generate one row per timespan, with a `timespan` column and the period start in `output_col`."""
    dtype = "timestamp_ntz" if any(map(is_sub_day, timespans)) else "date"
    periods = (
        struct(
            lit(timespan).alias("timespan"),
            period_start(timestamp, timespan).cast(dtype).alias(output_col),
        )
        for timespan in timespans
    )
    return inline(array(*periods))


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5


def to_weekday_index(day: Column) -> Column:
    """Convert a date to a sequential index of weekdays (Monday to Friday). Weekend dates map to the next Monday."""
    days = datediff(day, lit(_FIRST_MONDAY).cast("date"))
    return (floor(days / 7) * 5 + least(weekday(day), lit(5))).cast("int")


def from_weekday_index(index: Column) -> Column:
    """Convert an index from `to_weekday_index` back to its Monday-to-Friday date."""
    days = floor(index / 5) * 7 + pmod(index, lit(5))
    return date_add(lit(_FIRST_MONDAY).cast("date"), days.cast("int"))
