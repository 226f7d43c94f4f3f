"""Builders for small test datasets. All symbols and prices are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from candleworks.schemas import DAILY, PRICE_RULE_SCHEMA, RESPONSE_SCHEMA, TRADE_SCHEMA

EARLIER = datetime(2024, 1, 5, 0, 1)
LATER = datetime(2024, 1, 6, 0, 2)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def millis(day_number: int) -> int:
    """Return the start of `day(day_number)` in epoch milliseconds, the provider's timestamp format."""
    return (day(day_number) - date(1970, 1, 1)).days * 86_400_000


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_bar(
    symbol: str | None,
    day_number: int | None,
    close: float | None,
    timestamp: datetime | None = EARLIER,
    **overrides: object,
) -> tuple:
    """Build a daily bar whose prices all default to `close`. Keyword arguments override individual columns."""
    defaults = (
        timestamp,
        symbol,
        None if day_number is None else day(day_number),
        100,
        *[close] * 5,
        10,
    )
    return tuple((dict(zip(DAILY.columns, defaults)) | overrides).values())


def bars(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, DAILY.schema, rows)


def make_history(
    symbol: str, closes: Iterable[float], first_day: int = 1
) -> list[tuple]:
    """Build one bar per closing price on consecutive days, starting at `first_day`."""
    return [
        make_bar(symbol, day_number, close)
        for day_number, close in enumerate(closes, first_day)
    ]


def make_rules(
    spark: SparkSession, **limits: tuple[float | None, float | None]
) -> DataFrame:
    return make_df(
        spark,
        PRICE_RULE_SCHEMA,
        [
            (rule_id, symbol, *bounds)
            for rule_id, (symbol, bounds) in enumerate(limits.items(), 1)
        ],
    )


def run_timestamp(run_day: int) -> datetime:
    return datetime.fromordinal(day(run_day + 1).toordinal())


def make_response(
    response_id: int,
    ticker: str,
    run_day: int,
    *closes: tuple[int | None, float],
    status: int = 200,
) -> tuple:
    """Build a response row for the run on `day(run_day)`, with one bar per (day number, close) pair."""
    results = [
        {"t": None if day_number is None else millis(day_number), "c": close}
        for day_number, close in closes
    ]
    return (
        response_id,
        ticker,
        day(run_day),
        run_timestamp(run_day),
        status,
        json.dumps({"results": results}),
        None,
    )


def make_responses_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, RESPONSE_SCHEMA, rows)


def at_minute(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 15:00 on day 8."""
    return datetime(2024, 1, 8, 15) + timedelta(minutes=minutes)


def make_trade(
    event_id: int,
    symbol: str | None,
    minute: float,
    price: float,
    qty: int = 1,
    reported: float | None = None,
) -> tuple:
    return (
        event_id,
        symbol,
        at_minute(minute),
        price,
        qty,
        at_minute(minute if reported is None else reported),
    )


def trades(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, TRADE_SCHEMA, rows)
