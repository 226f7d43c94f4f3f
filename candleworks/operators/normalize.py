"""Flatten the provider's nested bar arrays into the ten-column bar schema."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode

from candleworks.functions.numbers import finite_or_null, round_to_bigint
from candleworks.functions.times import from_epoch_millis, is_sub_day
from candleworks.schemas import DAILY, INTRADAY, INSERT_TS, SYMBOL, Grain

# Maps provider field names to price columns.
PRICE_KEYS = {
    "vw": "volume_weighted_average_price",
    "o": "open_price",
    "c": "close_price",
    "h": "highest_price",
    "l": "lowest_price",
}
# Sort keys that order versions of the same bar, oldest first.
RESPONSE_ORDER = ("run_date", "response_id", "bar_pos")
PAYLOAD_ORDER = ("run_ts", "payload_id", "bar_pos")


def get_grain(timespan: str) -> Grain:
    """Return the grain at which bars of this timespan have unique keys."""
    return INTRADAY if is_sub_day(timespan) else DAILY


def normalize(
    payloads: DataFrame, grain: Grain = DAILY, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode `bars` into typed rows, with the requested `ticker` as the symbol and `run_ts` as the insert timestamp.

    Rows are not deduplicated. Non-finite and out-of-range values become null. `keep` lists extra columns to pass
    through and may include `bar_pos`, the bar's index in its array.
    """
    bars = payloads.select("*", posexplode("bars").alias("bar_pos", "bar")).filter(
        "bar IS NOT NULL"
    )
    return bars.select(*_build_bar_columns(grain), *keep)


def union_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name and add a `source_table` column. Missing columns are filled with nulls."""
    labelled_tables = (
        df.select(lit(name).alias("source_table"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_tables
    )


@cache
def _build_bar_columns(grain: Grain) -> list[Column]:
    return [
        col("run_ts").alias(INSERT_TS),
        col("ticker").alias(SYMBOL),
        from_epoch_millis(col("bar.t")).cast(grain.time_type).alias(grain.time_column),
        round_to_bigint(col("bar.v")).alias("trading_volume"),
        *(
            finite_or_null(col(f"bar.{key}")).alias(column)
            for key, column in PRICE_KEYS.items()
        ),
        col("bar.n").alias("number_of_transactions"),
    ]
