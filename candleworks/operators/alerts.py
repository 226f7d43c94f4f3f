"""Price alerts for closes that reach the limits of their symbol's rule.

The rules table has at most one rule per symbol. It grows with the number of symbols, so it is joined without a
broadcast hint and Spark broadcasts it only while it is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from candleworks.functions.numbers import is_at_or_below
from candleworks.schemas import DATE, DOUBLE, LONG, STRING, SYMBOL, struct_of

# Status labels shown to alert recipients.
ABOVE_LIMIT = "Por encima del límite"
BELOW_LIMIT = "Por debajo del límite"

ALERT_SCHEMA = struct_of(
    event_date=DATE, exchange_symbol=STRING, close_price=DOUBLE, status=STRING
)
ALERT_COLUMNS = tuple(ALERT_SCHEMA.names)
DELIVERED_ALERT_SCHEMA = struct_of(ALERT_SCHEMA, response_id=LONG)
ALERT_MODES = ("low", "band")


def is_at_or_below_floor(price_col: str = "close_price") -> Column:
    """Return whether the price is at or below `min_price`; false if either is null or NaN."""
    return coalesce(is_at_or_below(col(price_col), col("min_price")), lit(False))


def alert_status(
    close: Column, above: str = ABOVE_LIMIT, below: str = BELOW_LIMIT
) -> Column:
    """Return the status label. Only `max_price` is checked, so swapped limits can label a low close as "above"."""
    return when(is_at_or_below(col("max_price"), close), above).otherwise(below)


def detect_price_alerts(
    bars: DataFrame,
    rules: DataFrame,
    mode: str = "low",
    above: str = ABOVE_LIMIT,
    below: str = BELOW_LIMIT,
) -> DataFrame:
    """Return the bars that trigger an alert, with their rule's columns and the `above` or `below` label as `status`.

    Mode 'low' triggers on a close at or below the floor; mode 'band' also triggers at or above the ceiling.
    """
    if mode not in ALERT_MODES:
        raise ValueError(
            f"unknown alert mode {mode!r}; choose from {', '.join(ALERT_MODES)}"
        )
    close = col("close_price")
    is_low = is_at_or_below(close, col("min_price"))
    is_high = is_at_or_below(col("max_price"), close)
    alerts = bars.join(rules, SYMBOL).filter(
        is_low if mode == "low" else is_low | is_high
    )
    return alerts.withColumn("status", alert_status(close, above, below))


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the first `detect_price_alerts` row per symbol and date, ordered by `response_id` and `bar_pos`."""
    return (
        alerts.groupBy("event_date", SYMBOL)
        .agg(expr("min(struct(response_id, bar_pos, close_price, status)) AS earliest"))
        .select(
            "event_date",
            SYMBOL,
            "earliest.close_price",
            "earliest.status",
            "earliest.response_id",
        )
    )
