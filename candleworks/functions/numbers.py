"""Numeric expressions that treat NaN as missing. Spark itself orders NaN above every number."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, rint, when

_BIGINT_LIMIT = 2.0**63


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than 0. Supports Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def is_at_or_below(value: Column, threshold: Column) -> Column:
    """Check `value <= threshold`; never true when either side is NaN or null."""
    return (value <= threshold) & ~isnan(threshold)


def is_below(value: Column, threshold: Column) -> Column:
    """Check `value < threshold`; never true when either side is NaN or null."""
    return (value < threshold) & ~isnan(threshold)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between `low` and `high`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_to_bigint(value: Column) -> Column:
    """Round a double to bigint, half away from zero. Return null if it is not finite or would overflow."""
    # `round` goes through BigDecimal, so skip it for whole numbers, which make up nearly all inputs.
    rounded = when(value == rint(value), value).otherwise(F.round(value))
    return when(F.abs(value) < _BIGINT_LIMIT, rounded.try_cast("bigint"))


def to_exact_bigint(value: Column) -> Column:
    """Cast a double to bigint. Return null if it is not a whole number or would overflow."""
    return when(
        (value == rint(value)) & (F.abs(value) < _BIGINT_LIMIT),
        value.try_cast("bigint"),
    )
