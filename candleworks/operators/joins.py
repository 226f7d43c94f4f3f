"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that was just aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. A plain join
    would reuse the summary's partitioning and send the hot key to a single task. Adding the key hash to the join keys
    forces a separate shuffle of the summary. AQE still broadcasts the summary if its runtime size is small enough.
    """
    key_hash = xxhash64(*join_keys)
    joined = df.withColumn("key_hash", key_hash).join(
        summary.withColumn("key_hash", key_hash), ["key_hash", *join_keys], how
    )
    return joined.drop("key_hash")


def filter_to_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows whose `event_date` appears in `other`. Enables partition pruning on date-partitioned tables."""
    return df.join(_broadcast_dates(other), "event_date", "left_semi")


def exclude_matching_dates(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return rows whose `event_date` has no match in `other`, the complement of `filter_to_matching_dates`."""
    return df.join(_broadcast_dates(other), "event_date", "left_anti")


def _broadcast_dates(df: DataFrame) -> DataFrame:
    """Broadcast the distinct event dates. Dates have low cardinality, so this is safe at any data volume."""
    return broadcast(df.select("event_date").distinct())
