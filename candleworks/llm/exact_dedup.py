"""Exact deduplication that uses salting to avoid skew from heavily duplicated texts.

Duplicates are aggregated in three stages: within each input partition, within each salted digest group, and across a
digest's salts. The text is always part of the grouping key, so the digest is only used for partitioning and collisions
never merge different texts. The final stage receives at most `salts` rows per text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from candleworks.llm.rows import text_or_empty
from candleworks.llm.scratch import materialize
from candleworks.llm.text import sha256

Digest = Callable[[Column], Column]

NUM_SALTS = 256

# Number of salt values (lanes) for joining rows back to their groups. Each is one bit of a 64-bit mask.
_LANES = 64


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the largest ID with identical text), `group_size`, `kept` and `digest`.

    Null and empty texts form one group. Every row counts towards `group_size`, and all rows in a group whose ID equals
    `keep_id` are marked `kept`. A null ID is kept only if its group has no non-null ID. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns(
        {"digest": digest(col("text")), "lane": pmod(F.hash("doc_id"), lit(_LANES))}
    )
    agg_input = rows.selectExpr(
        "digest",
        "text",
        "doc_id AS keep_id",
        "1L AS group_size",
        "shiftleft(1L, lane) AS lanes",
    )
    aggregated = _aggregate_with_salt(
        agg_input, salts, keep_id=F.max, group_size=F.sum, lanes=bit_or
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(
        aggregated.withColumn("contested_text", when(has_collision, col("text"))).drop(
            "text"
        )
    )

    active_lanes = expr(
        f"filter(sequence(0, {_LANES - 1}), lane -> getbit(lanes, lane) = 1)"
    )
    joined = rows.join(
        groups.withColumn("lane", explode(active_lanes)), ["digest", "lane"]
    )
    # Without collisions the digest identifies the group, so texts are only reshuffled to resolve a collision.
    if not groups.filter("contested_text IS NOT NULL").isEmpty():
        joined = joined.filter("contested_text IS NULL OR contested_text = text")
    return joined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Digest = xxhash64
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest `doc_id` and all of its columns.

    Null and empty texts are treated as equal, null IDs rank last, and ties on the largest ID are broken
    deterministically. Empty input produces empty output.
    """
    document = struct("*")
    tie_break = xxhash64(document.cast("string"))
    agg_input = docs.select(
        digest(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
        struct("doc_id", tie_break).alias("precedence"),
        # The text is already in the grouping key, so the struct only records whether it was null.
        document.withField("text", when(col("text").isNotNull(), "")).alias("document"),
    )
    deduplicated = _aggregate_with_salt(
        agg_input,
        salts,
        precedence=F.max,
        document=lambda name: max_by(name, "precedence"),
    )
    restored = col("document").withField("text", concat("document.text", "text"))
    return deduplicated.select(restored.alias("document")).select("document.*")


def _aggregate_with_salt(
    df: DataFrame, salts: int, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate to one row per `digest` and `text`, applying each named column's associative aggregate function.

    Each partition has a single salt, so the first map-side partial aggregation removes all of its local duplicates.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    salted = df.withColumn("salt", spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "salt", "text").agg(*agg_exprs)
    return (
        partial_aggregates.repartition("digest")
        .groupBy("digest", "text")
        .agg(*agg_exprs)
    )
