"""Detect ticker renames by grouping symbols that refer to the same instrument.

Around a rename, overlapping fetches store the same bars under both symbols. Two symbols are linked if they have
identical bars on enough dates, and each group is a connected component of the resulting graph.

Many symbols may share a bar, so an all-pairs comparison is avoided. Symbols are bucketed by bar and compared only with
the bucket's hub. If all of them link to the hub, the bucket is resolved. Otherwise the non-hub members are re-bucketed
by a second bar, and so on. Symbols that share `min_dates` bars are linked by definition, so no link is missed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from candleworks.functions.logic import all_of, filled
from candleworks.functions.numbers import finite_or_null
from candleworks.operators.components import connected_components
from candleworks.operators.joins import join_summary
from candleworks.runtime import checkpoint_to_shared_folder, repartition_for_fan_out
from candleworks.schemas import DAILY, SYMBOL

_PRICE_COLUMNS = ("open_price", "close_price", "highest_price", "lowest_price")
_BAR_COLUMNS = ("event_date", "trading_volume", *_PRICE_COLUMNS)
_BARS_PER_BLOCK = 64


def group_linked_symbols(bars: DataFrame, min_dates: int = 3) -> DataFrame:
    """Return each linked symbol with the smallest symbol in its group and the group size."""
    components = connected_components(
        _find_spanning_links(
            checkpoint_to_shared_folder(_find_duplicate_bars(bars)), min_dates
        )
    )
    group_sizes = components.groupBy("root").agg(count("*").alias("group_size"))
    return join_summary(components, group_sizes, ["root"]).selectExpr(
        f"node AS {SYMBOL}", "root AS group_symbol", "group_size"
    )


def _find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Return distinct (`holder`, `bar`) pairs for bars that occur in more than one row. `holder` is the symbol."""
    is_complete = filled(*DAILY.key) & all_of(
        finite_or_null(col(price)).isNotNull() for price in _PRICE_COLUMNS
    )
    valid_bars = bars.filter(is_complete & (col("trading_volume") > 0)).select(
        SYMBOL, *_BAR_COLUMNS
    )
    duplicate_bars = valid_bars.groupBy(*_BAR_COLUMNS).count().filter("count > 1")
    symbol_bars = join_summary(
        valid_bars, duplicate_bars, _BAR_COLUMNS, "left_semi"
    ).distinct()
    return symbol_bars.select(
        col(SYMBOL).alias("holder"), struct(*_BAR_COLUMNS).alias("bar")
    )


def _find_spanning_links(symbol_bars: DataFrame, min_dates: int) -> DataFrame:
    """Return a subset of verified links that yields the same connected components as the full set."""
    bar_counts = (
        symbol_bars.groupBy("holder")
        .agg(count("*").alias("weight"))
        .filter(col("weight") >= min_dates)
    )
    members = join_summary(symbol_bars, bar_counts, ["holder"]).selectExpr(
        "array(bar) AS bucket", "holder", "weight"
    )
    link_dfs = []
    for n_bars in range(1, min_dates + 1):
        hub_pairs = _pair_members_with_hub(members)
        links = checkpoint_to_shared_folder(
            _verify_candidate_links(
                hub_pairs.select("holder", "hub").distinct(), symbol_bars, min_dates
            )
        )
        link_dfs.append(links)
        if (
            n_bars == min_dates
            or (
                unresolved := checkpoint_to_shared_folder(
                    _find_unresolved_buckets(hub_pairs, links)
                )
            ).isEmpty()
        ):
            break
        members = checkpoint_to_shared_folder(_refine_buckets(unresolved))
    return reduce(DataFrame.union, link_dfs)


def _pair_members_with_hub(members: DataFrame) -> DataFrame:
    """Pair each bucket's `hub`, the member with the most bars, with every other member of the bucket."""
    hubs = members.groupBy("bucket").agg(
        expr("max(struct(weight, holder)).holder AS hub")
    )
    return join_summary(members, hubs, ["bucket"]).filter("holder != hub")


def _verify_candidate_links(
    candidates: DataFrame, symbol_bars: DataFrame, min_dates: int
) -> DataFrame:
    return (
        candidates.join(symbol_bars, "holder")
        .join(
            symbol_bars.withColumnRenamed("holder", "hub"), ["hub", "bar"], "left_semi"
        )
        .groupBy("holder", "hub")
        .agg(count_distinct("bar.event_date").alias("n_dates"))
        .filter(col("n_dates") >= min_dates)
        .select("holder", "hub")
    )


def _find_unresolved_buckets(hub_pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the hub pairs of buckets where a member not linked to the hub (`stray`) may link to another member."""
    flagged_pairs = hub_pairs.join(
        links.withColumn("stray", lit(False)), ["holder", "hub"], "left"
    ).fillna(True, ["stray"])
    buckets = flagged_pairs.groupBy("bucket").agg(
        expr("bool_or(stray) AND count(1) > 1 AS open")
    )
    return join_summary(flagged_pairs, buckets.filter("open"), ["bucket"], "left_semi")


def _refine_buckets(unresolved: DataFrame) -> DataFrame:
    """Extend each bucket key with a later bar and return the members of sub-buckets that have an unlinked member.

    The other sub-buckets are already connected through the hub. Two symbols that share a resolved bucket need no
    further comparison, so the later bar comes only from unresolved buckets. The self-join is salted by date (`block`)
    to spread a symbol with a long history across many tasks.
    """
    members = unresolved.selectExpr(
        "*",
        "slice(bucket, 1, size(bucket) - 1) AS stem",
        "element_at(bucket, -1) AS bar",
    )
    max_salt = f"weight div {_BARS_PER_BLOCK}"
    join_keys = ["holder", "stem", "block"]
    salted = members.withColumn(
        "block", expr(f"pmod(xxhash64(bar.event_date), {max_salt} + 1)")
    )
    later_bars = members.selectExpr(
        "holder",
        "stem",
        "bar AS later_bar",
        f"explode(sequence(0, {max_salt})) AS block",
    )
    refined = (
        repartition_for_fan_out(salted, *join_keys)
        .join(later_bars, join_keys)
        .filter("later_bar.event_date > bar.event_date")
        .selectExpr(
            "array_append(bucket, later_bar) AS bucket", "holder", "weight", "stray"
        )
    )
    return join_summary(
        refined,
        refined.filter("stray").select("bucket").distinct(),
        ["bucket"],
        "left_semi",
    ).drop("stray")
