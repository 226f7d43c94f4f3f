"""Parse and audit user-defined watchlists and price thresholds from JSON.

A config looks like `{"stocks": ["ABC"], "thresholds": {"ABC": {"min": 9, "max": 12.5}}}` and is readable if it is a
single JSON object. Stocks are the strings in the `stocks` array. Rules are the keys of `thresholds` in document order;
a duplicate key keeps its first position and its last value. A limit that is not a JSON number is parsed as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    inline_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from candleworks.functions import json_values
from candleworks.functions.logic import pushdown_barrier, evaluate_once
from candleworks.functions.numbers import is_at_or_below
from candleworks.schemas import PRICE_RULE_SCHEMA, SYMBOL, WATCHLIST_SCHEMA


def read_config(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the watchlist and price rules from a single config file."""
    configs_df = spark.read.text(path, wholetext=True).selectExpr(
        "0L AS config_id", "value AS config_json"
    )
    if [
        row["readable"]
        for row in _parse_sections(configs_df).select("readable").take(2)
    ] != [True]:
        raise ValueError(f"{path} must be one file that holds one JSON object")
    watchlist_df = parse_watchlists(configs_df)
    rules_df = parse_rules(configs_df)
    return watchlist_df.select(WATCHLIST_SCHEMA.names), rules_df.select(
        PRICE_RULE_SCHEMA.names
    )


def parse_watchlists(configs_df: DataFrame) -> DataFrame:
    """Parse each config's stocks into a watchlist with a 1-based `list_pos`, keeping duplicates."""
    tickers = array_compact(
        transform(json_values.elements(col("section.stocks")), json_values.as_string)
    )
    entries_df = _parse_sections(configs_df).select(
        "config_id", posexplode(tickers).alias("position", "ticker")
    )
    return entries_df.selectExpr("config_id", "position + 1L AS list_pos", "ticker")


def parse_rules(configs_df: DataFrame) -> DataFrame:
    """Parse each config's rules with a 1-based `rule_pos`. `watched` flags symbols that also appear in `stocks`."""
    ordered_rules = sort_array(
        F.filter(_build_symbol_entries(), lambda entry: entry["text_pos"].isNotNull())
    )
    rules_df = _parse_sections(configs_df).select(
        "config_id", posexplode(ordered_rules).alias("position", "rule")
    )
    rule_columns = (f"rule.{name}" for name in (SYMBOL, "min_price", "max_price"))
    return rules_df.selectExpr(
        "config_id",
        "position + 1L AS rule_pos",
        *rule_columns,
        "rule.n_listed > 0 AS watched",
    )


def audit_configs(configs_df: DataFrame) -> DataFrame:
    """Return one row per config, finding and symbol. Valid configs produce no rows."""
    n_listed = col("n_listed")
    has_rule = col("text_pos").isNotNull()
    is_watched = col(SYMBOL).isNotNull() & (n_listed > 0)
    min_price = col("min_price")
    max_price = col("max_price")
    checks = {
        "unreadable": ~col("readable"),
        "repeated_stock": is_watched & (n_listed > 1),
        "stock_without_rule": is_watched & ~has_rule,
        "rule_without_stock": has_rule & ~is_watched,
        "missing_limit": has_rule & (min_price.isNull() | max_price.isNull()),
        "swapped_limits": is_at_or_below(max_price, min_price),
    }
    findings = array_compact(
        array(*(when(condition, finding) for finding, condition in checks.items()))
    )
    # inline_outer keeps one row for a config with no symbols, so it can still be reported as unreadable.
    symbols_df = _parse_sections(configs_df).select(
        "config_id", "readable", inline_outer(_build_symbol_entries())
    )
    return symbols_df.select("config_id", explode(findings).alias("finding"), SYMBOL)


def _build_symbol_entries() -> Column:
    """Build one struct per symbol in a config, with its rule's `text_pos` and limits and its watchlist count `n_listed`.

    Sorting makes each symbol's entries adjacent, so they can be grouped within the row without a shuffle.
    """

    def build_rule_entry(member: Column, position: Column) -> Column:
        return struct(json_values.as_string(member["key"]), position, member["value"])

    def build_stock_entry(element: Column) -> Column:
        return struct(json_values.as_string(element), lit(None), lit(None))

    def aggregate_group(group: Column) -> Column:
        last_entry = element_at(group, -1)
        positions = array_compact(group["text_pos"])
        return evaluate_once(
            json_values.extract_fields(last_entry["limits"], ["min", "max"]),
            lambda limits: struct(
                get(positions, 0).alias("text_pos"),
                last_entry["symbol"].alias(SYMBOL),
                (size(group) - size(positions)).alias("n_listed"),
                *(
                    json_values.as_double(limits[name]).alias(f"{name}_price")
                    for name in ("min", "max")
                ),
            ),
        )

    def group_by_symbol(entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["symbol"].eqNullSafe(get(entries, index - 1)["symbol"]), index
            )

        def split_and_aggregate(offsets: Column) -> Column:
            def slice_group(start: Column, group_index: Column) -> Column:
                return F.slice(
                    entries,
                    start + 1,
                    coalesce(get(offsets, group_index + 1), size(entries)) - start,
                )

            return transform(transform(offsets, slice_group), aggregate_group)

        return evaluate_once(
            array_compact(transform(entries, mark_group_start)), split_and_aggregate
        )

    rules = transform(
        json_values.extract_members(col("section.thresholds")), build_rule_entry
    )
    stocks = transform(json_values.elements(col("section.stocks")), build_stock_entry)
    entries_type = "array<struct<symbol: string, text_pos: int, limits: string>>"
    return evaluate_once(
        sort_array(concat(rules.cast(entries_type), stocks.cast(entries_type))),
        group_by_symbol,
    )


def _parse_sections(configs_df: DataFrame) -> DataFrame:
    document = col("document")
    return configs_df.withColumn(
        "document", pushdown_barrier(json_values.parse_json_object(col("config_json")))
    ).select(
        "config_id",
        document.isNotNull().alias("readable"),
        json_values.extract_fields(document, ["stocks", "thresholds"]).alias("section"),
    )
