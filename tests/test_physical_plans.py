"""Check physical plans for scalability problems that small test datasets would not expose."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.operators.joins import join_summary
from candleworks.plans.catalog import discover_queries
from candleworks.runtime import settings
from candleworks.sources import tables

# Queries that consist of, or end in, a single lazily evaluated plan.
LAZY_QUERIES = """
    request_plan backfill_request_plan gap_refetch_plan normalize_daily normalize_intraday union_bar_tables
    update_matched_bars insert_unmatched_bars merge_conflicts load_summary merge_change_feed
    alerts_low alerts_band trades_to_alerts config_rules config_watchlists config_rule_hit_rates config_audit
    alert_lifecycle breach_episodes rule_backtest trades_to_daily_bars trades_to_intraday_bars late_trade_corrections
    rollup_calendar_bars rollup_minute_bars detected_splits split_adjusted_history bar_revisions response_schema_drift
    fetch_outages symbol_freshness reconcile_trades_with_bars trade_price_check top_movers rolling_price_bands
    filled_daily_closes max_drawdown market_beta trailing_floor_alerts suggested_thresholds active_symbols_estimate
    report_delay_quantiles busiest_symbols retry_request_plan lookback_yield
""".split()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, sample_tables, capsys, monkeypatch):
    """Return a function that explains a query as if its inputs were large: no initial repartition or auto-broadcast."""
    monkeypatch.setattr(tables, "spread", lambda scan, unique_column: scan)

    def explain_query(name: str) -> str:
        with settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            discover_queries()[name](spark, sample_tables).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_avoids_unscalable_operators_and_only_broadcasts_on_date_keys(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) <= {
        "event_date",
        "run_date",
    }


def test_alerts_scan_prunes_unused_columns(plan_of):
    assert (
        "struct<exchange_symbol:string,event_date:date,close_price:double>"
        in plan_of("alerts_low")
    )


def test_lookback_filter_is_pushed_down_to_scan(plan_of):
    assert (
        "GreaterThanOrEqual(ts,2024-01-12T00:00), LessThan(ts,2024-01-21T00:00)"
        in plan_of("trades_to_alerts")
    )


@pytest.mark.parametrize(
    "name",
    ["trades_to_daily_bars", "trades_to_intraday_bars", "late_trade_corrections"],
)
def test_bar_aggregation_uses_single_scan_without_sort(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "Sort" not in plan


@pytest.mark.parametrize("name", ["normalize_daily", "alert_lifecycle"])
def test_response_json_is_parsed_by_single_operator(plan_of, name):
    assert sum("from_json" in line for line in plan_of(name).splitlines()) == 1


@pytest.mark.parametrize("name", ["config_rules", "normalize_daily"])
def test_row_level_transformations_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_top_movers_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_movers"))


def test_join_summary_splits_skewed_key_across_tasks_without_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    summary_df = skewed_df.groupBy("key").agg(F.max("value").alias("greatest"))

    def get_max_partition_size(joined_df: DataFrame) -> int:
        return max(
            joined_df.rdd.mapPartitions(
                lambda partition: [sum(1 for _ in partition)]
            ).collect()
        )

    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert get_max_partition_size(skewed_df.join(summary_df, "key")) >= 20_000
        assert (
            get_max_partition_size(join_summary(skewed_df, summary_df, ["key"])) < 5_000
        )
