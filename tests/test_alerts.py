"""Tests for price alert detection and alert message rendering."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from candleworks.operators.alerts import ABOVE_LIMIT, BELOW_LIMIT, detect_price_alerts
from candleworks.operators.messages import build_config_digests, build_message_rows
from candleworks.operators.numbering import number_rows
from candleworks.runtime import settings
from candleworks.schemas import LONG, WATCH_CONFIG_SCHEMA, struct_of
from candleworks.sources.configs import parse_rules
from tests.building import make_bar, bars, make_df, make_rules
from tests.comparing import rows_of

HTML_HEADER = (
    "<p>La siguiente tabla contiene los instrumentos con picos en sus precios:</p>"
    "<table><tr><th>Event_Date</th><th>Exchange_Symbol</th><th>Close_Price</th><th>Status</th></tr>"
)
# (symbol, close price, expected status in 'low' mode, expected status in 'band' mode)
CASES = [
    ("USUAL", 9.99, BELOW_LIMIT, BELOW_LIMIT),
    ("USUAL", 10.0, BELOW_LIMIT, BELOW_LIMIT),
    ("USUAL", 10.01, None, None),
    ("USUAL", 20.0, None, ABOVE_LIMIT),
    ("USUAL", None, None, None),
    ("USUAL", math.nan, None, None),
    ("usual", 1.0, None, None),
    ("SWAPPED", 5.0, BELOW_LIMIT, BELOW_LIMIT),
    ("SWAPPED", 15.0, ABOVE_LIMIT, ABOVE_LIMIT),
    ("SWAPPED", 25.0, None, ABOVE_LIMIT),
    ("NO_FLOOR", 1.0, None, None),
    ("NO_FLOOR", 25.0, None, ABOVE_LIMIT),
    ("NO_CEILING", 1.0, BELOW_LIMIT, BELOW_LIMIT),
]


@pytest.mark.parametrize(("mode", "column"), [("low", 2), ("band", 3)])
def test_close_prices_trigger_expected_alerts(spark, mode, column):
    rules_df = make_rules(
        spark,
        USUAL=(10, 20),
        SWAPPED=(20, 10),
        NO_FLOOR=(math.nan, 20),
        NO_CEILING=(10, None),
    )
    alerts_df = detect_price_alerts(
        bars(spark, *(make_bar(case[0], 1, case[1]) for case in CASES)), rules_df, mode
    )
    expected = Counter(
        (case[0], case[1], case[column]) for case in CASES if case[column]
    )
    assert rows_of(alerts_df, "exchange_symbol", "close_price", "status") == expected


def test_status_labels_are_configurable(spark):
    bars_df = bars(spark, make_bar("A", 1, 1.0), make_bar("A", 2, 9.0))
    alerts_df = detect_price_alerts(
        bars_df, make_rules(spark, A=(2, 8)), "band", above="high", below="low"
    )
    assert rows_of(alerts_df, "close_price", "status") == Counter(
        [(1, "low"), (9, "high")]
    )


def test_rejects_unknown_alert_mode(spark):
    with pytest.raises(ValueError, match="alert mode"):
        detect_price_alerts(bars(spark), make_rules(spark), "high")


@pytest.mark.parametrize("block_closes", [1, 2, 1024])
def test_digest_sorts_by_rule_date_and_close_and_escapes_symbols(spark, block_closes):
    config_texts = [
        '{"stocks": ["A", "<&>"], "thresholds": {"<&>": {"min": 5, "max": 4}, "A": {"min": 2}, "B": {"min": 9}}}',
        '{"stocks": ["A"], "thresholds": {"A": {"min": 0.5}}}',
    ]
    batch = [
        make_bar("A", None, 1.0),
        make_bar("A", 2, 2.0),
        make_bar("A", 2, 1.23456),
        make_bar("A", 2, 2.0),
        make_bar("A", 1, 2.5),
    ]
    batch += [make_bar("<&>", 3, 4.5), make_bar("B", 1, 1.0)]

    rules_df = parse_rules(make_df(spark, WATCH_CONFIG_SCHEMA, enumerate(config_texts)))
    digests_df = build_config_digests(
        bars(spark, *batch), rules_df, block_closes=block_closes
    )

    expected_cells = [
        ("2024-01-03", "&lt;&amp;&gt;", "4.5000", ABOVE_LIMIT),
        ("2024-01-02", "A", "1.2346", BELOW_LIMIT),
        ("2024-01-02", "A", "2.0000", BELOW_LIMIT),
        ("2024-01-02", "A", "2.0000", BELOW_LIMIT),
        ("", "A", "1.0000", BELOW_LIMIT),
    ]
    table_rows = "".join(
        f"<tr><td>{'</td><td>'.join(row)}</td></tr>" for row in expected_cells
    )
    assert list(rows_of(digests_df)) == [
        (0, "ALERTA PICOS DE VALORES", f"{HTML_HEADER}{table_rows}</table>", 5)
    ]


def test_long_message_is_split_across_partitions_and_reassembles_in_order(spark):
    alerts_df = spark.range(2500).selectExpr(
        "-id AS place", "concat('<tr>', id, '</tr>') AS html"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        message_rows = (
            build_message_rows(alerts_df, ["place"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    message_rows.sort(key=lambda row: row.alert_no)
    assert [row.alert_no for row in message_rows] == list(range(2502)) and message_rows[
        0
    ].n_alerts == 2500
    table_rows = "".join(f"<tr>{i}</tr>" for i in reversed(range(2500)))
    assert (
        "".join(row.html for row in message_rows)
        == f"{HTML_HEADER}{table_rows}</table>"
    )
    assert max(Counter(row.task for row in message_rows).values()) < 1000


def test_empty_alerts_produce_no_message(spark):
    assert build_message_rows(
        spark.range(0).selectExpr("id", "'' AS html"), ["id"]
    ).isEmpty()


def test_rows_are_numbered_consecutively_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(
            make_df(spark, struct_of(value=LONG), zip(values)), ["value"], "number"
        )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert rows_of(numbered_df, "number", "value") == Counter(
        enumerate(sorted(values), 1)
    )
