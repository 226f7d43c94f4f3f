"""Tests for parsing and auditing user configs. The malformed configs are synthetic."""

from collections import Counter

import pytest

from candleworks.schemas import WATCH_CONFIG_SCHEMA
from candleworks.sources.configs import audit_configs, read_config, parse_rules
from tests.building import make_df
from tests.comparing import rows_of


def make_configs(spark, *config_texts: str | None):
    return make_df(spark, WATCH_CONFIG_SCHEMA, enumerate(config_texts))


def test_duplicate_rule_keeps_first_position_and_last_value(spark):
    text = r'{"stocks": ["A"], "thresholds": {"B": {"min": 1, "max": 2}, "A": {"min": 3}, "B": {"max": 9}}}'
    assert rows_of(parse_rules(make_configs(spark, text)).drop("config_id")) == Counter(
        [(1, "B", None, 9, False), (2, "A", 3, None, True)]
    )


def test_ignores_non_numeric_thresholds_and_non_string_stocks(spark):
    text = '{"stocks": [7, null, ["8"]], "thresholds": {"7": {"min": "1", "max": 2e1}, "8": null, "9": [{"min": 1}], '
    text += '"10": {"min": NaN, "max": Infinity}}}'
    assert rows_of(parse_rules(make_configs(spark, text)).drop("config_id")) == Counter(
        [
            (1, "7", None, 20, False),
            *(
                (n, symbol, None, None, False)
                for n, symbol in [(2, "8"), (3, "9"), (4, "10")]
            ),
        ]
    )


def test_audit_reports_all_findings(spark):
    valid_json = '{"stocks": ["A"], "thresholds": {"A": {"min": 1, "max": 2}}}'
    inconsistent_json = '{"stocks": ["A", "A", "B"], "thresholds": {"A": {"min": 2, "max": 2}, "b": {"min": 1}}}'
    assert rows_of(
        audit_configs(
            make_configs(
                spark, valid_json, inconsistent_json, valid_json[:-1], None, "{}"
            )
        )
    ) == Counter(
        [
            (1, "repeated_stock", "A"),
            (1, "swapped_limits", "A"),
            (1, "stock_without_rule", "B"),
            (1, "rule_without_stock", "b"),
            (1, "missing_limit", "b"),
            (2, "unreadable", None),
            (3, "unreadable", None),
        ]
    )


def test_read_config_returns_watchlist_and_rules(spark, tmp_path):
    path = tmp_path / "config.json"
    path.write_text(
        '{\n  "stocks": ["B", "A", "B"],\n  "thresholds": {"A": {"min": 1, "max": 2}}\n}\n'
    )
    watchlist_df, rules_df = read_config(spark, str(path))
    assert rows_of(watchlist_df) == Counter([(1, "B"), (2, "A"), (3, "B")])
    assert list(rows_of(rules_df)) == [(1, "A", 1, 2)]


@pytest.mark.parametrize("text", ["", '{"stocks": ["A"]', '["A"]'])
def test_read_config_rejects_malformed_file(spark, tmp_path, text):
    path = tmp_path / "config.json"
    path.write_text(text)
    with pytest.raises(ValueError, match="one JSON object"):
        read_config(spark, str(path))
