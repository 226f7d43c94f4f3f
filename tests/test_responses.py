"""Tests for decoding and flattening raw responses. The malformed bodies are synthetic."""

import json
import math
from collections import Counter
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.operators.normalize import normalize, union_sources
from candleworks.operators.quality import profile_bar_keys
from candleworks.schemas import DAILY, INTRADAY, MEASURES, PAYLOAD_SCHEMA
from candleworks.sources.responses import decode_responses, filter_rejected_responses
from tests.building import EARLIER, make_bar, bars, day, make_df, make_responses_df
from tests.comparing import rows_of


def build_responses_df(spark, *responses: tuple[int | None, str | None]):
    return make_responses_df(
        spark,
        *(
            (n, "AAA", day(4), EARLIER, *response, None)
            for n, response in enumerate(responses)
        ),
    )


def decode_outcomes(spark, *responses) -> list[tuple[str, int | None]]:
    decoded_rows = sorted(
        decode_responses(build_responses_df(spark, *responses)).collect()
    )
    return [
        (row.outcome, None if row.bars is None else len(row.bars))
        for row in decoded_rows
    ]


def decode_and_normalize_bars(spark, *json_bars: str, grain=DAILY):
    body = f'{{"ticker": "OTHER", "results": [{",".join(json_bars)}]}}'
    return normalize(decode_responses(build_responses_df(spark, (200, body))), grain)


def test_http_status_takes_precedence_over_body(spark):
    body = '{"results": [{"c": 1}]}'
    assert decode_outcomes(
        spark, *((status, body) for status in (200, 399, 400, 429, 503, None))
    ) == [
        ("ok", 1),
        ("ok", 1),
        ("http_error", None),
        ("rate_limited", None),
        ("http_error", None),
        ("request_error", None),
    ]


def test_body_must_be_a_single_complete_json_object(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "<html>",
        '{"results": [',
        "{} x",
        "{}{}",
        "{},{}",
    ]
    malformed += ["{'results': []}", '{"results": [],}', "{}]}", '{},{"body_hash":0}']
    assert decode_outcomes(spark, *((200, body) for body in malformed)) == [
        ("request_error", None)
    ] * len(malformed)


def test_valid_body_may_have_no_bars(spark):
    bodies = [
        "{}",
        " \n{}\t",
        '{"results": null}',
        '{"results": []}',
        '{"results": {"c": 1}}',
        '{"results": "[{}]"}',
    ]
    bodies += [
        '{"results": [null, 1, "{}", [{}]]}',
        '{"Results": [{}]}',
        '{"nested": {"results": [{}]}}',
    ]
    assert decode_outcomes(spark, *((200, body) for body in bodies)) == [
        ("ok", 0)
    ] * len(bodies)


def test_maps_fields_by_name_and_uses_requested_symbol(spark):
    json_bar = '{"n": 20, "t": 1704171600000, "extra": true, "l": 1, "h": 4.5, "c": 3, "o": 2, "vw": 2.5, "v": 7.0790813e7}'
    assert list(rows_of(decode_and_normalize_bars(spark, json_bar))) == [
        (EARLIER, "AAA", day(2), 70_790_813, 2.5, 2, 3, 4.5, 1, 20)
    ]


@pytest.mark.parametrize(
    "odd",
    [
        "null",
        '"12"',
        '""',
        "true",
        "[1]",
        '{"c": 1}',
        "NaN",
        '"NaN"',
        "-Infinity",
        "1e999",
    ],
)
def test_invalid_value_nulls_only_its_own_column(spark, odd):
    bars_df = decode_and_normalize_bars(
        spark,
        f'{{"v": {odd}, "o": 2, "c": {odd}, "t": {odd}, "n": {odd}, "h": 3}}',
        '{"c": 5, "n": 1}',
    )
    assert rows_of(bars_df, "event_date", *MEASURES) == Counter(
        [
            (None, None, None, 2, None, 3, None, None),
            (None, None, None, None, 5, None, None, 1),
        ]
    )


def test_volumes_round_half_away_from_zero_and_counts_must_be_integers(spark):
    json_bars = [
        '{"v": 10.5, "n": 2.0}',
        '{"v": -10.5, "n": 1e3}',
        '{"v": 11.49, "n": 2.5}',
        '{"v": 1e19, "n": 1e19}',
    ]
    actual = rows_of(
        decode_and_normalize_bars(spark, *json_bars),
        "trading_volume",
        "number_of_transactions",
    )
    assert actual == Counter([(11, 2), (-11, 1000), (11, None), (None, None)])


def test_timestamps_parse_as_utc_milliseconds_at_both_grains(spark):
    # The second timestamp falls in a daylight saving time gap in the session time zone.
    json_bars = [
        '{"t": 1704239999999}',
        '{"t": 1710037800000}',
        '{"t": -1}',
        '{"t": 100000000000000000}',
    ]
    expected_times = [
        datetime(2024, 1, 2, 23, 59, 59, 999_000),
        datetime(2024, 3, 10, 2, 30),
    ]
    expected_times += [datetime(1969, 12, 31, 23, 59, 59, 999_000), None]
    assert (
        decode_and_normalize_bars(spark, *json_bars, grain=INTRADAY)
        .toArrow()["event_datetime"]
        .to_pylist()
        == expected_times
    )
    expected_dates = [date(2024, 1, 2), date(2024, 3, 10), date(1969, 12, 31), None]
    assert (
        decode_and_normalize_bars(spark, *json_bars).toArrow()["event_date"].to_pylist()
        == expected_dates
    )


def test_rejected_responses_yield_no_bars_and_retain_raw_body(spark):
    decoded_df = decode_responses(
        build_responses_df(
            spark, (500, '{"results": [{"c": 1}]}'), (200, "<html>"), (200, "{}")
        )
    )
    assert normalize(decoded_df).schema.simpleString() == DAILY.schema.simpleString()
    assert normalize(decoded_df).isEmpty()
    assert rows_of(filter_rejected_responses(decoded_df), "outcome", "body") == Counter(
        [("http_error", '{"results": [{"c": 1}]}'), ("request_error", "<html>")]
    )


def test_normalize_skips_null_payload_bars_and_keeps_duplicates(spark):
    minute_bar = {"v": 2.5, "c": math.nan, "o": 1.0, "t": 60_000}
    bar_lists = [[minute_bar, None, minute_bar], [], None]
    payloads_df = make_df(
        spark,
        PAYLOAD_SCHEMA,
        [(n, "AAA", EARLIER, bar_list) for n, bar_list in enumerate(bar_lists)],
    )
    assert rows_of(
        normalize(payloads_df, INTRADAY), "trading_volume", "close_price", "open_price"
    ) == {(3, None, 1): 2}


def test_unions_sources_by_column_name(spark):
    full_df = bars(spark, make_bar("AAA", 1, 1.0))
    union_df = union_sources(
        {"whole": full_df, "part": full_df.select("close_price", "exchange_symbol")}
    )
    assert rows_of(
        union_df, "source_table", "exchange_symbol", "event_date", "close_price"
    ) == Counter([("whole", "AAA", day(1), 1), ("part", "AAA", None, 1)])


def test_key_profile_counts_duplicate_key_once_using_last_value(spark):
    bodies = [
        '{"results": [{"c": 1, "c": "1", "x": {"c": 1}}, {"c": null, "C": [true]}]}',
        '{"results": [{}, 1, {}]}',
    ]
    profile_df = profile_bar_keys(
        build_responses_df(spark, *((200, body) for body in bodies), (500, bodies[0]))
    )
    assert rows_of(profile_df.drop("run_date")) == Counter(
        [
            ("c", "string", 1, 0.25, True),
            ("c", "null", 1, 0.25, True),
            ("x", "object", 1, 0.25, False),
            ("C", "array", 1, 0.25, False),
        ]
    )


def test_key_profile_preserves_keys_containing_json_syntax(spark):
    keys = ['":12', ":12", "a\\", "12"]
    body = json.dumps({"results": [dict.fromkeys(keys, -1.5e-9)]})
    assert rows_of(
        profile_bar_keys(build_responses_df(spark, (200, body))), "bar_key", "json_type"
    ) == Counter((key, "number") for key in keys)


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-9, 9)
    | st.floats(-9, 9)
    | st.text('"\\{}[],$1é', max_size=4)
)
_VALUES = st.recursive(
    _SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("cvx"), children),
    max_leaves=6,
)
_BODIES = st.builds(
    lambda results, truncate_at, suffix: json.dumps({"results": results})[:truncate_at]
    + suffix,
    st.lists(_VALUES | st.fixed_dictionaries({"c": _VALUES}), max_size=4) | _VALUES,
    st.sampled_from([None, None, None, -1, -3]),
    st.sampled_from(["", "", "", " ", "}", "]}", '"', ",1"]),
)


def closes_by_the_standard_library(body: str) -> list[float | None] | None:
    try:
        results = json.loads(body)["results"]
    except json.JSONDecodeError:
        return None
    closes = (
        [item.get("c") for item in results if isinstance(item, dict)]
        if isinstance(results, list)
        else []
    )
    return [close if type(close) in (int, float) else None for close in closes]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(bodies=st.lists(_BODIES, min_size=30, max_size=30))
def test_decoding_matches_strict_json_parser(spark, bodies):
    decoded_rows = sorted(
        decode_responses(
            build_responses_df(spark, *((200, body) for body in bodies))
        ).collect()
    )
    closes = [row.bars and [bar.c for bar in row.bars] for row in decoded_rows]
    assert closes == list(map(closes_by_the_standard_library, bodies))
