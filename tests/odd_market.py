"""Generate a small synthetic market dataset with frequent edge cases and invalid records.

All values are synthetic test data, including the malformed JSON and the corrupted numbers.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from candleworks.sources.tables import INPUT_SCHEMAS

# Symbols that differ only in case, padding or Unicode form, need escaping, or sort differently in UTF-8 and UTF-16.
SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B&C",
    "<D>",
    "É",
    "É",
    "😀",
    "￮",
    'Q"\\/',
    "$x",
    "L" * 300,
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
MALFORMED_TEXTS = [
    None,
    "",
    " \n",
    "null",
    "[]",
    '"{}"',
    "<html>",
    '{"results":[{"c":1}',
    "{} x",
    "{}{}",
    "{'a':1}",
]
EDGE_CASE_JSON_VALUES = [None, "12.5", "n/a", True, [1], {"c": 1}, 1e300, 2.5, -7]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to the directory as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseMarketGenerator:
    """Generate the nine input tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        days = [date(2023, 10, 20) + timedelta(n) for n in range(91)]
        minutes = [
            datetime(2024, 1, 12, 23, 50) + timedelta(minutes=n) for n in range(25)
        ]
        limits = [9.0, 9.5, 10.0, 10.5, 11.0, 10.0, 9.75, None, math.nan, math.inf]
        tables = {
            "watchlist": list(enumerate([*SYMBOLS[:-2], "AAA", None, "UNKNOWN"])),
            "price_rules": [
                (100 - 3 * n, symbol, *self.random.choices(limits, k=2))
                for n, symbol in enumerate([*SYMBOLS[1:], "NONE"])
            ],
            "watch_configs": [(n, self._config()) for n in range(60)],
            "bar_responses": self._responses(),
            "daily_bars": self._bars(days, [None, datetime(2024, 1, 17, 0, 5, 1, 250)])
            + self._special_histories(days),
            "staged_bars": self._bars(
                [days[3], *days[-4:], date(2024, 1, 19)], [datetime(2024, 1, 19, 9)]
            ),
            "minute_bars": self._bars(minutes[:15], [None, datetime(2024, 1, 16)]),
            "minute_payloads": self._payloads(minutes),
            "trades": self._trades(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def _mostly(self, default, edge_cases: list, edge_case_rate: float = 0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def _price(self) -> float:
        return round(self.random.gauss(10, 0.6) * self._mostly(1, [10, 3], 0.02), 2)

    def _measures(self) -> tuple:
        prices = (self._mostly(self._price(), EDGE_CASE_PRICES) for _ in range(5))
        volume = self._mostly(self.random.randrange(1, 900), [None, 0, -5, 2**40])
        return volume, *prices, self._mostly(self.random.randrange(50), [None, -1])

    def _bars(self, event_times: list, load_timestamps: list) -> list[tuple]:
        rows = []
        for symbol in [*SYMBOLS, None]:
            for event_time in [*event_times, None]:
                measures = self._measures()
                for _ in range(self.random.choice([0, 0, 1, 1, 1, 1, 2, 3])):
                    version = self._mostly(
                        measures, [self._measures(), (None, *measures[1:])], 0.3
                    )
                    rows.append(
                        (
                            self.random.choice(load_timestamps),
                            symbol,
                            event_time,
                            *version,
                        )
                    )
        return rows

    def _special_histories(self, days: list[date]) -> list[tuple]:
        flat_bars = [(None, "FLAT", day, 5, 0.1, 0.1, 0.1, 0.1, 0.1, 1) for day in days]
        renamed_symbol_bars = [
            (None, f"NAME{suffix}", day, 7, 1.0, 2.0, 3.0 + n, 9.0, 1.0, 1)
            for step, suffix in enumerate([3, 1, 4, 0, 2])
            for n, day in list(enumerate(days))[5 * step : 5 * step + 8]
        ]
        return [
            *flat_bars,
            *renamed_symbol_bars,
            (None, "ONCE", days[1], *self._measures()),
        ]

    def _provider_bar(self, event_time: datetime, edge_cases: list) -> dict:
        bar = {
            key: self.random.choice([9.5, 9.5, 9.5, 9.5, 9.5, 10.5])
            for key in ("vw", "c")
        }
        bar |= {
            "v": self._mostly(2000.0, [10.5, -10.5, 7.0790813e7, 1e19]),
            "o": 9.0,
            "h": 11.0,
            "l": 8.0,
        }
        bar = {key: self._mostly(value, edge_cases, 0.03) for key, value in bar.items()}
        millis = (event_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        return bar | {
            "t": self._mostly(millis, [None, millis - 1, millis // 1000, -1, 10**17]),
            "n": 4,
        }

    def _body(self, run_date: date) -> str | None:
        results = []
        for days_back in self.random.choices(range(4), k=4):
            bar = self._provider_bar(
                datetime.fromordinal(run_date.toordinal() - days_back),
                EDGE_CASE_JSON_VALUES,
            )
            bar[self._mostly("n", ["t", "C", "extra"], 0.1)] = self._mostly(
                4, EDGE_CASE_JSON_VALUES
            )
            fields = self.random.sample(
                list(bar.items()), self._mostly(len(bar), [0, 5])
            )
            results.append(self._mostly(dict(fields), [None, 3, "{}", [bar]]))
        text = json.dumps(
            {
                "ticker": "OTHER",
                "results": self._mostly(results, [None, [], {"c": 1}, "[{}]"]),
            }
        )
        return self._mostly(text, [*MALFORMED_TEXTS, "{}", f" {text}\n"], 0.15)

    def _responses(self) -> list[tuple]:
        responses = []
        for run_date in (date(2023, 12, 31) + timedelta(n) for n in range(22)):
            run_ts = datetime.fromordinal(run_date.toordinal() + 1) + timedelta(
                microseconds=123_456
            )
            for ticker in self.random.choices(SYMBOLS, k=14):
                status = self._mostly(200, [None, 204, 399, 400, 429, 429, 503], 0.25)
                responses.append(
                    (
                        ticker,
                        run_date,
                        run_ts,
                        status,
                        self._body(run_date),
                        self._mostly(None, ["lost"]),
                    )
                )
        responses.append(
            ("EARLY", date(2023, 6, 1), datetime(2023, 6, 2), 200, "{}", None)
        )
        return [
            (response_id, *response)
            for response_id, response in zip(
                self.random.sample(range(10**6), len(responses)), responses
            )
        ]

    def _payloads(self, minutes: list[datetime]) -> list[tuple]:
        payloads = []
        for i in range(50):
            bars = [
                self._mostly(self._provider_bar(t, EDGE_CASE_PRICES), [None])
                for t in self.random.choices(minutes, k=15)
            ]
            run_ts = self.random.choice(
                [datetime(2024, 1, 17, 9), datetime(2024, 1, 20), datetime(2024, 1, 21)]
            )
            payloads.append(
                (
                    i * 7,
                    self.random.choice(SYMBOLS),
                    run_ts,
                    self._mostly(bars, [None, []]),
                )
            )
        return payloads

    def _trades(self) -> list[tuple]:
        trades = []
        for trade_id in self.random.sample(range(-(2**17), 2**19), 1200):
            day = self.random.choice(
                [datetime(2024, 1, n, 22) for n in (7, 11, 16, 20, 26)]
                + [datetime(2024, 3, 10)]
            )
            jitter = timedelta(microseconds=self._mostly(0, [1, -1, 10**8], 0.4))
            ts = day + timedelta(minutes=30 * self.random.randrange(9)) + jitter
            delay = timedelta(
                seconds=self._mostly(1, [600, 600.000001, -5, -86_400, 3 * 86_400], 0.3)
            )
            trade = (
                trade_id,
                self._mostly("aaa", [*SYMBOLS, None], 0.65),
                self._mostly(ts, [None], 0.02),
                self._mostly(self._price(), EDGE_CASE_PRICES),
                self._mostly(self.random.randrange(1, 60), [None, 0, -2]),
                ts + delay,
            )
            trades += [trade] * self._mostly(1, [2, 3])
        return trades

    def _config(self) -> str | None:
        def make_rule_json() -> str:
            limits = {
                bound: self._mostly(self._price(), EDGE_CASE_JSON_VALUES, 0.2)
                for bound in ("min", "max")
            }
            return json.dumps(
                self._mostly(
                    limits,
                    [*EDGE_CASE_JSON_VALUES, {}, [limits], json.dumps(limits)],
                    0.15,
                )
            )

        stocks = [
            self._mostly(symbol, EDGE_CASE_JSON_VALUES)
            for symbol in self.random.choices(SYMBOLS, k=6)
        ]
        rules = ",\n".join(
            f"{json.dumps(symbol)}: {make_rule_json()}"
            for symbol in self.random.choices(SYMBOLS, k=6)
        )
        thresholds = self._mostly(
            f"{{{rules}}}", ["null", "[1]", '"x"', "{}", f"[{{{rules}}}]"], 0.15
        )
        stocks = self._mostly(stocks, [None, "AAA", {"AAA": 1}, '["AAA"]'], 0.15)
        text = f'{{"stocks": {json.dumps(stocks)}, "thresholds": {thresholds}}}'
        return self._mostly(text, [*MALFORMED_TEXTS, "{}"], 0.2)
