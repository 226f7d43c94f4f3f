"""A fake market data provider and a dummy access key for tests."""

import json
from datetime import date

from candleworks.sources.fetch import Transport

ACCESS_KEY = "made up/key"


def make_fake_transport() -> Transport:
    """Return a transport that serves one bar closing at 5 per requested date. Certain tickers simulate failures."""

    def handle_request(request, access_key):
        if request["ticker"] == "LOST":
            raise TimeoutError(f"no answer from {request['path']}?apiKey={access_key}")
        first_day, last_day = (
            (request[field] - date(1970, 1, 1)).days
            for field in ("from_date", "to_date")
        )
        body = json.dumps(
            {
                "results": [
                    {"t": n * 86_400_000, "c": 5}
                    for n in range(first_day, last_day + 1)
                ]
            }
        )
        error_responses = {
            "BUSY": (429, None),
            "DENIED": (403, f"unknown key {access_key}"),
            "BROKEN": (200, "<html>"),
        }
        return error_responses.get(request["ticker"], (200, body))

    return handle_request
