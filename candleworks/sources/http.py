"""HTTP transport for a live provider."""

from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

import requests

from candleworks.sources.request_plans import PATH_FORMAT

# The query parameter in which the provider expects the access key.
ACCESS_KEY_PARAMETER = "apiKey"
TIMEOUT_SECONDS = 30


class HttpTransport:
    """Sends GET requests to `base_url`. Each task gets its own copy of the session and reuses its connections."""

    def __init__(
        self,
        base_url: str,
        timeout_seconds: float = TIMEOUT_SECONDS,
        session: requests.Session | None = None,
    ) -> None:
        self._base_url = base_url.rstrip("/")
        self._timeout_seconds = timeout_seconds
        self._session = session or requests.Session()

    def __call__(self, request: Mapping[str, Any], access_key: str) -> tuple[int, str]:
        # URL-encode the ticker: it may contain characters such as '/' and '&', which are unescaped in the stored path.
        ticker = quote(request["ticker"], safe=":")
        path = request["path"].replace(
            _build_ticker_path_prefix(request["ticker"]),
            _build_ticker_path_prefix(ticker),
            1,
        )
        url = self._base_url + request.get("next_path", path)
        response = self._session.get(
            url,
            params={ACCESS_KEY_PARAMETER: access_key},
            timeout=self._timeout_seconds,
        )
        return response.status_code, response.content.decode(
            "utf-8-sig", errors="replace"
        )


def _build_ticker_path_prefix(ticker: str) -> str:
    return PATH_FORMAT.partition("%s")[0] + ticker
