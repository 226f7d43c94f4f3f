"""Sending requests to the provider from the executors."""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Any
from urllib.parse import quote, quote_plus, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from candleworks.schemas import HTTP_RESULT_SCHEMA, INT, struct_of
from candleworks.sources.responses import FIRST_ERROR_STATUS, TOO_MANY_REQUESTS

# Takes a request's columns and the access key, and returns status and body. It raises if no answer comes.
# For the rest of an answer that was cut off, the request also has the `next_path` that the provider gave.
Transport = Callable[[Mapping[str, Any], str], tuple[int, str | None]]

MAX_WORKERS = 2048

# The field in which the provider says where an answer that it has cut off goes on.
NEXT_PAGE_FIELD = "next_url"

_RESPONSES_PER_BATCH = 256
_PAGE_SCHEMA = struct_of(HTTP_RESULT_SCHEMA, page_no=INT)


@dataclass(frozen=True)
class FetchPolicy:
    """How hard the provider may be pressed.

    `calls_per_second` is the budget of all `workers` together, retries included. After a 429 a worker pauses for
    `pause_seconds` and then goes on, with the same request while it has `max_retries` left, else with the next.
    Answers are landed after about `requests_per_chunk` requests, which is the most that a crash makes a run repeat.
    """

    workers: int = 8
    calls_per_second: float | None = None
    pause_seconds: float = 60
    max_retries: int = 0
    requests_per_chunk: int = 5000

    def __post_init__(self) -> None:
        if not 1 <= self.workers <= MAX_WORKERS:
            raise ValueError(f"workers must be from 1 to {MAX_WORKERS}")
        if min(self.pause_seconds, self.max_retries) < 0:
            raise ValueError("pause_seconds and max_retries must be at least 0")
        if self.requests_per_chunk < 1:
            raise ValueError("requests_per_chunk must be at least 1")
        if self.calls_per_second is not None and self.calls_per_second <= 0:
            raise ValueError("calls_per_second must be above 0, or None for no budget")


@dataclass(frozen=True)
class Provider:
    """How to reach the provider. The access key is held in memory only.

    `prepare` may add columns that the transport needs to the table of requests, such as the provider's own ids.
    """

    transport: Transport
    access_key: str = field(repr=False)
    policy: FetchPolicy = FetchPolicy()
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def scrub(self, text: str) -> str:
        """The text without the access key, which errors and bodies may quote as part of a URL."""
        for spelling in filter(
            None, (self.access_key, quote(self.access_key), quote_plus(self.access_key))
        ):
            text = text.replace(spelling, "***")
        return text


class Worker:
    """One task's way of calling the provider.

    The call budget cuts the clock into slots, and worker `number` uses only every `workers`-th of them. The workers
    thus share the budget without talking to each other, and a restarted task falls back into its own slots.
    """

    def __init__(self, number: int, provider: Provider, clock: Any = time) -> None:
        self._number = number
        self._provider = provider
        self._clock = clock
        self._next_turn = 0

    def pages(self, request: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
        """The answer to a request and to each of its continuations. The last one is whole or a failure."""
        followed, answer = set(), self.answer(request)
        while next_path := _get_next_page_path(answer):
            yield answer
            if next_path in followed:
                answer = {
                    "http_status": None,
                    "body": None,
                    "error_text": "the answer's pages run in a circle",
                }
            else:
                followed.add(next_path)
                answer = self.answer({**request, "next_path": next_path})
        yield answer

    def answer(self, request: Mapping[str, Any]) -> dict[str, Any]:
        """The `http_status`, `body` and `error_text` for a request. A failure is an answer too."""
        provider = self._provider
        for _ in range(provider.policy.max_retries + 1):
            self._await_slot()
            try:
                status, body = provider.transport(request, provider.access_key)
            except Exception as error:
                error_text = provider.scrub(f"{type(error).__name__}: {error}")
                return {"http_status": None, "body": None, "error_text": error_text}
            if status != TOO_MANY_REQUESTS:
                break
            self._clock.sleep(provider.policy.pause_seconds)
        return {
            "http_status": status,
            "body": body and provider.scrub(body),
            "error_text": None,
        }

    def _await_slot(self) -> None:
        rate = self._provider.policy.calls_per_second
        workers = self._provider.policy.workers
        if rate is not None:
            now = self._clock.time()
            turn = max(
                self._next_turn, math.ceil((now * rate - self._number) / workers)
            )
            self._next_turn = turn + 1
            self._clock.sleep(max(0.0, (turn * workers + self._number) / rate - now))


def fetch(requests: DataFrame, provider: Provider) -> DataFrame:
    """Each request with each page of its answer. Every action on the result calls the provider again."""
    schema = struct_of(requests.schema, _PAGE_SCHEMA)
    page_schema = to_arrow_schema(_PAGE_SCHEMA)
    own_columns = requests.columns
    remote = replace(provider, prepare=None)

    def answer_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Worker(TaskContext.get().partitionId(), remote)
        for batch in batches:
            pages = (
                page | {"row": row, "page_no": page_no}
                for row, request in enumerate(batch.to_struct_array())
                for page_no, page in enumerate(worker.pages(request.as_py()), 1)
            )
            # Answers are far larger than requests, so they are handed on in small batches.
            while answers := list(islice(pages, _RESPONSES_PER_BATCH)):
                asked = batch.select(own_columns).take(
                    [answer["row"] for answer in answers]
                )
                answered = pa.RecordBatch.from_pylist(answers, page_schema)
                yield pa.record_batch(
                    asked.columns + answered.columns, names=schema.names
                )

    prepared = provider.prepare(requests) if provider.prepare else requests
    return prepared.repartition(provider.policy.workers).mapInArrow(answer_all, schema)


def _get_next_page_path(answer: Mapping[str, Any]) -> str | None:
    """Where an accepted answer goes on. The host that it names is ignored, so the access key cannot be led astray."""
    if (
        NEXT_PAGE_FIELD not in (answer["body"] or "")
        or answer["http_status"] >= FIRST_ERROR_STATUS
    ):
        return None
    try:
        url = json.loads(answer["body"])[NEXT_PAGE_FIELD]
        parts = urlsplit(url) if isinstance(url, str) and url else None
    except (ValueError, KeyError, TypeError):
        return None
    return parts and f"/{parts.path.lstrip('/')}?{parts.query}"
