"""Helpers for `foreachBatch` queries that process each micro-batch as a run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candleworks.runtime import cached
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store

BatchHandler = Callable[[DataFrame, Run], None]


def start_foreach_batch(
    store: Store,
    name: str,
    stream: DataFrame,
    handle: BatchHandler,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handle` with each micro-batch and a `Run` that identifies it across replays."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.progress(name))
        .foreachBatch(
            lambda batch, batch_id: handle(batch, Run.of_batch(name, batch_id))
        )
        .trigger(**trigger)
        .start()
    )


def on_cached_batch(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler so that its micro-batch is cached for the duration of the call.

    Use this when the handler reads an expensive batch, such as decoded responses, more than once.
    """

    def wrapper(batch: DataFrame, run: Run) -> None:
        with cached(batch):
            handle(batch, run)

    return wrapper
