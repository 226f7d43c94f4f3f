"""Streaming counts of request outcomes per run."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candleworks.runtime import settings
from candleworks.schemas import DATE, LONG, struct_of
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.sources.responses import OUTCOMES, decode_responses, count_outcomes
from candleworks.streaming.batches import start_foreach_batch

FETCH_HEALTH_SCHEMA = struct_of(
    run_date=DATE, **{f"n_{outcome}": LONG for outcome in OUTCOMES}, n_empty=LONG
)

# A query copies the session config at startup. Spark creates one state store per shuffle partition, and this state is
# too small to need many.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def read_fetch_health(store: Store) -> DataFrame:
    """Read the outcome counts as of the last completed micro-batch."""
    return _get_snapshot_output(store).read_latest()


def start_fetch_health(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count incoming responses by run and outcome, and write a full snapshot after each micro-batch.

    The state is one row per run date, so no watermark is needed and late responses are always counted.
    """

    def write_snapshot(counts: DataFrame, run: Run) -> None:
        # Spark commits a batch's state as the batch is read, so a replay must write its snapshot again.
        _get_snapshot_output(store).replace(run, counts)

    outcome_counts = count_outcomes(decode_responses(responses))
    with settings(responses.sparkSession, _STATE_PARTITIONS_CONF):
        return start_foreach_batch(
            store, "fetch-health", outcome_counts, write_snapshot, every, "complete"
        )


def _get_snapshot_output(store: Store) -> RunOutput:
    return store.results("fetch_health", FETCH_HEALTH_SCHEMA)
