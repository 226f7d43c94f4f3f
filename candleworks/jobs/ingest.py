"""Jobs that classify landed responses and incrementally ingest new files as typed bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from candleworks.jobs.staging import response_quarantine
from candleworks.operators.normalize import normalize
from candleworks.runtime import cached, run_concurrently
from candleworks.schemas import DAILY, DATE, LONG, STRING, struct_of
from candleworks.sinks.runs import Run, RunOutput
from candleworks.sinks.store import Store
from candleworks.sources.landing import stream_landed
from candleworks.sources.responses import (
    decode_responses,
    filter_rejected_responses,
    clear_decoded_bodies,
)
from candleworks.streaming.batches import on_cached_batch, start_foreach_batch

RESPONSE_OUTCOME_SCHEMA = struct_of(
    response_id=LONG, ticker=STRING, run_date=DATE, outcome=STRING, n_bars=LONG
)


def classify_responses(store: Store, run: Run, responses: DataFrame) -> DataFrame:
    """Record each response's outcome and bar count, quarantine rejected responses, and return the outcomes."""
    outcomes = store.results("response_outcomes", RESPONSE_OUTCOME_SCHEMA)
    decoded = clear_decoded_bodies(decode_responses(responses))
    with cached(
        decoded.withColumn("n_bars", array_size("bars").cast("bigint")).drop("bars")
    ) as classified:
        run_concurrently(
            store.spark,
            lambda: outcomes.write(run, classified),
            lambda: response_quarantine(store).write(
                run, filter_rejected_responses(classified)
            ),
        )
    return outcomes.read_run(run)


def ingested_bars(store: Store) -> RunOutput:
    """Return the output that holds all ingested bars with their `run_date`, without deduplication."""
    return store.results("ingested_bars", struct_of(DAILY.schema, run_date=DATE))


def ingest_new_files(store: Store, landing_path: str) -> None:
    """Append bars from all unprocessed files in the landing directory and quarantine their failed responses.

    The files are read as a stream that stops once it has caught up; its checkpoint tracks which files were processed.
    """

    @on_cached_batch
    def ingest_batch(decoded: DataFrame, run: Run) -> None:
        response_counts = decoded.groupBy("run_date").agg(
            count("*").alias("n_responses")
        )
        run_concurrently(
            store.spark,
            lambda: ingested_bars(store).write(
                run, normalize(decoded, keep=["run_date"])
            ),
            lambda: response_quarantine(store).write(
                run, filter_rejected_responses(decoded)
            ),
            lambda: _ingest_receipts(store).write(run, response_counts),
        )

    decoded_stream = clear_decoded_bodies(
        decode_responses(stream_landed(store.spark, landing_path))
    )
    start_foreach_batch(
        store, "ingest", decoded_stream, ingest_batch
    ).awaitTermination()


def summarize_ingest(store: Store) -> DataFrame:
    """Summarize the responses received and rejected and the bars appended by `ingest_new_files`, per run date."""
    received_counts = (
        _ingest_receipts(store)
        .read()
        .groupBy("run_date")
        .agg(F.sum("n_responses").alias("n_responses"))
    )
    quarantined = (
        response_quarantine(store).read().filter(col("run_id").startswith("ingest-"))
    )
    rejected_counts = quarantined.groupBy("run_date").agg(
        count("*").alias("n_rejected")
    )
    bar_stats = (
        ingested_bars(store)
        .read()
        .groupBy("run_date")
        .agg(
            count("*").alias("n_bars"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("trading_volume").alias("total_volume"),
        )
    )
    summary = received_counts.join(rejected_counts, "run_date", "left").join(
        bar_stats, "run_date", "left"
    )
    return summary.fillna(0, ["n_rejected", "n_bars"])


def _ingest_receipts(store: Store) -> RunOutput:
    return store.results("ingest_receipts", struct_of(run_date=DATE, n_responses=LONG))
