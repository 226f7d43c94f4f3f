"""Replay archived data through a streaming job to rebuild its outputs or test it on known input."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from candleworks.runtime import run_concurrently
from candleworks.sinks.files import Folder

StartJob = Callable[[DataFrame], StreamingQuery]

_BOUNDARIES_FILE = "_cuts.json"


def replay(
    archive: DataFrame,
    arrival_column: str,
    landing_path: str,
    start_job: StartJob,
    n_batches: int = 3,
) -> None:
    """Split the archive into slices by the non-null `arrival_column` and feed them to a streaming job in order.

    For each slice, `start_job` receives a stream of all slices so far and runs until it has caught up, so the job
    resumes from its checkpoint for every slice after the first. An interrupted replay is safe to retry.
    """
    spark = archive.sparkSession
    landing_dir = Folder(spark, landing_path)
    slices = _split_archive(archive, arrival_column, landing_dir, n_batches)
    run_concurrently(
        spark,
        *(
            partial(landing_dir.write_once, name, slices[name].write.format("parquet"))
            for name in slices
        ),
    )
    for n_available in range(1, len(slices) + 1):
        slice_glob = "{" + ",".join(list(slices)[:n_available]) + "}"
        start_job(
            spark.readStream.schema(archive.schema).parquet(
                landing_dir.path_of(slice_glob)
            )
        ).awaitTermination()


def _split_archive(
    archive: DataFrame, arrival_column: str, landing_dir: Folder, n_slices: int
) -> dict[str, DataFrame]:
    """Split the archive into slices of roughly equal size.

    The boundaries are approximate percentiles, so they are persisted to give a retry the same slices.
    """
    boundaries = landing_dir.read_note(_BOUNDARIES_FILE)
    if boundaries is None:
        percentiles = percentile_approx(
            arrival_column, [i / n_slices for i in range(1, n_slices + 1)], 100
        )
        boundaries = (archive.agg(percentiles.cast("array<string>")).first()[0] or [])[
            :-1
        ]
        landing_dir.write_note(_BOUNDARIES_FILE, boundaries)
    above_boundary = [
        col(arrival_column)
        > lit(boundary).cast(archive.schema[arrival_column].dataType)
        for boundary in boundaries
    ]
    predicate_pairs = pairwise([lit(True), *above_boundary, lit(False)])
    return {
        f"slice-{i}": archive.filter(above_lower & ~above_upper)
        for i, (above_lower, above_upper) in enumerate(predicate_pairs)
    }
