"""Session-level helpers: shared scratch space, checkpointing, caching, concurrent actions and retries."""

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="candleworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/candleworks-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>)) LIMIT 0"
    )


def spread(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that may have too few row groups to use all cores. Use only before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_column)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_for_fan_out(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, since AQE would coalesce partitions by their current size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from their lineage.

    `fill` materializes the cache eagerly so that concurrent actions do not each compute it. Disable it only if the
    first action runs alone.
    """
    rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Values already set by an overlapping block are restored by that block."""
    previous_conf = {
        key: old
        for key, new in values.items()
        if (old := spark.conf.get(key, None)) != new
    }
    for key in previous_conf:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Every step runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    errors = [future.exception() for future in futures if future.exception()]
    for error in errors[1:]:
        errors[0].add_note(f"Another step failed too: {error!r}")
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], Any]) -> Iterator[Future]:
    """Run `step` in a background thread while the block executes, yielding a future for its result."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(inheritable_thread_target(spark)(step))


def call_with_retries(
    step: Callable[[], Any], attempts: int, pause_seconds: float
) -> Any:
    """Call `step` until it succeeds, up to `attempts` times with a fixed delay. Raise the last error if all fail."""
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    for attempt in range(1, attempts):
        try:
            return step()
        except Exception as error:
            _log.warning(
                "Attempt %s of %s failed, next in %s s: %s",
                attempt,
                attempts,
                pause_seconds,
                error,
            )
            time.sleep(pause_seconds)
    return step()
