"""Intermediate tables in the shared folder, which truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from candleworks.runtime import new_scratch_path, settings, get_shared_folder
from candleworks.sinks.files import Folder

Writer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a table is written, so delete them immediately rather than at the next garbage
# collection. Arrow batches are capped by byte size because a single row may hold megabytes.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# Small row groups, size-checked from the first row, keep tables with very large rows splittable and reader memory low.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` once to a new Parquet table, by default in the shared folder, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with settings(spark, _WRITE_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Writer]:
    """Yield a function like `materialize` that writes to a temporary folder, which is deleted on exit."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    folder_name = shared_folder.new_working_folder("candleworks-working")
    table_ids = count()
    try:
        yield lambda df: materialize(
            df, shared_folder.path_of(f"{folder_name}/{next(table_ids)}")
        )
    finally:
        shared_folder.discard(folder_name)


def smaller_splits(spark: SparkSession, times: int) -> AbstractContextManager[None]:
    """Temporarily divide the input split size by `times`, for steps that hold far more in memory than they read."""
    current_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(max(1, current_bytes // times))},
    )
