"""Deduplicate a stream by key across micro-batches.

Streaming `dropDuplicates` would shuffle all duplicates of a row to one task, and would need a watermark that drops late
data. Instead, each batch is anti-joined to a table of previously seen keys, which is exact for any arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from candleworks.schemas import DATE, LONG, struct_of
from candleworks.sinks.files import Folder
from candleworks.sinks.runs import Run
from candleworks.sinks.store import Store


class SeenKeys:
    """A Parquet table of seen keys, partitioned by the date of `time_column`, which must be a non-null key column.

    Each batch reads only the partitions for its own dates, so its cost does not grow with the stream's history.
    """

    def __init__(
        self, store: Store, name: str, key: StructType, time_column: str
    ) -> None:
        self._spark = store.spark
        self._folder = Folder(store.spark, store.memory(name))
        self._key = key
        self._time = col(time_column)
        self._time_type = key[time_column].dataType
        self._date = self._time.cast("date").alias("key_date")

    def admit(self, run: Run, batch: DataFrame) -> DataFrame:
        """Record a micro-batch's keys and return the rows whose keys are new. A replay returns the same rows.

        Only earlier keys within the batch's time range can match. If there are none, `batch` itself is returned.
        """
        min_max_exprs = (agg_fn(self._time).cast("string") for agg_fn in (F.min, F.max))
        dates, *time_range = batch.agg(
            collect_set(self._date).cast("array<string>"), *min_max_exprs
        ).first()
        partition_names = (f"key_date={date}" for date in dates)
        existing_paths = [
            self._folder.path_of(name)
            for name in partition_names
            if self._folder.has(name)
        ]
        batch_keys = batch.select(
            *self._key.names, self._date, lit(run.batch_no).alias("batch_no")
        )
        writer = batch_keys.hint("rebalance", "key_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("key_date", "batch_no").parquet(
            self._folder.path, mode="overwrite"
        )
        if not existing_paths:
            return batch
        reader = self._spark.read.schema(
            struct_of(self._key, key_date=DATE, batch_no=LONG)
        )
        previous_keys = (
            reader.option("basePath", self._folder.path)
            .parquet(*existing_paths)
            .filter(col("batch_no") < run.batch_no)
        )
        keys_in_range = previous_keys.filter(
            self._time.between(
                *(lit(bound).cast(self._time_type) for bound in time_range)
            )
        )
        return (
            batch
            if keys_in_range.isEmpty()
            else batch.join(keys_in_range, self._key.names, "left_anti")
        )
