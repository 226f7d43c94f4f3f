"""Storage layout for all job outputs under a single root directory."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from candleworks.runtime import new_scratch_path
from candleworks.schemas import DAILY, Grain
from candleworks.sinks.dated_table import DatePartitionedTable
from candleworks.sinks.run_log import RunLog
from candleworks.sinks.runs import Quarantine, RunOutput


class Store:
    """A root directory accessible to every executor. Defaults to a new path in the session's shared directory.

    A store keeps no state in memory, so restarting a job only requires the same root.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self.run_log = RunLog(spark, f"{self.root}/run_log")

    def table(
        self, name: str, schema: StructType, time_column: str
    ) -> DatePartitionedTable:
        """Get or create an updatable, date-partitioned table."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/tables/{name}", schema, time_column
        ).create()

    def bar_table(self, grain: Grain = DAILY) -> DatePartitionedTable:
        """Get or create the ten-column bar table for a grain."""
        return self.table(f"{grain.name}_bars", grain.schema, grain.time_column)

    def staging(self, name: str, schema: StructType) -> RunOutput:
        """Return the output for batches staged before loading."""
        return RunOutput(self.spark, f"{self.root}/staging/{name}", schema)

    def quarantine(self, name: str, schema: StructType) -> RunOutput:
        """Return the output for rows quarantined for inspection."""
        return Quarantine(self.spark, f"{self.root}/quarantine/{name}", schema)

    def outbox(self, name: str, schema: StructType) -> RunOutput:
        """Return the output for alerts and messages pending delivery."""
        return RunOutput(self.spark, f"{self.root}/outbox/{name}", schema)

    def dated_outbox(
        self, name: str, schema: StructType, time_column: str
    ) -> DatePartitionedTable:
        """Get or create an outbox with one message per date, kept up to date until delivery."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/outbox/{name}", schema, time_column
        ).create()

    def results(self, name: str, schema: StructType) -> RunOutput:
        """Return an append-only output for any other run results."""
        return RunOutput(self.spark, f"{self.root}/results/{name}", schema)

    def landing(self, name: str) -> str:
        """Return the landing directory for raw input files."""
        return f"{self.root}/landing/{name}"

    def memory(self, name: str) -> str:
        """Return the directory for streaming state persisted between micro-batches."""
        return f"{self.root}/memory/{name}"

    def progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/progress/{stream_name}"
