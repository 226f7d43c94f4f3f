"""Run identifiers and idempotent outputs that each run appends to exactly once, regardless of retries."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candleworks.runtime import create_empty_df
from candleworks.schemas import STRING, conform_to_schema, struct_of
from candleworks.sinks.files import Folder

DAILY_LABEL = "daily"


@dataclass(frozen=True)
class Run:
    """One unit of work, such as a daily load or a micro-batch. Retries share the same `id`."""

    id: str
    run_date: date | None = None
    batch_no: int | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z0-9][a-z0-9-]{0,63}", self.id):
            raise ValueError(
                f"a run id names folders and tables; use up to 64 of a-z, 0-9 and '-', not {self.id!r}"
            )

    @classmethod
    def on(cls, run_date: date, label: str = DAILY_LABEL) -> Self:
        """Create the run for the given date and label."""
        return cls(f"{label}-{run_date}", run_date)

    @classmethod
    def of_batch(cls, stream_name: str, batch_no: int) -> Self:
        """Create the run for one micro-batch of a stream. The ids sort in batch order."""
        return cls(f"{stream_name}-{batch_no:010d}", batch_no=batch_no)

    @property
    def previous(self) -> Self | None:
        """The run for the previous micro-batch, if any."""
        return (
            self.of_batch(self.id.rpartition("-")[0], self.batch_no - 1)
            if self.batch_no
            else None
        )


class RunOutput:
    """An append-only Parquet table with one `run_id` partition per run."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def has(self, run: Run) -> bool:
        """Return whether the run's partition has been committed."""
        return self.folder.is_written(f"run_id={run.id}")

    def write(self, run: Run, df: DataFrame) -> None:
        """Write the run's partition unless it is already committed. Columns are matched by name."""
        if not self.has(run):
            self.replace(run, df)

    def replace(self, run: Run, df: DataFrame) -> None:
        """Overwrite the run's partition. Columns are matched by name."""
        self.folder.write(
            f"run_id={run.id}",
            conform_to_schema(df, self.schema).write.format("parquet"),
        )

    def latest_run(self) -> Run | None:
        """Return the committed run with the highest id, if any."""
        return next(
            filter(self.has, map(Run, reversed(self.folder.partitions("run_id")))), None
        )

    def read_run(self, run: Run) -> DataFrame:
        """Read the partition of one committed run."""
        return self.read_runs([run])

    def read_runs(self, runs: Sequence[Run]) -> DataFrame:
        """Read the partitions of the given committed runs without listing files in other partitions."""
        if missing_ids := [run.id for run in runs if not self.has(run)]:
            raise FileNotFoundError(
                f"{self.folder.path} lacks the rows of {', '.join(missing_ids)}"
            )
        paths = [self.folder.path_of(f"run_id={run.id}") for run in runs]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def read_latest(self) -> DataFrame:
        """Read the partition of `latest_run`, for outputs where each run writes a snapshot."""
        latest = self.latest_run()
        return self.read_runs([latest] if latest else [])

    def read_previous(self, run: Run) -> DataFrame:
        """Read the previous micro-batch's partition. Return an empty DataFrame for the first batch."""
        return self.read_runs([run.previous] if run.previous else [])

    def read(self) -> DataFrame:
        """Read all runs, including the `run_id` partition column."""
        schema = struct_of(self.schema, run_id=STRING)
        if not self.folder.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder.path)


class Quarantine(RunOutput):
    """An output for rejected rows. These are few and spread across tasks, so they are rebalanced to avoid small files."""

    def replace(self, run: Run, df: DataFrame) -> None:
        super().replace(run, conform_to_schema(df, self.schema).hint("rebalance"))
