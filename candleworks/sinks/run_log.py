"""Load audit log: one row per failed attempt and one per successful run, each with a status message."""

import html
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from candleworks.runtime import create_empty_df
from candleworks.schemas import ACTIONS, DATE, LONG, STRING, TIME, struct_of
from candleworks.sinks.database import DatabaseError
from candleworks.sinks.files import Folder
from candleworks.sinks.runs import Run

SUCCESS = "success"
DATABASE_ERROR = "database_error"
UNEXPECTED_ERROR = "unexpected_error"

# Notification subject and body template for each status.
STATUS_MESSAGES = {
    SUCCESS: ("Estado del Proceso ETL: Exito", "El job termino con exito"),
    DATABASE_ERROR: ("Error en el Proceso ETL", "Se encontró un error: {error}"),
    UNEXPECTED_ERROR: (
        "Error inesperado en el Proceso ETL",
        "Se encontró un error inesperado: {error}",
    ),
}

_ENTRY_SCHEMA = struct_of(
    run_date=DATE,
    step=STRING,
    error_text=STRING,
    n_updated=LONG,
    n_inserted=LONG,
    n_kept=LONG,
    subject=STRING,
    body=STRING,
)
RUN_LOG_SCHEMA = struct_of(_ENTRY_SCHEMA, logged_at=TIME, run_id=STRING, status=STRING)


class RunLog:
    """A Parquet table partitioned by `run_id` and `status`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def is_loaded(self, run: Run) -> bool:
        """Return whether the run's load has succeeded."""
        return self.folder.is_written(_partition_path(run, SUCCESS))

    def load_once(self, run: Run, load_fn: Callable[[], Counter[str]]) -> None:
        """Run and log the load with `record`, unless the run has already succeeded."""
        if not self.is_loaded(run):
            self.record(run, load_fn)

    def record(self, run: Run, load_fn: Callable[[], Counter[str]]) -> None:
        """Call `load_fn` and log its row counts on the run's first success. Log and re-raise any failure."""
        with self.failures_of(run, "load"):
            counts = load_fn()
        entry_df = self._entry(
            run,
            SUCCESS,
            step="load",
            **{f"n_{action}": counts[action] for action in ACTIONS},
        )
        self.folder.write_once(
            _partition_path(run, SUCCESS), entry_df.write.format("parquet")
        )

    @contextmanager
    def failures_of(self, run: Run, step: str) -> Iterator[None]:
        """Log any exception raised in the block with its message, then re-raise it."""
        try:
            yield
        except Exception as error:
            status = (
                DATABASE_ERROR if isinstance(error, DatabaseError) else UNEXPECTED_ERROR
            )
            entry_df = self._entry(
                run, status, step=step, error_text=f"{type(error).__name__}: {error}"
            )
            entry_df.write.mode("append").parquet(
                self.folder.path_of(_partition_path(run, status))
            )
            raise

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not self.folder.exists():
            return create_empty_df(self.spark, RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.folder.path)

    def _entry(self, run: Run, status: str, **values: Any) -> DataFrame:
        subject, template = STATUS_MESSAGES[status]
        body = template.format(
            error=html.escape(values.get("error_text", ""), quote=False)
        )
        values |= {"run_date": run.run_date, "subject": subject, "body": body}
        return self.spark.range(1, numPartitions=1).select(
            *(
                lit(values.get(field.name)).cast(field.dataType).alias(field.name)
                for field in _ENTRY_SCHEMA
            ),
            expr("convert_timezone('UTC', localtimestamp()) AS logged_at"),
        )


def _partition_path(run: Run, status: str) -> str:
    return f"run_id={run.id}/status={status}"
