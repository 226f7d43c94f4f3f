"""A plain, date-partitioned Parquet table with recoverable partition rewrites.

Parquet has no UPDATE, so a change reads the partitions it may affect and stages only what differs. Partitions with
modified rows are replaced by dynamic partition overwrite. Insert-only partitions have the staged files moved in, and
all others keep their files. Publishing is not atomic across partitions, so the staged change is recorded first. An
interrupted change is completed by the next one; until then, `read` takes the unpublished rows from the staging folder.

A table supports one writer at a time. Any Parquet reader can read it.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Self, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from candleworks.runtime import cached, create_empty_df, settings, run_concurrently
from candleworks.schemas import (
    ACTION,
    CHANGED,
    DATE,
    INSERTED,
    KEPT,
    QUARANTINED,
    UPDATED,
    SchemaMismatchError,
    conform_to_schema,
    struct_of,
)
from candleworks.sinks.files import Folder

PARTITION_COLUMN = "event_date"
# Partition dates are passed as ISO strings. This value identifies the partition for null dates.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEMA_FILE = "_schema.json"
_SEEDING_FILE = "_seeding.json"
_ROW_COUNTS_FILE = "_rows_per_date.json"
_STAGED_CHANGE_FILE = "_latest_draft.json"
# Duplicate rows compress to almost nothing, so file size alone would not bound the cost of reading a file.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 4_000_000}
# Opening a partition's file has a fixed cost regardless of row count, so keep AQE from coalescing small write tasks.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class _StagedChange(TypedDict):
    """Manifest of a staged change: partitions to replace or append to, and resulting row counts by date and action."""

    change_id: str
    folder: str
    replaced: list[str]
    extended: list[str]
    sizes: dict[str, int]
    counts: dict[str, int]


class DatePartitionedTable:
    """A Parquet table with a declared schema, partitioned by the date of `time_column`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str = PARTITION_COLUMN,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._time_column = time_column
        self._stored_schema = (
            schema
            if PARTITION_COLUMN in schema.names
            else struct_of(schema, event_date=DATE)
        )

    def create(self) -> Self:
        """Create the table if it does not exist. An existing table is left unchanged but must have the same schema."""
        existing_schema = self.folder.read_note(_SCHEMA_FILE)
        if existing_schema is None:
            self.folder.write_note(_SCHEMA_FILE, self.schema.simpleString())
        elif existing_schema != self.schema.simpleString():
            raise SchemaMismatchError(
                f"{self.folder.path} holds {existing_schema}, not {self.schema.simpleString()}"
            )
        return self

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog for SQL readers."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._stored_schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION :location",
            {"name": name, "location": self.folder.path},
        )
        self.spark.catalog.recoverPartitions(name)

    def seed(self, df: DataFrame) -> bool:
        """Load a new table's initial rows, or restart an interrupted seed. Return False if the table is in use."""
        in_use = self.dates() or any(
            map(self.folder.has, (_ROW_COUNTS_FILE, _STAGED_CHANGE_FILE))
        )
        if in_use and not self._is_half_seeded():
            return False
        df = conform_to_schema(df, self.schema)
        date_counts = self._sizes_of(df)
        self.folder.write_note(_SEEDING_FILE, True)
        with settings(self.spark, _PARALLEL_WRITE_CONF):
            self.overwrite_dates(self._gathered(df), sorted(date_counts))
        self.folder.write_note(_ROW_COUNTS_FILE, date_counts)
        return True

    def read(self) -> DataFrame:
        """Read all rows, including those staged by an interrupted change."""
        manifest = self._unfinished_draft()
        if manifest is None:
            return self._scan([self.folder.path])
        staged_df = self._read_draft(manifest).select(self.schema.names)
        return self.read_dates(set(self.dates()) - set(manifest["replaced"])).union(
            staged_df
        )

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the published rows for `dates` without listing files in other partitions."""
        paths = self._paths_of(dates)
        return self._scan(paths) if paths else create_empty_df(self.spark, self.schema)

    def dates(self) -> list[str]:
        """List the table's partition dates."""
        return self.folder.partitions(PARTITION_COLUMN)

    def date_of_row(self) -> Column:
        """Return an expression for a row's partition value, in the format used by `dates`."""
        return coalesce(
            col(self._time_column).cast("date").cast("string"), lit(NULL_PARTITION)
        )

    def dates_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition dates in `df`. At most one value per calendar day is collected."""
        return sorted(self._sizes_of(df))

    def rewrite(
        self,
        change_id: str,
        dates: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        set_aside: Callable[[DataFrame], None] = lambda df: None,
        insert_dates: Iterable[str] = (),
    ) -> Counter[str]:
        """Rewrite the partitions for `dates` by applying `transform` to their rows, exactly once per `change_id`.

        The transform may tag rows with an `action`. Quarantined rows (tagged 'set_aside') are passed to the `set_aside`
        callback instead of being stored, and nothing is overwritten until it succeeds. A transform that returns every
        stored row may flag modified rows as `changed`; then only their partitions are replaced. Rows tagged 'inserted'
        may also be appended to the partitions for `insert_dates`, without reading their existing rows.

        Return row counts per action, with rows in other partitions counted as 'kept'. A repeated call returns the same
        counts.
        """
        if self._is_half_seeded():
            raise RuntimeError(
                f"{self.folder.path} holds only part of its history; seed it again first"
            )
        self.recover()
        if not self.has_applied(change_id):
            manifest = self._write_draft(
                change_id, set(dates), transform, set_aside, set(insert_dates)
            )
            self.folder.write_note(_STAGED_CHANGE_FILE, manifest)
            self._publish(manifest)
            self.folder.discard(manifest["folder"])
        return self._counts_of(change_id)

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change has been fully published."""
        return self._counts_of(change_id) is not None

    def recover(self) -> None:
        """Finish publishing the latest change if it was interrupted while overwriting partitions."""
        if manifest := self._unfinished_draft():
            self._publish(manifest)

    def overwrite_dates(self, df: DataFrame, dates: Sequence[str]) -> None:
        """Overwrite the partitions for `dates` with `df`, which must include and be partitioned by `event_date`."""
        if dates:
            writer = df.write.mode("overwrite").options(
                partitionOverwriteMode="dynamic", **_FILE_SIZE_OPTIONS
            )
            writer.partitionBy(PARTITION_COLUMN).parquet(self.folder.path)

    def _write_draft(
        self,
        change_id: str,
        dates: set[str],
        transform: Callable[[DataFrame], DataFrame],
        set_aside: Callable[[DataFrame], None],
        insert_dates: set[str],
    ) -> _StagedChange:
        staging_folder = self.folder.new_working_folder("_drafts")
        df = transform(self.read_dates(dates))
        conform_to_schema(df, self.schema)
        defaults = {ACTION: lit(UPDATED), CHANGED: lit(True)}
        tagged_df = df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        with cached(tagged_df, fill=False):
            date_counts, action_counts, changed_dates, appended_dates = self._tally(
                tagged_df
            )
            replaced_dates = changed_dates if CHANGED in df.columns else dates
            if (
                unread_dates := date_counts.keys()
                - dates
                - (insert_dates - changed_dates)
            ):
                raise ValueError(
                    f"the change would overwrite dates that it has not read: {sorted(unread_dates)}"
                )

            on_replaced_date = self.date_of_row().isin(sorted(replaced_dates))
            should_stage = (col(ACTION) == INSERTED) | (
                col(ACTION) != QUARANTINED
            ) & on_replaced_date
            writer = (
                self._gathered(tagged_df.filter(should_stage))
                .write.options(**_FILE_SIZE_OPTIONS)
                .partitionBy(PARTITION_COLUMN)
            )
            with settings(df.sparkSession, _PARALLEL_WRITE_CONF):
                run_concurrently(
                    self.spark,
                    lambda: writer.parquet(self.folder.path_of(staging_folder)),
                    lambda: set_aside(tagged_df.filter(col(ACTION) == QUARANTINED)),
                )

        # Carry row counts forward between changes to avoid recounting untouched partitions.
        previous_counts = self.folder.read_note(_ROW_COUNTS_FILE) or self._sizes_of(
            self.read_dates(self.dates())
        )
        untouched_counts = {
            day: n_rows for day, n_rows in previous_counts.items() if day not in dates
        }
        action_counts[KEPT] += sum(untouched_counts.values())
        return _StagedChange(
            change_id=change_id,
            folder=staging_folder,
            replaced=sorted(replaced_dates),
            extended=sorted(appended_dates - replaced_dates),
            sizes=Counter(untouched_counts) + date_counts,
            counts=action_counts,
        )

    def _tally(
        self, tagged_df: DataFrame
    ) -> tuple[Counter[str], Counter[str], set[str], set[str]]:
        """Return row counts per date and per action, the dates with modified rows, and the dates with inserts."""
        date_counts = Counter()
        action_counts = Counter()
        changed_dates = set()
        appended_dates = set()
        for day, action, changed, n_rows in (
            tagged_df.groupBy(self.date_of_row(), ACTION, CHANGED).count().collect()
        ):
            action_counts[action] += n_rows
            if action != QUARANTINED:
                date_counts[day] += n_rows
            if action == INSERTED:
                appended_dates.add(day)
            elif changed:
                changed_dates.add(day)
        return date_counts, action_counts, changed_dates, appended_dates

    def _publish(self, manifest: _StagedChange) -> None:
        for day in manifest["extended"]:
            self.folder.publish_files(
                f"{manifest['folder']}/{PARTITION_COLUMN}={day}",
                f"{PARTITION_COLUMN}={day}",
            )
        self.overwrite_dates(
            self._read_draft(manifest),
            [day for day in manifest["replaced"] if day in manifest["sizes"]],
        )
        # Dynamic partition overwrite skips partitions that become empty, so clear them explicitly.
        for path in self._paths_of(manifest["replaced"] - manifest["sizes"].keys()):
            create_empty_df(self.spark, self.schema).drop(PARTITION_COLUMN).write.mode(
                "overwrite"
            ).parquet(path)
        self.folder.write_note(_ROW_COUNTS_FILE, manifest["sizes"])
        self.folder.write_note(
            _commit_marker_path(manifest["change_id"]), manifest["counts"]
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add `event_date` and rebalance on it, so a small partition uses one task and a skewed one uses several."""
        dated_df = df.select(self.schema.names).withColumn(
            PARTITION_COLUMN, col(self._time_column).cast("date")
        )
        return dated_df.hint("rebalance", PARTITION_COLUMN)

    def _is_half_seeded(self) -> bool:
        return self.folder.has(_SEEDING_FILE) and not self.folder.has(_ROW_COUNTS_FILE)

    def _counts_of(self, change_id: str) -> Counter[str] | None:
        action_counts = self.folder.read_note(_commit_marker_path(change_id))
        return None if action_counts is None else Counter(action_counts)

    def _unfinished_draft(self) -> _StagedChange | None:
        manifest = self.folder.read_note(_STAGED_CHANGE_FILE)
        return (
            manifest
            if manifest and not self.has_applied(manifest["change_id"])
            else None
        )

    def _read_draft(self, manifest: _StagedChange) -> DataFrame:
        """Read the staged rows whose files have not been moved into the table."""
        return self.spark.read.schema(self._stored_schema).parquet(
            self.folder.path_of(manifest["folder"])
        )

    def _paths_of(self, dates: Iterable[str]) -> list[str]:
        partition_names = (f"{PARTITION_COLUMN}={day}" for day in dates)
        return [
            self.folder.path_of(name)
            for name in partition_names
            if self.folder.has(name)
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _sizes_of(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.date_of_row()).count().collect())


def _commit_marker_path(change_id: str) -> str:
    return f"_changes/{change_id}.json"
