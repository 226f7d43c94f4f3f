"""Small-file I/O and directory listing on the file system Spark is configured to use."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._working_folders: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._entry(name))

    def exists(self) -> bool:
        """Return whether this directory exists."""
        return self.has("")

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def partitions(self, column: str) -> list[str]:
        """Return the sorted partition values of the `<column>=<value>` subdirectories."""
        return sorted(
            name.removeprefix(f"{column}=")
            for name in self._names_in("")
            if name.startswith(f"{column}=")
        )

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a JSON file."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a value written by `write_note`. Return None if the file is missing or only partially written."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def is_written(self, name: str) -> bool:
        """Return whether the subdirectory has the `_SUCCESS` marker of a completed `write`."""
        return self.has(f"{name}/_SUCCESS")

    def write(self, name: str, writer: DataFrameWriter) -> None:
        """Write to the subdirectory, overwriting any previous attempt."""
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("overwrite").save(self.path_of(name))

    def write_once(self, name: str, writer: DataFrameWriter) -> None:
        """Write to the subdirectory unless a previous attempt completed."""
        if not self.is_written(name):
            self.write(name, writer)

    def new_working_folder(self, parent: str) -> str:
        """Register and return a unique working directory name under `parent`."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._working_folders.add(name)
        return name

    def publish_files(self, source_dir: str, target_dir: str) -> None:
        """Move data files between subdirectories, each file atomically. A retry moves any remaining files."""
        if self.has(target_dir):
            files = (
                name for name in self._names_in(source_dir) if name.startswith("part-")
            )
            moves = [(f"{source_dir}/{name}", f"{target_dir}/{name}") for name in files]
        else:
            moves = [(source_dir, target_dir)]
        for source, target in moves:
            if not self._fs.rename(self._entry(source), self._entry(target)):
                raise OSError(
                    f"could not move {self.path_of(source)} to {self.path_of(target)}"
                )

    def discard(self, name: str) -> None:
        """Delete a directory registered by this instance's `new_working_folder`. Raise ValueError for any other."""
        if name not in self._working_folders:
            raise ValueError(f"{name} is not a working folder of this run")
        self._fs.delete(self._entry(name), True)

    def _names_in(self, name: str) -> list[str]:
        statuses = self._fs.listStatus(self._entry(name)) if self.has(name) else []
        return [status.getPath().getName() for status in statuses]

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))
