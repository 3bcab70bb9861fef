"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the sorted matches."""
        statuses = self._system.globStatus(self._path)
        if not statuses:
            return []
        # Fetch the paths as one delimited string to avoid several JVM calls per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return (
            self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def last_match(self) -> str | None:
        """Return the last of :meth:`matches`, if any, without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def mounted_path(self) -> str | None:
        """Return the OS path if this location is on a local disk or mounted share, otherwise ``None``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class ScratchFolder(Location):
    """A randomly named temporary folder. These are the only locations that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/desklake-work-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._path)


def write_text_files(df: DataFrame, path: str, partition_column: str) -> None:
    """Write each ``value`` as a single-line file under a new mounted folder, partitioned by an integer column.

    This bypasses Hadoop's local file system, which adds a checksum file per file and, without its native library,
    spawns a process for every file and folder. For small files that overhead far exceeds the write time.
    """

    def write_partition(partition: Iterator[Row]) -> None:
        task_context = TaskContext.get()
        for index, (key, text) in enumerate(partition):
            folder = Path(
                path, f"{partition_column}={_NULL_PARTITION if key is None else key}"
            )
            folder.mkdir(parents=True, exist_ok=True)
            temp_path = folder / f".{task_context.taskAttemptId()}.draft"
            temp_path.write_text(f"{text or ''}\n", "utf-8", newline="")
            temp_path.replace(
                folder / f"part-{task_context.partitionId():05d}-{index:09d}.txt"
            )

    # Sort so that file names are deterministic across task retries.
    df.select(partition_column, "value").sortWithinPartitions(
        partition_column, "value"
    ).foreachPartition(write_partition)
