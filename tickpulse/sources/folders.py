"""Directory listings and small marker files on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path, self._jvm = path, spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries with a leading underscore."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM so that a listing of any size is fetched in one Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith("_"))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file by writing a temporary file and renaming it, so partial writes are never visible."""
        temp_path = self._hadoop_path(self._root, f"_{name}.draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._hadoop_path(self._root, name)):
            raise OSError(f"Could not create {self.path}/{name}.")


class Journal:
    """An append-only log of job state, stored as numbered JSON files. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._notes = Folder(spark, path)

    def latest(self) -> dict | None:
        count = self._count()
        return json.loads(self._notes.read_text(str(count - 1))) if count else None

    def add(self, state: dict) -> None:
        self._notes.write_text(str(self._count()), json.dumps(state))

    def _count(self) -> int:
        """Return the first unused sequence number, using binary search to avoid listing the directory."""
        upper_bound = 1
        while self._notes.has(str(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda index: not self._notes.has(str(index))
        )
