"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def holds_data(self, path: str) -> bool:
        """Return whether `path` is a data file or a directory with entries Spark would read."""
        entries = self._fs.listStatus(self._path(path))
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src_path: str, dst_path: str) -> None:
        self.make(posixpath.dirname(dst_path))
        if self.exists(dst_path) or not self._fs.rename(
            *map(self._path, (src_path, dst_path))
        ):
            raise FileExistsError(
                f"could not commit {dst_path}; is another job writing there?"
            )

    @contextmanager
    def staged(self, dst_path: str) -> Iterator[str]:
        """Yield a unique hidden staging path, then rename it to `dst_path` on success.

        Readers never see a partially written directory. On failure, the staging path is deleted.
        """
        staging = posixpath.join(posixpath.dirname(dst_path), f"_staging-{uuid4().hex}")
        try:
            yield staging
            self.rename(staging, dst_path)
        except BaseException:
            self._fs.delete(self._path(staging), True)
            raise


class ManagedFolder(HadoopFileSystem):
    """A new directory under `parent`, owned by this instance and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        self.make(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.path))
