"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._resolve(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [
            self._relative(s)
            for s in self._system.globStatus(self._resolve(pattern)) or ()
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        statuses = self._system.globStatus(self._resolve(pattern))
        return self._relative(statuses[-1]) if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file; see `publish`."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing and renaming. Fail if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not publish {self.path}/{name}")

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        subdir = self._fresh_subfolder(prefix)
        self._system.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def working_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        subdir = self._fresh_subfolder(prefix)
        try:
            yield subdir.toString()
        finally:
            self._system.delete(subdir, True)

    def _fresh_subfolder(self, prefix: str):
        subdir = self._resolve(f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(subdir)
        return subdir
