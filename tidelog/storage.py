"""File operations on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class Storage:
    """A thin wrapper around the Hadoop FileSystem API for paths under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._claimed: set[str] = set()
        self.root = root.rstrip("/")

    @cached_property
    def _join_paths(self) -> Callable[[object], str]:
        """A function that joins a listing's paths in the JVM, avoiding a Py4J call per path."""
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_sequence = getattr(self._jvm, "scala.Predef").genericWrapArray
        return lambda statuses: to_sequence(to_paths(statuses)).mkString("\n")

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def is_file(self) -> bool:
        """Return whether the root is a file."""
        return self._fs.isFile(self._path(self.root))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._fs.exists(self._path(self.path(name)))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob ``pattern``, relative to the root."""
        statuses = self._fs.globStatus(self._path(self.path(pattern)))
        paths = self._join_paths(statuses).split("\n") if statuses else []
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def names(self, pattern: str) -> list[str]:
        """Return each match's path segment at the first ``*`` in ``pattern``, sorted."""
        depth = pattern[: pattern.index("*")].count("/")
        return sorted(path.split("/")[depth] for path in self.matches(pattern))

    def numbers(self, pattern: str) -> list[int]:
        """Return the sorted values of the ``<label>=<number>`` directories found by ``names``."""
        return sorted(int(name.partition("=")[2]) for name in self.names(pattern))

    def size(self, name: str) -> int:
        """Return the total size of a directory in bytes, or 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._fs.getContentSummary(self._path(self.path(name))).getLength()

    def make_folder(self, name: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(self.path(name)))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory."""
        if not self._fs.rename(
            self._path(self.path(name)), self._path(self.path(new_name))
        ):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def claim(self, name: str) -> str:
        """Register a directory that does not exist yet for ``release``, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._claimed.add(name)
        return self.path(name)

    def release(self, name: str) -> None:
        """Delete a directory recursively, only if this instance claimed it or its parent."""
        if not self._claimed.isdisjoint({name, name.rpartition("/")[0]}):
            self._fs.delete(self._path(self.path(name)), True)
            descendants = [
                path for path in list(self._claimed) if path.startswith(f"{name}/")
            ]
            self._claimed.difference_update([name, *descendants])
