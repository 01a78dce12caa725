"""Directory operations on the cluster's file system, using Hadoop's FileSystem API."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches exactly `path`."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.published: set[str] = set()
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, subdir: str = "") -> list[str]:
        """List entry names in this directory or a subdirectory; empty if it doesn't exist."""
        return [
            path.rpartition("/")[2]
            for path in self.matches(f"{literal_glob(subdir)}/*")
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        segments = [segment for segment in pattern.split("/") if segment]
        glob_path = self._hadoop_path("/".join([literal_glob(self.path), *segments]))
        statuses = self._files.globStatus(glob_path)
        if statuses is None:
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per entry.
        to_paths, to_sequence = self._converters
        paths = to_sequence(to_paths(statuses)).mkString("\n").split("\n")
        return sorted(
            "/".join(path.split("/")[-len(segments) :]) for path in paths if path
        )

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a directory staged by this run to its final name, unless the target exists."""
        source = self._hadoop_path(self / staging_name)
        target = self._hadoop_path(self / name)
        if self._files.exists(target):
            return
        self._files.mkdirs(source)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            raise OSError(
                f"could not publish {self / name}; is another writer using {self.path}?"
            )
        self.published.add(name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by this run."""
        self._files.delete(self._hadoop_path(self / name), True)
        self.published.discard(name)

    def remove_at_exit(self, name: str) -> None:
        """Mark an entry created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path(self / name))

    @cached_property
    def _converters(self) -> tuple:
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        return to_paths, getattr(self._jvm, "scala.Predef").genericWrapArray
