"""Minimal file system helpers for any storage that Spark can access. No delete operations are exposed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _to_path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _system(self):
        return self._to_path(self.path).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._to_path(self.path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this directory matches the glob pattern."""
        return bool(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """List the full paths in this directory that match the glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern) or ()]

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths that match the glob pattern."""
        return [path.rsplit("/", 1)[-1] for path in self.matches(pattern)]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        src, dst = (
            self._to_path(f"{self.path}/{relative_path}")
            for relative_path in (name, new_name)
        )
        if self._system.exists(dst) or not self._system.rename(src, dst):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def make_folder(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._to_path(f"{self.path}/{name}"))

    def make_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._to_path(f"{self.path}/{name}"), False).close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self._system.create(self._to_path(f"{self.path}/{name}"), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _glob(self, pattern: str):
        return self._system.globStatus(self._to_path(f"{self.path}/{pattern}"))
