"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system given by its URI scheme: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at this relative path."""
        return self._system.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted subdirectory names, or an empty list if the directory is missing."""
        if not self._system.exists(self._path):
            return []
        entries = self._system.listStatus(self._path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def add_marker(self, name: str) -> None:
        """Atomically create an empty marker file."""
        self._system.create(self._new_path(self._path, name), False).close()

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file. Return None if it is missing or empty."""
        if not self.holds(name):
            return None
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return json.loads(stream.readAllBytes() or "null")

    def write_json(self, name: str, content: Any) -> None:
        """Create or overwrite a small JSON file."""
        with closing(
            self._system.create(self._new_path(self._path, name), True)
        ) as stream:
            stream.write(json.dumps(content).encode())

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or directory between relative paths. The destination must not exist."""
        src, dst = (
            self._new_path(self._path, rel_path) for rel_path in (name, new_name)
        )
        self._system.mkdirs(dst.getParent())
        if self.holds(new_name) or not self._system.rename(src, dst):
            raise OSError(f"Could not rename {src.toString()} to {dst.toString()}")

    def add_folder(self, name: str) -> None:
        """Create a directory at this relative path if it does not exist."""
        self._system.mkdirs(self._new_path(self._path, name))

    def add_temporary_folder(self, name: str) -> None:
        """Create a new directory that is deleted when the Spark application exits."""
        if self.holds(name):
            raise FileExistsError(f"{self._path.toString()}/{name}")
        self.add_folder(name)
        self._system.deleteOnExit(self._new_path(self._path, name))

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories created by the current run."""
        self._system.delete(self._path, True)
