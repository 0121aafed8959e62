"""Helpers for small files and directories on the cluster's shared file system: HDFS, an object store or a disk."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def last_name(self, pattern: str) -> str:
        """Return the lexicographically last entry name in this directory that matches a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName()

    def names(self, pattern: str) -> list[str]:
        """Return the base names of paths under this directory that match a glob. Intended for small listings."""
        return [
            match.getPath().getName()
            for match in self._system.globStatus((self / pattern)._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write this file atomically by renaming a temporary file. The target must not already exist."""
        temp_file = Location(self._spark, f"{self}.{uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target`` without overwriting an existing path."""
        if not target.exists() and self._system.rename(self._path, target._path):
            return
        if target.exists():
            raise FileExistsError(str(target))
        raise OSError(f"Could not move {self} to {target}")


class ScratchFolder(Location):
    """A new, randomly named temporary directory. These are the only paths the library deletes."""

    def __init__(self, parent: Location):
        super().__init__(parent._spark, parent / f"scratch-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
