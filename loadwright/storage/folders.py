"""Folder operations on any file system accessible to the Spark session.

Caller-supplied paths are never deleted. A `Folder` only deletes child paths that it generated
itself with a random UUID.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. `path` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_location(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Folder:
        return self._at(f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return self._at(self._location().getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._location())

    def create(self) -> Folder:
        """Create this folder and any missing parents."""
        self._files.mkdirs(self._location())
        return self

    def touch(self, name: str) -> None:
        """Create an empty file in this folder."""
        self._files.createNewFile((self / name)._location())

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder."""
        stream = self._files.create((self / name)._location())
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        stream = self._files.open((self / name)._location())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob pattern, keyed by file name."""
        matches = self._files.globStatus(
            self._new_location(f"{escape_glob(self.path)}/{pattern}")
        )
        return {entry.getPath().getName(): entry.getLen() for entry in matches or []}

    def totals(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes, as reported by the file system."""
        summary = self._files.getContentSummary(self._location())
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this folder does not exist."""
        hadoop_path = self._location()
        if not self._files.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(hadoop_path)
        )

    def move_to(self, target: Folder) -> None:
        """Move this folder with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._files.rename(self._location(), target._location()):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_child(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a unique subfolder that is deleted when the application exits."""
        child = self.new_child(prefix).create()
        self._files.deleteOnExit(child._location())
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique child path and delete it recursively when the block exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._location(), True)

    @contextmanager
    def published(self) -> Iterator[Folder]:
        """Yield a hidden staging directory, and rename it to this folder if the block succeeds.

        Readers never see partial output, and retries need no cleanup.

        Raises:
            FileExistsError: This folder already exists, or a concurrent writer published it first.
        """
        if self.exists():
            raise FileExistsError(self.path)
        with self.parent.temporary_child("_draft") as staging_dir:
            yield staging_dir
            staging_dir.create().move_to(self)
        # When two writers race, Hadoop moves the second one's staging directory inside the target.
        if (self / staging_dir.name).exists():
            raise FileExistsError(self.path)

    def _location(self) -> JavaObject:
        return self._new_location(self.path)

    def _at(self, qualified_path: str) -> Folder:
        """Return another folder on the same file system, without a JVM call."""
        folder = copy.copy(self)
        folder.path = qualified_path
        return folder
