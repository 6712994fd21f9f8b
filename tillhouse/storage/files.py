"""Metadata operations on any path that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedPath:
    """A fully qualified path on a Hadoop file system. ``str()`` returns the URI for Spark readers and writers."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._java_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = self._system.makeQualified(path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, child: str) -> SharedPath:
        return self._at(f"{self._uri}/{child}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return self._at(self._uri.rpartition("/")[0])

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """List sorted child names, except those Spark hides. A file lists itself; a missing path returns ``[]``."""
        return sorted(self._visible_names())

    def has_children(self) -> bool:
        """Return whether :meth:`child_names` is non-empty."""
        return any(self._visible_names())

    def publish_as(self, destination: SharedPath) -> None:
        """Rename a fully written file or folder to ``destination``. Never overwrites an existing path."""
        if destination.exists():
            raise FileExistsError(str(destination))
        self._system.mkdirs(destination.parent._path)
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not publish {self} as {destination}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self.parent / f"_draft-{uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    @contextmanager
    def temporary_child(self) -> Iterator[SharedPath]:
        """Create a uniquely named subfolder, and delete only that subfolder on exit."""
        child = self / f"temporary-{uuid4().hex}"
        self._system.mkdirs(child._path)
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    @property
    def _path(self) -> JavaObject:
        return self._java_path(self._uri)

    def _visible_names(self) -> Iterator[str]:
        statuses = self._system.listStatus(self._path) if self.exists() else ()
        return (
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def _at(self, uri: str) -> SharedPath:
        """Return a path for ``uri`` on the same file system."""
        new_path = copy(self)
        new_path._uri = uri
        return new_path
