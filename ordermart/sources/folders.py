"""File utilities for any Spark-accessible storage, built on the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute_path(self) -> str:
        """The fully qualified path, including the scheme, so that every reader resolves it the same way."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern))
        ]

    def make_subfolder(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._child(name))

    def create_subfolder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` with a staging path, then rename that path to `name`. No-op if `name` already exists."""
        if not self.exists(name):
            staging_path = self._files.makeQualified(
                self._child(f"_pending-{uuid.uuid4().hex}")
            )
            write_fn(staging_path.toString())
            self._publish(staging_path, name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its name and delete it recursively on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make_subfolder(name)
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing to a staging path and renaming it."""
        staging_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(staging_path, name)

    def _publish(self, staging_path: JavaObject, name: str) -> None:
        if self.exists(name) or not self._files.rename(staging_path, self._child(name)):
            raise FileExistsError(
                f"Could not create {self._child(name).toString()}. Is another job writing there?"
            )

    def _child(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)
