"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark import SparkContext


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, context: SparkContext, path: str):
        self._jvm = context._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path)
        )
        if not len(paths):
            return []
        # Fetch all paths as a single string to avoid a slow Py4J round trip per path.
        listing = (
            "," + self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        )
        names = listing.split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a new text file atomically."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a hidden temporary file."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path_type(self._path, name)):
            raise OSError(f"could not add {name} to {self._path}")

    def child_until_exit(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._make_child()
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the block exits."""
        child = self._make_child()
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def _make_child(self) -> JavaObject:
        child = self._path_type(self._path, f"grainhouse-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        return child
