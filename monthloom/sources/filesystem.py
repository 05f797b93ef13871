"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or the local filesystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._made_here = False
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.uri, child._made_here = f"{self.uri}/{name}", False
        child._path = self._path_class(child.uri)
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this directory, failing if it already exists."""
        temp_file = self / f".{name}.{uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if not temp_file.move_to(self / name):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def move_to(self, target: Location) -> bool:
        """Rename to ``target``, whose parent must exist. Return False if ``target`` exists."""
        if target.exists():
            return False
        if not self._files.rename(self._path, target._path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")
        return True

    def make(self) -> Location:
        """Create this directory if it is missing."""
        self._files.mkdirs(self._path)
        return self

    def new_subfolder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory. Only these can be deleted with ``remove``."""
        subdir = (self / f"{prefix}-{uuid4().hex}").make()
        subdir._made_here = True
        return subdir

    def remove(self) -> None:
        """Recursively delete a directory returned by ``new_subfolder``."""
        if not self._made_here:
            raise PermissionError(f"{self.uri} was not made by this run")
        self._files.delete(self._path, True)

    def session_subfolder(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the Spark JVM exits."""
        subdir = self.new_subfolder(prefix)
        self._files.deleteOnExit(subdir._path)
        return subdir

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Location]:
        """Yield a new subdirectory that is deleted when the context exits."""
        subdir = self.new_subfolder(prefix)
        try:
            yield subdir
        finally:
            subdir.remove()
