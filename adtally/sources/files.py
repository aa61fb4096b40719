"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def holds(self, file_uri: str) -> bool:
        """Return whether a file URI, as returned by `DataFrame.inputFiles`, is under this directory."""
        return unquote(file_uri).replace(":///", ":/").startswith(f"{self.uri}/")

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern, or an empty list if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str = "*") -> int:
        """Count the entries matching a glob pattern without fetching their names."""
        return len(self._matches(pattern))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create the file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        created = not self.exists() and self._system.rename(temp_file._path, self._path)
        if not self.exists():
            raise OSError(f"cannot create {self.uri}")
        return created

    def temporary_child(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named temporary subdirectory."""
        return TemporaryFolder(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []


class TemporaryFolder(Location):
    """A directory created by this process and deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
