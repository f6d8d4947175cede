"""File operations used by tables, for any file system that Spark can access."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def get_compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard, which suits repetitive text such as JSON."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


class FileStore:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return the path as a `pyarrow.fs` URI, for tasks that open files directly."""
        return quote(self.absolute(path).replace("s3a://", "s3://", 1), safe=":/@")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)


class TemporaryFolder(FileStore):
    """A new folder with a random name under `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/devigil-{uuid.uuid4().hex}"
        self._folder = self._path(self.path)
        self.make_folder(self.path)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
