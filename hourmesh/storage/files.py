"""Small-file I/O for commit records and log entries on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def numbered_filename(number: int) -> str:
    return f"{number:010d}.json"


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._path_of(self.path, name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._file(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._file(name)).getLength()

    def last_number(self) -> int:
        """Return the highest file sequence number, or 0 if there is none.

        Uses binary search instead of a directory listing, so numbers must be consecutive from 1.
        """
        low, high = 0, 1
        while self.exists(numbered_filename(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            mid_exists = self.exists(numbered_filename(mid))
            low, high = (mid, high) if mid_exists else (low, mid)
        return low

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        return [
            item.getPath().getName()
            for item in self._fs.globStatus(self._file(pattern)) or []
        ]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by renaming a temp file. Raise FileExistsError if it exists."""
        temp_path = self._file(f".draft-{uuid.uuid4().hex}")
        target_path = self._file(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
