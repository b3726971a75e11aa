"""Size estimates and small-file I/O on any file system the session is configured for.

PySpark has no API for these operations, so they use the JVM directly. No other module does.
"""

from __future__ import annotations

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` without running a job. Returns a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


class Folder:
    """A folder on a local disk, HDFS or an object store. The path does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str):
        return self._make_path(self._path, name)


class TemporaryFolder(Folder):
    """A randomly named folder under `parent`, deleted on context exit. Only temporary folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/temporary-{uuid4().hex}"
        super().__init__(spark, self.location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)

    def hand_over(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file into `target` with a strictly increasing modification time, which file streams order by."""
        time.sleep(0.001)
        self._fs.setTimes(self._child(name), time.time_ns() // 10**6, -1)
        target.create()
        if not self._fs.rename(self._child(name), target._child(new_name)):
            raise OSError(f"Cannot move {name} to {target.qualified()}")
