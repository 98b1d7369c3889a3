"""Directory and marker-file operations on any file system Spark is configured to access."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the qualified path as a percent-encoded URI."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._open()
        return fs.isDirectory(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def setting(self, name: str) -> str | None:
        """Return a Hadoop configuration value."""
        return self.spark._jsc.hadoopConfiguration().get(name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        fs, path = (self / pattern)._open()
        return [status.getPath().getName() for status in fs.globStatus(path) or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        fs, path = (self / pattern)._open()
        statuses = fs.globStatus(path)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self) -> dict:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file without overwriting an existing one."""
        fs, path = self._open()
        _, temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(
                f"{self.path} was written by another run; start this one again"
            )


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short fingerprint that changes when any file under the paths is added, removed or rewritten."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_count, digest = listing.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-{digest}"
