"""Basic file operations on any file system that Spark can access.

PySpark has no public API for these, so this is the only module that calls Hadoop through the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Hadoop FileSystem wrapper that resolves file names relative to a root folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(folder).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._path_class(f"{self.folder}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of entries matching a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file. Return ``False`` if the target already exists."""
        source = self._path(name)
        target = self._path(new_name)
        return not self.exists(new_name) and self._system.rename(source, target)

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically via a temporary file. Return ``False`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.rename(temp_name, name)
