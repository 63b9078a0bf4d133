"""Small marker files and folders on the store's file system, through Hadoop's interface to it."""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoreFiles:
    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = root

    def _at(self, name: str):
        return self._path(f"{self._root}/{name}")

    def claim(self, name: str) -> bool:
        """Create a file that nobody has created yet; False if someone has. Of several callers one succeeds."""
        try:
            self._system.create(self._at(name), False).close()
        except Py4JJavaError as e:
            if "AlreadyExists" not in e.java_exception.getClass().getName():
                raise
            return False
        return True

    def age(self, name: str) -> float:
        """Seconds since the file was created."""
        return time.time() - self._system.getFileStatus(self._at(name)).getModificationTime() / 1000

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def remove(self, name: str) -> None:
        self._system.delete(self._at(name), True)
