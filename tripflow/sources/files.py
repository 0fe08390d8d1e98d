"""Small file operations on any storage that Spark can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """The file system that holds ``root``. Paths are given in full."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """The names of what lies in a folder, in order; none if there is no such folder."""
        if not self.exists(folder):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._path(folder)))

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> bool:
        """Write a small file that appears whole or not at all. False if there is one already, which stays."""
        if self.exists(path):
            return False
        folder, name = path.rsplit("/", 1)
        draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return self._fs.rename(self._path(draft), self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a folder or file to where nothing is yet."""
        self._fs.mkdirs(self._path(target.rsplit("/", 1)[0]))
        if self.exists(target) or not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"can't move {source} to {target}")

    def remove(self, folder: str) -> None:
        """Delete a folder that the caller has made in this run."""
        self._fs.delete(self._path(folder), True)
