"""Directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._location = self._hadoop.fs.Path
        self._files = self._location(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._location(self.path))

    def create(self) -> None:
        self._files.mkdirs(self._location(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._location(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location(self.path))
        )
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of three per entry.
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._files.create(self._location(self.child(name)), False)
        ) as stream:
            stream.write(content)

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set an entry's modification time, raising `OSError` if the file system ignores the request."""
        entry_path = self._location(self.child(name))
        self._files.setTimes(entry_path, mtime_ms, -1)
        if self._files.getFileStatus(entry_path).getModificationTime() != mtime_ms:
            raise OSError(f"cannot set modification times under {self.path}")


class TempFolder(Folder):
    """A uniquely named temporary directory created by this run. Only these directories are ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, parent.child(f"{prefix}-{uuid.uuid4().hex}"))
        self.create()

    def publish(self, name: str, target: str) -> None:
        """Move the entry `name` to `target` in a single rename, so that readers never see partial output."""
        destination = self._location(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        if not self._files.rename(self._location(self.child(name)), destination):
            raise OSError(f"cannot move {self.child(name)} to {target}")

    def remove(self) -> None:
        self._files.delete(self._location(self.path), True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location(self.path))
