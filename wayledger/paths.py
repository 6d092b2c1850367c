"""Marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def total_bytes(self) -> int:
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._path)
        )

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        self.write_text("")

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(self._files.makeQualified(target._path).getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def discard(self) -> None:
        """Delete a working directory the caller created in this run. The package deletes nothing else directly."""
        self._files.delete(self._path, True)

    def make_temporary(self) -> None:
        """Create a new directory that is deleted on process exit, unless it is discarded earlier."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
