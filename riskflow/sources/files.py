"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path: Any = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system: Any = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def qualified(self) -> str:
        """Return the fully qualified path without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def match_count(self) -> int:
        """Count the files and directories that match this path as a glob pattern."""
        matches = self._system.globStatus(self._path)
        return 0 if matches is None else len(matches)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new UTF-8 file, failing if it already exists."""
        self.create_bytes(text.encode("utf-8"))

    def create_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_if_free(self, target: SharedPath) -> bool:
        """Rename this file unless ``target`` exists, and return whether it was renamed."""
        return not target.exists() and self._system.rename(self._path, target._path)

    def move_folder(self, target: SharedPath) -> None:
        """Rename this directory to ``target``; copy it if that fails or the file systems differ."""
        target._system.mkdirs(target._path.getParent())
        if not (self._system.equals(target._system) and self.move_if_free(target)):
            hadoop_conf = self._spark._jsc.hadoopConfiguration()
            getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
                self._system,
                self._path,
                target._system,
                target._path,
                False,
                False,
                hadoop_conf,
            )

    def create_temporary_folder(self) -> TemporaryFolder:
        """Create a new directory that is deleted on application exit unless removed earlier."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise OSError(f"cannot create a new folder at {self._path.toString()}")
        return self.as_temporary_folder()

    def as_temporary_folder(self) -> TemporaryFolder:
        """Mark this directory for deletion on exit and return a handle for earlier removal.

        Use only for a directory that this application has just created.
        """
        self._system.deleteOnExit(self._path)
        return TemporaryFolder(self._system, self._path)


class TemporaryFolder:
    """A temporary directory created by this process. The library never deletes anything else."""

    def __init__(self, file_system: Any, path: Any) -> None:
        self._system = file_system
        self._path = path

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
