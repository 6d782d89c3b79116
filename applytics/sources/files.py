"""File utilities for any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def resolved(self, path: str) -> str:
        """Resolve an existing path to its physical location through any mount table."""
        return self._system.resolvePath(self._path(self.absolute(path))).toString()

    def subfolders(self, directory: str) -> list[str]:
        statuses = self._system.listStatus(self._path(directory))
        return sorted(
            status.getPath().toString() for status in statuses if status.isDirectory()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint of size and modification time that changes when the file or directory is rewritten."""
        size = self._system.getContentSummary(self._path(path)).getLength()
        return f"{size}@{self._system.getFileStatus(self._path(path)).getModificationTime()}"

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temp file and renaming it. Raises FileExistsError if the path exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename without overwriting."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"cannot move {source} to {target}")
            )

    def temporary_folder(self, parent: str) -> TemporaryFolder:
        """Create an empty temporary directory that is deleted on application exit, if not removed earlier."""
        return TemporaryFolder(
            self._system, self._path(f"{parent}/applytics-temporary-{uuid.uuid4().hex}")
        )


class TemporaryFolder:
    """A temporary directory created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, fs, path):
        self._system, self._made = fs, path
        self.path: str = path.toString()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
