"""Path utilities for any file system Spark supports. This module never deletes files."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark ignores files and folders whose names start with an underscore or a dot.
DATA_ENTRY_GLOB = "[!_.]*"

_CORRUPT_FILE_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class Location:
    """A file or folder, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the folder's normalized, fully qualified URI."""
        # Hadoop keeps a trailing slash on a path ending in dots, but not on a child's parent path.
        fs, child_path = (self / "entry")._resolve()
        return fs.makeQualified(child_path).getParent().toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the direct children that are or contain a glob match."""
        fs, path = (self / pattern)._resolve()
        matches = [status.getPath().toString() for status in fs.globStatus(path) or ()]
        return sorted({match.split("/")[-1 - pattern.count("/")] for match in matches})

    def has(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob pattern."""
        fs, path = (self / pattern)._resolve()
        return bool(fs.globStatus(path))

    def note(self, suffix: str) -> Location:
        """Return a sidecar metadata location for this folder, hidden from its readers."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return Location(self.spark, f"{parent}{slash}_notes/{name}.{suffix}")

    def is_own(self) -> bool:
        """Return whether the library created this folder and may therefore overwrite it."""
        return self.note("own").exists()

    def claim(self) -> None:
        """Mark the folder as owned before overwriting it. Raises if it contains unowned files."""
        if self.is_own():
            return
        if self.is_file() or self.has("*"):
            raise FileExistsError(
                f"{self.path} wasn't written by feedlens and won't be replaced"
            )
        self.note("own").write_text("")

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file. Returns ``""`` if it is missing or corrupted by a partial write."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _CORRUPT_FILE_ERRORS:
                return ""
            raise
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size of the file or folder in bytes, or 0 if it does not exist."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def modified(self) -> int:
        """Return the modification time (for a folder, of its entry list), or 0 if missing."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else 0
