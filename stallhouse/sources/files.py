"""Folder listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileEntry:
    """Metadata for a file or folder."""

    name: str
    path: str
    is_folder: bool
    size: int


def _entry_from_status(status) -> FileEntry:
    path = status.getPath().toString()
    return FileEntry(
        path.rpartition("/")[2], path, status.isDirectory(), status.getLen()
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileStore:
    """A wrapper around a session's Hadoop file systems. Handles metadata only, never file contents."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry | None:
        """Return the entry for a path, or None if it does not exist."""
        fs, hadoop_path = self._open(path)
        return (
            _entry_from_status(fs.getFileStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else None
        )

    def entries(self, folder: str) -> list[FileEntry]:
        """Return a folder's direct children sorted by name, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._open(folder)
        return (
            sorted(map(_entry_from_status, fs.listStatus(hadoop_path)))
            if fs.exists(hadoop_path)
            else []
        )

    def any_entry(self, folder: str, prefix: str) -> str | None:
        """Return the path of an entry whose name starts with ``prefix``, or None. Stops listing at the first match."""
        fs, hadoop_path = self._open(folder)
        listing = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
        while listing is not None and listing.hasNext():
            path = listing.next().getPath()
            if path.getName().startswith(prefix):
                return path.toString()
        return None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder within the same file system. The destination must not exist."""
        fs, hadoop_path = self._open(path)
        if self.exists(new_path) or not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"Could not move {path} to {new_path}")

    def mark(self, path: str) -> None:
        """Create an empty marker file to record that a step is complete."""
        fs, hadoop_path = self._open(path)
        fs.createNewFile(hadoop_path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted when the application exits. The path must not already exist."""
        fs, hadoop_path = self._open(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
