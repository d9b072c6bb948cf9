"""File utilities built on the Hadoop FileSystem API, for any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system that the session is configured for."""

    spark: SparkSession
    path: str

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, as Spark reports for input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _resolve(self):
        path = getattr(self.spark._jvm, _HADOOP_PATH)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def holds_only(self, pattern: str) -> bool:
        """Return True if every entry matches the glob pattern or the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return True
        _, glob_path = (self / pattern)._resolve()
        return len(fs.globStatus(glob_path)) == len(fs.listStatus(path))

    def data_files(self) -> Iterator[Location]:
        """Recursively yield data files, skipping hidden and metadata entries as Spark does."""
        fs, path = self._resolve()
        for entry in fs.listStatus(path):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from (self / name).data_files()
            else:
                yield self / name

    def read_text(self) -> str | None:
        """Return the contents of a small marker file, or None if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Cannot move {self} to {target}.")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory."""
        folder = OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        folder.create_folder()
        return folder


class OwnedFolder(Location):
    """A directory created by this run with ``new_folder``. Only these may be deleted."""

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)
