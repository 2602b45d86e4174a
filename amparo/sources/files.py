"""File utilities for any file system that Spark can access."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or folder on a Hadoop-compatible file system."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``. Fails if ``target`` already exists."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this folder, so readers never see a partial write."""
        temp_file = self / unique_name("draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that the library ever deletes."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / unique_name(prefix)
        self.path.make_folder()

    def remove(self) -> None:
        fs, path = self.path._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self.path._resolve()
        fs.deleteOnExit(path)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"
