"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_token() -> str:
    """Return a random token that keeps names unique across runs and attempts."""
    return uuid.uuid4().hex[:16]


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system().exists(self._hadoop_path())

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain ``file_name``."""
        matches = self._file_system().globStatus(
            (self / "*" / file_name)._hadoop_path()
        )
        return sorted(entry.getPath().getParent().getName() for entry in matches or ())

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this folder."""
        entries = self._file_system().listStatus(self._hadoop_path())
        return sorted(entry.getPath().getName() for entry in entries)

    def publish(self, write: Callable[[Location], None]) -> None:
        """Create this path atomically: ``write`` populates a staging path, which is then renamed.

        An existing path is never overwritten. A failed attempt cleans up its own staging path.
        """
        if self.exists():
            raise FileExistsError(self.path)
        target = self._hadoop_path()
        fs = self._file_system()
        staging = (
            Location(self.spark, target.getParent().toString())
            / f"_draft-{unique_token()}"
        )
        try:
            write(staging)
            self._take_over(staging)
        finally:
            fs.delete(staging._hadoop_path(), True)

    def publish_parts(
        self, write: Callable[[Location], None], target_names: Mapping[str, str]
    ) -> None:
        """Like ``publish``, but for multiple entries of this folder staged by a single ``write``.

        Args:
            target_names: Mapping from each staged entry's name to its published name.
        """
        staging = self.new_temporary("_draft")
        try:
            write(staging)
            for staged_name, target_name in target_names.items():
                (self / target_name)._take_over(staging / staged_name)
        finally:
            staging.remove()

    def new_temporary(self, prefix: str) -> TemporaryFolder:
        """Create a temporary subfolder that is deleted on application exit at the latest."""
        temp_folder = TemporaryFolder(
            self.spark, (self / f"{prefix}-{unique_token()}").path
        )
        fs = temp_folder._file_system()
        path = temp_folder._hadoop_path()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_folder

    def write_text(self, text: str) -> None:
        """Write a small text file atomically."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file atomically."""

        def write(staging: Location) -> None:
            stream = staging._file_system().create(staging._hadoop_path())
            try:
                stream.write(content)
            finally:
                stream.close()

        self.publish(write)

    def read_text(self) -> str:
        """Read a small file as text."""
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        stream = self._file_system().open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _take_over(self, staging: Location) -> None:
        fs = self._file_system()
        if self.exists() or not fs.rename(staging._hadoop_path(), self._hadoop_path()):
            raise OSError(f"could not publish {self.path}")

    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A temporary folder created by this application and therefore safe to delete."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs = self._file_system()
        path = self._hadoop_path()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
