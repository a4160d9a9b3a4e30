"""Path utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, used for listings and small text files. Read and write datasets through Spark."""

    def __init__(
        self, spark: SparkSession, path: str, filesystem_source: Location | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/") or "/"
        self._neighbour = filesystem_source

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        if self._neighbour is not None:
            return self._neighbour._files
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def absolute(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).toString(), self
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> OwnedLocation:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.tmp", self)
        temp_file.write_text(text)
        temp_file.rename(self)
        return OwnedLocation(self.spark, self.path, self)

    def rename(self, target: Location) -> None:
        """Rename this file without overwriting. Raise ``FileExistsError`` if ``target`` exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was created by another writer")


class OwnedLocation(Location):
    """A file or folder created by this process. Only owned locations can be deleted."""

    def __truediv__(self, name: str) -> OwnedLocation:
        return OwnedLocation(self.spark, f"{self.path}/{name}", self)

    def discard(self) -> None:
        self._files.delete(self._path, True)


class UniqueFolder(OwnedLocation):
    """A folder whose name has a random suffix to avoid collisions."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path}/{prefix}-{uuid4().hex[:12]}", parent
        )
