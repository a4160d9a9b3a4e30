"""Write a table version in numbered parts, resumable across runs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shopvoice.sources.files import Location, UniqueFolder
from shopvoice.sources.parquet import Files, write_files

_DONE_MARKER = ".done"


class StagedWrite:
    """A staging directory that is not read until :meth:`finish` is called.

    Each part is written to its own subdirectory and is committed once a marker file references that subdirectory.
    :meth:`finish` then renames its files into the staging directory itself, as Spark does when it commits a write.
    """

    def __init__(self, folder: Location, format: str):
        self._folder = folder
        self._parts = folder / "_parts"
        self._format = format

    def has(self, part_number: int) -> bool:
        return (self._parts / f"{part_number}{_DONE_MARKER}").exists()

    def add(self, part_number: int, df: DataFrame) -> None:
        part_dir = UniqueFolder(self._parts, "part")
        files = write_files(df, part_dir, format=self._format)
        marker = {"folder": part_dir.name, "schema": files.schema.jsonValue()}
        (self._parts / f"{part_number}{_DONE_MARKER}").create_text(json.dumps(marker))

    def finish(self) -> Files:
        """Move the files of all committed parts into one directory and return them. Safe to retry if interrupted."""
        markers = [
            json.loads((self._parts / name).read_text())
            for name in self._parts.names()
            if name.endswith(_DONE_MARKER)
        ]
        if not markers or any(
            marker["schema"] != markers[0]["schema"] for marker in markers
        ):
            raise ValueError(
                f"{self._folder.path} needs at least one part, and the same columns in all"
            )
        for part_dir in (self._parts / marker["folder"] for marker in markers):
            for name in part_dir.names():
                if not name.startswith("_"):
                    (part_dir / name).rename(self._folder / name)
        return Files(
            self._folder.path,
            StructType.fromJson(markers[0]["schema"]),
            format=self._format,
        )
