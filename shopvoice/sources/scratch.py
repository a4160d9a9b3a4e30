"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from shopvoice.sources.files import Location, UniqueFolder
from shopvoice.sources.parquet import Files, write_files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_intermediates: list[UniqueFolder] = []
_scoped_intermediates: ContextVar[list[UniqueFolder]] = ContextVar("short_lived")


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the ``spark.checkpoint.dir`` folder. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shopvoice-"))
        folder = context.getCheckpointDir()
    return Location(spark, folder)


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    return UniqueFolder(get_shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to storage and read them back, to avoid recomputing a result that is reused."""
    return write_intermediate(rows).read(rows.sparkSession)


def write_intermediate(rows: DataFrame, **metrics: Column) -> Files:
    """Write rows to the shared folder, where they are retained until :func:`discard_intermediates` is called."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    _scoped_intermediates.get(_intermediates).append(folder)
    return write_files(rows, folder, **metrics)


def discard_intermediates() -> None:
    """Delete the intermediate results written by this process, invalidating any DataFrames that read them."""
    while _intermediates:
        _intermediates.pop().discard()


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread wrote inside the ``with`` block."""
    token = _scoped_intermediates.set(folders := [])
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for folder in folders:
            folder.discard()


def list_leftover_intermediates(spark: SparkSession) -> list[str]:
    """List other processes' intermediate results in the shared folder, whether orphaned by a crash or still in use."""
    folder, owned_names = get_shared_folder(spark), {
        folder.name for folder in _intermediates
    }
    names = (
        name
        for name in folder.names()
        if re.fullmatch("(rows|stage)-[0-9a-f]{12}", name)
    )
    return [(folder / name).path for name in names if name not in owned_names]


class IntermediateScope:
    """A staging area for intermediate results that are deleted when the enclosing operation ends."""

    def __init__(self, folder: UniqueFolder):
        self._folder = folder

    def write(self, rows: DataFrame, **metrics: Column) -> Files:
        return write_files(rows, UniqueFolder(self._folder, "rows"), **metrics)

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.write(rows).read(self._folder.spark)


@contextmanager
def staging(spark: SparkSession) -> Iterator[IntermediateScope]:
    folder = create_scratch_folder(spark, "stage")
    try:
        yield IntermediateScope(folder)
    finally:
        folder.discard()
