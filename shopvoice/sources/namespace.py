"""Manage a catalog schema and the folder that stores its tables."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopvoice.functions.expressions import quote_identifier, sql_string
from shopvoice.sources.catalog import REPLACED_MARKER, CatalogEntry
from shopvoice.sources.definitions import DefinitionStore
from shopvoice.sources.files import Location
from shopvoice.sources.key_ranges import RANGE_COLUMN
from shopvoice.sources.parquet import PARQUET
from shopvoice.sources.scratch import create_scratch_folder
from shopvoice.sources.tables import BATCH_COLUMN, PartitionedTable, StoredTable, Table

SESSION_CATALOG = "spark_catalog"

# The suffix avoids a collision with the folder the catalog would use for a managed table of the same name.
_VERSIONS_DIR = ".versions"
_REPLACED_SUFFIX_PATTERN = rf"_{REPLACED_MARKER}_[0-9a-f]{{8}}$"


class Namespace:
    """Open a namespace whose tables are written in ``format``, creating it if it does not exist.

    ``location`` defaults to the schema's location in the catalog. The session's current schema is left unchanged.

    With ``keep_definitions``, tables written by an earlier process are re-registered in the catalog. This is
    unnecessary with a persistent metastore. When it is disabled and no ``location`` is given, replacing tables
    uses only SQL and the DataFrame API, as a remote session requires.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        catalog: str = SESSION_CATALOG,
        *,
        format: str = PARQUET,
        keep_definitions: bool = True,
    ):
        self.spark = spark
        self._parts = (catalog, name)
        self._options = (format.lower(), keep_definitions)
        self._tables: dict[str, StoredTable] = {}
        if location is None:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.name}")
            self.folder = Location(
                spark, spark.catalog.getDatabase(self.name).locationUri
            )
        else:
            self.folder = Location(spark, location).absolute()
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name} LOCATION {sql_string(self.folder.path)}"
            )
        for table_name in self._written_names() if keep_definitions else ():
            entry = self._entry(table_name)
            if not entry.exists() and (
                definition := DefinitionStore(
                    self.folder / (table_name + _VERSIONS_DIR)
                ).newest()
            ):
                entry.create(definition)

    @classmethod
    def scratch(
        cls, spark: SparkSession, prefix: str, format: str = PARQUET
    ) -> Namespace:
        """Create an empty namespace in the cluster's shared folder, private to this process."""
        folder = create_scratch_folder(spark, prefix).path
        return cls(
            spark,
            f"{prefix}_{uuid4().hex[:12]}",
            folder,
            format=format,
            keep_definitions=False,
        )

    @property
    def name(self) -> str:
        return quote_identifier(*self._parts)

    def table(self, name: str) -> Table:
        return self._open(name, Table)

    def partitioned(self, name: str, column: str = BATCH_COLUMN) -> PartitionedTable:
        return self._open(name, PartitionedTable, column)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a :class:`Table` or :class:`PartitionedTable`."""
        return (self._tables.get(name) or self._new(name, Table)).read()

    def snapshot(self, name: str) -> DataFrame:
        """Read a table from a job running concurrently with its writer; see :meth:`StoredTable.snapshot`."""
        return (self._tables.get(name) or self._new(name, Table)).snapshot()

    def stored_tables(self) -> dict[str, StoredTable]:
        """Return the tables written to this namespace, keyed by name, excluding those created by other tools."""
        tables = {}
        for name in sorted({*self._written_names(), *self._tables}):
            if (
                self._entry(name).exists()
                and (metadata := self._entry(name).describe()).is_external
            ):
                partition_column = metadata.layout.partition_column
                tables[name] = (
                    self.table(name)
                    if partition_column in (None, RANGE_COLUMN)
                    else self.partitioned(name, partition_column)
                )
        return tables

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query, resolving unqualified table names against this namespace."""
        catalog = self.spark.catalog
        previous_schema = quote_identifier(
            catalog.currentCatalog(), catalog.currentDatabase()
        )
        self.spark.sql(f"USE {self.name}")
        try:
            return self.spark.sql(query, args=parameters)
        finally:
            self.spark.sql(f"USE {previous_schema}")

    def replace_from_query(self, name: str, query: str, **parameters: object) -> int:
        """Create a table from a query, or overwrite its rows and schema. The query may read the target table."""
        return self.table(name).replace(
            self.sql(query, **parameters), overwrite_schema=True
        )

    def checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which is stored alongside its output tables."""
        return (self.folder / "_checkpoints" / job_name).path

    def unused_folders(self) -> list[str]:
        """List data folders that no table references: superseded or incomplete writes, and replaced managed tables.

        They are retained until expired, since running queries may read them and a stopped job may resume from them.
        """
        in_use = self._folders_in_use()
        tables = (self._new(name, Table) for name in self._written_names())
        unused_paths = [
            folder.path for table in tables for folder in table.unused_folders(in_use)
        ]
        managed_root = Location(
            self.spark, self.spark.catalog.getDatabase(self.name).locationUri
        )
        return unused_paths + [
            (managed_root / name).path
            for name in managed_root.names()
            if re.search(_REPLACED_SUFFIX_PATTERN, name)
        ]

    def expire(self, keep_versions: int = 0) -> None:
        """Delete unused folders written through this instance, retaining the latest ``keep_versions`` per table.

        The library never deletes data written by another run. List those folders with :meth:`unused_folders`
        and remove them with the storage system's own tools while no job is writing.
        """
        in_use = self._folders_in_use()
        for table in self._tables.values():
            table.expire(in_use, keep_versions)

    def _folders_in_use(self) -> set[str]:
        """Collect referenced folders across all tables, since a quarantine table reads from its parent's folder."""
        return set().union(
            *(table.folders_in_use() for table in self.stored_tables().values())
        )

    def _written_names(self) -> list[str]:
        return [
            name.removesuffix(_VERSIONS_DIR)
            for name in self.folder.names()
            if name.endswith(_VERSIONS_DIR)
        ]

    def _entry(self, name: str) -> CatalogEntry:
        return CatalogEntry(self.spark, *self._parts, name)

    def _new(self, name: str, table_class: type, *args: str):
        if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} cannot name a table")
        return table_class(
            self.folder / (name + _VERSIONS_DIR),
            self._entry(name),
            *self._options,
            *args,
        )

    def _open(self, name: str, table_class: type, *args: str):
        table = self._tables.setdefault(name, self._new(name, table_class, *args))
        if not isinstance(table, table_class):
            raise TypeError(
                f"{table.name} is a {type(table).__name__}, not a {table_class.__name__}"
            )
        return table
