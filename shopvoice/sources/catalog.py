"""Map catalog table names to storage locations. Entries are external tables, so changing one never modifies data."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shopvoice.functions.expressions import quote_identifier, sql_string
from shopvoice.sources.parquet import PARQUET, nullable

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
REPLACED_MARKER = "replaced"


@dataclass(frozen=True)
class TableDefinition:
    """The DDL clauses after the table name in ``CREATE TABLE``, and the location for each :func:`partition_clause`."""

    clauses: str
    partitions: Mapping[str, str]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, file format and partition column, independent of its location."""

    schema: StructType
    format: str = PARQUET
    partition_column: str | None = None

    def definition(
        self, location: str, partitions: Mapping[str, str]
    ) -> TableDefinition:
        """Build the definition of a table at ``location``, given the location of each partition value."""
        columns = ", ".join(
            f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in self.schema
        )
        clauses = [f"({columns}) USING {quote_identifier(self.format)}"]
        if self.partition_column:
            clauses.append(
                f"PARTITIONED BY ({quote_identifier(self.partition_column)})"
            )
        partition_locations = {
            partition_clause(self.partition_column, value): path
            for value, path in partitions.items()
        }
        return TableDefinition(
            " ".join([*clauses, f"LOCATION {sql_string(location)}"]),
            partition_locations,
        )


@dataclass(frozen=True)
class TableDescription:
    layout: TableLayout
    folder: str
    is_external: bool
    properties: Mapping[str, str]


class CatalogEntry:
    def __init__(self, spark: SparkSession, *name_parts: str):
        self._spark = spark
        self._parts = name_parts
        self.name = quote_identifier(*name_parts)

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.name)

    def describe(self) -> TableDescription:
        details = self._details()
        if details["type"] == "VIEW":
            raise ValueError(
                f"{self.name} is a view; choose another name for the table"
            )
        layout = TableLayout(
            nullable(self._spark.table(self.name).schema),
            details["provider"].lower(),
            next(iter(details.get("partition_columns", ())), None),
        )
        return TableDescription(
            layout,
            details["location"],
            details["type"] == "EXTERNAL",
            details.get("table_properties", {}),
        )

    def sibling(self, suffix: str) -> CatalogEntry:
        """Return an entry with a unique table name in the same schema."""
        return CatalogEntry(
            self._spark,
            *self._parts[:-1],
            f"{self._parts[-1]}_{suffix}_{uuid4().hex[:8]}",
        )

    def create(self, definition: TableDefinition) -> None:
        self._spark.sql(f"CREATE TABLE {self.name} {definition.clauses}")
        self.add_partitions(definition.partitions)

    def alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def drop(self) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def point_at(
        self, layout: TableLayout, location: str, partitions: Mapping[str, str]
    ) -> None:
        """Create or replace the table so that it points to ``location``, rolling back on failure.

        An unpartitioned external table with an unchanged layout is updated in a single statement. Otherwise a new table
        is created and swapped in. A replaced managed table is kept under a backup name, since dropping it deletes its files.
        """
        definition = layout.definition(location, partitions)
        if not self.exists():
            self.create(definition)
            return
        existing = self.describe()
        if (
            existing.is_external
            and existing.layout == layout
            and not layout.partition_column
        ):
            self.move(location)
            return
        staging_entry = self.sibling("new")
        backup_entry = self.sibling(REPLACED_MARKER)
        try:
            staging_entry.create(definition)
            self._rename(backup_entry)
            staging_entry._rename(self)
        except BaseException:
            if not self.exists():
                backup_entry._rename(self)
            staging_entry.drop()
            raise
        if existing.is_external:
            backup_entry.drop()

    def move(self, location: str, partition: str = "") -> None:
        """Set the location of the table, or of the partition identified by a :func:`partition_clause`."""
        self.alter(f"{partition} SET LOCATION {sql_string(location)}")

    def add_partitions(self, locations: Mapping[str, str]) -> None:
        """Add any missing partitions, given a mapping from :func:`partition_clause` to location."""
        if locations:
            clauses = (
                f"{partition} LOCATION {sql_string(location)}"
                for partition, location in locations.items()
            )
            self.alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def set_property(self, name: str, value: str) -> None:
        self.alter(f"SET TBLPROPERTIES ({sql_string(name)} = {sql_string(value)})")

    def partitions(self) -> list[str]:
        return [
            row[0].partition("=")[2]
            for row in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def partition_folders(self, column: str) -> dict[str, str]:
        return {
            value: self._details(partition_clause(column, value))["location"]
            for value in self.partitions()
        }

    def _details(self, partition: str = "") -> dict:
        return json.loads(
            self._spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name} {partition} AS JSON"
            ).collect()[0][0]
        )

    def _rename(self, target: CatalogEntry) -> None:
        self.alter(f"RENAME TO {quote_identifier(*target._parts[1:])}")


def partition_clause(column: str, value: str) -> str:
    return f"PARTITION ({quote_identifier(column)} = {'NULL' if value == NULL_PARTITION else sql_string(value)})"
