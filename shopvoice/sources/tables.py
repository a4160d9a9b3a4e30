"""Standard catalog tables that a failed write cannot corrupt.

Spark's built-in overwrite deletes a table before writing the new rows. Here, every write goes to a new
directory, and the table or partition locations are updated once it completes. The catalog is the source of
truth, so SQL users read the same rows as the library. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from shopvoice.functions.expressions import (
    sql_string_list,
    quote_identifier,
    sql_string,
)
from shopvoice.operators.joins import match, union_by_name
from shopvoice.sources.catalog import (
    NULL_PARTITION,
    CatalogEntry,
    TableDefinition,
    TableDescription,
    TableLayout,
    partition_clause,
)
from shopvoice.sources.definitions import DefinitionStore
from shopvoice.sources.drafts import StagedWrite
from shopvoice.sources.files import Location, UniqueFolder, OwnedLocation
from shopvoice.sources.key_ranges import RANGE_COLUMN, KeyRanges, filter_by_ranges
from shopvoice.sources.parquet import Files, nullable, write_apart, write_files
from shopvoice.sources.scratch import staging
from shopvoice.sources.threads import run_concurrently

BATCH_COLUMN = "batch"
MERGED_VERSIONS_TO_KEEP = 4

_TAGS_FILE = "_tags.json"
_PENDING_VERSION_PROPERTY = "shopvoice.switching_to"
_IS_NEW_COLUMN = "_is_new"

Content = DataFrame | Files
Transform = Callable[[DataFrame], DataFrame]


class SchemaChangeError(ValueError):
    """Raised when a write would change a table's schema without the caller opting in."""


@dataclass(frozen=True)
class ChangeCounts:
    """The number of rows an update or delete matched, and the number written to apply it."""

    rows_affected: int
    rows_written: int


@dataclass(frozen=True)
class _StagedVersion:
    """A completed but uncommitted write. ``partitions`` maps each partition value to its directory."""

    layout: TableLayout
    folder: str
    partitions: Mapping[str, str]
    rows: int | None = None


class StoredTable(ABC):
    """A catalog table and the root directory that holds its versions.

    With ``keep_definition``, the catalog definition is also saved there; see :class:`DefinitionStore`.
    """

    column: str

    def __init__(
        self, folder: Location, entry: CatalogEntry, format: str, keep_definition: bool
    ):
        self.spark = folder.spark
        self.folder = folder
        self.entry = entry
        self._format = format
        self._definitions = DefinitionStore(folder) if keep_definition else None
        self._written: dict[str, UniqueFolder] = {}

    @property
    def name(self) -> str:
        """The quoted table name for use in SQL."""
        return self.entry.name

    @property
    def location(self) -> str:
        return self.entry.describe().folder

    @property
    def label(self) -> str | None:
        """The label of the latest commit. Jobs use it to skip work that is already done."""
        return self._tags(self.location).get("label") if self.exists() else None

    @property
    def load(self) -> str:
        """The ID of the latest full load. Merges and rewrites leave it unchanged."""
        return self._tags(self.location)["load"]

    def exists(self) -> bool:
        return self.entry.exists()

    def recover(self) -> TableDescription:
        """Return the table description after rolling back any commit left incomplete by a crashed writer."""
        return self.entry.describe()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if not self.exists():
            raise LookupError(f"the table {self.name} has not been written yet")
        return self.spark.table(self.name).drop(RANGE_COLUMN)

    def snapshot(self) -> DataFrame:
        """Return all key ranges as of the last completed commit, for reads that run concurrently with a merge.

        Unlike :meth:`read`, the result is isolated from in-progress, interrupted and later merge commits.
        It stays valid until those ranges expire. Falls back to :meth:`read` if the table has no key ranges.
        """
        df = self.read()
        table = self.entry.describe()
        if table.layout.partition_column != RANGE_COLUMN:
            return df
        folders = list(self._tags(table.folder)["folders"].values())
        return self.spark.read.schema(df.schema).load(folders, table.layout.format)

    def ensure(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist, and return ``self``."""
        if not self.exists():
            self.reset(schema)
        return self

    @abstractmethod
    def reset(self, schema: StructType) -> None: ...

    def check_columns(
        self, incoming_schema: StructType, ignore: str = RANGE_COLUMN
    ) -> None:
        """Raise :class:`SchemaChangeError` if the incoming column names or types differ from the table's."""
        old_types, new_types = (
            {
                column.name: column.dataType.simpleString()
                for column in schema
                if column.name != ignore
            }
            for schema in (self.read().schema, incoming_schema)
        )
        changes = [
            f"{name} would change from {old_types.get(name, 'missing')} to {new_types.get(name, 'missing')}"
            for name in {**old_types, **new_types}
            if old_types.get(name) != new_types.get(name)
        ]
        if changes:
            raise SchemaChangeError(f"{self.name}: {'; '.join(changes)}")

    def write(self, rows: DataFrame) -> Files:
        """Stage rows under the table's root directory without committing them."""
        return write_files(rows, self._new_folder(), format=self._format_of_parts())

    def write_apart(self, rows: DataFrame, is_valid: Column) -> tuple[Files, Files]:
        """Stage valid rows for this table and rejected rows for another in one pass, committing neither."""
        return write_apart(rows, is_valid, self._new_folder(), self._format_of_parts())

    def rewrite(self, transform: Transform, **tags: object) -> int:
        """Overwrite the table with the result of ``transform``, preserving its layout and label.

        ``transform`` also receives the partition column. It may filter or reorder rows but must not modify keys.
        """
        table = self.entry.describe()
        version = self._write(transform(self.spark.table(self.name)), table.layout)
        return self._publish(
            version, self._tags(table.folder) | {"edition": None} | tags
        )

    def delete(self, lookup_df: DataFrame) -> ChangeCounts:
        """Delete the rows that match ``lookup_df`` on all of its columns, using null-safe equality.

        The columns need not be table keys. ``lookup_df`` is evaluated twice, so materialize it; see :meth:`revise`.
        """
        join_lookup = partial(
            match, lookup=lookup_df.distinct(), keys=lookup_df.columns
        )
        return self.revise(
            partial(join_lookup, how="semi"), partial(join_lookup, how="anti")
        )

    def revise(self, find_affected: Transform, transform: Transform) -> ChangeCounts:
        """Rewrite only the partitions in which ``find_affected`` matches a row. Writes nothing if none match.

        The initial scan reads only the columns ``find_affected`` needs. ``transform`` receives every row in those
        partitions and must pass unaffected rows through unchanged. No partition is committed until all are written.
        """
        table = self.recover()
        target_df = self.spark.table(self.name)
        if table.layout.partition_column != self.column:
            affected_count = find_affected(target_df).count()
            return ChangeCounts(
                affected_count, self.rewrite(transform) if affected_count else 0
            )
        value_sql = f"coalesce(CAST({quote_identifier(self.column)} AS string), {sql_string(NULL_PARTITION)})"
        match_counts = dict(
            find_affected(target_df).groupBy(expr(value_sql)).count().collect()
        )
        if not match_counts:
            return ChangeCounts(0, 0)
        updated_df = transform(
            target_df.filter(
                f"{value_sql} IN ({sql_string_list(sorted(match_counts))})"
            )
        ).hint("rebalance", self.column)
        return ChangeCounts(
            sum(match_counts.values()),
            self._replace_partitions(table, match_counts.keys(), updated_df),
        )

    def compact(self, rows_per_file: int) -> int:
        """Compact the table into files of about ``rows_per_file`` rows, if needed, and return its row count."""
        file_counts_df = (
            self.spark.table(self.name).groupBy(col("_metadata.file_path")).count()
        )
        row_count, file_count = file_counts_df.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        target_files = max(1, math.ceil(row_count / rows_per_file))
        column = self.entry.describe().layout.partition_column
        partitions = self.entry.partitions() if column else []
        rewrite_files = partial(self.rewrite, edition=self._edition_in(self.location))
        if column == BATCH_COLUMN and (
            len(partitions) > 1 or file_count > target_files
        ):
            latest_batch_id = max(map(int, partitions))
            batch_id_col = lit(latest_batch_id).cast("long")
            return rewrite_files(
                lambda df: df.withColumn(BATCH_COLUMN, batch_id_col).repartition(
                    target_files
                ),
                compacted=latest_batch_id,
            )
        if file_count < target_files + max(1, len(partitions)):
            return row_count
        if column:
            return rewrite_files(
                lambda df: df.repartitionByRange(
                    target_files, column, xxhash64(*df.columns)
                )
            )
        return rewrite_files(lambda df: df.repartition(target_files))

    def versions(self) -> list[Location]:
        """List all of the table's version directories, including unreferenced ones."""
        return [
            self.folder / name
            for name in self.folder.names()
            if not name.startswith("_")
        ]

    def folders_in_use(self) -> set[str]:
        """Return the referenced table and partition directories, each as ``name``, ``parent`` and ``parent/name``."""
        suffixes = (
            path.split("/")[-2:] for path in self._needed_folders(self.entry.describe())
        )
        return {name for suffix in suffixes for name in (*suffix, "/".join(suffix))}

    def unused_folders(self, in_use: set[str]) -> list[Location]:
        """List versions not ``in_use``, replaced partitions within the other versions, and superseded definitions."""
        superseded = self._definitions.superseded() if self._definitions else []
        return [
            folder
            for version in self.versions()
            for folder in _list_unused_partitions(version, in_use)
        ] + superseded

    def expire(self, in_use: set[str], versions_to_keep: int = 0) -> None:
        """Delete the :meth:`unused_folders` written by this instance, retaining the latest ``versions_to_keep``."""
        candidates = (
            _list_unused_partitions(version, in_use)
            for version in self._written.values()
            if version.exists()
        )
        unused = list(filter(None, candidates))
        for folders in unused[: max(0, len(unused) - versions_to_keep)]:
            self._discard(folders)
        if self._definitions:
            self._definitions.expire()

    def _discard(self, folders: Sequence[OwnedLocation]) -> None:
        for folder in folders:
            folder.discard()
            self._written.pop(folder.name, None)

    def _format_of_parts(self) -> str:
        return self._format

    @abstractmethod
    def _needed_folders(self, table: TableDescription) -> list[str]: ...

    @abstractmethod
    def _replace_partitions(
        self, table: TableDescription, values: Collection[str], rows: DataFrame
    ) -> int: ...

    def _new_folder(self) -> UniqueFolder:
        folder = UniqueFolder(self.folder, "version")
        self._written[folder.name] = folder
        return folder

    def _empty_folder(self) -> str:
        folder = self._new_folder()
        folder.make_folder()
        return folder.path

    def _write(self, rows: DataFrame, layout: TableLayout) -> _StagedVersion:
        columns = [layout.partition_column] if layout.partition_column else []
        values = (
            coalesce(col(name).cast("string"), lit(NULL_PARTITION)) for name in columns
        )
        metrics = {"values": collect_set(value) for value in values}
        files = write_files(
            rows,
            self._new_folder(),
            format=layout.format,
            partition_by=columns,
            **metrics,
        )
        partitions = {
            value: f"{files.path}/{columns[0]}={value}"
            for value in files.metrics.get("values", ())
        }
        return _StagedVersion(layout, files.path, partitions, files.rows)

    def _write_partitions(
        self, rows: DataFrame, layout: TableLayout, values: Collection[str]
    ) -> _StagedVersion:
        """Stage rows that belong to the given partition ``values``. Empty partitions also get a directory."""
        staged = self._write(rows, layout)
        folders = {value: f"{staged.folder}/{self.column}={value}" for value in values}
        for empty_partition in folders.keys() - staged.partitions.keys():
            Location(self.spark, folders[empty_partition], self.folder).make_folder()
        return _StagedVersion(layout, staged.folder, folders, staged.rows)

    def _move_partitions(self, folders: Mapping[str, str]) -> None:
        clauses = {
            partition_clause(self.column, value): folder
            for value, folder in folders.items()
        }
        run_concurrently(
            self.spark,
            (
                partial(self.entry.move, folder, clause)
                for clause, folder in clauses.items()
            ),
        )

    def _publish(
        self,
        version: _StagedVersion,
        tags: dict,
        commit_fn: Callable[[], None] | None = None,
    ) -> int | None:
        """Commit a staged version. Tags are stored alongside the data, so both change in the same step."""
        if any(value is not None for value in tags.values()):
            Location(self.spark, f"{version.folder}/{_TAGS_FILE}").write_text(
                json.dumps(tags)
            )
        if commit_fn:
            commit_fn()
        else:
            self.entry.point_at(version.layout, version.folder, version.partitions)
        if self._definitions:
            self._definitions.save(
                version.layout.definition(version.folder, version.partitions)
            )
        return version.rows

    def _edition_in(self, folder: str) -> str:
        return self._tags(folder).get("edition") or folder

    def _tags(self, folder: str) -> dict:
        file = Location(self.spark, f"{folder}/{_TAGS_FILE}")
        return {"load": folder} | (
            json.loads(file.read_text()) if file.exists() else {}
        )


class Table(StoredTable):
    """A table that supports full overwrites and upserts by key.

    Once merged into, the table has one catalog partition for each of its :class:`KeyRanges`. SQL users see
    the ``key_range`` partition column last; :meth:`read` drops it.
    """

    column = RANGE_COLUMN

    def __init__(
        self, folder: Location, entry: CatalogEntry, format: str, keep_definition: bool
    ):
        super().__init__(folder, entry, format, keep_definition)
        self._replaced: list[list[OwnedLocation]] = []

    @property
    def edition(self) -> str:
        """The logical data version, unchanged by compaction or repartitioning. For use by the table's writer only."""
        return self._edition_in(self.recover().folder)

    def replace(
        self,
        content: Content,
        *,
        overwrite_schema: bool = False,
        label: str | None = None,
        keys: Sequence[str] = (),
    ) -> int | None:
        """Overwrite the table and return the new row count. ``content`` may be derived from this table.

        :class:`Files` are registered in place, without a copy. A table created by another tool is taken
        over regardless of its format. With ``keys``, the rows are range-partitioned up front, so the first
        merge on those keys does not have to repartition them.
        """
        if self.exists() and not overwrite_schema:
            self.check_columns(content.schema)
        if not keys:
            files = (
                content
                if isinstance(content, Files)
                else self.write(content.drop(RANGE_COLUMN))
            )
            version = _StagedVersion(
                TableLayout(nullable(files.schema), files.format),
                files.path,
                {},
                files.rows,
            )
            return self._publish(version, {"label": label})
        with staging(self.spark) as stage:
            files = (
                content
                if isinstance(content, Files)
                else stage.write(content.drop(RANGE_COLUMN))
            )
            df = files.read(self.spark)
            ranges = KeyRanges.single(
                df.schema, keys, df.count() if files.rows is None else files.rows
            )
            version, tags = self._write_ranges(df, ranges, {}, self._format)
            return self._publish(version, tags | {"label": label})

    def draft(self, label: str) -> StagedWrite:
        """Return the staged multipart write for this label, to be committed later with :meth:`replace`."""
        return StagedWrite(
            self.folder / f"version-{sha256(label.encode()).hexdigest()[:12]}",
            self._format,
        )

    def reset(self, schema: StructType, *, label: str | None = None) -> None:
        """Replace the table with an empty one of the given schema."""
        self.replace(
            Files(self._empty_folder(), schema, 0, format=self._format),
            overwrite_schema=True,
            label=label,
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        deleted: DataFrame | None = None,
        label: str | None = None,
    ) -> int:
        """Upsert ``rows``, replacing all existing rows for each key, and return the number of rows written.

        Keys are compared null-safely. Existing rows for keys in ``deleted`` are also removed, whether or not ``rows``
        has replacements. Only the ranges containing these keys are read, rewritten and committed; a table that is
        not yet range-partitioned by ``keys`` is repartitioned once. The file format is preserved.

        A failed merge is rolled back. A query planned during the commit sees each key in either its old or its
        new state. The last ``MERGED_VERSIONS_TO_KEEP`` versions merged by this instance remain readable.
        """
        return self.prepare_merge(rows, keys, deleted=deleted, label=label)()

    def prepare_merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        deleted: DataFrame | None = None,
        label: str | None = None,
    ) -> Callable[[], int]:
        """Stage the ranges for a :meth:`merge` and return a callback that commits them.

        This lets a job write several tables concurrently and commit only if every write succeeds.
        """
        self.ensure(rows.schema).check_columns(rows.schema)
        with staging(self.spark) as stage:
            tombstones = [] if deleted is None else [deleted.select(*keys)]
            batch = stage.write(
                union_by_name(rows.withColumn(_IS_NEW_COLUMN, lit(True)), *tombstones)
            )
            return (
                self._write_merge(batch.read(self.spark), list(keys), label)
                if batch.rows or label
                else lambda: 0
            )

    def ranges(self, keys: Sequence[str]) -> KeyRanges | None:
        """Return the table's key ranges, or ``None`` if it is not range-partitioned by ``keys``."""
        return _parse_key_ranges(self._tags(self.location), keys)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows that null-safely match ``lookup_df`` on all its columns. For use by the table's writer only.

        If the table is range-partitioned by those columns, ranges with no lookup keys are pruned. Pruning
        evaluates ``lookup_df`` an extra time, so it should be materialized.
        """
        ranges = _parse_key_ranges(self._tags(self.recover().folder), lookup_df.columns)
        target_df = self.spark.table(self.name)
        if ranges and len(ranges.sizes) > 1:
            target_df = filter_by_ranges(target_df, ranges.rows_per_range(lookup_df))
        return match(
            target_df.drop(RANGE_COLUMN),
            lookup_df.distinct(),
            lookup_df.columns,
            "semi",
        )

    def rewrite(self, transform: Transform, **tags: object) -> int:
        table = self.recover()
        if table.layout.partition_column != RANGE_COLUMN:
            return super().rewrite(transform, **tags)
        old_tags = self._tags(table.folder)
        partitioned_df = transform(self.spark.table(self.name))
        version, new_tags = self._write_placed(
            partitioned_df, KeyRanges(**old_tags["ranges"]), {}, table.layout
        )
        return self._publish(version, old_tags | new_tags | {"edition": None} | tags)

    def compact(self, rows_per_file: int) -> int:
        """Compact the table, repartitioning first if its ranges are fragmented, since merges only ever split them."""
        ranges = self._tags(self.recover().folder).get("ranges")
        if ranges and KeyRanges(**ranges).are_fragmented():
            self.cut(ranges["keys"])
        return super().compact(rows_per_file)

    def cut(self, keys: Sequence[str]) -> None:
        """Repartition the table into evenly sized ranges of ``keys``, preserving its rows, format and label."""
        table, df = self.recover(), self.read()
        full_range = KeyRanges.single(df.schema, keys, df.count())
        version, tags = self._write_ranges(df, full_range, {}, table.layout.format)
        self._publish(
            version, self._tags(table.folder) | tags | {"edition": self.edition}
        )

    def forget(self, deleted: DataFrame) -> None:
        """Repartition the table if a key from the ``deleted`` rows still appears in a range's partition name.

        Each range is named after a single boundary key, so this rarely triggers a rewrite.
        """
        ranges = self._tags(self.recover().folder).get("ranges")
        if ranges and KeyRanges(**ranges).are_named_after(deleted):
            self.cut(ranges["keys"])

    def recover(self) -> TableDescription:
        """Roll back a merge whose writer crashed mid-commit. Subsequent writes call this first."""
        table = self.entry.describe()
        for pending_folder in self._unfinished_switch(table):
            old_paths, new_paths = (
                self._tags(folder).get("folders", {})
                for folder in (table.folder, pending_folder)
            )
            self._move_partitions(
                {
                    start: folder
                    for start, folder in old_paths.items()
                    if new_paths.get(start) != folder
                }
            )
            self.entry.set_property(_PENDING_VERSION_PROPERTY, "")
        return table

    def _write_merge(
        self, batch_df: DataFrame, keys: list[str], label: str | None
    ) -> Callable[[], int]:
        table = self.recover()
        target_df = self.spark.table(self.name)
        old_tags = self._tags(table.folder)
        ranges = _parse_key_ranges(old_tags, keys)
        folders = old_tags["folders"] if ranges else {}
        ranges = ranges or KeyRanges.single(target_df.schema, keys, target_df.count())
        upsert_counts = ranges.rows_per_range(batch_df, _IS_NEW_COLUMN)

        affected_df = (
            filter_by_ranges(target_df, upsert_counts) if folders else target_df
        ).drop(RANGE_COLUMN)
        unmatched_df = match(
            affected_df, batch_df.select(keys).distinct(), keys, "anti"
        )
        merged_df = unmatched_df.unionByName(
            batch_df.filter(col(_IS_NEW_COLUMN)).drop(_IS_NEW_COLUMN, RANGE_COLUMN)
        )
        unchanged = {
            start: folder
            for start, folder in folders.items()
            if start not in upsert_counts
        }
        version, tags = self._write_ranges(
            merged_df, ranges.grown(upsert_counts), unchanged, table.layout.format
        )

        def commit() -> int:
            if self.location != table.folder:
                raise RuntimeError(
                    f"{self.name} was written by someone else during a merge"
                )
            has_same_ranges = version.partitions.keys() == folders.keys()
            commit_fn = (
                partial(self._switch, version, list(upsert_counts))
                if has_same_ranges
                else None
            )
            self._publish(
                version, tags | {"label": label, "load": old_tags["load"]}, commit_fn
            )
            self._retire(list(folders.values()), version)
            return version.rows

        return commit

    def _replace_partitions(
        self, table: TableDescription, values: Collection[str], rows: DataFrame
    ) -> int:
        old_tags = self._tags(table.folder)
        unchanged = {
            start: folder
            for start, folder in old_tags["folders"].items()
            if start not in values
        }
        version, tags = self._write_placed(
            rows, KeyRanges(**old_tags["ranges"]), unchanged, table.layout
        )
        self._publish(
            version,
            old_tags | tags | {"edition": None},
            partial(self._switch, version, list(values)),
        )
        self._retire(list(old_tags["folders"].values()), version)
        return version.rows

    def _write_ranges(
        self,
        rows: DataFrame,
        ranges: KeyRanges,
        unchanged: Mapping[str, str],
        format: str,
    ) -> tuple[_StagedVersion, dict]:
        """Stage all ranges except the ``unchanged`` ones. The rebalance hint spreads a skewed range across tasks."""
        ranges = ranges.split(ranges.sizes.keys() - unchanged.keys(), rows)
        partitioned_df = ranges.place(rows).hint("rebalance", RANGE_COLUMN)
        return self._write_placed(
            partitioned_df,
            ranges,
            unchanged,
            TableLayout(nullable(partitioned_df.schema), format, RANGE_COLUMN),
        )

    def _write_placed(
        self,
        partitioned_df: DataFrame,
        ranges: KeyRanges,
        unchanged: Mapping[str, str],
        layout: TableLayout,
    ) -> tuple[_StagedVersion, dict]:
        affected = [start for start in ranges.sizes if start not in unchanged]
        staged = self._write_partitions(partitioned_df, layout, affected)
        version = _StagedVersion(
            layout, staged.folder, {**unchanged, **staged.partitions}, staged.rows
        )
        return version, {
            "ranges": asdict(ranges.rescaled(affected, staged.rows)),
            "folders": version.partitions,
        }

    def _switch(self, version: _StagedVersion, range_starts: Sequence[str]) -> None:
        """Update each partition's location individually, then the table's, which marks the commit as complete."""
        try:
            self.entry.set_property(
                _PENDING_VERSION_PROPERTY, version.folder.rpartition("/")[2]
            )
            self._move_partitions(
                {start: version.partitions[start] for start in range_starts}
            )
            self.entry.move(version.folder)
        except BaseException:
            self.recover()
            raise

    def _retire(self, old_paths: Sequence[str], version: _StagedVersion) -> None:
        """Queue for deletion the ``old_paths`` that this instance wrote and that ``version`` supersedes."""
        current = {tuple(path.split("/")[-2:]) for path in version.partitions.values()}
        active_versions = {name for name, _ in current}
        replaced: dict[str, OwnedLocation] = {}
        for parent, name in {
            tuple(path.split("/")[-2:]) for path in old_paths
        } - current:
            if name.startswith(f"{RANGE_COLUMN}=") and parent in self._written:
                folder = (
                    self._written[parent] / name
                    if parent in active_versions
                    else self._written[parent]
                )
                replaced[folder.path] = folder
        self._replaced.append(list(replaced.values()))
        if len(self._replaced) >= MERGED_VERSIONS_TO_KEEP:
            self._discard(self._replaced.pop(0))

    def _unfinished_switch(self, table: TableDescription) -> list[str]:
        pending = table.properties.get(_PENDING_VERSION_PROPERTY)
        return (
            [(self.folder / pending).path]
            if pending and pending != table.folder.rpartition("/")[2]
            else []
        )

    def _needed_folders(self, table: TableDescription) -> list[str]:
        versions = [table.folder, *self._unfinished_switch(table)]
        return [
            *versions,
            *(
                path
                for version in versions
                for path in self._tags(version).get("folders", {}).values()
            ),
        ]


class PartitionedTable(StoredTable):
    """A table partitioned by one date or integer column, whose partitions are overwritten independently.

    Partitioning by batch ID gives an append-only table with idempotent writes: a replayed batch overwrites
    its own partition. Compaction combines all batches under the latest batch ID.
    """

    def __init__(
        self,
        folder: Location,
        entry: CatalogEntry,
        format: str,
        keep_definition: bool,
        column: str,
    ):
        super().__init__(folder, entry, format, keep_definition)
        self.column = column

    def partitions(self) -> list[str]:
        """Return the partition values as strings."""
        return self.entry.partitions() if self.exists() else []

    def has(self, value: object) -> bool:
        return _partition_name(value) in self.partitions()

    def replace(self, rows: DataFrame, *, label: str | None = None) -> int:
        """Overwrite all partitions and the schema with ``rows``, and return the row count."""
        return self._publish(
            self._write(rows, TableLayout(rows.schema, self._format, self.column)),
            {"label": label},
        )

    def reset(self, schema: StructType, *, label: str | None = None) -> None:
        """Replace the table with an empty one of the given schema plus the batch ID partition column."""
        layout = TableLayout(
            StructType([*schema, StructField(self.column, LongType())]),
            self._format,
            self.column,
        )
        self._publish(
            _StagedVersion(layout, self._empty_folder(), {}), {"label": label}
        )

    def replace_partition(self, value: object, content: Content) -> int | None:
        """Overwrite one partition and return its row count. ``content`` must not include the partition column.

        Replaying a compacted batch is a no-op, because its rows are already stored.
        """
        self.check_columns(content.schema, ignore=self.column)
        table = self.entry.describe()
        partition = partition_clause(self.column, _partition_name(value))
        if self.column == BATCH_COLUMN and value <= self._tags(table.folder).get(
            "compacted", -1
        ):
            return 0
        if isinstance(content, DataFrame):
            content = self.write(content)
        self.entry.add_partitions({partition: content.path})
        self.entry.move(content.path, partition)
        self._save_partitions(table, {_partition_name(value): content.path})
        return content.rows

    def append(self, content: Content) -> int | None:
        """Append the rows as the next batch."""
        latest_batch_id = max(
            [
                self._tags(self.location).get("compacted", -1),
                *map(int, self.partitions()),
            ]
        )
        return self.replace_partition(latest_batch_id + 1, content)

    def _replace_partitions(
        self, table: TableDescription, values: Collection[str], rows: DataFrame
    ) -> int:
        """Overwrite partitions, rolling back on failure. If the writer crashes, the commit is atomic per partition."""
        version = self._write_partitions(rows, table.layout, values)
        old_paths = self.entry.partition_folders(self.column)
        try:
            self._move_partitions(version.partitions)
            self._save_partitions(table, version.partitions)
        except BaseException:
            self._move_partitions({value: old_paths[value] for value in values})
            raise
        return version.rows

    def _save_partitions(
        self, table: TableDescription, folders: Mapping[str, str]
    ) -> None:
        if self._definitions:
            definition = self._definitions.newest()
            definition = definition or table.layout.definition(
                table.folder, self.entry.partition_folders(self.column)
            )
            updated_partitions = table.layout.definition(
                table.folder, folders
            ).partitions
            self._definitions.save(
                TableDefinition(
                    definition.clauses, {**definition.partitions, **updated_partitions}
                )
            )

    def _needed_folders(self, table: TableDescription) -> list[str]:
        return [table.folder, *self.entry.partition_folders(self.column).values()]

    def _format_of_parts(self) -> str:
        """Return the format for new partitions, which must match the existing ones regardless of the namespace's."""
        return self.entry.describe().layout.format if self.exists() else self._format


def _parse_key_ranges(tags: dict, keys: Sequence[str]) -> KeyRanges | None:
    """Return the key ranges stored in ``tags``, or ``None`` if there are none for ``keys``."""
    return (
        KeyRanges(**tags["ranges"])
        if tags.get("ranges", {}).get("keys") == list(keys)
        else None
    )


def _list_unused_partitions(version: Location, in_use: set[str]) -> list:
    if version.name not in in_use:
        return [version]
    return [
        version / name
        for name in version.names()
        if "=" in name and f"{version.name}/{name}" not in in_use
    ]


def _partition_name(value: object) -> str:
    return NULL_PARTITION if value is None else str(value)
