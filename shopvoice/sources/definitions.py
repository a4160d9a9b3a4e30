"""Persist table definitions alongside the data, for sessions without a persistent catalog."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from shopvoice.sources.catalog import TableDefinition
from shopvoice.sources.files import Location, OwnedLocation

log = logging.getLogger(__name__)

_DEFINITIONS_TO_KEEP = 2


class DefinitionStore:
    """Versioned definition files; the latest is current. Files are immutable, so a crash cannot corrupt older ones."""

    def __init__(self, table_location: Location):
        self._folder = table_location / "_definitions"
        self._own: list[OwnedLocation] = []

    def save(self, definition: TableDefinition) -> None:
        version = (
            max((int(name.removesuffix(".json")) for name in self._names()), default=0)
            + 1
        )
        self._own.append(
            (self._folder / f"{version:012d}.json").create_text(
                json.dumps(asdict(definition))
            )
        )
        if len(self._own) > _DEFINITIONS_TO_KEEP:
            self._own.pop(0).discard()

    def newest(self) -> TableDefinition | None:
        """Return the latest fully written definition, or None if there is none."""
        return next(filter(None, map(self._read, reversed(self._names()))), None)

    def superseded(self) -> list[Location]:
        """Return older definition files that reference a dropped partition.

        Range partitions are named after a key value, which may be subject to erasure.
        """
        definitions = {
            name: definition
            for name in self._names()
            if (definition := self._read(name))
        }
        current_partitions = (
            definitions[max(definitions)].partitions.keys() if definitions else set()
        )
        return [
            self._folder / name
            for name, definition in definitions.items()
            if definition.partitions.keys() - current_partitions
        ]

    def expire(self) -> None:
        """Delete the :meth:`superseded` files written by this instance."""
        superseded_names = (
            {file.name for file in self.superseded()} if len(self._own) > 1 else set()
        )
        for file in [
            owned_file
            for owned_file in self._own
            if owned_file.name in superseded_names
        ]:
            file.discard()
            self._own.remove(file)

    def _read(self, name: str) -> TableDefinition | None:
        try:
            return TableDefinition(**json.loads((self._folder / name).read_text()))
        except json.JSONDecodeError:
            log.warning("%s/%s was cut short and is ignored", self._folder.path, name)
            return None

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]
