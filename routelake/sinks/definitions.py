"""Table definitions, stored alongside the data so that they persist independently of the catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from routelake.sinks.storage import Storage

MANAGED = "MANAGED"
EXTERNAL = "EXTERNAL"
VIEW = "VIEW"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata for one version of a table.

    ``source`` is a managed table's directory relative to the database location, an external table's
    path, or a view's query with ``{database}`` as a placeholder for the database. ``partitions``
    maps the value of each replaced partition to its directory. ``pending`` maps an append
    directory's name to property updates that take effect once that directory exists.
    """

    name: str
    kind: str
    source: str
    columns: str = ""
    partition_by: Sequence[str] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, object] = field(default_factory=dict)
    pending: Mapping[str, Mapping[str, object]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableDefinitionStore:
    """Reads and writes the ``<table>/_table.json`` file of each table under a location."""

    storage: Storage
    location: str

    def path(self, relative_path: str) -> str:
        """Resolve a relative path against the store's location."""
        return f"{self.location}/{relative_path}"

    def load(self, table: str) -> TableDefinition | None:
        """Load a table's definition, or None if it has none. Raise ``ValueError`` if it is corrupt."""
        try:
            payload = self.storage.read_json(self._file(table))
            definition = None if payload is None else TableDefinition(**payload)
        except (TypeError, ValueError) as error:
            raise ValueError(f"{self._file(table)} is damaged: {error}") from error
        if definition is None:
            return None
        properties = dict(definition.properties)
        for append_dir, updates in definition.pending.items():
            if self.storage.exists(self.path(f"{definition.source}/{append_dir}")):
                properties.update(updates)
        return replace(definition, properties=properties, pending={})

    def save(self, definition: TableDefinition) -> None:
        """Atomically replace a table's definition."""
        self.storage.write_json(self._file(definition.name), asdict(definition))

    def held(self) -> dict[str, list[TableDefinition]]:
        """Return the pinned table versions, which are protected from overwrites, keyed by label."""
        payload = self.storage.read_json(self.path("_held.json")) or {}
        return {
            label: [TableDefinition(**v) for v in versions]
            for label, versions in payload.items()
        }

    def hold(self, **versions_by_label: Sequence[TableDefinition]) -> None:
        """Atomically pin the given versions and release all others."""
        payload = {
            label: [asdict(v) for v in versions]
            for label, versions in versions_by_label.items()
        }
        self.storage.write_json(self.path("_held.json"), payload)

    def _file(self, table: str) -> str:
        return self.path(f"{table.lower()}/_table.json")
