"""Create, replace and append to Parquet tables in a Spark catalog database.

Tables are regular catalog tables that support SQL reads and inserts. A replace writes a new
version to a separate directory and then repoints the table. An append writes files to a hidden
staging directory inside the current version and then renames it. Both are atomic: readers see
either the old or the new data in full, and output from an interrupted write is never visible.

Each table definition is also persisted next to its data, so a session with an empty catalog can
reattach all tables given only the database location.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from routelake.functions.names import quoted
from routelake.reporting import log
from routelake.scratch import new_scratch_path
from routelake.sinks import lake
from routelake.sinks.catalog import (
    TableDescription,
    CatalogTable,
    column_definitions,
    sql_literal,
    format_properties,
)
from routelake.sinks.definitions import (
    EXTERNAL,
    MANAGED,
    VIEW,
    TableDefinition,
    TableDefinitionStore,
)
from routelake.sinks.storage import (
    Storage,
    next_free_version_dir,
    unique_attempt_options,
)
from routelake.sources.paths import escape_glob

SESSION_CATALOG = "spark_catalog"

# Tables are nested one level below the database location. Spark reserves the top-level directories
# and will not create a managed table if a non-empty directory with the same name exists there.
TABLES_FOLDER = "_tables"
APPEND_PREFIX = "append-"

_SPARK_ERRORS = (PySparkException, Py4JJavaError)

_BULK_ROW_GROUP_BYTES = 8 << 20


class TableExistsError(RuntimeError):
    """A table that was to be created exists already, or is of a kind that cannot be replaced."""


class UnsupportedCatalogError(RuntimeError):
    """Raised when a catalog is unknown or does not support repointing Parquet tables."""


@dataclass(frozen=True)
class AttachResult:
    """The tables attached from storage, and the failure reason for each table that was not."""

    tables: list[str]
    refused: dict[str, str]


@dataclass(frozen=True)
class WriteLayout:
    """Output file layout: an optional row limit per file and directory-only partition columns.

    ``bulk`` is intended for large, unsorted tables. It disables min/max statistics on string
    columns, since they would not enable page skipping. It also uses small row groups, so later
    scans split evenly across tasks regardless of how few tasks wrote the data.
    """

    chunk_rows: int = 0
    folders_by: tuple[str, ...] = ()
    bulk: bool = False

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout."""
        writer = df.write.options(
            maxRecordsPerFile=self.chunk_rows, **unique_attempt_options()
        )
        if self.bulk:
            writer = writer.option("parquet.block.size", _BULK_ROW_GROUP_BYTES)
            writer = writer.option("parquet.size.statistics.enabled", False)
            for name in (name for name, dtype in df.dtypes if dtype == "string"):
                writer = writer.option(
                    f"parquet.column.statistics.enabled#{name}", False
                )
        return writer.partitionBy(*self.folders_by)


@dataclass(frozen=True)
class Warehouse:
    """Manages ``catalog.database.*``, supporting concurrent readers and a single writer per table.

    Table names are case-insensitive and need no quoting. Reads never modify the catalog.
    """

    spark: SparkSession
    database: str
    catalog: str = field(default=SESSION_CATALOG, kw_only=True)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        catalog: str = SESSION_CATALOG,
    ) -> "Warehouse":
        """Open a database, creating it if needed, and attach all tables stored at its location."""
        warehouse = cls(spark, database, catalog=catalog)
        warehouse.check_catalog()
        location_clause = (
            f" LOCATION {sql_literal(Storage(spark).qualified(location))}"
            if location
            else ""
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {warehouse._namespace}{location_clause}"
        )
        if location and Storage(spark).qualified(location) != warehouse.location:
            raise ValueError(f"{database} exists already, at {warehouse.location}")
        warehouse.attach()
        return warehouse

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog: str = SESSION_CATALOG
    ) -> "Warehouse":
        """Create a new, empty database on shared storage."""
        database = f"routelake_{uuid.uuid4().hex}"
        return cls.open(spark, database, new_scratch_path(spark, "warehouse"), catalog)

    @cached_property
    def location(self) -> str:
        """The fully qualified database location."""
        database_info = dict(
            self.spark.sql(f"DESCRIBE DATABASE {self._namespace}").collect()
        )
        return Storage(self.spark).qualified(unquote(database_info["Location"]))

    @cached_property
    def definitions(self) -> TableDefinitionStore:
        """The store of persisted table definitions."""
        return TableDefinitionStore(
            Storage(self.spark), f"{self.location}/{TABLES_FOLDER}"
        )

    def check_catalog(self, try_out: bool = False) -> None:
        """Raise ``UnsupportedCatalogError`` if the catalog lacks the features this class needs.

        The check uses a probe table in a temporary database. It is skipped for Spark's session
        catalog unless ``try_out`` is set.
        """
        if self.catalog == SESSION_CATALOG and not try_out:
            return
        probe = Warehouse(
            self.spark, f"routelake_{uuid.uuid4().hex}", catalog=self.catalog
        )
        location_literal = sql_literal(new_scratch_path(self.spark, "trial"))
        message = (
            f"the catalog {self.catalog} cannot hold Parquet tables that are repointed"
        )
        try:
            self.spark.sql(
                f"CREATE DATABASE {probe._namespace} LOCATION {location_literal}"
            )
            try:
                for query in ("SELECT 1 AS old", "SELECT 'row' AS new"):
                    probe.replace_table(self.spark.sql(query), "trial")
                actual_rows = probe.scan_table("trial").collect()
            finally:
                self.spark.sql(f"DROP DATABASE {probe._namespace} CASCADE")
        except (*_SPARK_ERRORS, KeyError, TableExistsError) as error:
            raise UnsupportedCatalogError(f"{message}: {error}") from error
        if actual_rows != [("row",)]:
            raise UnsupportedCatalogError(
                f"{message}: it does not read the files in a table's folder"
            )

    def attach(self) -> AttachResult:
        """Sync the catalog with the stored table definitions without modifying any data.

        Tables that fail to attach are logged and skipped.
        """

        def is_view(table: str) -> bool:
            return getattr(self._stored(table), "kind", None) == VIEW

        storage = self.definitions.storage
        attached = []
        failures = {}
        for table in sorted(storage.subfolders(self.definitions.location), key=is_view):
            try:
                if (definition := self.definitions.load(table)) is None:
                    raise ValueError("its first write never finished")
                self._enter(definition, with_partitions=True)
                attached.append(table)
            except (
                *_SPARK_ERRORS,
                ValueError,
                FileNotFoundError,
                TableExistsError,
            ) as error:
                failures[table] = str(error)
        for name in set(storage.subfolders(self.location)) - {
            TABLES_FOLDER,
            *attached,
            *failures,
        }:
            if name not in self.table_names() and storage.size(
                f"{self.location}/{name}"
            ):
                failures[name] = "another tool wrote it, and left no definition"
        for table, reason in failures.items():
            log.warning("could not attach %s: %s", table, reason)
        return AttachResult(attached, failures)

    def qualified(self, table: str) -> str:
        """Return the table's three-part identifier for use in SQL."""
        return self._entry(table).name

    def table_names(self) -> list[str]:
        """Return the lowercase names of the tables in the database."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self._namespace}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return self._entry(table).exists()

    def require_absent(self, table: str) -> None:
        """Raise ``TableExistsError`` if the table exists."""
        if self.exists(table):
            raise TableExistsError(f"{self.qualified(table)} exists already")

    def scan_table(self, table: str) -> DataFrame:
        """Read a table's current version. The scan remains valid through the next replacement."""
        definition = self._stored(table)
        dependencies = (
            re.findall(r"\{database}\.(\w+)", definition.source) if definition else []
        )
        for name in (*dependencies, table):
            self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(table))

    def register_view(self, table: str, view: str) -> DataFrame:
        """Create or replace a session-scoped view over a table.

        The view reflects the table's current data and schema, even after the table is replaced.
        """
        self.spark.catalog.refreshTable(self.qualified(table))
        self._entry(table).offer_as(view)
        return self.spark.table(quoted(view))

    def table_property(self, table: str, key: str) -> object | None:
        """Return a table property, or None if the table or property does not exist."""
        definition = self.definitions.load(table) if self.exists(table) else None
        return definition and definition.properties.get(key)

    def set_properties(self, table: str, properties: Mapping[str, object]) -> None:
        """Set JSON-serializable table properties, which persist until the table is replaced."""
        current = self.current(table)
        self.definitions.save(
            replace(current, properties={**current.properties, **properties})
        )

    def current(self, table: str) -> TableDefinition:
        """Return a table's current definition for a writer, completing any interrupted publish."""
        if (definition := self.definitions.load(table)) is None:
            raise ValueError(
                f"{self.qualified(table)} is absent, or was made by another tool"
            )
        self._enter(definition)
        return definition

    def describe(self, table: str) -> TableDescription | None:
        """Return a table's catalog metadata, such as its current data location."""
        return self._entry(table).describe()

    def register_external(self, table: str, path: str) -> None:
        """Create or atomically repoint an external Parquet table. No data is copied or deleted.

        A table on a lake path is repointed automatically by subsequent writes to that path.
        """
        columns_ddl = lake.read_column_definitions(
            self.spark, lake.resolve_current_folder(self.spark, path)
        )
        self.publish(
            TableDefinition(
                table, EXTERNAL, self.definitions.storage.qualified(path), columns_ddl
            )
        )

    def define_view(self, view: str, query: str) -> None:
        """Create or replace a persistent view. ``{database}`` in the query means this database."""
        self.publish(TableDefinition(view, VIEW, query))

    def define_table(
        self, table: str, columns_ddl: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty managed table from DDL column definitions if it does not exist."""
        if self.exists(table):
            return
        storage = self.definitions.storage
        stored_definition = self.definitions.load(table)
        if (
            stored_definition
            and stored_definition.kind == MANAGED
            and storage.exists(self._folder_of(stored_definition))
        ):
            self._enter(stored_definition)
            return
        table_dir = _folder_name(table)
        in_use = [
            f"{table_dir}/{subdir}"
            for subdir in storage.subfolders(self.definitions.path(table_dir))
        ]
        definition = TableDefinition(
            table,
            MANAGED,
            next_free_version_dir(table_dir, in_use),
            columns_ddl,
            partition_by,
        )
        storage.make_folder(self._folder_of(definition))
        self.publish(definition)

    def write_version(
        self,
        df: DataFrame,
        table: str,
        properties: Mapping[str, object] | None = None,
        layout: WriteLayout = WriteLayout(),
    ) -> TableDefinition:
        """Stage a DataFrame as a new table version, which is not visible until published.

        This may overwrite an outdated version, but never the current version or a pinned one.
        """
        pinned_versions = (
            version
            for versions in self.definitions.held().values()
            for version in versions
        )
        in_use = {
            version.source
            for version in (self._stored(table), *pinned_versions)
            if version
        }
        if existing := self.describe(table):
            in_use.add(existing.folder.removeprefix(self.definitions.path("")))
        version_dir = next_free_version_dir(_folder_name(table), in_use)
        columns_ddl = column_definitions(df.drop(*layout.folders_by).schema)
        version = TableDefinition(
            table, MANAGED, version_dir, columns_ddl, properties=properties or {}
        )
        self._check_replaceable(version, existing)
        layout.writer(df).mode("overwrite").parquet(self._folder_of(version))
        return version

    def publish(self, version: TableDefinition) -> None:
        """Make a table version current, including its schema and properties.

        On error, the table is left unchanged. The definition is saved first, so if the application
        crashes before the catalog is updated, the next run completes the publish.
        """
        _folder_name(version.name)
        self._check_replaceable(version, self.describe(version.name))
        previous_version = self._stored(version.name)
        self.definitions.save(version)
        try:
            self._enter(version)
        except Exception:
            if previous_version:
                self.definitions.save(previous_version)
            raise

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        properties: Mapping[str, object] | None = None,
        layout: WriteLayout = WriteLayout(),
    ) -> None:
        """Atomically create or replace a managed table, including its schema and properties.

        Readers see no change until the catalog is updated, so a failed write is harmless and ``df``
        may be derived from the table it replaces.
        """
        self.publish(self.write_version(df, table, properties, layout))

    def create_table(self, df: DataFrame, table: str) -> None:
        """Write a DataFrame as a new table. If the table exists, raise and leave it unchanged."""
        self.require_absent(table)
        self.replace_table(df, table)

    def materialize_table(self, source: str, target: str) -> None:
        """Create or replace ``target`` as a snapshot of ``source`` with its own copy of the data."""
        self.replace_table(self.scan_table(source), target)

    def append(
        self,
        df: DataFrame,
        table: str,
        properties: Mapping[str, object] | None = None,
        layout: WriteLayout = WriteLayout(),
    ) -> None:
        """Atomically append a DataFrame to an unpartitioned table with the same schema.

        ``properties`` are committed together with the data. An empty DataFrame adds no data files.
        """
        current = self.current(table)
        append_id = APPEND_PREFIX + uuid.uuid4().hex
        if current.kind != MANAGED or current.partition_by:
            raise ValueError(
                f"{self.qualified(table)} is not an unpartitioned, managed table"
            )
        storage = self.definitions.storage
        version_dir = self._folder_of(current)
        staging_dir = f"{version_dir}/_drafts/{append_id}"
        try:
            layout.writer(df).parquet(staging_dir)
            if (
                self.spark.read.schema(current.columns)
                .parquet(escape_glob(staging_dir))
                .isEmpty()
            ):
                if properties:
                    self.set_properties(table, properties)
                return
            if properties:
                self.definitions.save(replace(current, pending={append_id: properties}))
            storage.rename(staging_dir, f"{version_dir}/{append_id}")
        finally:
            storage.remove_own(staging_dir)
        self.spark.catalog.refreshTable(self.qualified(table))

    def insert(
        self,
        df: DataFrame,
        table: str,
        options: Mapping[str, object],
        overwrite: bool = False,
    ) -> None:
        """Insert a DataFrame with per-write options. Columns are matched by position.

        Uses SQL because ``DataFrameWriter`` ignores its options when writing to an existing table.
        """
        target_clause = (
            f"{'OVERWRITE' if overwrite else 'INTO'} {self.qualified(table)}"
        )
        view = f"insert_{uuid.uuid4().hex}"
        df.createTempView(view)
        try:
            df.sparkSession.sql(
                f"INSERT {target_clause} WITH ({format_properties(options)}) SELECT * FROM {view}"
            )
        finally:
            df.sparkSession.catalog.dropTempView(view)

    def replace_partitions(
        self,
        df: DataFrame,
        table: str,
        partition_col: str,
        values: Sequence[object],
        chunk_rows: int = 0,
    ) -> dict[object, str]:
        """Overwrite the partitions for the given values of ``partition_col``, each atomically.

        ``df`` must contain all rows for those partitions, at least one each. It may be derived from
        the table, which is created if needed. Each partition switches between its default directory
        and an alternate one, so a write overwrites the version before the current one. Other
        partitions are untouched. Returns the alternate directories written, by partition value.
        """
        self.define_table(table, column_definitions(df.schema), [partition_col])
        current = self.current(table)
        catalog_table = self._entry(table)
        default_dir = current.source
        alternate_dir = f"{current.source}-aside"
        partition_locations = dict(current.partitions)
        parent_dirs = {}
        for value in values:
            uses_alternate = partition_locations.get(str(value), "").startswith(
                alternate_dir
            )
            parent_dirs[value] = (
                alternate_dir
                if catalog_table.has_partition(partition_col, value)
                and not uses_alternate
                else default_dir
            )

        df = df.select(self.scan_table(table).columns)
        for parent_dir in set(parent_dirs.values()):
            partition_filter = F.col(partition_col).isin(
                [value for value in values if parent_dirs[value] == parent_dir]
            )
            writer = (
                WriteLayout(chunk_rows, (partition_col,))
                .writer(df.filter(partition_filter))
                .mode("overwrite")
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.definitions.path(parent_dir))
        new_locations = {
            value: f"{parent_dirs[value]}/{partition_col}={value}" for value in values
        }
        try:
            for value, location in new_locations.items():
                catalog_table.place_partition(
                    partition_col, value, self.definitions.path(location)
                )
                partition_locations[str(value)] = location
        finally:
            self.definitions.save(replace(current, partitions=partition_locations))
        return {
            v: self.definitions.path(new_locations[v])
            for v in values
            if parent_dirs[v] == alternate_dir
        }

    @property
    def _namespace(self) -> str:
        return f"{quoted(self.catalog)}.{quoted(self.database)}"

    def _entry(self, table: str) -> CatalogTable:
        return CatalogTable(self.spark, self.catalog, self.database, table)

    def _stored(self, table: str) -> TableDefinition | None:
        """Load a table definition, or None if missing or corrupt. Replacing the table repairs it."""
        try:
            return self.definitions.load(table)
        except ValueError:
            return None

    def _folder_of(self, definition: TableDefinition) -> str:
        if definition.kind == EXTERNAL:
            return lake.resolve_current_folder(self.spark, definition.source)
        return self.definitions.path(definition.source)

    def _check_replaceable(
        self, definition: TableDefinition, existing: TableDescription | None
    ) -> None:
        name = self.qualified(definition.name)
        if existing and existing.kind != definition.kind:
            raise TableExistsError(
                f"{name} is {existing.kind} and cannot become {definition.kind}"
            )
        if existing and existing.is_partitioned and not definition.partition_by:
            raise TableExistsError(
                f"{name} can only be replaced partition by partition"
            )
        if existing and existing.format and existing.format.lower() != "parquet":
            raise TableExistsError(
                f"{name} is stored as {existing.format}, not as Parquet"
            )

    def _enter(
        self, definition: TableDefinition, with_partitions: bool = False
    ) -> None:
        """Create or update the catalog entry to match a definition, if it does not already."""
        catalog_table = self._entry(definition.name)
        self._check_replaceable(definition, existing := catalog_table.describe())
        if definition.kind == VIEW:
            query = definition.source.replace("{database}", self._namespace)
            if existing is None or existing.query != query:
                self.spark.sql(
                    f"{'ALTER' if existing else 'CREATE'} VIEW {catalog_table.name} AS {query}"
                )
            return

        data_dir = self._folder_of(definition)
        is_external = definition.kind == EXTERNAL
        if not self.definitions.storage.exists(data_dir):
            raise FileNotFoundError(f"{data_dir} does not exist")
        columns_ddl = (
            lake.read_column_definitions(self.spark, data_dir)
            if is_external
            else definition.columns
        )
        if is_external:
            lake.link_external_table(catalog_table, definition.source)
        if existing is None:
            catalog_table.create(
                data_dir, columns_ddl, is_external, definition.partition_by
            )
        elif not existing.is_partitioned:
            catalog_table.repoint(data_dir, columns_ddl, existing)
        if definition.partition_by and (with_partitions or existing is None):
            self.spark.sql(f"ALTER TABLE {catalog_table.name} RECOVER PARTITIONS")
            for value, location in definition.partitions.items():
                catalog_table.place_partition(
                    *definition.partition_by, value, self.definitions.path(location)
                )


def _folder_name(table: str) -> str:
    if not re.fullmatch(r"\w+", table, re.ASCII):
        raise ValueError(
            f"{table!r} is no table name, which has only letters, digits and _"
        )
    return table.lower()
