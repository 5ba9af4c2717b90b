"""Spark catalog operations for managing the location and schema of Parquet tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from routelake.functions.names import quoted
from routelake.sources.paths import escape_glob, unescape_glob

# Unpartitioned tables may keep data in subdirectories, so that one rename can add many files.
_RECURSIVE_LOOKUP_OPTION = "recursiveFileLookup"
_DESCRIBE_SECTIONS = ("", "# Partition Information", "# Detailed Table Information")


def sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_properties(properties: Mapping[str, object]) -> str:
    """Format options or table properties as SQL key-value pairs."""
    return ", ".join(
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in properties.items()
    )


def column_definitions(schema: StructType) -> str:
    """Format a schema as column DDL with comments. Parquet tables do not support ``NOT NULL``."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        + (
            f" COMMENT {sql_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        for field in schema
    )


@dataclass(frozen=True)
class TableDescription:
    """Catalog metadata for a table. Each column is a ``(name, type, comment)`` tuple."""

    kind: str
    format: str | None
    folder: str
    columns: list[tuple[str, str, str | None]]
    is_partitioned: bool
    reads_subfolders: bool
    query: str | None


@dataclass(frozen=True)
class CatalogTable:
    """A reference to the table ``catalog.database.table``, which may not exist."""

    spark: SparkSession
    catalog: str
    database: str
    table: str

    @property
    def name(self) -> str:
        """The fully qualified table name, quoted for SQL."""
        return ".".join(map(quoted, (self.catalog, self.database, self.table)))

    def exists(self) -> bool:
        """Return whether the catalog has a table or view with this name."""
        return self.spark.catalog.tableExists(self.name)

    def describe(self) -> TableDescription | None:
        """Return the table's catalog metadata, or None if the table does not exist."""
        if not self.exists():
            return None
        rows = [
            tuple(row)
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        ]
        columns = list(
            takewhile(lambda row: row[1] or row[0] not in _DESCRIBE_SECTIONS, rows)
        )
        details = {name: value for name, value, _ in rows[len(columns) :]}
        return TableDescription(
            kind=details.get("Type", ""),
            format=details.get("Provider"),
            folder=unescape_glob(details.get("Location", "")),
            columns=columns,
            is_partitioned="# Partition Information" in details,
            reads_subfolders=_RECURSIVE_LOOKUP_OPTION.lower()
            in details.get("Storage Properties", "").lower(),
            query=details.get("View Text"),
        )

    def folder(self) -> str:
        """Return the table's location, or an empty string if it has none."""
        description = self.describe()
        return description.folder if description else ""

    def create(
        self, path: str, columns: str, external: bool, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table over a directory without modifying its files."""
        layout_clause = (
            "" if external else f"OPTIONS ({_RECURSIVE_LOOKUP_OPTION} 'true')"
        )
        if partition_by:
            layout_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        create_sql = (
            f"CREATE TABLE {self.name} ({columns}) USING parquet {layout_clause}"
        )
        location_clause = f"LOCATION {sql_literal(escape_glob(path))}"
        if external:
            self.spark.sql(f"{create_sql} {location_clause}")
        else:
            # Set the location separately, since CREATE TABLE with LOCATION makes a table external.
            self.spark.sql(create_sql)
            self.spark.sql(f"ALTER TABLE {self.name} SET {location_clause}")

    def repoint(
        self, path: str, columns: str, current: TableDescription | None = None
    ) -> None:
        """Atomically update an unpartitioned table's location and schema if they have changed."""
        current, schema = current or self.describe(), StructType.fromDDL(columns)
        target_columns = [
            (f.name, f.dataType.simpleString(), f.metadata.get("comment"))
            for f in schema
        ]
        if current.kind == "MANAGED" and not current.reads_subfolders:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({_RECURSIVE_LOOKUP_OPTION} 'true')"
            )
        if current.columns != target_columns:
            self._alter(path, [name for name, _, _ in current.columns], schema)
            self.spark.catalog.refreshTable(self.name)
            for view in self._views():
                self.offer_as(view)
        elif current.folder != path:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {sql_literal(escape_glob(path))}"
            )

    def offer_as(self, view: str) -> None:
        """Create or replace a temporary view that resolves the table by name on every read."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view)} AS {self._everything}"
        )

    def has_partition(self, key: str, value: object) -> bool:
        """Return whether the partition ``key=value`` is registered in the catalog."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(key, value)}"
        )
        return bool(partitions.collect())

    def place_partition(self, key: str, value: object, path: str) -> None:
        """Atomically set a partition's location, adding the partition if it does not exist."""
        partition = _partition_clause(key, value)
        alter_clause = (
            f"{partition} SET" if self.has_partition(key, value) else f"ADD {partition}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} {alter_clause} LOCATION {sql_literal(path)}"
        )

    @property
    def _everything(self) -> str:
        return f"SELECT * FROM {self.name}"

    def _views(self) -> list[str]:
        """List the temporary views of this table. A view keeps the schema it was created with."""

        def get_view_text(view: str) -> str:
            description = self.spark.sql(
                f"DESCRIBE EXTENDED {quoted(view)} AS JSON"
            ).collect()
            return json.loads(description[0][0]).get("view_text", "")

        views = (
            row.viewName
            for row in self.spark.sql("SHOW VIEWS").collect()
            if row.isTemporary
        )
        return [
            view
            for view in views
            if get_view_text(view).lower() == self._everything.lower()
        ]

    def _alter(self, path: str, old_columns: Sequence[str], schema: StructType) -> None:
        """Change the schema and location together via ``TableCatalog``, which SQL cannot do."""
        jspark = self.spark._jsparkSession
        sc = self.spark.sparkContext
        api = sc._jvm.org.apache.spark.sql.connector.catalog
        jstring = sc._jvm.String

        def to_java_array(element_type: object, items: Sequence) -> object:
            jarray = sc._gateway.new_array(element_type, len(items))
            for index, item in enumerate(items):
                jarray[index] = item
            return jarray

        changes = [api.TableChange.setProperty("location", escape_glob(path))]
        changes += [
            api.TableChange.deleteColumn(to_java_array(jstring, [n]), False)
            for n in old_columns
        ]
        for field in schema:
            name = to_java_array(jstring, [field.name])
            data_type = jspark.parseDataType(field.dataType.json())
            comment = field.metadata.get("comment")
            changes.append(api.TableChange.addColumn(name, data_type, True, comment))
        identifier = api.Identifier.of(
            to_java_array(jstring, [self.database]), self.table
        )
        catalog = jspark.sessionState().catalogManager().catalog(self.catalog)
        catalog.alterTable(identifier, to_java_array(api.TableChange, changes))


def _partition_clause(key: str, value: object) -> str:
    return f"PARTITION ({quoted(key)} = {sql_literal(value)})"
