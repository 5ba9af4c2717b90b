"""Table appends with not-null enforcement on required columns.

Spark accepts ``NOT NULL`` on a Parquet table but does not enforce it. Required columns are instead
marked with the comment ``required`` in the catalog, and every append validates them before writing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routelake.functions.names import quoted
from routelake.operators.cleaning import any_null, check_required
from routelake.sinks.storage import unique_attempt_options
from routelake.sinks.warehouse import APPEND_PREFIX, WriteLayout, Warehouse

CHUNK_ROWS = 500_000
LOAD_ID = "load_id"

# Minimum number of appends before compaction is worthwhile.
MERGE_APPENDS = 16

_REQUIRED_COMMENT = "required"
_COMPACTED_BYTES_PROPERTY = "merged_bytes"


class RequiredColumnError(ValueError):
    """Raised when an entire append is rejected because required columns contain nulls."""

    def __init__(self, table: str, null_rows: dict[str, int]):
        counts = ", ".join(
            f"{count} in {column}" for column, count in null_rows.items()
        )
        super().__init__(
            f"refused to append to {table}: nulls in required columns ({counts})"
        )
        self.null_rows = null_rows


def ensure_table(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    required: bool = True,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create an empty table with the schema of ``rows`` if it does not exist, and return ``rows``."""
    comment_clause = f" COMMENT '{_REQUIRED_COMMENT}'" if required else ""
    columns = (
        f"{quoted(name)} {column_type}{comment_clause}"
        for name, column_type in rows.dtypes
    )
    warehouse.define_table(table, ", ".join(columns), partition_by)
    return rows


def get_required_columns(warehouse: Warehouse, table: str) -> list[str]:
    """Return the names of a table's non-nullable columns."""
    return _required_field_names(warehouse.scan_table(table).schema)


def append_table(
    warehouse: Warehouse,
    rows: DataFrame,
    table: str,
    chunk_rows: int = CHUNK_ROWS,
    folders_by: tuple[str, ...] = (),
) -> None:
    """Append rows by column name, keeping duplicates, in files of at most ``chunk_rows`` rows.

    A null in a required column raises ``RequiredColumnError`` and leaves the table unchanged.
    The append is atomic unless the table is partitioned or was created by another tool.
    """
    rows = _validate_and_align(warehouse, rows, table, folders_by)
    description = warehouse.describe(table)
    if description.kind != "MANAGED":
        raise ValueError(f"{table} does not own its data, so nothing is appended to it")
    if description.reads_subfolders:
        warehouse.append(rows, table, layout=WriteLayout(chunk_rows, folders_by))
    else:
        options = {"maxRecordsPerFile": chunk_rows, **unique_attempt_options()}
        warehouse.insert(rows.drop(*folders_by), table, options)


def is_compaction_due(warehouse: Warehouse, table: str) -> bool:
    """Return whether a table has enough appends and has doubled in size since its last compaction.

    Waiting for the table to double limits the total data rewritten to twice the data appended.
    """
    storage = warehouse.definitions.storage
    table_dir = warehouse.describe(table).folder
    if (
        sum(name.startswith(APPEND_PREFIX) for name in storage.subfolders(table_dir))
        < MERGE_APPENDS
    ):
        return False
    return storage.size(table_dir) >= 2 * (
        warehouse.table_property(table, _COMPACTED_BYTES_PROPERTY) or 0
    )


def compact_table_if_due(
    warehouse: Warehouse,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    folders_by: tuple[str, ...] = (),
) -> bool:
    """Rewrite a table through ``transform`` if compaction is due, and return whether it ran."""
    if not is_compaction_due(warehouse, table):
        return False
    compacted_df = transform(warehouse.scan_table(table))
    layout = WriteLayout(CHUNK_ROWS, folders_by)
    warehouse.replace_table(
        compacted_df, table, warehouse.current(table).properties, layout
    )
    size_bytes = warehouse.definitions.storage.size(warehouse.describe(table).folder)
    warehouse.set_properties(table, {_COMPACTED_BYTES_PROPERTY: size_bytes})
    return True


def write_load(warehouse: Warehouse, rows: DataFrame, table: str, load_id: str) -> None:
    """Write rows to a table's ``load_id`` partition, creating the table if it does not exist.

    The rows become visible once the write completes and the partition is registered in the catalog.
    Rewriting a load overwrites its partition, which makes micro-batch replays idempotent.
    """
    load_df = rows.withColumn(LOAD_ID, F.lit(load_id))
    ensure_table(warehouse, load_df, table, required=False, partition_by=[LOAD_ID])
    options = {"maxRecordsPerFile": CHUNK_ROWS, "partitionOverwriteMode": "dynamic"}
    warehouse.insert(
        _validate_and_align(warehouse, load_df, table), table, options, overwrite=True
    )


def _validate_and_align(
    warehouse: Warehouse, rows: DataFrame, table: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate column names and not-null constraints, then cast the rows to the table's schema."""
    schema = warehouse.scan_table(table).schema
    if sorted(map(str.lower, [*schema.names, *extra_columns])) != sorted(
        map(str.lower, rows.columns)
    ):
        raise ValueError(f"{table} has the columns {schema.names}, not {rows.columns}")
    required = _required_field_names(schema)
    if required and not rows.filter(any_null(required)).isEmpty():
        violations = check_required(rows, required).filter("null_rows > 0").collect()
        raise RequiredColumnError(
            table, {row.column_name: row.null_rows for row in violations}
        )
    return rows.to(
        StructType([*schema, *(rows.schema[name] for name in extra_columns)])
    )


def _required_field_names(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.metadata.get("comment") == _REQUIRED_COMMENT
    ]
