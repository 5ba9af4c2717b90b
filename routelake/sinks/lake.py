"""Data lake sink that stores each source file as a Parquet dataset named ``<stem>.parquet``.

Each version is staged under ``_versions`` and published once complete: the dataset path is a link
that is updated atomically, and external tables on the dataset are repointed along with it. Data
files are never moved, so publishing costs the same on an object store, and an in-progress scan
remains valid through the next load. Mounted file systems use a symlink, which any Parquet reader
can follow; on other storage, read through ``read_lake`` or an external table.
"""

import posixpath
import time
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from routelake.functions.names import LAKE_SUFFIX
from routelake.reporting import log, get_rejection_reason
from routelake.sinks.catalog import CatalogTable, column_definitions
from routelake.sinks.storage import (
    Storage,
    next_free_version_dir,
    unique_attempt_options,
)
from routelake.sources.paths import escape_glob

WRITE_RETRIES = 3


def lake_path(lake_root: str, stem: str) -> str:
    """Return the lake dataset path for a file stem."""
    if not stem or "/" in stem:
        raise ValueError(f"{stem!r} is not the stem of a file name")
    return f"{lake_root.rstrip('/')}/{stem}{LAKE_SUFFIX}"


def write_lake(
    df: DataFrame,
    lake_root: str,
    stem: str,
    max_retries: int = WRITE_RETRIES,
    pause_seconds: float = 1.0,
) -> str:
    """Write a DataFrame to ``<stem>.parquet``, replacing any previous version, and return the path.

    A failed or interrupted write does not affect readers, and ``df`` may be derived from the
    version it replaces. Failed writes are retried with exponential backoff, unless the query is
    invalid or rejects its input.
    """
    spark = df.sparkSession
    path = lake_path(lake_root, stem)
    storage = Storage(spark)
    tables = _get_linked_tables(spark, path)
    previous_dir = resolve_current_folder(spark, path)
    version_dir = next_free_version_dir(
        _versions_dir(storage, path),
        {previous_dir, *(table.folder() for table in tables)},
    )
    _write(df, version_dir, max_retries, pause_seconds)
    try:
        _repoint_tables(tables, version_dir)
        if storage.exists(path) and storage.read_link(path) is None:
            # Permanently archive data that another tool wrote here, freeing the path for the link.
            storage.rename(
                path, f"{_versions_dir(storage, path)}/found-{uuid.uuid4().hex}"
            )
        storage.write_link(path, version_dir)
    except Exception:
        _repoint_tables(tables, previous_dir)
        raise
    return path


def read_lake(spark: SparkSession, lake_root: str, stem: str) -> DataFrame:
    """Read the current version of the lake dataset for a file stem."""
    return spark.read.parquet(
        escape_glob(resolve_current_folder(spark, lake_path(lake_root, stem)))
    )


def resolve_current_folder(spark: SparkSession, path: str) -> str:
    """Resolve a lake path to its current version directory. Non-link paths are only qualified."""
    storage = Storage(spark)
    return storage.read_link(path) or storage.qualified(path)


def read_column_definitions(spark: SparkSession, data_dir: str) -> str:
    """Return the DDL column definitions of a Parquet dataset."""
    return column_definitions(spark.read.parquet(escape_glob(data_dir)).schema)


def link_external_table(table: CatalogTable, path: str) -> None:
    """Register an external table to be repointed on every subsequent write to a lake path."""
    storage = Storage(table.spark)
    identifier = [table.catalog, table.database, table.table.lower()]
    linked_tables = storage.read_json(_linked_tables_path(storage, path)) or []
    if identifier not in linked_tables and storage.read_link(path):
        storage.write_json(
            _linked_tables_path(storage, path), [*linked_tables, identifier]
        )


def _get_linked_tables(spark: SparkSession, path: str) -> list[CatalogTable]:
    """Return the linked tables that exist in this session and still point to this dataset."""
    storage = Storage(spark)
    identifiers = storage.read_json(_linked_tables_path(storage, path))
    versions_dir = _versions_dir(storage, path)
    tables = (CatalogTable(spark, *identifier) for identifier in identifiers or [])
    return [
        table for table in tables if posixpath.dirname(table.folder()) == versions_dir
    ]


def _repoint_tables(tables: Sequence[CatalogTable], version_dir: str) -> None:
    for table in tables:
        table.repoint(version_dir, read_column_definitions(table.spark, version_dir))


def _versions_dir(storage: Storage, path: str) -> str:
    root, name = posixpath.split(storage.qualified(path))
    return f"{root}/_versions/{name}"


def _linked_tables_path(storage: Storage, path: str) -> str:
    return f"{_versions_dir(storage, path)}/_tables.json"


def _write(
    df: DataFrame, version_dir: str, max_retries: int, pause_seconds: float
) -> None:
    """Write Parquet with retries. Overwrite mode keeps failed attempts from leaving duplicates."""
    for attempt in range(max_retries + 1):
        try:
            return (
                df.write.options(**unique_attempt_options())
                .mode("overwrite")
                .parquet(version_dir)
            )
        except (Py4JJavaError, PySparkException) as error:
            if _is_non_retryable(error) or attempt == max_retries:
                raise
            time.sleep(pause_seconds * 2**attempt)
            log.warning(
                "writing %s failed; retry %d of %d",
                version_dir,
                attempt + 1,
                max_retries,
            )


def _is_non_retryable(error: Exception) -> bool:
    return (
        isinstance(error, AnalysisException) or get_rejection_reason(error) is not None
    )
