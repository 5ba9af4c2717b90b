"""Helpers for building small inputs and comparing results."""

import io
import math
import os
import uuid
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.schemas import TABLES
from routelake.sinks.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


class SimulatedCrash(BaseException):
    """Simulates an application crash that bypasses ``except Exception`` cleanup handlers."""


def start_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session tuned for many small queries.

    The session time zone is far from UTC and has daylight saving transitions, to catch
    results that wrongly depend on it.
    """
    spark = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema string and row tuples."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of an input table without using Spark."""
    return table_rows(pq.read_table(os.path.join(data_dir, f"{table}.parquet")))


def get_data_dir(scale: str) -> str:
    """Return the input directory for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = os.path.join(data_dir, f"{table}.parquet")
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def table_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with nulls first."""
    return sort_rows(table_rows(df.toArrow()))


def get_input_files(df: DataFrame) -> set[str]:
    """Return the files that the DataFrame's rows were read from."""
    return {row[0] for row in df.select(F.input_file_name()).distinct().collect()}


def get_file_mtimes(
    location: str | Path, pattern: str = "*.parquet"
) -> dict[Path, int]:
    """Map each matching file under a local directory to its modification time in nanoseconds."""
    paths = Path(str(location).removeprefix("file:")).rglob(pattern)
    return {file: file.stat().st_mtime_ns for file in paths if file.is_file()}


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same location as a new database, simulating a later run with an empty catalog."""
    return Warehouse.open(
        warehouse.spark, f"later_{uuid.uuid4().hex}", warehouse.location
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows that may contain nulls, lists and floats with rounding errors."""

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return True, float(f"{value:.9g}")
        return value is not None, repr(value) if isinstance(value, list) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    _assert_same_rows(collect_sorted_rows(df), sort_rows(expected))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """The result has the columns, types and rows of the SQL's."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    # Row-by-row comparison tolerates rounding errors but is slow, so skip it for equal tables.
    sort_keys = [(name, "ascending") for name in actual.schema.names]
    if (
        not actual.cast(expected.schema)
        .sort_by(sort_keys)
        .equals(expected.sort_by(sort_keys))
    ):
        _assert_same_rows(
            sort_rows(table_rows(actual)), sort_rows(table_rows(expected))
        )


def make_zip(members: dict[str, str | bytes] | list[tuple[str, str | bytes]]) -> bytes:
    """Build a zip archive from the given members and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, want in zip(actual, expected):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), (got, want)
    assert len(actual) == len(expected)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
