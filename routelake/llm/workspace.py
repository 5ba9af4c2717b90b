"""Intermediate tables persisted to shared storage so that they survive executor loss."""

import uuid
from types import TracebackType
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from routelake.scratch import new_scratch_path
from routelake.settings import defaults

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Keep row groups small, even with few large rows, so one task's output can be read in parallel.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

_BUCKET_LIMITS = ("shuffle.partitions", "sources.bucketing.maxBuckets")


def store(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write rows under ``spark.checkpoint.dir`` for good, and return a scan of them.

    A join or grouping on the column ``bucket_by`` then needs no shuffle of these rows.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, "rows"), bucket_by)


class TempWorkspace:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._tables: list[DataFrame] = []

    def store(self, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write rows and return a DataFrame reading them, valid until the context exits."""
        self._tables.append(
            _write(rows, f"{self._folder}/{len(self._tables)}", bucket_by)
        )
        return self._tables[-1]

    def discard(self, stored_df: DataFrame) -> None:
        """Delete one of this workspace's tables before the context exits."""
        table_index = next(
            i for i, table in enumerate(self._tables) if table is stored_df
        )
        self._remove(f"{self._folder}/{table_index}")

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._remove(self._folder)

    def _remove(self, path: str) -> None:
        sc = self._spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write(rows: DataFrame, path: str, bucket_by: str | None) -> DataFrame:
    spark = rows.sparkSession
    writer = rows.write.options(**_PARQUET_OPTIONS)
    with defaults(spark, _WRITE_SETTINGS):
        if bucket_by is None:
            writer.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)
        # Bucketing requires a catalog table. The DataFrame and files stay valid after DROP TABLE.
        table_name = f"rows_{uuid.uuid4().hex}"
        num_buckets = min(
            int(spark.conf.get(f"spark.sql.{key}")) for key in _BUCKET_LIMITS
        )
        writer.bucketBy(num_buckets, bucket_by).saveAsTable(
            table_name, "parquet", path=path
        )
    stored_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return stored_df
