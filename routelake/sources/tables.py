"""Readers for the input tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from routelake.schemas import TABLES
from routelake.sources.paths import escape_glob

# Limit micro-batch size when processing a backlog, so that a restart repeats little work.
_BATCH_BYTES_PER_CORE = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader whose micro-batch size limit scales with cluster parallelism."""
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table using its declared schema, reading new files as they arrive."""
    reader = file_stream(spark).schema(TABLES[name])
    # The file source needs a glob path to accept a single file as well as a directory.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
