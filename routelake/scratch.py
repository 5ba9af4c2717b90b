"""Intermediate data, persisted to shared storage so that it survives executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each Parquet row group is read by one task, so small row groups allow parallel reads of a file.
_ROW_GROUP_BYTES = 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Where the setting is absent, a local session gets a temporary folder. A cluster session
    fails instead, because its executors could not see one machine's disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="routelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path on shared storage."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write rows to shared storage once and return a DataFrame that reads them back.

    The result has accurate size statistics, so Spark broadcasts it in a join exactly when it is
    small enough.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint rows to truncate their lineage, computing SQL aggregates in the same job."""
    checkpoint_root(rows.sparkSession)
    if not metrics:
        return rows.checkpoint(), {}
    observation = Observation()
    aggregates = [F.expr(sql).alias(name) for name, sql in metrics.items()]
    return rows.observe(observation, *aggregates).checkpoint(), observation.get
