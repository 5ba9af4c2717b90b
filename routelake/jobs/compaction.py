"""Jobs that append to and compact the month-partitioned delivery log."""

import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.cleaning import fill_unknown
from routelake.schemas import LINE_KEY
from routelake.sinks.appends import CHUNK_ROWS, append_table, ensure_table
from routelake.sinks.warehouse import Warehouse

LOG_TABLE = "delivery_log"
MONTH_COLUMN = "month"


def log_deliveries(
    warehouse: Warehouse, deliveries_df: DataFrame, table: str = LOG_TABLE
) -> None:
    """Append cleaned rows, including duplicates, partitioned by the month of ``batch_ts``."""
    month = F.trunc(F.col("batch_ts").cast("date"), "month")
    cleaned_df = fill_unknown(deliveries_df).withColumn(MONTH_COLUMN, month)
    ensure_table(
        warehouse, cleaned_df, table, required=False, partition_by=[MONTH_COLUMN]
    )
    append_table(warehouse, cleaned_df, table)


def compact_deliveries(
    warehouse: Warehouse,
    table: str = LOG_TABLE,
    max_rows_per_file: int = CHUNK_ROWS,
    grace_seconds: float | None = None,
) -> DataFrame:
    """Deduplicate each month partition on ``LINE_KEY`` and compact its files.

    A partition is skipped if it has no duplicates, no file above ``max_rows_per_file`` and at most
    twice the minimum number of files. Every other partition is swapped to its new files atomically,
    so an interrupted run leaves each partition consistent and the next run finishes the rest.
    Returns ``rows_before``, ``rows_after``, ``total_price`` and ``files`` per ``month``.

    A partition's old files are retained for concurrent readers until its next compaction overwrites
    them. If ``grace_seconds`` is set, this run waits that long for readers and then reclaims the
    space, at the cost of writing the compacted rows twice.
    """
    log_df = warehouse.scan_table(table)
    key_counts = log_df.groupBy(MONTH_COLUMN).agg(
        F.count_distinct(*LINE_KEY).alias("lines")
    )
    min_files = F.ceil(F.col("lines") / max_rows_per_file)
    needs_compaction = (
        F.expr("rows > lines")
        | (F.col("files") > 2 * min_files)
        | (F.col("largest") > max_rows_per_file)
    )
    # Rows are assigned to files by hash, so target a size well below the limit to allow for skew.
    num_buckets = F.when(
        min_files > 1, F.ceil(F.col("lines") / (0.75 * max_rows_per_file))
    ).otherwise(1)
    stats = _get_partition_stats(log_df).join(key_counts, MONTH_COLUMN)
    stats = stats.select(
        MONTH_COLUMN, "rows", F.when(needs_compaction, num_buckets).alias("parts")
    ).toArrow()

    plan_df = (
        warehouse.spark.createDataFrame(stats).filter("parts IS NOT NULL").drop("rows")
    )
    buckets_by_month = dict(plan_df.collect())
    alternate_dirs = _rewrite_partitions(
        warehouse, table, buckets_by_month, max_rows_per_file
    )
    if alternate_dirs and grace_seconds is not None:
        time.sleep(grace_seconds)
        _rewrite_partitions(
            warehouse,
            table,
            {month: buckets_by_month[month] for month in alternate_dirs},
            max_rows_per_file,
        )
        time.sleep(grace_seconds)
        for path in alternate_dirs.values():
            warehouse.definitions.storage.remove_own(path)

    before_df = warehouse.spark.createDataFrame(stats).selectExpr(
        MONTH_COLUMN, "rows AS rows_before"
    )
    return before_df.join(
        _get_partition_stats(warehouse.scan_table(table)), MONTH_COLUMN
    ).selectExpr(
        MONTH_COLUMN,
        "rows_before",
        "rows AS rows_after",
        "total_price",
        "int(files) AS files",
    )


def _rewrite_partitions(
    warehouse: Warehouse,
    table: str,
    buckets_by_month: dict[date, int],
    max_rows_per_file: int,
) -> dict[date, str]:
    """Rewrite the months as deduplicated hash buckets; return any alternate directories used."""
    if not buckets_by_month:
        return {}
    log_df = warehouse.scan_table(table).filter(
        F.col(MONTH_COLUMN).isin(list(buckets_by_month))
    )
    bucket_counts = F.create_map(
        *(F.lit(value) for pair in buckets_by_month.items() for value in pair)
    )
    bucketed_df = log_df.withColumn(
        "part", F.pmod(F.xxhash64(*LINE_KEY), bucket_counts[F.col(MONTH_COLUMN)])
    )
    bucketed_df = bucketed_df.repartition(
        sum(buckets_by_month.values()), MONTH_COLUMN, "part"
    )
    deduped_df = bucketed_df.dropDuplicates([MONTH_COLUMN, "part", *LINE_KEY]).drop(
        "part"
    )
    return warehouse.replace_partitions(
        deduped_df, table, MONTH_COLUMN, list(buckets_by_month), max_rows_per_file
    )


def _get_partition_stats(log_df: DataFrame) -> DataFrame:
    """Return ``rows``, ``total_price``, ``files`` and ``largest`` (max rows per file) by month."""
    file_stats = log_df.groupBy(MONTH_COLUMN, "_metadata.file_path").agg(
        F.count("*").alias("rows"), F.sum("price").alias("total_price")
    )
    return file_stats.groupBy(MONTH_COLUMN).agg(
        F.sum("rows").alias("rows"),
        F.sum("total_price").alias("total_price"),
        F.count("*").alias("files"),
        F.max("rows").alias("largest"),
    )
