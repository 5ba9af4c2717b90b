"""Deduplicated tables that store each delivered line once, however often or late it is resent.

Each table also serves as its own load history. There is no second write to keep in sync, replayed
loads are idempotent, and streams need no unbounded deduplication state. A resent line is an exact
duplicate, so it has the same filing time. Files are partitioned by filing month and sorted by day
and batch, so a load opens only the files for its months and reads only the row groups that match
its days and batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.schemas import LINE_KEY
from routelake.sinks.appends import (
    CHUNK_ROWS,
    append_table,
    ensure_table,
    compact_table_if_due,
)
from routelake.sinks.warehouse import WriteLayout, Warehouse

FILED_DAY = "filed_day"

# Lineage columns that identify the source line of a stored row.
LINE_COLUMNS = (*LINE_KEY, FILED_DAY)

_FILED_MONTH = "filed_month"


def with_filed_day(deliveries_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the line key, the given columns and the filing day derived from ``batch_ts``."""
    return deliveries_df.select(
        *LINE_KEY, *columns, F.col("batch_ts").cast("date").alias(FILED_DAY)
    )


def read_candidate_lines(
    warehouse: Warehouse, lines_df: DataFrame, table: str
) -> DataFrame:
    """Read the stored rows that could match ``lines_df``, pruning by month, day and batch range."""
    days, min_batch_id, max_batch_id = lines_df.agg(
        F.collect_set(FILED_DAY), F.min("batch_id"), F.max("batch_id")
    ).first()
    # Files inserted by other writers are outside the month directories, so they are always read.
    path = F.col("_metadata.file_path")
    partition_prefix = f"/{_FILED_MONTH}="
    month = F.substring_index(F.substring_index(path, partition_prefix, -1), "/", 1)
    return warehouse.scan_table(table).filter(
        (
            month.isin([*{str(day.replace(day=1)) for day in days}])
            | ~path.contains(partition_prefix)
        )
        & F.col(FILED_DAY).isin(days)
        & F.col("batch_id").between(min_batch_id, max_batch_id)
    )


def filter_new_lines(
    warehouse: Warehouse, lines_df: DataFrame, table: str
) -> DataFrame:
    """Return the distinct lines that are not already in the table.

    Each batch's stored line numbers are packed into 64-bit bitmaps. This reduces the stored side of
    the anti join to about one row per batch, and only unmatched lines need to be deduplicated.
    """
    if not warehouse.exists(table):
        return lines_df.distinct()
    block_index = F.shiftright("line_no", 6)
    bit_mask = F.expr("shiftleft(1L, int(line_no & 63))")
    stored_bitmaps_df = (
        read_candidate_lines(warehouse, lines_df, table)
        .groupBy(
            F.col("batch_id").alias("stored_batch"), block_index.alias("stored_block")
        )
        .agg(F.bit_or(bit_mask).alias("stored_bits"))
    )
    is_stored = (
        (F.col("batch_id") == F.col("stored_batch"))
        & (block_index == F.col("stored_block"))
        & (bit_mask.bitwiseAND(F.col("stored_bits")) != 0)
    )
    return lines_df.join(stored_bitmaps_df, is_stored, "left_anti").distinct()


def write_lines(
    warehouse: Warehouse, rows: DataFrame, table: str, required: bool = False
) -> None:
    """Atomically append rows that include ``LINE_COLUMNS``, creating the table if needed."""
    ensure_table(warehouse, rows, table, required)
    append_table(
        warehouse, _rebalance_by_month(rows), table, folders_by=(_FILED_MONTH,)
    )


def replace_lines(warehouse: Warehouse, rows: DataFrame, table: str) -> None:
    """Overwrite all rows of a line table."""
    warehouse.replace_table(
        _rebalance_by_month(rows),
        table,
        layout=WriteLayout(CHUNK_ROWS, (_FILED_MONTH,)),
    )


def compact_lines(warehouse: Warehouse, table: str) -> bool:
    """Compact the small files left by repeated loads, if compaction is due."""
    return compact_table_if_due(
        warehouse, table, _rebalance_by_month, folders_by=(_FILED_MONTH,)
    )


def _rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance and sort rows with one task per month, unless AQE splits a large month."""
    rebalanced_df = rows.withColumn(_FILED_MONTH, F.trunc(FILED_DAY, "month")).hint(
        "rebalance", _FILED_MONTH
    )
    return rebalanced_df.sortWithinPartitions(_FILED_MONTH, FILED_DAY, "batch_id")
