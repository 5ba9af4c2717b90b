"""Jobs that load delivered flight batches and withdraw faulty ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.cleaning import any_null, fill_unknown
from routelake.reporting import log_rejected_count
from routelake.schemas import FLIGHT_COLUMNS, LINE_KEY, DEPARTURE_TS_COLUMN
from routelake.sinks.appends import (
    CHUNK_ROWS,
    append_table,
    ensure_table,
    get_required_columns,
)
from routelake.sinks.lines import (
    filter_new_lines,
    replace_lines,
    with_filed_day,
    write_lines,
)
from routelake.sinks.warehouse import WriteLayout, Warehouse

# Complete batches as received, including duplicate rows.
DELIVERIES_TABLE = "delivered_flights"
# Deduplicated delivered rows, including those with no match in the airports table.
DELIVERED_LINES_TABLE = "delivered_lines"
# Withdrawn batch ids and their withdrawal timestamps.
WITHDRAWN_TABLE = "withdrawn_batches"

_PURGE_PENDING_KEY = "purge_due"


def append_load(
    warehouse: Warehouse, deliveries_df: DataFrame, table: str = DELIVERIES_TABLE
) -> DataFrame:
    """Append batches, rejecting an entire batch if any row has a null in a required column.

    The table is created if it does not exist, and rows are not deduplicated. All batches are
    validated in one job and written in another, regardless of their number. Returns the batches
    rejected by this run, which are also saved to ``<table>_refused``. Withdrawn batches are skipped.
    """
    cleaned_df = fill_unknown(
        exclude_withdrawn(warehouse, deliveries_df).select(*LINE_KEY, *FLIGHT_COLUMNS)
    )
    ensure_table(warehouse, cleaned_df, table)
    incomplete_df = cleaned_df.filter(any_null(get_required_columns(warehouse, table)))
    rejected_table = f"{table}_refused"
    warehouse.replace_table(
        incomplete_df.groupBy("batch_id").agg(F.count("*").alias("incomplete_rows")),
        rejected_table,
    )
    rejected_df = warehouse.scan_table(rejected_table)
    log_rejected_count(rejected_df, "refused batches", rejected_table)
    append_table(
        warehouse, cleaned_df.join(rejected_df, "batch_id", "left_anti"), table
    )
    return rejected_df


def store_deliveries(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Append new rows to ``delivered_lines``, skipping duplicates and withdrawn batches."""
    cleaned_df = fill_unknown(
        with_filed_day(deliveries_df, (*FLIGHT_COLUMNS, DEPARTURE_TS_COLUMN))
    )
    new_df = filter_new_lines(
        warehouse, exclude_withdrawn(warehouse, cleaned_df), DELIVERED_LINES_TABLE
    )
    write_lines(warehouse, new_df, DELIVERED_LINES_TABLE)


def record_withdrawal(warehouse: Warehouse, batches_df: DataFrame) -> None:
    """Idempotently mark each ``batch_id`` as withdrawn, even if it has not been delivered yet."""
    batch_ids_df = (
        batches_df.select(F.col("batch_id").cast("bigint")).dropna().distinct()
    )
    withdrawals_df = exclude_withdrawn(warehouse, batch_ids_df).withColumn(
        "withdrawn_ts", F.current_timestamp()
    )
    ensure_table(warehouse, withdrawals_df, WITHDRAWN_TABLE)
    if not withdrawals_df.isEmpty():
        warehouse.append(withdrawals_df, WITHDRAWN_TABLE, {_PURGE_PENDING_KEY: True})


def purge_withdrawn(warehouse: Warehouse) -> None:
    """Delete withdrawn batches from the delivery tables if a purge is pending.

    Tables that contain no withdrawn batches are not rewritten.
    """
    if not warehouse.table_property(WITHDRAWN_TABLE, _PURGE_PENDING_KEY):
        return
    withdrawn_df = warehouse.scan_table(WITHDRAWN_TABLE)
    for table in filter(warehouse.exists, (DELIVERED_LINES_TABLE, DELIVERIES_TABLE)):
        existing_df = warehouse.scan_table(table)
        if existing_df.join(withdrawn_df, "batch_id", "left_semi").isEmpty():
            continue
        remaining_df = exclude_withdrawn(warehouse, existing_df)
        if table == DELIVERED_LINES_TABLE:
            replace_lines(warehouse, remaining_df, table)
        else:
            warehouse.replace_table(remaining_df, table, layout=WriteLayout(CHUNK_ROWS))
    warehouse.set_properties(WITHDRAWN_TABLE, {_PURGE_PENDING_KEY: False})


def exclude_withdrawn(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``batch_id`` has been withdrawn."""
    if not warehouse.exists(WITHDRAWN_TABLE):
        return df
    return df.join(warehouse.scan_table(WITHDRAWN_TABLE), "batch_id", "left_anti")
