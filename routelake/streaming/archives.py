"""Streaming ingestion of zip archives into the flights table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routelake.functions.csv_text import parse_header, split_records
from routelake.operators.csv_tables import cast_flight_columns, with_flight_text
from routelake.reporting import log_rejected_count
from routelake.schemas import FLIGHT_COLUMNS, FLIGHTS_FILE, FLIGHTS_HEADER
from routelake.sinks.appends import LOAD_ID, write_load
from routelake.sinks.warehouse import Warehouse
from routelake.sources.archives import csv_blocks
from routelake.streaming.runner import StreamTarget, persisted

FLIGHTS_TABLE = "archived_flights"
UNREADABLE_TABLE = "unreadable_archives"
SEEN_TABLE = "seen_archives"


def parse_flight_blocks(blocks: DataFrame) -> DataFrame:
    """Parse ``csv_blocks`` into typed flights by header name, dropping rows with extra fields."""
    index_cols = [f"{name}_index" for name in FLIGHT_COLUMNS]
    indexed_blocks = blocks.withColumn(
        "names", parse_header(F.col("header"))
    ).selectExpr(
        "archive_id",
        "text",
        "size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {index_col}"
            for name, index_col in zip(FLIGHTS_HEADER, index_cols)
        ),
    )
    record = F.explode(split_records(F.col("text"))).alias("record")
    records = indexed_blocks.select("archive_id", "width", *index_cols, record)
    raw_flights = with_flight_text(records, map(F.col, index_cols))
    return cast_flight_columns(raw_flights.filter("size(fields) <= width")).select(
        "archive_id", *FLIGHT_COLUMNS
    )


def stream_archive_ingest(archives: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each archive's flights exactly once and record unreadable archives.

    The query is stateless: each micro-batch checks its archive IDs against ``seen_archives``.
    Archives are decompressed by the task that reads them and only blocks of decompressed text are
    shuffled, so parsing and writing a very large archive is distributed across all tasks.
    """

    def write_batch(warehouse: Warehouse, batch: DataFrame, load_id: str) -> None:
        archive_ids = batch.select("archive_id").distinct()
        blocks = csv_blocks(batch, FLIGHTS_FILE)
        if warehouse.exists(SEEN_TABLE):
            seen_ids = warehouse.scan_table(SEEN_TABLE).filter(
                F.col(LOAD_ID) != load_id
            )
            archive_ids = archive_ids.join(seen_ids, "archive_id", "left_anti")
        blocks = blocks.dropDuplicates(["archive_id", "part"])
        with persisted(blocks), persisted(archive_ids):
            corrupt_ids = blocks.filter("member IS NULL").select("archive_id")
            valid_blocks = blocks.join(
                archive_ids.subtract(corrupt_ids), "archive_id", "left_semi"
            )
            write_load(
                warehouse, parse_flight_blocks(valid_blocks), FLIGHTS_TABLE, load_id
            )
            rejected_ids = archive_ids.intersect(corrupt_ids)
            write_load(warehouse, rejected_ids, UNREADABLE_TABLE, load_id)
            log_rejected_count(rejected_ids, "unreadable archives", UNREADABLE_TABLE)
            write_load(warehouse, archive_ids, SEEN_TABLE, load_id)

    return target.start(archives, write_batch)
