"""Streaming jobs, each run until it has processed all currently available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.schemas import FACT_COLUMNS, LINE_KEY
from routelake.scratch import new_scratch_path
from routelake.sinks.appends import LOAD_ID
from routelake.sinks.lines import FILED_DAY
from routelake.sinks.warehouse import Warehouse
from routelake.sources.tables import read_table, stream_table
from routelake.streaming import archives, dashboard, deliveries
from routelake.streaming.runner import StreamTarget


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all zip volumes as a stream and return the loaded flights."""
    target = _scratch_target(spark)
    volumes = stream_table(spark, data_dir, "dataset_archives")
    archives.stream_archive_ingest(volumes, target).awaitTermination()
    return target.warehouse.scan_table(archives.FLIGHTS_TABLE).drop(LOAD_ID)


def stream_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated delivery lines, each flagged as accepted or quarantined."""
    target = _scratch_target(spark)
    deliveries.stream_append_load(
        _stream_flight_batches(spark, data_dir), target
    ).awaitTermination()
    accepted = target.warehouse.scan_table(deliveries.LINES_TABLE)
    quarantined = target.warehouse.scan_table(deliveries.QUARANTINE_TABLE)
    return (
        accepted.withColumn("accepted", F.lit(True))
        .unionByName(quarantined.withColumn("accepted", F.lit(False)))
        .drop(FILED_DAY)
    )


def stream_fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the stream of delivery lines."""
    target = _scratch_target(spark)
    airports = read_table(spark, data_dir, "airports")
    deliveries.stream_fact_flights(
        _stream_flight_batches(spark, data_dir), airports, target
    ).awaitTermination()
    return target.warehouse.scan_table(deliveries.FACT_TABLE).select(
        *LINE_KEY, *FACT_COLUMNS
    )


def stream_country_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and prices per country pair from the flights stream."""
    target = _scratch_target(spark)
    flights = stream_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airports")
    dashboard.stream_country_dashboard(flights, airports, target).awaitTermination()
    return target.warehouse.scan_table(dashboard.COUNTRY_PAIRS_TABLE)


def stream_daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and late-arriving records per day and airport."""
    target = _scratch_target(spark)
    deliveries.stream_daily_departures(
        _stream_flight_batches(spark, data_dir), target
    ).awaitTermination()
    counts = target.warehouse.scan_table(deliveries.DAILY_DEPARTURES_TABLE)
    return counts.drop(LOAD_ID, deliveries.MONTH)


def stream_latest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fare for each airline and route."""
    target = _scratch_target(spark)
    deliveries.stream_latest_fare(
        _stream_flight_batches(spark, data_dir), target
    ).awaitTermination()
    fares = target.warehouse.scan_table(deliveries.LATEST_FARES_TABLE)
    return fares.select("flight", "orgin", "dept", "price", "batch_ts")


def _stream_flight_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "flight_batches")


def _scratch_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(Warehouse.scratch(spark), new_scratch_path(spark, "stream"))
