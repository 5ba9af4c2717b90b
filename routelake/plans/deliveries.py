"""Queries that load delivered flight batches and report on their quality and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs import deliveries as loading
from routelake.operators import deliveries
from routelake.sinks.warehouse import Warehouse
from routelake.sources.tables import read_table


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered batches into a new table with non-nullable columns and return its rows."""
    warehouse = Warehouse.scratch(spark)
    loading.append_load(warehouse, read_table(spark, data_dir, "flight_batches"))
    return warehouse.scan_table(loading.DELIVERIES_TABLE)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, incomplete and late lines per batch."""
    return deliveries.delivery_audit(read_table(spark, data_dir, "flight_batches"))


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly distribution of days between departure and batch delivery."""
    return deliveries.filing_delays(read_table(spark, data_dir, "flight_batches"))
