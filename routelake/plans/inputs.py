"""Input helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs.fact import store_sources
from routelake.operators.fact import fact_flights
from routelake.operators.traffic import route_traffic_by_period, route_traffic
from routelake.sinks.warehouse import Warehouse
from routelake.sources.tables import read_table


def read_flights_and_airports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw flights and airports tables."""
    return read_table(spark, data_dir, "flights"), read_table(
        spark, data_dir, "airports"
    )


def build_source_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing the cleaned flights and airports."""
    warehouse = Warehouse.scratch(spark)
    store_sources(warehouse, *read_flights_and_airports(spark, data_dir))
    return warehouse


def fact_rows(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Build the fact DataFrame, including ``extra_cols``, without writing it."""
    return fact_flights(*read_flights_and_airports(spark, data_dir), extra_cols)


def build_route_traffic(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    """Build the fact roll-up grouped by route and ``group_cols``."""
    return route_traffic(*read_flights_and_airports(spark, data_dir), *group_cols)


def build_traffic_by_period(
    spark: SparkSession, data_dir: str, unit: str, *group_cols: str
) -> DataFrame:
    """Build the fact roll-up grouped by route, ``month`` or ``year``, and ``group_cols``."""
    return route_traffic_by_period(
        *read_flights_and_airports(spark, data_dir), unit, *group_cols
    )
