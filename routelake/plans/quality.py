"""Data quality checks on the raw tables and the fact table build."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.operators import cleaning, quality
from routelake.plans.inputs import read_flights_and_airports
from routelake.schemas import AIRPORT_COLUMNS, FLIGHT_COLUMNS
from routelake.sources.tables import read_table


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that would violate a non-nullable schema, before and after cleaning."""
    return _check_both_tables(spark, data_dir, cleaning.check_required)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count, most frequent value and max length."""
    return _check_both_tables(spark, data_dir, quality.profile_columns)


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that the fact table build keeps, duplicates and drops."""
    return quality.fact_reconciliation(*read_flights_and_airports(spark, data_dir))


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched airport codes that drop flights from the fact table, with likely matches."""
    return quality.orphan_codes(*read_flights_and_airports(spark, data_dir))


def duplicate_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate airport codes and the join fan-out they cause in the fact table."""
    return quality.duplicate_airport_codes(*read_flights_and_airports(spark, data_dir))


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split an airline's flights across groups in reports."""
    return quality.airline_name_variants(read_table(spark, data_dir, "flights"))


def _check_both_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    flights, airports = read_flights_and_airports(spark, data_dir)
    flight_results = check(flights, FLIGHT_COLUMNS).select(
        F.lit("flights").alias("table_name"), "*"
    )
    return flight_results.union(
        check(airports, AIRPORT_COLUMNS).select(F.lit("airports"), "*")
    )
