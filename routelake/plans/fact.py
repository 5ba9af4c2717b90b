"""Queries for the fact table, its intermediate steps and its variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs.fact import build_fact, refresh_fact
from routelake.operators import cleaning, corrections, fact, sampling
from routelake.plans.inputs import (
    fact_rows,
    read_flights_and_airports,
    build_source_warehouse,
)
from routelake.schemas import FLIGHTS_TABLE
from routelake.sources.tables import read_table


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights with nulls in string columns replaced by ``unknown``."""
    return cleaning.fill_unknown(read_table(spark, data_dir, "flights"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables, then read the flights back from the catalog by name."""
    return build_source_warehouse(spark, data_dir).scan_table(FLIGHTS_TABLE)


def register_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored flights as the SQL view ``flights`` and count them per origin code."""
    build_source_warehouse(spark, data_dir).register_view(FLIGHTS_TABLE, "flights")
    return spark.sql("SELECT orgin, count(*) AS flights FROM flights GROUP BY orgin")


def join_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned flights to their origin airports."""
    return fact.join_origin(
        *map(cleaning.fill_unknown, read_flights_and_airports(spark, data_dir))
    )


def join_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned flights to their destination airports."""
    return fact.join_destination(
        *map(cleaning.fill_unknown, read_flights_and_airports(spark, data_dir))
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact columns and the departure time without writing any tables."""
    return fact_rows(spark, data_dir, "flight_ts")


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned flights and airports, then build and write the fact table from them."""
    return build_fact(build_source_warehouse(spark, data_dir))


def filter_origin(
    spark: SparkSession, data_dir: str, countries: Sequence[str] | None = ("Velmora",)
) -> DataFrame:
    """Filter the fact table to the given origin countries."""
    return fact.filter_origin(fact_rows(spark, data_dir), countries)


def fact_flights_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table whose airport joins neither drop nor duplicate flights."""
    return fact.fact_flights_repaired(*read_flights_and_airports(spark, data_dir))


def fact_flights_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with airport attributes as of each flight's departure time."""
    changes = read_table(spark, data_dir, "airport_changes")
    return corrections.fact_flights_as_of(
        *read_flights_and_airports(spark, data_dir), changes
    )


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every airport version (SCD Type 2) with its validity period and departure count."""
    changes = read_table(spark, data_dir, "airport_changes")
    return corrections.history_with_departures(
        *read_flights_and_airports(spark, data_dir), changes
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries whose departure counts would change with the airport corrections."""
    changes = read_table(spark, data_dir, "airport_changes")
    return corrections.correction_impact(
        *read_flights_and_airports(spark, data_dir), changes
    )


def refresh_fact_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then refresh it with the airport corrections."""
    warehouse = build_source_warehouse(spark, data_dir)
    build_fact(warehouse)
    return refresh_fact(warehouse, read_table(spark, data_dir, "airport_changes"))


def sample_fact_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, stratified sample of up to 500 flights per origin country for previews."""
    return sampling.sample_fact_by_country(fact_rows(spark, data_dir, "flight_ts"))
