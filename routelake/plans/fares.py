"""Fare queries by country, airline and route."""

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import fares
from routelake.plans.inputs import (
    fact_rows,
    read_flights_and_airports,
    build_route_traffic,
)
from routelake.sources.tables import read_table


def price_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics for flights to and from each country."""
    return fares.price_by_country(build_route_traffic(spark, data_dir))


def fare_summary_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics and totals per airline."""
    return fares.fare_summary(
        build_route_traffic(spark, data_dir, "flight"), by="airline"
    )


def fare_summary_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics and totals per route."""
    return fares.fare_summary(build_route_traffic(spark, data_dir), by="route")


def price_by_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average fares by number of stops with nonstop fares, per country pair."""
    return fares.price_by_stops(build_route_traffic(spark, data_dir, "stops"))


def cheapest_airline_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the lowest average fare on each route."""
    return fares.cheapest_airline_per_route(*read_flights_and_airports(spark, data_dir))


def airline_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's price index relative to competitors on the same routes."""
    return fares.airline_price_index(*read_flights_and_airports(spark, data_dir))


def country_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest two-leg itinerary between each pair of countries."""
    return fares.country_connections(*read_flights_and_airports(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier fares that would distort the price reports."""
    return fares.price_outliers(read_table(spark, data_dir, "flights"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper fare quantiles per destination country."""
    return fares.approx_price_quantiles(fact_rows(spark, data_dir))
