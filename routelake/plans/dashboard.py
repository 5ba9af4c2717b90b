"""Dashboard queries: counts, rankings and trends."""

from pyspark.sql import DataFrame, SparkSession

from routelake.jobs import dashboard as publishing
from routelake.jobs.fact import build_fact, extend_fact, save_fact
from routelake.operators import dashboard, routes, trends
from routelake.plans.inputs import (
    fact_rows,
    build_route_traffic,
    build_traffic_by_period,
    build_source_warehouse,
)
from routelake.sinks.warehouse import Warehouse
from routelake.sources.tables import read_table


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all flights across all countries."""
    return dashboard.total_flights(build_route_traffic(spark, data_dir))


def flights_between_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per origin and destination country."""
    return dashboard.flights_between_countries(build_route_traffic(spark, data_dir))


def tourism_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count international flights per origin and destination country."""
    return dashboard.tourism_flows(build_route_traffic(spark, data_dir))


def airline_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline."""
    return dashboard.airline_popularity(build_route_traffic(spark, data_dir, "flight"))


def departures_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per airport."""
    return dashboard.departures_by_airport(build_route_traffic(spark, data_dir))


def departures_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per city."""
    return dashboard.departures_by_city(build_route_traffic(spark, data_dir))


def departures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per country."""
    return dashboard.departures_by_country(build_route_traffic(spark, data_dir))


def arrivals_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per airport."""
    return dashboard.arrivals_by_airport(build_route_traffic(spark, data_dir))


def arrivals_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per city."""
    return dashboard.arrivals_by_city(build_route_traffic(spark, data_dir))


def most_visited_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per country."""
    return dashboard.most_visited_countries(build_route_traffic(spark, data_dir))


def departure_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's departures relative to the busiest country, for map shading."""
    return dashboard.departure_intensity(build_route_traffic(spark, data_dir))


def country_traffic_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound, outbound, net inbound and domestic flights per country."""
    return dashboard.country_traffic_balance(build_route_traffic(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 airlines, and airports, cities and countries by departures and arrivals."""
    return dashboard.leader_boards(build_route_traffic(spark, data_dir, "flight"))


def top_airlines_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 airlines per origin country, with their share of flights."""
    return dashboard.top_airlines_per_country(
        build_route_traffic(spark, data_dir, "flight")
    )


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then publish the answers to the five dashboard questions."""
    return publishing.publish_answers(_build_warehouse_with_fact(spark, data_dir))


def publish_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, then publish all reports for each saved origin country filter."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    published_df = publishing.publish_selections(
        _build_warehouse_with_fact(spark, data_dir), filters
    )
    return published_df.filter("report IS NOT NULL").drop("origin_countries")


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with departure times, append batches, and publish the yearly report."""
    warehouse = build_source_warehouse(spark, data_dir)
    build_fact(warehouse, with_take_off=True)
    extend_fact(warehouse, read_table(spark, data_dir, "flight_batches"))
    return publishing.publish_years(warehouse)


def dashboard_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics for each saved origin country filter."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    return dashboard.dashboard_by_filter(
        build_route_traffic(spark, data_dir, "flight"), filters
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of flights and fares by origin country, destination country and airline."""
    return publishing.publish_cube(
        Warehouse.scratch(spark), build_route_traffic(spark, data_dir, "flight")
    )


def visits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per year and country."""
    return trends.visits_by_year(fact_rows(spark, data_dir, "flight_ts"))


def top_country_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most visited country for each year."""
    return trends.top_country_per_year(fact_rows(spark, data_dir, "flight_ts"))


def airline_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines within each year, with their share of flights and total fare."""
    return trends.airline_yearly_ranking(fact_rows(spark, data_dir, "flight_ts"))


def route_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, opened and closed routes per airline and year."""
    return trends.route_turnover(
        build_traffic_by_period(spark, data_dir, "year", "flight")
    )


def monthly_visit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly arrivals per country, with the year-over-year ratio and year-to-date total."""
    return trends.monthly_visit_trend(fact_rows(spark, data_dir, "flight_ts"))


def routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct routes per airline."""
    return routes.routes_per_airline(build_route_traffic(spark, data_dir, "flight"))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all flights."""
    return routes.busiest_routes(build_route_traffic(spark, data_dir))


def _build_warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    save_fact(warehouse, fact_rows(spark, data_dir))
    return warehouse
