"""Connectivity, shortest-path and centrality queries on the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.operators import network
from routelake.operators.network import RouteNetwork
from routelake.plans.inputs import read_flights_and_airports


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's connected components, which reveal isolated and unused airports."""
    return network.connected_components(
        RouteNetwork.build(*read_flights_and_airports(spark, data_dir))
    )


def fewest_legs_from_country(
    spark: SparkSession, data_dir: str, country: str = "Velmora"
) -> DataFrame:
    """Return the minimum number of legs needed to reach each airport from a country."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    origins = airports.filter(F.col("country") == country)
    return network.fewest_legs(RouteNetwork.build(flights, airports), origins)


def cheapest_fare_from_hub(
    spark: SparkSession, data_dir: str, hub: str = "VQX"
) -> DataFrame:
    """Return the lowest total fare from a hub to every airport, over any number of legs."""
    flights, airports = read_flights_and_airports(spark, data_dir)
    origins = airports.filter(F.col("iata") == hub)
    return network.cheapest_fares(RouteNetwork.build(flights, airports), origins)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return network.hub_rank(
        RouteNetwork.build(*read_flights_and_airports(spark, data_dir))
    )
