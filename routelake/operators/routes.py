"""Distribution of flights across routes. Both functions take the fact table or a rollup of it.

There are far fewer routes than flights, so exact counts on the rollup are cheaper than running an
approximate sketch over every flight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.traffic import count_flights


def routes_per_airline(fact: DataFrame) -> DataFrame:
    """Count flights and distinct directed routes per airline."""
    return (
        count_flights(fact, "flight", "origin_iata", "dest_iata")
        .groupBy("flight")
        .agg(F.sum("flights").alias("flights"), F.count("*").alias("routes"))
    )


def busiest_routes(fact: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all flights."""
    route_counts = count_flights(fact, "origin_iata", "dest_iata")
    total_flights = route_counts.agg(F.sum("flights")).scalar()
    return route_counts.filter(F.col("flights") * one_in >= total_flights)
