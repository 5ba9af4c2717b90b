"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routelake.operators import dashboard as counts
from routelake.operators import fares as prices
from routelake.operators import routes, trends
from routelake.plans import (
    dashboard,
    deliveries,
    fact,
    fares,
    ingestion,
    models,
    network,
    quality,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    ingestion,
    fact,
    deliveries,
    warehouse,
    dashboard,
    fares,
    quality,
    network,
    streams,
    models,
)

# Reports whose only input is the fact table. The ``trends`` reports require its departure times.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        counts.dashboard_answers,
        counts.dashboard_cube,
        counts.total_flights,
        counts.flights_between_countries,
        counts.tourism_flows,
        counts.airline_popularity,
        counts.departures_by_airport,
        counts.departures_by_city,
        counts.departures_by_country,
        counts.arrivals_by_airport,
        counts.arrivals_by_city,
        counts.most_visited_countries,
        counts.departure_intensity,
        counts.country_traffic_balance,
        counts.leader_boards,
        counts.top_airlines_per_country,
        prices.price_by_country,
        prices.fare_summary,
        prices.price_by_stops,
        routes.routes_per_airline,
        routes.busiest_routes,
        trends.visits_by_year,
        trends.top_country_per_year,
        trends.yearly_report,
        trends.airline_yearly_ranking,
        trends.monthly_visit_trend,
    )
}


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe() -> str:
    """Return one line per query with its name and docstring."""
    return "\n".join(
        f"{name:<28} {inspect.getdoc(query)}" for name, query in queries().items()
    )
