"""Streaming aggregation of flights into dashboard metrics by country pair."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from routelake.operators.fact import join_airports
from routelake.operators.traffic import price_stats, roll_up
from routelake.sinks.warehouse import Warehouse
from routelake.streaming.runner import StreamTarget

COUNTRY_PAIRS_TABLE = "country_pair_fares"


def stream_country_dashboard(
    flights: DataFrame, airports: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain flight counts and price statistics per origin and destination country.

    The state store holds one row per country pair, so it does not grow with the number of flights
    or unmatched airport codes. Late-arriving flights are always counted.
    """
    keys = ("origin_country", "dest_country")

    def write_batch(warehouse: Warehouse, aggregates: DataFrame, _: str) -> None:
        warehouse.replace_table(price_stats(aggregates, *keys), COUNTRY_PAIRS_TABLE)

    return target.start(
        roll_up(join_airports(flights, airports), *keys), write_batch, mode="complete"
    )
