"""Additive flight measures that all reports are computed from.

A report accepts either fact rows or a *roll-up*: pre-aggregated rows with the same dimension
columns plus the measure columns. Rolling up uses partial aggregation within each task before the
shuffle, so a skewed key costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.operators.fact import join_airports

# Measure name -> (SQL expression for a single flight, aggregate function).
_MEASURES = {
    "flights": ("1L", "sum"),
    "priced": ("if(price IS NULL, 0L, 1L)", "sum"),
    "min_price": ("price", "min"),
    "max_price": ("price", "max"),
    "total_price": ("price", "sum"),
}
AVG_PRICE = "total_price / nullif(priced, 0)"


def is_rolled_up(df: DataFrame) -> bool:
    """Return whether the DataFrame is pre-aggregated rather than one row per flight."""
    return "flights" in df.columns


def measure_aggregates(df: DataFrame, *measure_names: str) -> list[Column]:
    """Build aggregate expressions for the given measures (default: all) on a fact or roll-up."""
    rolled_up = is_rolled_up(df)
    aggregates = []
    for name in measure_names or _MEASURES:
        row_expr, agg_func = _MEASURES[name]
        aggregates.append(
            F.expr(f"{agg_func}({name if rolled_up else row_expr}) AS {name}")
        )
    return aggregates


def roll_up(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate all measures per group. Spark prunes any that are unused downstream."""
    return df.groupBy(*group_cols).agg(*measure_aggregates(df))


def count_flights(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count flights per group."""
    return df.groupBy(*group_cols).agg(*measure_aggregates(df, "flights"))


def price_stats(df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute flight count, priced flight count and min, max, total and average price per group."""
    return roll_up(df, *group_cols).selectExpr("*", f"{AVG_PRICE} AS avg_price")


def route_traffic(
    flights: DataFrame, airports: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate flights by route and ``group_cols`` without building the full fact table.

    Flights are aggregated before the airport joins, so the joins process each group once,
    regardless of its flight count or of duplicate airport codes.
    """
    return join_airports(roll_up(flights, "orgin", "dept", *group_cols), airports)


def route_traffic_by_period(
    flights: DataFrame, airports: DataFrame, unit: str, *group_cols: str
) -> DataFrame:
    """Compute ``route_traffic`` per ``month`` or ``year``, excluding null departure times.

    ``flight_ts`` is truncated to the first day of the period. There are nearly as many route and
    period combinations as flights, so reports that do not need routes run faster on fact rows.
    """
    dated_df = flights.filter("flight_ts IS NOT NULL")
    truncated_df = dated_df.withColumn(
        "flight_ts", F.trunc(F.col("flight_ts").cast("date"), unit)
    )
    return route_traffic(truncated_df, airports, "flight_ts", *group_cols)
