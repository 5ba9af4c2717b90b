"""Time-series traffic reports. The input fact table or roll-up must include the departure time.

Timestamps are used without time zone conversion. Flights with a null timestamp are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.traffic import count_flights, roll_up


def visits_by_year(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Count arrivals per calendar year and country."""
    return count_flights(_with_year(fact, ts_col), "year", "dest_country")


def top_country_per_year(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Return the most visited country for each year, including ties."""
    rank = F.expr("rank() OVER (PARTITION BY year ORDER BY flights DESC)")
    return (
        visits_by_year(fact, ts_col)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def yearly_report(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Return the flight count, total fare, top airline and top destination country per year.

    Ties are broken by name in ascending order.
    """
    airline_country_df = roll_up(
        _with_year(fact, ts_col), "year", "flight", "dest_country"
    )
    unpivoted_df = airline_country_df.selectExpr(
        "*", "stack(2, true, flight, false, dest_country) AS (is_airline, name)"
    )
    top_entry_template = "min(struct(-flights AS fewer, name)) FILTER (WHERE {})"
    yearly_df = (
        roll_up(unpivoted_df, "year", "is_airline", "name")
        .groupBy("year")
        .agg(
            F.expr("sum(flights) FILTER (WHERE is_airline) AS flights"),
            F.expr("sum(total_price) FILTER (WHERE is_airline) AS total_price"),
            F.expr(top_entry_template.format("is_airline")).alias("airline"),
            F.expr(top_entry_template.format("NOT is_airline")).alias("country"),
        )
    )
    return yearly_df.selectExpr(
        "year",
        "flights",
        "total_price",
        "airline.name AS top_airline",
        "-airline.fewer AS airline_flights",
        "country.name AS top_dest_country",
        "-country.fewer AS country_flights",
    )


def airline_yearly_ranking(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Compute flight count, share, rank and total fare per airline and year. Ties share a rank."""
    return roll_up(_with_year(fact, ts_col), "year", "flight").selectExpr(
        "year",
        "flight",
        "flights",
        "flights / sum(flights) OVER (PARTITION BY year) AS share",
        "rank() OVER (PARTITION BY year ORDER BY flights DESC) AS rank",
        "total_price",
    )


def route_turnover(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Count active, opened and closed routes per airline for each year in which it has flights."""
    route_cols = ("flight", "origin_iata", "dest_iata")
    flown_prev_year = f"lag(year) OVER (PARTITION BY {', '.join(route_cols)} ORDER BY year) = year - 1"
    prev_year_window = (
        "PARTITION BY flight ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        count_flights(_with_year(fact, ts_col), *route_cols, "year")
        .selectExpr("*", f"{flown_prev_year} AS kept")
        .groupBy("flight", "year")
        .agg(F.count("*").alias("routes"), F.count_if("kept").alias("kept"))
        .selectExpr(
            "flight",
            "year",
            "routes",
            "routes - kept AS opened",
            f"coalesce(sum(routes) OVER ({prev_year_window}), 0L) - kept AS closed",
        )
    )


def visits_by_month(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Count arrivals per country and calendar month. ``month`` is the first day of the month."""
    month = F.trunc(F.col(ts_col).cast("date"), "month").alias("month")
    return count_flights(fact.filter(F.isnotnull(ts_col)), "dest_country", month)


def monthly_visit_trend(fact: DataFrame, ts_col: str = "flight_ts") -> DataFrame:
    """Count monthly arrivals per country, with the year-over-year ratio and year-to-date total."""
    # Use a RANGE frame rather than ROWS, because months without arrivals have no row.
    prev_year_window = (
        "PARTITION BY dest_country ORDER BY 12 * year(month) + month(month)"
        " RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    ytd_window = "PARTITION BY dest_country, year(month) ORDER BY month"
    return (
        visits_by_month(fact, ts_col)
        .selectExpr(
            "*",
            f"coalesce(sum(flights) OVER ({prev_year_window}), 0L) AS last_year_flights",
        )
        .selectExpr(
            "*",
            "try_divide(flights, last_year_flights) AS year_ratio",
            f"sum(flights) OVER ({ytd_window}) AS year_to_date",
        )
    )


def _with_year(fact: DataFrame, ts_col: str) -> DataFrame:
    return fact.filter(F.isnotnull(ts_col)).withColumn("year", F.year(ts_col))
