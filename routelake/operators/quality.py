"""Data quality checks for rows the fact build drops or duplicates, and raw table profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.functions.names import normalize_airport_code, normalize_name, quoted
from routelake.operators.cleaning import fill_unknown
from routelake.operators.fact import SIDES
from routelake.operators.traffic import count_flights, roll_up
from routelake.schemas import AIRPORT_COLUMNS


def fact_reconciliation(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Reconcile flights and fares by join outcome: kept, duplicated, or unmatched on one or both sides."""
    outcome_expr = """
        CASE WHEN origin_matches = 0 AND dest_matches = 0 THEN 'no_airports'
             WHEN origin_matches = 0 THEN 'no_origin'
             WHEN dest_matches = 0 THEN 'no_dest'
             WHEN copies = 1 THEN 'kept'
             ELSE 'multiplied' END AS outcome"""
    return (
        _count_route_matches(flights, airports)
        .groupBy(F.expr(outcome_expr))
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("sum(flights * copies) AS fact_rows"),
            F.expr("coalesce(sum(total_price), 0L) AS flights_price"),
            F.expr("coalesce(sum(total_price * copies), 0L) AS fact_price"),
        )
    )


def orphan_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find codes missing from the airports table, with any match that differs only in case or padding."""
    side_structs = ", ".join(
        f"struct('{side}' AS side, {code_col} AS code)"
        for side, code_col in SIDES.items()
    )
    routes = fill_unknown(count_flights(flights, "orgin", "dept"))
    code_counts = count_flights(
        routes.selectExpr("flights", f"inline(array({side_structs}))"), "side", "code"
    )
    airport_codes = fill_unknown(airports.select("iata"))
    normalized_lookup = airport_codes.groupBy(
        normalize_airport_code(F.col("iata")).alias("normalized")
    ).agg(F.min("iata").alias("near_code"))
    return (
        code_counts.join(airport_codes, F.expr("code = iata"), "left_anti")
        .join(
            normalized_lookup,
            normalize_airport_code(F.col("code")) == F.col("normalized"),
            "left",
        )
        .drop("normalized")
    )


def duplicate_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Find duplicate airport codes, with counts of the affected flights and resulting fact rows."""
    duplicates = (
        fill_unknown(airports)
        .groupBy("iata")
        .agg(
            F.count("*").alias("airport_rows"),
            F.count_distinct(*AIRPORT_COLUMNS).alias("distinct_rows"),
        )
        .filter("airport_rows > 1")
    )
    affected_counts = (
        _count_route_matches(flights, airports)
        .filter("origin_matches > 1 OR dest_matches > 1")
        .selectExpr(
            "flights", "copies", "explode(array_distinct(array(orgin, dept))) AS iata"
        )
        .groupBy("iata")
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("sum(flights * copies) AS fact_rows"),
        )
    )
    return duplicates.join(affected_counts, "iata", "left").na.fill(
        0, ["flights", "fact_rows"]
    )


def airline_name_variants(flights: DataFrame) -> DataFrame:
    """Find variant spellings of each airline name, along with its most frequent spelling.

    Spellings are treated as the same airline if they differ only in case or whitespace.
    """
    spellings = count_flights(
        flights.filter("flight IS NOT NULL"), "flight"
    ).withColumn("airline", normalize_name(F.col("flight")))
    airlines = spellings.groupBy("airline").agg(
        F.expr("min_by(flight, struct(-flights, flight)) AS usual_name"),
        F.expr("sum(flights) AS airline_flights"),
    )
    return (
        spellings.join(airlines, "airline")
        .filter("flight != usual_name")
        .drop("airline")
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's row, null and distinct counts, most frequent value and maximum length.

    Values are compared as strings. Ties for the most frequent value go to the smallest.
    """
    as_strings = rows.selectExpr(
        *(f"CAST({quoted(c)} AS string) AS {quoted(c)}" for c in columns)
    )
    unpivoted = as_strings.unpivot([], None, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholder_rows = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        value_counts.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0L)) AS null_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                f"min_by(value, struct(-count, value)) {non_null_filter} AS top_value"
            ),
            F.expr(f"max(count) {non_null_filter} AS top_rows"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def _count_route_matches(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate flights per route, with airport match counts per side and their product (the fan-out)."""
    code_counts = fill_unknown(airports).groupBy("iata").count()
    routes = fill_unknown(roll_up(flights, "orgin", "dept"))
    for side, code_col in SIDES.items():
        match_counts = code_counts.toDF(code_col, f"{side}_matches")
        routes = routes.join(match_counts, code_col, "left").na.fill(
            0, [f"{side}_matches"]
        )
    return routes.selectExpr("*", "origin_matches * dest_matches AS copies")
