"""The flights fact table: flights enriched with origin and destination airport attributes.

No join hints are used. Spark broadcasts the airports table while it is below the broadcast
threshold, so flights are not shuffled and busy hubs cause no skew. Above the threshold it falls
back to a shuffle join, where adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from routelake.functions.names import normalize_airport_code
from routelake.functions.values import UNKNOWN, parse_number
from routelake.operators.cleaning import fill_unknown
from routelake.schemas import FACT_COLUMNS, FLIGHT_NUMERIC_COLUMNS, DEPARTURE_TS_COLUMN

# Maps each side of a flight to its airport code column in the flights table.
SIDES = {"origin": "orgin", "dest": "dept"}

_AIRPORT_ATTRIBUTES = ("airport", "iata", "country", "city", "state")


def conform_schema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast source columns to the types the fact table needs, regardless of CSV type inference.

    Missing columns are filled with nulls. Stops and prices that were loaded as strings because of
    non-numeric values are parsed as doubles, with unparseable values set to null.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def conform_column(name: str) -> Column:
        column = F.col(name) if name in source_types else F.lit(None)
        if name == DEPARTURE_TS_COLUMN:
            return column.try_cast("timestamp_ntz")
        if name not in FLIGHT_NUMERIC_COLUMNS:
            return column.cast("string")
        is_numeric = isinstance(source_types.get(name), NumericType)
        return column if is_numeric else parse_number(column.cast("string"))

    return df.select(*(conform_column(name).alias(name) for name in columns))


def prefix_airport_columns(
    airports: DataFrame, side: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the airport attributes and ``extra_cols``, prefixing each name with ``side``."""
    return airports.selectExpr(
        *(f"{name} AS {side}_{name}" for name in (*_AIRPORT_ATTRIBUTES, *extra_cols))
    )


def airport_join_condition(
    side: str, *extra_keys: str, spread_by: Sequence[str] = ()
) -> Column:
    """Build the condition that joins flights to the ``prefix_airport_columns`` output for one side.

    ``extra_keys`` lists flight columns that must also match their prefixed airport columns. Spark
    looks up a bigint key about twice as fast as a string, so the join key is a hash of the values.
    The values are also compared, using ``between`` because ``=`` would add them to the join key.

    An outer join retains flights with a null or empty code. If no airport has such a code, those
    rows can be salted with the ``spread_by`` columns so they are not all shuffled to one task.
    """
    flight_keys = [F.col(name) for name in (SIDES[side], *extra_keys)]
    airport_keys = [F.col(f"{side}_{name}") for name in ("iata", *extra_keys)]
    equality_checks = (
        left.between(right, right) for left, right in zip(flight_keys, airport_keys)
    )
    join_key = F.xxhash64(*flight_keys)
    if spread_by:
        join_key = F.when(flight_keys[0] != "", join_key).otherwise(
            F.xxhash64(*spread_by)
        )
    return reduce(and_, equality_checks, join_key == F.xxhash64(*airport_keys))


def join_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join each flight to every airport that matches its origin code."""
    return flights.join(
        prefix_airport_columns(airports, "origin"), airport_join_condition("origin")
    )


def join_destination(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner join each flight to every airport that matches its destination code."""
    return flights.join(
        prefix_airport_columns(airports, "dest"), airport_join_condition("dest")
    )


def join_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Clean both tables and join the origin and destination airports, keeping all flight columns."""
    airports = fill_unknown(airports)
    return join_destination(join_origin(fill_unknown(flights), airports), airports)


def project_fact(joined: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the 13 fact columns in schema order, followed by ``extra_cols``."""
    return joined.selectExpr(
        *(f"{name} AS {name}" for name in (*FACT_COLUMNS, *extra_cols))
    )


def fact_flights(
    flights: DataFrame, airports: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the fact table. ``extra_cols`` lists other flight columns to keep, such as ``flight_ts``.

    Codes must match exactly. Flights with an unmatched code are dropped, and duplicate airport codes
    fan out their flights. A missing code matches airports with no code, since both become ``unknown``.
    """
    return project_fact(join_airports(flights, airports), extra_cols)


def filter_origin(fact: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Filter the fact table by origin country; None means all countries.

    If the fact table is not materialized, the predicate is pushed down to the airports scan.
    """
    return (
        fact
        if countries is None
        else fact.filter(F.col("origin_country").isin(list(countries)))
    )


def fact_flights_repaired(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build a fact table with exactly one row per flight, ignoring case and padding in codes.

    Airports are deduplicated by code, keeping the first by country, state, city and name.
    ``origin_matched`` and ``dest_matched`` indicate whether an airport was found.
    """
    normalized_airports = airports.withColumn(
        "iata", normalize_airport_code(F.col("iata"))
    ).filter("iata != ''")
    deduped_airports = (
        fill_unknown(normalized_airports)
        .groupBy("iata")
        .agg(F.min(F.struct("country", "state", "city", "airport")).alias("details"))
        .select("iata", "details.*")
    )
    df = flights.withColumns(
        {
            code_col: normalize_airport_code(F.col(code_col))
            for code_col in SIDES.values()
        }
    )
    for side, code_col in SIDES.items():
        airport_dim = prefix_airport_columns(deduped_airports, side)
        df = df.join(
            airport_dim, airport_join_condition(side, spread_by=flights.columns), "left"
        ).withColumns(
            {
                f"{side}_matched": F.isnotnull(f"{side}_iata"),
                f"{side}_iata": F.expr(f"if({code_col} = '', '{UNKNOWN}', {code_col})"),
            }
        )
    return fill_unknown(project_fact(df, ["origin_matched", "dest_matched"]))
