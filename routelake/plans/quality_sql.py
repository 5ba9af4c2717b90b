"""DuckDB SQL equivalents of the queries in ``routelake.plans.quality``."""

from routelake.plans.inputs_sql import WITH_CLEANED, normalize_code_sql
from routelake.schemas import AIRPORT_COLUMNS, FLIGHT_COLUMNS

_COLUMNS = [
    *(("flights", column) for column in FLIGHT_COLUMNS),
    *(("airports", column) for column in AIRPORT_COLUMNS),
]

_SINGLE_SPACED = r"regexp_replace(flight, '[ \t\r\n]+', ' ', 'g')"

_WITH_MATCHES = f"""{WITH_CLEANED},
matches AS (
    SELECT *, (SELECT count(*) FROM places WHERE iata = orgin) AS o,
              (SELECT count(*) FROM places WHERE iata = dept) AS d
    FROM trips)"""

CHECK_REQUIRED = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_rows,
       {"null_rows" if column in ("stops", "price") else "0::BIGINT"} AS null_rows_cleaned,
       null_rows_cleaned = 0 AS passes
FROM {table}""" for table, column in _COLUMNS)

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""
SELECT * EXCLUDE (max_length), max_length FROM (
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values,
           max(length({column}::VARCHAR))::INT AS max_length
    FROM {table})
LEFT JOIN (
    SELECT {column}::VARCHAR AS top_value, count(*) AS top_rows FROM {table}
    WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1) ON true"""
    for table, column in _COLUMNS
)

FACT_RECONCILIATION = f"""{_WITH_MATCHES}
SELECT CASE WHEN o + d = 0 THEN 'no_airports' WHEN o = 0 THEN 'no_origin' WHEN d = 0 THEN 'no_dest'
            WHEN o = 1 AND d = 1 THEN 'kept' ELSE 'multiplied' END AS outcome,
       count(*) AS flights, sum(o * d)::BIGINT AS fact_rows,
       coalesce(sum(price), 0)::BIGINT AS flights_price,
       coalesce(sum(price * o * d), 0)::BIGINT AS fact_price
FROM matches GROUP BY outcome"""

ORPHAN_CODES = f"""{_WITH_MATCHES},
orphans AS (
    SELECT 'origin' AS side, orgin AS code, count(*) AS flights
    FROM matches WHERE o = 0 GROUP BY orgin
    UNION ALL SELECT 'dest', dept, count(*) FROM matches WHERE d = 0 GROUP BY dept)
SELECT *, (SELECT min(iata) FROM places WHERE {normalize_code_sql("iata")} = {normalize_code_sql("code")})
              AS near_code
FROM orphans"""

DUPLICATE_AIRPORT_CODES = f"""{_WITH_MATCHES},
repeated AS (
    SELECT iata, count(*) AS airport_rows,
           count(DISTINCT (airport, city, state, country)) AS distinct_rows
    FROM places GROUP BY iata HAVING count(*) > 1)
SELECT iata, airport_rows, distinct_rows, count(o) AS flights,
       coalesce(sum(o * d), 0)::BIGINT AS fact_rows
FROM repeated LEFT JOIN matches ON iata IN (orgin, dept) GROUP BY ALL"""

AIRLINE_NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT flight, count(*) AS flights, {normalize_code_sql(_SINGLE_SPACED)} AS airline
    FROM flights WHERE flight IS NOT NULL GROUP BY flight)
SELECT flight, flights,
       first(flight) OVER (PARTITION BY airline ORDER BY flights DESC, flight) AS usual_name,
       (sum(flights) OVER (PARTITION BY airline))::BIGINT AS airline_flights
FROM spellings QUALIFY flight != usual_name"""
