"""DuckDB reference SQL for ``routelake.plans.fact``."""

from routelake.plans.inputs_sql import (
    WITH_CLEANED,
    FACT_COLUMN_LIST,
    FILLED_AIRPORT_COLUMNS,
    WITH_CORRECTED,
    WITH_FACT,
    join_airports_sql,
    normalize_code_sql,
    airport_columns_sql,
)


def _repaired_airport_columns(alias: str, prefix: str, code_col: str) -> str:
    def fill_unknown_sql(column: str) -> str:
        return f"coalesce({alias}.{column}, 'unknown') AS {prefix}_{column}"

    return f"""
    {fill_unknown_sql("airport")}, coalesce(nullif({normalize_code_sql(code_col)}, ''), 'unknown') AS {prefix}_iata,
    {fill_unknown_sql("country")}, {fill_unknown_sql("city")}, {fill_unknown_sql("state")}"""


def _airports_as_of_sql(code_col: str) -> str:
    return f"""(
    WITH latest AS (
        SELECT * FROM edits
        WHERE edits.iata = t.{code_col} AND changed_ts <= t.flight_ts
        ORDER BY changed_ts DESC, change_id DESC LIMIT 1)
    SELECT iata, airport, city, state, country FROM latest WHERE NOT removed
    UNION ALL SELECT * FROM places WHERE places.iata = t.{code_col} AND NOT EXISTS (FROM latest))"""


CLEANED_FLIGHTS = f"{WITH_CLEANED} SELECT * FROM trips"

FLIGHTS_PER_ORIGIN_CODE = (
    f"{WITH_CLEANED} SELECT orgin, count(*) AS flights FROM trips GROUP BY orgin"
)

FLIGHTS_WITH_ORIGIN = f"""{WITH_CLEANED}
SELECT trips.*, {airport_columns_sql("places", "origin")} FROM trips JOIN places ON iata = orgin"""

FLIGHTS_WITH_DESTINATION = f"""{WITH_CLEANED}
SELECT trips.*, {airport_columns_sql("places", "dest")} FROM trips JOIN places ON iata = dept"""

FACT_FLIGHTS = f"{WITH_FACT} SELECT {FACT_COLUMN_LIST} FROM fact"

FACT_WITH_TAKE_OFF = f"{WITH_FACT} SELECT {FACT_COLUMN_LIST}, flight_ts FROM fact"

FACT_FROM_ONE_COUNTRY = f"{FACT_FLIGHTS} WHERE origin_country = 'Velmora'"

FACT_FLIGHTS_REPAIRED = f"""
WITH coded AS (SELECT {normalize_code_sql("airports.iata")} AS code, {FILLED_AIRPORT_COLUMNS} FROM airports),
chosen AS (
    SELECT * FROM coded WHERE code <> ''
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY country, state, city, airport) = 1)
SELECT coalesce(flight, 'unknown') AS flight, {_repaired_airport_columns("o", "origin", "orgin")},
       {_repaired_airport_columns("d", "dest", "dept")}, stops, price,
       o.code IS NOT NULL AS origin_matched, d.code IS NOT NULL AS dest_matched
FROM flights
LEFT JOIN chosen o ON o.code = {normalize_code_sql("orgin")}
LEFT JOIN chosen d ON d.code = {normalize_code_sql("dept")}"""

FACT_FLIGHTS_AS_OF = f"""{WITH_CLEANED},
edits AS (
    SELECT change_id, changed_ts, removed, {FILLED_AIRPORT_COLUMNS}
    FROM airport_changes c WHERE c.iata IS NOT NULL)
SELECT flight, {airport_columns_sql("o", "origin")}, {airport_columns_sql("d", "dest")}, stops, price, flight_ts
FROM trips t, LATERAL {_airports_as_of_sql("orgin")} o, LATERAL {_airports_as_of_sql("dept")} d"""

FACT_AFTER_CHANGES = f"""{WITH_CORRECTED}
SELECT {FACT_COLUMN_LIST} FROM ({join_airports_sql(places="corrected")})"""

AIRPORT_HISTORY = f"""{WITH_CLEANED},
versions AS (
    SELECT changed_ts, removed, {FILLED_AIRPORT_COLUMNS} FROM airport_changes c WHERE c.iata IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.iata, changed_ts ORDER BY change_id DESC) = 1),
history AS (
    SELECT *, NULL::TIMESTAMP AS valid_from,
           (SELECT min(changed_ts) FROM versions n WHERE n.iata = p.iata) AS valid_to
    FROM places p
    UNION ALL
    SELECT * EXCLUDE (changed_ts, removed), changed_ts,
           (SELECT min(changed_ts) FROM versions n
            WHERE n.iata = v.iata AND n.changed_ts > v.changed_ts)
    FROM versions v WHERE NOT removed),
departures AS (
    SELECT orgin, (SELECT max(changed_ts) FROM versions
                   WHERE iata = orgin AND changed_ts <= flight_ts) AS since
    FROM trips)
SELECT *, (SELECT count(*) FROM departures
           WHERE orgin = iata AND since IS NOT DISTINCT FROM valid_from) AS departures
FROM history"""

CORRECTION_IMPACT = f"""{WITH_CORRECTED},
editions AS (
    SELECT origin_country, false AS changed FROM ({join_airports_sql()})
    UNION ALL SELECT origin_country, true FROM ({join_airports_sql(places="corrected")}))
SELECT origin_country, count(*) FILTER (NOT changed) AS flights_before,
       count(*) FILTER (changed) AS flights_after, flights_after - flights_before AS difference
FROM editions GROUP BY origin_country HAVING difference != 0"""
