"""DuckDB SQL batch equivalents of the output tables of ``routelake.plans.streams``."""

from routelake.plans.inputs_sql import (
    WITH_CLEANED,
    FACT_COLUMN_LIST,
    PRICE_STATS,
    WITH_FACT,
    join_airports_sql,
)

LINES_WITH_VERDICT = f"""{WITH_CLEANED}
SELECT batch_id, line_no, flight, orgin, dept, stops, price,
       stops IS NOT NULL AND price IS NOT NULL AS accepted
FROM lines"""

FACT_OF_LINES = f"{WITH_CLEANED} SELECT batch_id, line_no, {FACT_COLUMN_LIST} FROM ({join_airports_sql('lines')})"

COUNTRY_PAIR_FARES = f"""{WITH_FACT}
SELECT origin_country, dest_country, {PRICE_STATS}
FROM fact GROUP BY origin_country, dest_country"""

DAILY_DEPARTURES = f"""{WITH_CLEANED}
SELECT flight_ts::DATE AS day, orgin, count(*) AS flights,
       count(*) FILTER (batch_ts - flight_ts > INTERVAL 24 HOURS) AS late_flights
FROM lines WHERE flight_ts IS NOT NULL GROUP BY ALL"""

LATEST_FARES = f"""{WITH_CLEANED}
SELECT flight, orgin, dept, price, batch_ts FROM lines WHERE price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight, orgin, dept ORDER BY batch_ts DESC, batch_id DESC, line_no DESC) = 1"""
