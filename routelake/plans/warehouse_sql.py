"""DuckDB SQL equivalents of the ``routelake.plans.warehouse`` queries that need no CSV or zip."""

from routelake.plans.inputs_sql import (
    WITH_CLEANED,
    join_airports_sql,
    with_maintained_fact,
)

_TOTALS = "count(*) AS row_count, sum(price)::BIGINT AS total_price"

REATTACHED_TOTALS = f"""{WITH_CLEANED},
flown AS (FROM trips UNION ALL SELECT * EXCLUDE (batch_id, line_no, batch_ts) FROM deliveries)
SELECT 'flights2_external' AS table_name, orgin AS code, {_TOTALS} FROM trips GROUP BY orgin
UNION ALL SELECT 'flights2', orgin, {_TOTALS} FROM flown GROUP BY orgin
UNION ALL SELECT 'fact_flights', orgin, {_TOTALS} FROM ({join_airports_sql("flown")}) GROUP BY orgin
UNION ALL SELECT 'airports_external', iata, count(*), NULL FROM places GROUP BY iata
UNION ALL SELECT 'airports', iata, count(*), NULL FROM places GROUP BY iata"""

_COUNTRY_PAIRS = """
SELECT origin_country, dest_country, count(*) AS flights, sum(price)::BIGINT AS total_price
FROM fact GROUP BY ALL"""
_IS_COMPLETE = (
    "batch_id NOT IN (SELECT batch_id FROM lines WHERE stops IS NULL OR price IS NULL)"
)

COUNTRY_PAIRS_AROUND_WITHDRAWAL = f"""
SELECT 'loaded' AS stage, * FROM ({with_maintained_fact("true", "false")} {_COUNTRY_PAIRS})
UNION ALL SELECT 'withdrawn', * FROM ({with_maintained_fact(_IS_COMPLETE, "false")} {_COUNTRY_PAIRS})
UNION ALL SELECT 'resent', * FROM ({with_maintained_fact(_IS_COMPLETE, "false")} {_COUNTRY_PAIRS})"""
