"""DuckDB reference SQL for ``routelake.plans.dashboard``, computed from unaggregated fact rows."""

from routelake.plans.inputs_sql import WITH_CLEANED, WITH_FACT, join_airports_sql


def _count_sql(group_cols: str, where: str = "true") -> str:
    return f"{WITH_FACT} SELECT {group_cols}, count(*) AS flights FROM fact WHERE {where} GROUP BY ALL"


def _leaderboard_sql(board_name: str, *group_cols: str) -> str:
    key1, key2, key3 = (*group_cols, "''", "''")[:3]
    return f"""
    SELECT '{board_name}' AS board, {key1} AS key1, {key2} AS key2, {key3} AS key3, count(*) AS flights
    FROM fact GROUP BY {", ".join(group_cols)}"""


def _most_frequent_sql(column: str) -> str:
    return f"""(
    SELECT {column} FROM chosen WHERE chosen.filter_id = f.filter_id
    GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def _selection_report_sql(report_name: str, *group_cols: str) -> str:
    key1, key2, key3 = (*group_cols, "''", "''")[:3]
    return f"""
    SELECT filter_id, '{report_name}' AS report, {key1} AS key1, {key2} AS key2, {key3} AS key3,
           count(*) AS flights, avg(price) AS avg_price
    FROM chosen GROUP BY filter_id, {", ".join(group_cols)}"""


def _yearly_leader_sql(column: str, value_alias: str, count_alias: str) -> str:
    return f"""(
    SELECT year, {column} AS {value_alias}, count(*) AS {count_alias} FROM dated GROUP BY year, {column}
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, {column}) = 1)"""


FIVE_ANSWERS = """
SELECT 1 AS question, origin_country AS label, dest_country AS detail, count(*)::DOUBLE AS value
FROM fact GROUP BY origin_country, dest_country
UNION ALL SELECT 2, flight, '', count(*) FROM fact GROUP BY flight
UNION ALL SELECT 3, origin_iata, origin_airport, count(*) FROM fact
GROUP BY origin_iata, origin_airport
UNION ALL SELECT 4, dest_country, '', count(*) FROM fact GROUP BY dest_country
UNION ALL SELECT 5, dest_country, '', avg(price) FROM fact GROUP BY dest_country"""

TOTAL_FLIGHTS = f"{WITH_FACT} SELECT count(*) AS flights FROM fact"
FLIGHTS_BETWEEN_COUNTRIES = _count_sql("origin_country, dest_country")
TOURISM_FLOWS = _count_sql(
    "origin_country, dest_country", "origin_country <> dest_country"
)
AIRLINE_POPULARITY = _count_sql("flight")
DEPARTURES_BY_AIRPORT = _count_sql("origin_iata, origin_airport")
DEPARTURES_BY_CITY = _count_sql("origin_country, origin_state, origin_city")
DEPARTURES_BY_COUNTRY = _count_sql("origin_country")
ARRIVALS_BY_AIRPORT = _count_sql("dest_iata, dest_airport")
ARRIVALS_BY_CITY = _count_sql("dest_country, dest_state, dest_city")
MOST_VISITED_COUNTRIES = _count_sql("dest_country")
VISITS_BY_YEAR = _count_sql(
    "year(flight_ts)::INT AS year, dest_country", "flight_ts IS NOT NULL"
)

DEPARTURE_INTENSITY = f"""
SELECT *, flights / max(flights) OVER () AS intensity FROM ({DEPARTURES_BY_COUNTRY})"""

TOP_COUNTRY_PER_YEAR = f"""
SELECT * FROM ({VISITS_BY_YEAR}) QUALIFY flights = max(flights) OVER (PARTITION BY year)"""

COUNTRY_TRAFFIC_BALANCE = f"""{WITH_FACT},
ends AS (
    SELECT origin_country AS country, if(origin_country = dest_country, 'home', 'out') AS way
    FROM fact
    UNION ALL SELECT dest_country, 'in' FROM fact WHERE origin_country <> dest_country)
SELECT country, count(*) FILTER (way = 'home') AS domestic,
       count(*) FILTER (way = 'out') AS outbound,
       count(*) FILTER (way = 'in') AS inbound, inbound - outbound AS net_inbound
FROM ends GROUP BY country"""

TOP_K = f"""{WITH_FACT},
boards AS (
    {_leaderboard_sql("airline", "flight")}
    UNION ALL {_leaderboard_sql("origin_airport", "origin_iata", "origin_airport")}
    UNION ALL {_leaderboard_sql("dest_airport", "dest_iata", "dest_airport")}
    UNION ALL {_leaderboard_sql("origin_city", "origin_country", "origin_state", "origin_city")}
    UNION ALL {_leaderboard_sql("dest_city", "dest_country", "dest_state", "dest_city")}
    UNION ALL {_leaderboard_sql("origin_country", "origin_country")}
    UNION ALL {_leaderboard_sql("dest_country", "dest_country")})
SELECT board,
       (row_number() OVER (PARTITION BY board ORDER BY flights DESC, key1, key2, key3))::INT
           AS rank,
       key1, key2, key3, flights
FROM boards QUALIFY rank <= 10"""

TOP_AIRLINES_PER_COUNTRY = f"""
SELECT origin_country,
       (row_number() OVER (PARTITION BY origin_country ORDER BY flights DESC, flight))::INT AS rank,
       flight, flights, flights / sum(flights) OVER (PARTITION BY origin_country) AS share
FROM ({_count_sql("origin_country, flight")}) QUALIFY rank <= 3"""

DASHBOARD_REPORT = f"{WITH_FACT} {FIVE_ANSWERS}"

DASHBOARD_BY_FILTER = f"""{WITH_FACT},
chosen AS MATERIALIZED (
    SELECT filter_id, flight, origin_iata, dest_country, price FROM fact
    JOIN dashboard_filters
      ON origin_countries IS NULL OR list_contains(origin_countries, origin_country))
SELECT filter_id, (SELECT count(*) FROM chosen WHERE chosen.filter_id = f.filter_id) AS flights,
       {_most_frequent_sql("flight")} AS top_airline,
       {_most_frequent_sql("origin_iata")} AS top_origin_iata,
       {_most_frequent_sql("dest_country")} AS top_dest_country,
       (SELECT sum(price) / count(price) FROM chosen WHERE chosen.filter_id = f.filter_id)
           AS avg_price
FROM dashboard_filters f"""

DASHBOARD_CUBE = f"""{WITH_FACT}
SELECT origin_country, dest_country, flight, count(*) AS flights, count(price) AS priced,
       sum(price)::BIGINT AS total_price
FROM fact GROUP BY CUBE (origin_country, dest_country, flight) HAVING count(*) > 0"""

AIRLINE_YEARLY_RANKING = f"""{WITH_FACT},
yearly AS (
    SELECT year(flight_ts)::INT AS year, flight, count(*) AS flights,
           sum(price)::BIGINT AS total_price
    FROM fact WHERE flight_ts IS NOT NULL GROUP BY ALL)
SELECT year, flight, flights, flights / sum(flights) OVER (PARTITION BY year) AS share,
       (rank() OVER (PARTITION BY year ORDER BY flights DESC))::INT AS rank, total_price
FROM yearly"""

MONTHLY_VISIT_TREND = f"""{WITH_FACT},
monthly AS (
    SELECT dest_country, date_trunc('month', flight_ts)::DATE AS month, count(*) AS flights
    FROM fact WHERE flight_ts IS NOT NULL GROUP BY ALL)
SELECT m.dest_country, m.month, m.flights, coalesce(earlier.flights, 0) AS last_year_flights,
       m.flights / earlier.flights AS year_ratio,
       (sum(m.flights) OVER (PARTITION BY m.dest_country, year(m.month) ORDER BY m.month))::BIGINT
           AS year_to_date
FROM monthly m LEFT JOIN monthly earlier
    ON earlier.dest_country = m.dest_country AND earlier.month = m.month - INTERVAL 1 YEAR"""

ROUTES_PER_AIRLINE = f"""{WITH_FACT}
SELECT flight, count(*) AS flights, count(DISTINCT (origin_iata, dest_iata)) AS routes
FROM fact GROUP BY flight"""

BUSIEST_ROUTES = f"""
SELECT * FROM ({_count_sql("origin_iata, dest_iata")})
QUALIFY 1000 * flights >= sum(flights) OVER ()"""

ROUTE_TURNOVER = f"""{WITH_FACT},
flown AS (
    SELECT DISTINCT flight, year(flight_ts)::INT AS year, origin_iata, dest_iata
    FROM fact WHERE flight_ts IS NOT NULL),
last_year AS (SELECT * REPLACE (year + 1 AS year) FROM flown),
changes AS (
    SELECT *, 'flown' AS state FROM flown
    UNION ALL SELECT *, 'opened' FROM (FROM flown EXCEPT FROM last_year)
    UNION ALL SELECT *, 'closed' FROM (FROM last_year EXCEPT FROM flown))
SELECT flight, year, count(*) FILTER (state = 'flown') AS routes,
       count(*) FILTER (state = 'opened') AS opened, count(*) FILTER (state = 'closed') AS closed
FROM changes GROUP BY flight, year HAVING routes > 0"""

SELECTION_ANSWERS = f"""{WITH_FACT},
chosen AS (
    SELECT * FROM fact JOIN dashboard_filters
    ON origin_countries IS NULL OR list_contains(origin_countries, origin_country))
{_selection_report_sql("country_pair", "origin_country", "dest_country")}
UNION ALL {_selection_report_sql("airline", "flight")}
UNION ALL {_selection_report_sql("origin_airport", "origin_iata", "origin_airport")}
UNION ALL {_selection_report_sql("dest_airport", "dest_iata", "dest_airport")}
UNION ALL {_selection_report_sql("origin_city", "origin_country", "origin_state", "origin_city")}
UNION ALL {_selection_report_sql("dest_city", "dest_country", "dest_state", "dest_city")}
UNION ALL {_selection_report_sql("origin_country", "origin_country")}
UNION ALL {_selection_report_sql("dest_country", "dest_country")}"""

YEARLY_REPORT = f"""{WITH_CLEANED},
flown AS (FROM trips UNION ALL SELECT * EXCLUDE (batch_id, line_no, batch_ts) FROM lines),
dated AS (SELECT *, year(flight_ts)::INT AS year FROM ({join_airports_sql("flown")}) WHERE year IS NOT NULL)
SELECT *
FROM (SELECT year, count(*) AS flights, sum(price)::BIGINT AS total_price FROM dated GROUP BY year)
JOIN {_yearly_leader_sql("flight", "top_airline", "airline_flights")} USING (year)
JOIN {_yearly_leader_sql("dest_country", "top_dest_country", "country_flights")} USING (year)"""
