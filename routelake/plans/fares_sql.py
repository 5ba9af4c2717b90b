"""DuckDB reference SQL for ``routelake.plans.fares``."""

from routelake.plans.inputs_sql import WITH_CLEANED, PRICE_STATS, WITH_FACT

PRICE_BY_COUNTRY = f"""{WITH_FACT}
SELECT 'dest' AS side, dest_country AS country, {PRICE_STATS} FROM fact GROUP BY dest_country
UNION ALL SELECT 'origin', origin_country, {PRICE_STATS} FROM fact GROUP BY origin_country"""

FARE_SUMMARY_BY_AIRLINE = (
    f"{WITH_FACT} SELECT flight, {PRICE_STATS} FROM fact GROUP BY flight"
)

FARE_SUMMARY_BY_ROUTE = f"""{WITH_FACT}
SELECT origin_iata, dest_iata, {PRICE_STATS} FROM fact GROUP BY origin_iata, dest_iata"""

PRICE_BY_STOPS = f"""{WITH_FACT},
means AS (
    SELECT origin_country, dest_country, stops, count(*) AS priced,
           sum(price) / count(*) AS avg_price
    FROM fact WHERE stops IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT means.*, means.avg_price / nullif(nonstop.avg_price, 0) AS vs_nonstop
FROM means LEFT JOIN (SELECT * FROM means WHERE stops = 0) nonstop
    USING (origin_country, dest_country)"""

CHEAPEST_AIRLINE_PER_ROUTE = f"""{WITH_FACT}
SELECT origin_iata, dest_iata, count(*) OVER route AS airlines, flight,
       sum(price) / count(*) AS avg_price,
       sum(sum(price)) OVER route / sum(count(*)) OVER route AS route_avg_price
FROM fact WHERE price > 0 GROUP BY origin_iata, dest_iata, flight
WINDOW route AS (PARTITION BY origin_iata, dest_iata)
QUALIFY row_number() OVER (route ORDER BY avg_price, flight) = 1"""

COUNTRY_CONNECTIONS = f"""{WITH_FACT},
legs AS (
    SELECT origin_country, origin_iata, dest_country, dest_iata, min(price) AS price
    FROM fact WHERE price > 0 GROUP BY ALL),
best AS (
    SELECT a.origin_country, b.dest_country, a.price + b.price AS min_price, a.dest_iata AS via_iata
    FROM legs a JOIN legs b ON a.dest_iata = b.origin_iata
    WHERE 'unknown' NOT IN (a.origin_country, a.dest_iata, b.dest_country)
      AND a.origin_country <> b.dest_country
    QUALIFY row_number() OVER (
        PARTITION BY a.origin_country, b.dest_country ORDER BY min_price, via_iata) = 1),
direct AS (SELECT origin_country, dest_country, min(price) AS direct_price FROM legs GROUP BY ALL)
SELECT best.*, direct_price FROM best LEFT JOIN direct USING (origin_country, dest_country)"""

PRICE_OUTLIERS = f"""{WITH_CLEANED},
medians AS (
    SELECT orgin, dept, count(*) AS n,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS route_median
    FROM trips WHERE price > 0 GROUP BY orgin, dept)
SELECT flight, orgin, dept, price, route_median,
       if(price <= 0, 'not_positive', 'too_high') AS reason
FROM trips LEFT JOIN medians USING (orgin, dept)
WHERE price <= 0 OR (n >= 5 AND price > 10 * route_median)"""

AIRLINE_PRICE_INDEX = f"""{WITH_FACT},
offers AS (
    SELECT origin_iata, dest_iata, flight, count(*) AS priced, sum(price) AS total
    FROM fact WHERE price > 0 GROUP BY ALL),
compared AS (
    SELECT a.*, sum(b.total) / sum(b.priced) AS rival_mean
    FROM offers a JOIN offers b USING (origin_iata, dest_iata) WHERE a.flight != b.flight
    GROUP BY ALL)
SELECT flight, count(*) AS routes, sum(priced)::BIGINT AS priced,
       sum(total) / sum(priced * rival_mean) AS price_index
FROM compared GROUP BY flight"""
