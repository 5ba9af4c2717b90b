"""DuckDB reference SQL for ``routelake.plans.deliveries``."""

from routelake.plans.inputs_sql import WITH_CLEANED

COMPLETE_BATCHES = f"""{WITH_CLEANED}
SELECT batch_id, line_no, flight, orgin, dept, stops, price FROM deliveries
QUALIFY bool_and(stops IS NOT NULL AND price IS NOT NULL) OVER (PARTITION BY batch_id)"""

DELIVERY_AUDIT = f"""{WITH_CLEANED}
SELECT batch_id, count(*) AS lines,
       (SELECT count(*) FROM deliveries d WHERE d.batch_id = l.batch_id) - count(*) AS resent_rows,
       greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS absent_lines,
       count(*) FILTER (stops IS NULL OR price IS NULL) AS incomplete_lines,
       count(*) FILTER (batch_ts - flight_ts > INTERVAL 24 HOURS) AS late_lines
FROM lines l GROUP BY batch_id"""

FILING_DELAYS = f"""{WITH_CLEANED},
delays AS (
    SELECT date_trunc('month', flight_ts)::DATE AS month,
           (batch_ts::DATE - flight_ts::DATE)::INT AS days
    FROM lines WHERE flight_ts IS NOT NULL)
SELECT month, days, count(*) AS lines,
       (SELECT avg((o.days <= d.days)::INT) FROM delays o WHERE o.month = d.month) AS share_filed
FROM delays d GROUP BY month, days"""
