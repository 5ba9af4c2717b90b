"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

from string import ascii_lowercase, ascii_uppercase

from routelake.schemas import FACT_COLUMNS

FACT_COLUMN_LIST = ", ".join(FACT_COLUMNS)

FILLED_FLIGHT_COLUMNS = """
    coalesce(flight, 'unknown') AS flight, coalesce(orgin, 'unknown') AS orgin,
    coalesce(dept, 'unknown') AS dept, stops, price, flight_ts"""

FILLED_AIRPORT_COLUMNS = """
    coalesce(iata, 'unknown') AS iata, coalesce(airport, 'unknown') AS airport,
    coalesce(city, 'unknown') AS city, coalesce(state, 'unknown') AS state,
    coalesce(country, 'unknown') AS country"""

# `trips` and `places` are the cleaned flights and airports, `deliveries` is the cleaned batch
# rows, and `lines` is `deliveries` deduplicated.
WITH_CLEANED = f"""
WITH trips AS (SELECT {FILLED_FLIGHT_COLUMNS} FROM flights),
places AS (SELECT {FILLED_AIRPORT_COLUMNS} FROM airports),
deliveries AS (SELECT batch_id, line_no, batch_ts, {FILLED_FLIGHT_COLUMNS} FROM flight_batches),
lines AS (SELECT DISTINCT * FROM deliveries)"""

PRICE_STATS = """
    count(*) AS flights, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
    sum(price)::BIGINT AS total_price, sum(price) / count(price) AS avg_price"""


def airport_columns_sql(alias: str, prefix: str) -> str:
    """Return a select list of the airport columns, prefixed with ``origin`` or ``dest``."""
    columns = ("airport", "iata", "country", "city", "state")
    return ", ".join(f"{alias}.{name} AS {prefix}_{name}" for name in columns)


def join_airports_sql(flights_table: str = "trips", places: str = "places") -> str:
    """Return SQL joining flights, with all their columns, to origin and destination airports."""
    return f"""
    SELECT t.*, {airport_columns_sql("o", "origin")}, {airport_columns_sql("d", "dest")}
    FROM {flights_table} t JOIN {places} o ON o.iata = t.orgin JOIN {places} d ON d.iata = t.dept"""


def normalize_code_sql(code_col: str) -> str:
    """Return a SQL expression that trims spaces from a code and uppercases its ASCII letters."""
    return f"translate(trim({code_col}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


WITH_FACT = f"{WITH_CLEANED}, fact AS ({join_airports_sql()})"


def with_corrected(changes_filter: str = "true") -> str:
    """Add a ``corrected`` CTE: the airports after applying changes matching ``changes_filter``."""
    return f"""{WITH_CLEANED},
winners AS (
    SELECT removed, {FILLED_AIRPORT_COLUMNS} FROM airport_changes c WHERE c.iata IS NOT NULL AND {changes_filter}
    QUALIFY row_number() OVER (PARTITION BY c.iata ORDER BY changed_ts DESC, change_id DESC) = 1),
corrected AS (
    SELECT * FROM places WHERE iata NOT IN (SELECT iata FROM winners)
    UNION ALL SELECT * EXCLUDE (removed) FROM winners WHERE NOT removed)"""


def with_maintained_fact(
    lines_filter: str = "true", changes_filter: str = "true"
) -> str:
    """Add a ``fact`` CTE: flights plus matching batch lines, with matching changes applied."""
    return f"""{with_corrected(changes_filter)},
flown AS (
    FROM trips
    UNION ALL SELECT * EXCLUDE (batch_id, line_no, batch_ts) FROM lines WHERE {lines_filter}),
fact AS ({join_airports_sql("flown", "corrected")})"""


WITH_CORRECTED = with_corrected()
