"""Input table schemas and the column layout of the fact table."""

# `flight` is the airline, `orgin` (the supplier's spelling) is the origin code and `dept` is the
# destination code. Timestamps are timezone-naive and represent UTC.
FLIGHTS = "flight string, orgin string, dept string, stops bigint, price bigint, flight_ts timestamp_ntz"
FLIGHT_BATCHES = f"batch_id bigint, line_no bigint, batch_ts timestamp_ntz, {FLIGHTS}"
AIRPORTS = "iata string, airport string, city string, state string, country string"
AIRPORT_CHANGES = (
    f"change_id bigint, changed_ts timestamp_ntz, removed boolean, {AIRPORTS}"
)
DATASET_ARCHIVES = "archive_id bigint, archive_name string, content binary"
CSV_FILES = "file_id bigint, file_name string, header string"
CSV_RECORDS = "record_id bigint, file_id bigint, record string"
DASHBOARD_FILTERS = "filter_id bigint, origin_countries array<string>"

TABLES = {
    "flights": FLIGHTS,
    "flight_batches": FLIGHT_BATCHES,
    "airports": AIRPORTS,
    "airport_changes": AIRPORT_CHANGES,
    "dataset_archives": DATASET_ARCHIVES,
    "csv_files": CSV_FILES,
    "csv_records": CSV_RECORDS,
    "dashboard_filters": DASHBOARD_FILTERS,
}

FLIGHT_COLUMNS = ("flight", "orgin", "dept", "stops", "price")
FLIGHT_NUMERIC_COLUMNS = ("stops", "price")
DEPARTURE_TS_COLUMN = "flight_ts"
AIRPORT_COLUMNS = ("iata", "airport", "city", "state", "country")

# Composite key of a delivery line. Rows with the same key are duplicates.
LINE_KEY = ("batch_id", "line_no")

# The supplier's CSV file names, and the headers of the columns that the fact table needs.
FLIGHTS_FILE = "Flights(2).csv"
AIRPORTS_FILE = "AirPorts.csv"
FLIGHTS_HEADER = ("Flight", "Orgin", "Dept", "Stops", "Price")
FLIGHTS_TYPES = "Flight string, Orgin string, Dept string, Stops bigint, Price bigint"
AIRPORTS_HEADER = ("iata", "airport", "City", "State", "Country")

# Catalog names of the two source tables and of the fact table built from them.
FLIGHTS_TABLE = "Flights2"
AIRPORTS_TABLE = "AirPorts"
FACT_TABLE = "fact_flights"

FACT_COLUMNS = (
    "flight",
    "origin_airport",
    "origin_iata",
    "origin_country",
    "origin_city",
    "origin_state",
    "dest_airport",
    "dest_iata",
    "dest_country",
    "dest_city",
    "dest_state",
    "stops",
    "price",
)
