"""Build the fact table and update it incrementally as flights and corrections arrive.

A single fact table joins the stored flights and delivered lines to the stored airports. It records
the airports checksum and the flight and line files it was built from. Deliveries, appends,
withdrawals and corrections modify only the source tables; ``update_fact`` then catches up with
them, so a run interrupted at any point is completed by the next, regardless of that run's input.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from routelake.jobs.deliveries import (
    DELIVERED_LINES_TABLE,
    purge_withdrawn,
    store_deliveries,
)
from routelake.operators.cleaning import fill_unknown
from routelake.operators.corrections import apply_changes, get_latest_changes
from routelake.operators.fact import conform_schema, fact_flights
from routelake.schemas import (
    AIRPORT_COLUMNS,
    AIRPORTS_TABLE,
    FACT_TABLE,
    FLIGHT_COLUMNS,
    FLIGHTS_TABLE,
    DEPARTURE_TS_COLUMN,
)
from routelake.sinks.appends import is_compaction_due
from routelake.sinks.extents import Extent, checksum
from routelake.sinks.lines import compact_lines
from routelake.sinks.warehouse import WriteLayout, Warehouse

# The latest change for each airport code, including withdrawals (tombstones).
APPLIED_CHANGES_TABLE = "airport_changes_applied"

_FLIGHT_TABLES = (FLIGHTS_TABLE, DELIVERED_LINES_TABLE)
_SOURCES_KEY = "sources"
_BULK_LAYOUT = WriteLayout(bulk=True)


def store_sources(
    warehouse: Warehouse, flights: DataFrame, airports: DataFrame
) -> None:
    """Write the cleaned flights and airports as the fact table's source tables."""
    warehouse.replace_table(fill_unknown(flights), FLIGHTS_TABLE, None, _BULK_LAYOUT)
    warehouse.replace_table(fill_unknown(airports), AIRPORTS_TABLE)


def read_stored_airports(warehouse: Warehouse) -> DataFrame:
    """Read the airports table, conformed to the schema that the fact table needs."""
    return conform_schema(warehouse.scan_table(AIRPORTS_TABLE), AIRPORT_COLUMNS)


def save_fact(
    warehouse: Warehouse,
    fact_df: DataFrame,
    table: str = FACT_TABLE,
    mode: str = "errorifexists",
) -> None:
    """Write a fact table. Raises ``TableExistsError`` if it exists, unless overwriting."""
    _check_save_mode(warehouse, table, mode)
    warehouse.replace_table(fact_df, table)


def build_fact(
    warehouse: Warehouse, mode: str = "errorifexists", with_take_off: bool = False
) -> DataFrame:
    """Build, write and return the fact table from the source tables and all delivered lines.

    ``with_take_off`` keeps ``flight_ts`` in addition to the 13 standard columns, including for rows
    appended later. The source tables remain registered as the views ``flights`` and ``airports``.
    """
    _check_save_mode(warehouse, FACT_TABLE, mode)
    return _rebuild_fact(warehouse, _get_source_state(warehouse), with_take_off)


def update_fact(warehouse: Warehouse) -> DataFrame:
    """Sync the fact table with its sources, building it if it does not exist, and return it.

    Rows appended to the flights or delivered lines by any writer are joined and appended, leaving
    existing fact files untouched. Any other change triggers a full rebuild: an airport's flights
    are spread across the whole fact table and dropped flights are not in it at all, so patching
    would read more data than rebuilding.
    """
    fact_df = warehouse.scan_table(FACT_TABLE) if warehouse.exists(FACT_TABLE) else None
    with_take_off = fact_df is not None and DEPARTURE_TS_COLUMN in fact_df.columns
    source_state = _get_source_state(warehouse)
    previous_state = warehouse.table_property(FACT_TABLE, _SOURCES_KEY)
    if (
        not previous_state
        or previous_state[AIRPORTS_TABLE] != source_state[AIRPORTS_TABLE]
    ):
        return _rebuild_fact(warehouse, source_state, with_take_off)
    processed_extents = {
        table: Extent(*previous_state[table]) for table in _FLIGHT_TABLES
    }
    changed_tables = [
        table
        for table in _FLIGHT_TABLES
        if processed_extents[table] != source_state[table]
    ]
    if not changed_tables:
        return fact_df
    incremental_df = _build_incremental_fact_rows(
        warehouse, source_state, processed_extents, with_take_off
    )
    is_append_only = all(
        processed_extents[table].is_intact(warehouse, table) for table in changed_tables
    )
    if not is_append_only or incremental_df.dtypes != fact_df.dtypes:
        return _rebuild_fact(warehouse, source_state, with_take_off)
    warehouse.append(
        incremental_df, FACT_TABLE, {_SOURCES_KEY: source_state}, _BULK_LAYOUT
    )
    if DELIVERED_LINES_TABLE in changed_tables:
        _compact_delivered_lines(warehouse, source_state)
    return warehouse.scan_table(FACT_TABLE)


def extend_fact(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Add delivered flights to the fact table and return it. Reruns and resends are idempotent."""
    store_deliveries(warehouse, deliveries)
    return update_fact(warehouse)


def upsert_airports(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert changes into the airports table and return it.

    The latest change per code is persisted, so a late-arriving older change cannot overwrite a
    newer one or restore a withdrawn code. Changes are persisted first and always applied in full,
    so a run interrupted between the two writes is completed by the next. Nothing is written if
    nothing has changed.
    """
    latest_changes = get_latest_changes(changes)
    has_new_changes = True
    if warehouse.exists(APPLIED_CHANGES_TABLE):
        applied_changes = warehouse.scan_table(APPLIED_CHANGES_TABLE)
        latest_changes = get_latest_changes(changes.unionByName(applied_changes))
        has_new_changes = _checksums_differ(applied_changes, latest_changes)
    if has_new_changes:
        warehouse.replace_table(latest_changes, APPLIED_CHANGES_TABLE)
    airports = read_stored_airports(warehouse)
    updated_airports = apply_changes(
        airports, warehouse.scan_table(APPLIED_CHANGES_TABLE)
    )
    if has_new_changes or _checksums_differ(airports, updated_airports):
        warehouse.replace_table(updated_airports, AIRPORTS_TABLE)
    return warehouse.scan_table(AIRPORTS_TABLE)


def refresh_fact(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert airport changes, sync the fact table with all changes to date, and return it."""
    upsert_airports(warehouse, changes)
    return update_fact(warehouse)


def _check_save_mode(warehouse: Warehouse, table: str, mode: str) -> None:
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    if mode == "errorifexists":
        warehouse.require_absent(table)


def _checksums_differ(old_df: DataFrame, new_df: DataFrame) -> bool:
    return checksum(new_df.select(old_df.columns)) != checksum(old_df)


def _compact_delivered_lines(warehouse: Warehouse, source_state: Mapping) -> None:
    """Compact the delivered lines if due and fully processed, then record their new extent.

    An interruption between the two steps forces a rebuild of the fact table but loses no data.
    """
    table = DELIVERED_LINES_TABLE
    if (
        is_compaction_due(warehouse, table)
        and Extent.of(warehouse, table) == source_state[table]
    ):
        compact_lines(warehouse, table)
        updated_state = {**source_state, table: Extent.of(warehouse, table)}
        warehouse.set_properties(FACT_TABLE, {_SOURCES_KEY: updated_state})


def _rebuild_fact(
    warehouse: Warehouse, source_state: Mapping, with_take_off: bool
) -> DataFrame:
    warehouse.register_view(FLIGHTS_TABLE, "flights")
    warehouse.register_view(AIRPORTS_TABLE, "airports")
    fact_df = _build_incremental_fact_rows(warehouse, source_state, {}, with_take_off)
    warehouse.replace_table(
        fact_df, FACT_TABLE, {_SOURCES_KEY: source_state}, _BULK_LAYOUT
    )
    return warehouse.scan_table(FACT_TABLE)


def _get_source_state(warehouse: Warehouse) -> dict[str, Extent | int]:
    """Purge withdrawn batches, then return the flight table extents and the airports checksum."""
    purge_withdrawn(warehouse)
    extents = {table: Extent.of(warehouse, table) for table in _FLIGHT_TABLES}
    return {**extents, AIRPORTS_TABLE: checksum(read_stored_airports(warehouse))}


def _build_incremental_fact_rows(
    warehouse: Warehouse,
    source_state: Mapping,
    processed_extents: Mapping[str, Extent],
    with_take_off: bool,
) -> DataFrame:
    """Build fact rows for the source flights not yet covered by ``processed_extents``."""
    extra_columns = (DEPARTURE_TS_COLUMN,) if with_take_off else ()
    tables = [FLIGHTS_TABLE, *filter(warehouse.exists, [DELIVERED_LINES_TABLE])]
    increments = (
        source_state[t].rows(warehouse.scan_table(t), processed_extents.get(t))
        for t in tables
    )
    flights = reduce(
        DataFrame.union,
        (conform_schema(df, FLIGHT_COLUMNS + extra_columns) for df in increments),
    )
    return fact_flights(flights, read_stored_airports(warehouse), extra_columns)
