"""Jobs that keep the fact table and dashboard up to date: routine maintenance and withdrawals."""

from pyspark.sql import DataFrame

from routelake.jobs import fact
from routelake.jobs.dashboard import refresh_dashboard
from routelake.jobs.deliveries import record_withdrawal, store_deliveries
from routelake.reporting import step
from routelake.schemas import AIRPORTS_TABLE
from routelake.sinks.warehouse import Warehouse


def maintain_warehouse(
    warehouse: Warehouse,
    sources: tuple[DataFrame, DataFrame] | None = None,
    deliveries: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Ingest new data, update the fact table, and publish and return the five dashboard results.

    ``sources`` (flights, airports) is used only for the initial load. Deliveries and changes can be
    replayed safely. A failure raises ``StepFailed`` and leaves every table readable, and the next
    run catches up even without new input. A run with no new data and no pending work writes
    nothing.
    """
    if sources and not warehouse.exists(AIRPORTS_TABLE):
        with step("load flights and airports"):
            fact.store_sources(warehouse, *sources)
    if deliveries is not None:
        with step("store deliveries"):
            store_deliveries(warehouse, deliveries)
    with step("correct airports"):
        if changes is None and warehouse.exists(fact.APPLIED_CHANGES_TABLE):
            changes = warehouse.scan_table(fact.APPLIED_CHANGES_TABLE).limit(0)
        if changes is not None:
            fact.upsert_airports(warehouse, changes)
    return _refresh_fact_and_dashboard(warehouse)


def withdraw_deliveries(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Remove each ``batch_id`` from the deliveries, the fact table and the dashboard.

    The batches are first recorded in ``withdrawn_batches``, so later loads skip them and any later
    run completes an interrupted withdrawal. The fact table is rebuilt only if it contained their
    lines. Streams pick up the withdrawal in their next micro-batch; the raw delivery log is not
    modified. Returns the refreshed dashboard results.
    """
    with step("record the withdrawal"):
        record_withdrawal(warehouse, batches)
    return _refresh_fact_and_dashboard(warehouse)


def _refresh_fact_and_dashboard(warehouse: Warehouse) -> DataFrame:
    with step("update the fact"):
        fact.update_fact(warehouse)
    with step("publish the answers"):
        return refresh_dashboard(warehouse)
