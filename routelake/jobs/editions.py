"""Dataset editions: staging, comparison, promotion and rollback.

An edition consists of the flights, airports and fact tables. Promotion first copies all three
staged tables alongside the live ones as unpublished versions. One small write then commits the
promotion by recording the copies as ``incoming`` and the live versions as ``previous``. Only then
are the tables switched, in quick succession. An interrupted switch is resumed from that record.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake import schemas
from routelake.jobs.fact import build_fact
from routelake.jobs.ingest import load_dataset
from routelake.jobs.threads import side_by_side
from routelake.operators.cleaning import fill_unknown
from routelake.operators.fact import conform_schema
from routelake.reporting import log, step
from routelake.sinks.definitions import TableDefinition
from routelake.sinks.extents import Extent
from routelake.sinks.warehouse import Warehouse

DIFFERENCES_SUFFIX = "_differences"
UNREADABLE_TABLE = "unreadable_archives"
EDITION_TABLES = (schemas.FLIGHTS_TABLE, schemas.AIRPORTS_TABLE, schemas.FACT_TABLE)

_PROMOTED_FROM_KEY = "promoted_from"

# Source table -> (file name, columns to compare, airport code column to group the summary by).
_COMPARISON_SPECS = {
    schemas.FLIGHTS_TABLE: (schemas.FLIGHTS_FILE, schemas.FLIGHT_COLUMNS, "orgin"),
    schemas.AIRPORTS_TABLE: (schemas.AIRPORTS_FILE, schemas.AIRPORT_COLUMNS, "iata"),
}


class EditionRejectedError(RuntimeError):
    """Raised when a promotion or rollback is rejected without changing anything."""


def stage_edition(archives: DataFrame, staging_lake: str, staging: Warehouse) -> None:
    """Load a dataset into staging and build its fact table.

    A missing source file yields an empty table. Unreadable archives are listed in the
    ``unreadable_archives`` table.
    """
    report = load_dataset(archives, staging_lake, staging)
    staging.replace_table(report.unreadable, UNREADABLE_TABLE)
    for table, (file_name, columns, _) in _COMPARISON_SPECS.items():
        if file_name not in report.files:
            staging.replace_table(
                conform_schema(staging.spark.range(0), columns), table
            )
    with step("build the staged fact"):
        build_fact(staging, mode="overwrite")


def promote_edition(live: Warehouse, staging: Warehouse) -> None:
    """Replace the live tables with copies of the staged ones, keeping the old ones for rollback.

    Raises ``UnsupportedCatalogError`` for an unsupported catalog, or ``EditionRejectedError`` if a
    staged table is missing or the fact table is empty, before making any changes. Promoting the
    same staged tables again is a no-op.
    """
    _require_separate_databases(live, staging)
    for warehouse in (live, staging):
        warehouse.check_catalog()
    _complete_pending_switch(live)
    if missing_tables := [
        table for table in EDITION_TABLES if not staging.exists(table)
    ]:
        raise EditionRejectedError(
            f"the staged edition lacks {' and '.join(missing_tables)}"
        )
    if staging.scan_table(schemas.FACT_TABLE).isEmpty():
        raise EditionRejectedError("the staged edition's fact is empty")
    staged_extents = [list(Extent.of(staging, table)) for table in EDITION_TABLES]
    if live.table_property(schemas.FLIGHTS_TABLE, _PROMOTED_FROM_KEY) == staged_extents:
        log.info("the staged edition is live already")
        return

    def copy_table(table: str) -> TableDefinition:
        with step(f"copy the staged {table}"):
            return live.write_version(
                staging.scan_table(table), table, {_PROMOTED_FROM_KEY: staged_extents}
            )

    incoming = side_by_side(live.spark, copy_table, EDITION_TABLES)
    previous = [live.current(table) for table in EDITION_TABLES if live.exists(table)]
    live.definitions.hold(incoming=incoming, previous=previous)
    _complete_pending_switch(live)


def restore_edition(live: Warehouse) -> None:
    """Roll the live tables back to their versions before the last promotion, reading no rows.

    Raises ``EditionRejectedError`` if there was no promotion or it was already rolled back.
    """
    live.check_catalog()
    saved_versions = live.definitions.held()
    if saved_versions.get("previous"):
        live.definitions.hold(incoming=saved_versions["previous"])
    elif "previous" in saved_versions or "incoming" not in saved_versions:
        raise EditionRejectedError(f"{live.database} has no previous edition")
    _complete_pending_switch(live)


def compare_editions(
    archives: DataFrame, staging_lake: str, live: Warehouse, staging: Warehouse
) -> DataFrame:
    """Stage a dataset in a separate database and lake, and compare it with the live tables.

    Rows that would be added or removed are written to ``<table>_differences`` in ``staging``, with
    their ``old_rows`` and ``new_rows`` counts. ``live`` is not modified. Returns ``old_rows``,
    ``new_rows``, ``kept_rows`` and ``status`` for each ``table_name`` and ``code``.
    """
    _require_separate_databases(live, staging)
    stage_edition(archives, staging_lake, staging)
    summaries = []
    for table, (_, columns, code_column) in _COMPARISON_SPECS.items():
        with step(f"compare {table}"):
            scans = live.scan_table(table), staging.scan_table(table)
            old_df, new_df = (
                fill_unknown(conform_schema(scan, columns)) for scan in scans
            )
            staging.replace_table(
                diff_tables(old_df, new_df), table + DIFFERENCES_SUFFIX
            )
        diff_df = staging.scan_table(table + DIFFERENCES_SUFFIX)
        summaries.append(
            _summarize_diff(old_df, diff_df, code_column).select(
                F.lit(table).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, summaries)


def diff_tables(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``old_rows`` and ``new_rows`` counts."""
    combined_df = old_df.withColumn("is_old", F.lit(True)).union(
        new_df.withColumn("is_old", F.lit(False))
    )
    counts_df = combined_df.groupBy(old_df.columns).agg(
        F.count_if("is_old").alias("old_rows"),
        F.count_if(~F.col("is_old")).alias("new_rows"),
    )
    return counts_df.filter("old_rows != new_rows")


def _require_separate_databases(live: Warehouse, staging: Warehouse) -> None:
    if staging.qualified("").lower() == live.qualified("").lower():
        raise ValueError(
            "an edition must be staged in another database than the live one"
        )


def _complete_pending_switch(live: Warehouse) -> None:
    saved_versions = live.definitions.held()
    if incoming := saved_versions.pop("incoming", None):
        with step("switch the live tables"):
            for version in incoming:
                live.publish(version)
            live.definitions.hold(**saved_versions)


def _summarize_diff(
    old_df: DataFrame, diff_df: DataFrame, code_column: str
) -> DataFrame:
    """Summarize the diff per airport code, deriving new row counts as old - removed + added."""
    counts_df = old_df.selectExpr(
        f"{code_column} AS code", "1L AS old_rows", "0L AS removed", "0L AS added"
    ).union(
        diff_df.selectExpr(
            code_column,
            "0L",
            "greatest(old_rows - new_rows, 0L)",
            "greatest(new_rows - old_rows, 0L)",
        )
    )
    totals_df = counts_df.groupBy("code").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
    status_expr = """
        CASE WHEN old_rows = 0 THEN 'added'
             WHEN old_rows = removed AND added = 0 THEN 'removed'
             WHEN removed + added = 0 THEN 'same'
             ELSE 'changed' END AS status"""
    return totals_df.selectExpr(
        "code",
        "old_rows",
        "old_rows - removed + added AS new_rows",
        "old_rows - removed AS kept_rows",
        status_expr,
    )
