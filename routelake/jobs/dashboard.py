"""Jobs that publish the dashboard tables, all derived from the same fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routelake.operators.dashboard import (
    dashboard_answers,
    dashboard_cube,
    selection_answers,
)
from routelake.operators.fact import filter_origin
from routelake.operators.trends import yearly_report
from routelake.schemas import FACT_TABLE, DEPARTURE_TS_COLUMN
from routelake.sinks.extents import Extent
from routelake.sinks.warehouse import Warehouse

ANSWERS_TABLE = "dashboard_answers"
CUBE_TABLE = "dashboard_cube"
SELECTIONS_TABLE = "selection_answers"
YEARS_TABLE = "yearly_answers"

_PUBLISHED_FACT_KEY = "fact_shown"


def read_fact(
    warehouse: Warehouse, origin_countries: Sequence[str] | None = None
) -> DataFrame:
    """Read the fact table, filtered by origin country. None selects all countries."""
    return filter_origin(warehouse.scan_table(FACT_TABLE), origin_countries)


def publish_answers(warehouse: Warehouse) -> DataFrame:
    """Compute the five dashboard metrics for all countries and overwrite the answers table."""
    answers_df = dashboard_answers(read_fact(warehouse), is_stored=True)
    warehouse.replace_table(answers_df, ANSWERS_TABLE)
    return warehouse.scan_table(ANSWERS_TABLE)


def publish_cube(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Build the cube from fact rows or a rollup of them, and overwrite the cube table."""
    warehouse.replace_table(dashboard_cube(fact_df), CUBE_TABLE)
    return warehouse.scan_table(CUBE_TABLE)


def publish_selections(warehouse: Warehouse, selections_df: DataFrame) -> DataFrame:
    """Publish every report for each selection (``filter_id``, ``origin_countries``).

    Results for other selections are preserved. Each row includes its selection's countries, and a
    selection with no flights gets one row with a null ``report``. Returns the whole table.
    """
    selections_df = selections_df.select("filter_id", "origin_countries")
    answers_df = selection_answers(read_fact(warehouse), selections_df)
    result_df = selections_df.join(answers_df, "filter_id", "left")
    if warehouse.exists(SELECTIONS_TABLE):
        unchanged_df = warehouse.scan_table(SELECTIONS_TABLE).join(
            selections_df, "filter_id", "left_anti"
        )
        result_df = result_df.unionByName(unchanged_df)
    warehouse.replace_table(result_df, SELECTIONS_TABLE)
    return warehouse.scan_table(SELECTIONS_TABLE)


def publish_years(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Publish ``yearly_report`` for all years, or for one year while preserving the others.

    Returns the published rows for the requested years.
    """
    fact_df = read_fact(warehouse)
    if DEPARTURE_TS_COLUMN not in fact_df.columns:
        raise ValueError(f"{FACT_TABLE} was built without take-off times")
    year_filter = F.lit(True) if year is None else F.col("year") == year
    report_df = yearly_report(fact_df).filter(year_filter)
    if warehouse.exists(YEARS_TABLE):
        report_df = report_df.unionByName(
            warehouse.scan_table(YEARS_TABLE).filter(~year_filter)
        )
    warehouse.replace_table(report_df, YEARS_TABLE)
    return warehouse.scan_table(YEARS_TABLE).filter(year_filter)


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Publish and return the five metrics, and refresh any other existing dashboard tables.

    Nothing is written if the fact table has not changed since the last refresh.
    """
    fact_version = list(Extent.of(warehouse, FACT_TABLE))
    if warehouse.table_property(ANSWERS_TABLE, _PUBLISHED_FACT_KEY) != fact_version:
        publish_answers(warehouse)
        if warehouse.exists(CUBE_TABLE):
            publish_cube(warehouse, read_fact(warehouse))
        if warehouse.exists(SELECTIONS_TABLE):
            published_df = warehouse.scan_table(SELECTIONS_TABLE)
            publish_selections(warehouse, published_df.dropDuplicates(["filter_id"]))
        if (
            warehouse.exists(YEARS_TABLE)
            and DEPARTURE_TS_COLUMN in read_fact(warehouse).columns
        ):
            publish_years(warehouse)
        warehouse.set_properties(ANSWERS_TABLE, {_PUBLISHED_FACT_KEY: fact_version})
    return warehouse.scan_table(ANSWERS_TABLE)
