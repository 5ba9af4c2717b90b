"""Warehouse lifecycle scenarios: reattaching, appends, reloads, editions and withdrawals."""

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake import schemas
from routelake.functions.names import CSV_SUFFIX, EXTERNAL_SUFFIX
from routelake.functions.values import UNKNOWN
from routelake.jobs import csv_appends, editions, fact, ingest, maintenance
from routelake.jobs.table_plans import declared_plans
from routelake.operators.cleaning import any_null, fill_unknown, get_string_columns
from routelake.operators.csv_tables import filter_flight_files
from routelake.operators.fact import conform_schema
from routelake.plans.inputs import read_flights_and_airports
from routelake.reporting import log, get_rejection_reason
from routelake.schemas import AIRPORTS_TABLE, FACT_TABLE, FLIGHTS_TABLE
from routelake.scratch import new_scratch_path, materialize
from routelake.sinks.appends import append_table
from routelake.sinks.lake import read_lake
from routelake.sinks.warehouse import Warehouse
from routelake.sources.csv_files import CsvFiles
from routelake.sources.tables import read_table

_FILE_STEMS = {
    FLIGHTS_TABLE: schemas.FLIGHTS_FILE.removesuffix(CSV_SUFFIX),
    AIRPORTS_TABLE: schemas.AIRPORTS_FILE.removesuffix(CSV_SUFFIX),
}
_APPEND_RESULT_SCHEMA = (
    "stage string, orgin string, flights bigint, fact_rows bigint, total_price double"
)
_RELOAD_RESULT_SCHEMA = (
    "file_id bigint, source string, succeeded boolean, row_count bigint, unknown_cells bigint,"
    " total_price bigint"
)


def reattach_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, fact build and report as three commands that share only a storage location."""
    location = new_scratch_path(spark, "warehouse")
    lake_root = new_scratch_path(spark, "lake")

    def open_warehouse() -> Warehouse:
        return Warehouse.open(spark, f"routelake_{uuid.uuid4().hex}", location)

    load_warehouse, (flights, airports) = open_warehouse(), read_flights_and_airports(
        spark, data_dir
    )
    for _ in range(2):
        for table, df in ((FLIGHTS_TABLE, flights), (AIRPORTS_TABLE, airports)):
            ingest.load_table(
                fill_unknown(df), lake_root, _FILE_STEMS[table], load_warehouse, table
            )
    deliveries = read_table(spark, data_dir, "flight_batches").select(flights.columns)
    append_table(load_warehouse, fill_unknown(deliveries), FLIGHTS_TABLE)
    fact.build_fact(open_warehouse())
    report_warehouse = open_warehouse()
    return _totals_by_code(report_warehouse, report_warehouse.table_names(), "bigint")


def append_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and fact rows per origin after the initial load and after CSV appends."""
    warehouse = Warehouse.scratch(spark)
    volumes = read_table(spark, data_dir, "dataset_archives")
    report = ingest.ingest_dataset(volumes, new_scratch_path(spark, "lake"), warehouse)
    if FACT_TABLE not in report.tables:
        return spark.createDataFrame([], _APPEND_RESULT_SCHEMA)

    def collect_metrics(stage: str) -> DataFrame:
        totals = _totals_by_code(warehouse, [FLIGHTS_TABLE, FACT_TABLE], "double")
        is_fact = F.col("table_name") == FACT_TABLE
        row_count = F.col("row_count")
        per_origin = totals.groupBy(F.col("code").alias("orgin")).agg(
            F.sum(F.when(~is_fact, row_count)).alias("flights"),
            F.sum(F.when(is_fact, row_count).otherwise(0)).alias("fact_rows"),
            F.sum(F.when(is_fact, F.col("total_price"))).alias("total_price"),
        )
        return _snapshot_metrics(stage, per_origin)

    loaded = collect_metrics("loaded")
    csv_appends.append_flights(CsvFiles.from_tables(spark, data_dir), warehouse)
    fact.update_fact(warehouse)
    return loaded.union(collect_metrics("appended"))


def reload_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload from each flights file in turn and report lake and external table control totals."""
    warehouse = Warehouse.scratch(spark)
    lake_root = new_scratch_path(spark, "lake")
    csv = CsvFiles.from_tables(spark, data_dir).staged()
    stem = _FILE_STEMS[FLIGHTS_TABLE]
    external_table = FLIGHTS_TABLE + EXTERNAL_SUFFIX
    results = []
    readers = {
        "lake": lambda: read_lake(spark, lake_root, stem),
        "external": lambda: warehouse.scan_table(external_table),
    }
    for file_id, plan in declared_plans(
        filter_flight_files(csv.files), schemas.FLIGHTS_TYPES
    ).items():
        try:
            cleaned_df, reason = plan.clean_rows(csv.records), None
            ingest.reload_lake_table(
                cleaned_df, lake_root, stem, warehouse, FLIGHTS_TABLE
            )
        except (PySparkException, Py4JJavaError) as error:
            if (reason := get_rejection_reason(error)) is None:
                raise
            log.warning("file %d was not loaded: %s", file_id, reason)
        for source, read in readers.items():
            totals = (
                _control_totals(read())
                if warehouse.exists(external_table)
                else (None,) * 3
            )
            results.append((file_id, source, reason is None, *totals))
    return spark.createDataFrame(results, _RELOAD_RESULT_SCHEMA)


def promote_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live table totals after staging, promoting and rolling back the zipped dataset."""
    live = Warehouse.scratch(spark)
    staging = Warehouse.scratch(spark)
    flights, airports = read_flights_and_airports(spark, data_dir)
    fact.store_sources(live, flights.drop(schemas.DEPARTURE_TS_COLUMN), airports)
    fact.build_fact(live)
    volumes = read_table(spark, data_dir, "dataset_archives")
    editions.stage_edition(volumes, new_scratch_path(spark, "lake"), staging)

    def collect_metrics(stage: str) -> DataFrame:
        return _snapshot_metrics(
            stage, _totals_by_code(live, editions.EDITION_TABLES, "double")
        )

    staged = collect_metrics("staged")
    try:
        editions.promote_edition(live, staging)
    except editions.EditionRejectedError as error:
        log.warning("%s", error)
        return staged.union(collect_metrics("promoted")).union(
            collect_metrics("restored")
        )
    promoted = collect_metrics("promoted")
    editions.restore_edition(live)
    return staged.union(promoted).union(collect_metrics("restored"))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact totals after loading, withdrawing incomplete batches and resending every batch."""
    warehouse = Warehouse.scratch(spark)
    deliveries = read_table(spark, data_dir, "flight_batches")

    def collect_metrics(stage: str) -> DataFrame:
        by_country_pair = warehouse.scan_table(FACT_TABLE).groupBy(
            "origin_country", "dest_country"
        )
        aggregates = F.count("*").alias("flights"), F.sum("price").alias("total_price")
        return _snapshot_metrics(stage, by_country_pair.agg(*aggregates))

    maintenance.maintain_warehouse(
        warehouse, read_flights_and_airports(spark, data_dir), deliveries
    )
    loaded = collect_metrics("loaded")
    maintenance.withdraw_deliveries(
        warehouse, deliveries.filter(any_null(schemas.FLIGHT_NUMERIC_COLUMNS))
    )
    withdrawn = collect_metrics("withdrawn")
    maintenance.maintain_warehouse(warehouse, deliveries=deliveries)
    return loaded.union(withdrawn).union(collect_metrics("resent"))


def _snapshot_metrics(stage: str, metrics_df: DataFrame) -> DataFrame:
    """Label metrics with their stage and materialize them before the source tables change."""
    return materialize(metrics_df.select(F.lit(stage).alias("stage"), "*"))


def _totals_by_code(
    warehouse: Warehouse, tables: list[str], price_type: str
) -> DataFrame:
    """Count rows and sum fares per table and airport code, using the origin code for flights."""

    def aggregate_table(table: str) -> DataFrame:
        is_airports = table.startswith(AIRPORTS_TABLE.lower())
        code_column = (
            "iata" if is_airports else "origin_iata" if table == FACT_TABLE else "orgin"
        )
        df = fill_unknown(
            conform_schema(warehouse.scan_table(table), (code_column, "price"))
        )
        price = F.lit(None) if is_airports else F.col("price")
        return df.groupBy(
            F.lit(table).alias("table_name"), F.col(code_column).alias("code")
        ).agg(
            F.count("*").alias("row_count"),
            F.sum(price).cast(price_type).alias("total_price"),
        )

    return reduce(DataFrame.union, (aggregate_table(table.lower()) for table in tables))


def _control_totals(flights: DataFrame) -> tuple:
    unknown_count = sum(
        F.count_if(F.col(name) == UNKNOWN) for name in get_string_columns(flights)
    )
    return flights.agg(F.count("*"), unknown_count, F.sum("price")).first()
