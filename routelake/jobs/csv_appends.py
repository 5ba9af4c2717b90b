"""Append arbitrary CSV files to non-nullable tables, or flight files to the flights table."""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from routelake import settings
from routelake.functions import names, values
from routelake.jobs.table_plans import TablePlan, merge_slices
from routelake.jobs.threads import side_by_side
from routelake.operators.cleaning import fill_unknown, get_string_columns
from routelake.operators.csv_tables import (
    classify_flight_records,
    infer_column_kinds,
    filter_flight_files,
)
from routelake.reporting import log, step, log_rejected_rows
from routelake.schemas import FLIGHT_COLUMNS, FLIGHTS_TABLE
from routelake.scratch import materialize
from routelake.sinks.appends import append_table, ensure_table
from routelake.sinks.warehouse import Warehouse
from routelake.sources.csv_files import CsvFiles

APPENDED = "appended"

_OUTCOME_SCHEMA = "file_id bigint, file_name string, table_name string, column_types array<string>, status string"
_TOTALS_SCHEMA = "table_name string, table_rows bigint, unknown_cells bigint"


@dataclass(frozen=True)
class AppendOutcome:
    """Result of appending one file. ``status`` is ``appended`` or the rejection reason."""

    file_id: int
    file_name: str
    table_name: str
    column_types: list[str] | None
    status: str


def append_csv(csv: CsvFiles, warehouse: Warehouse) -> list[AppendOutcome]:
    """Append each top-level CSV file, in order, to the table named after its stem.

    A missing table is created from the file's inferred schema. This is not idempotent: a rerun
    appends the same rows again. A file is rejected, without affecting the others, if it is
    ``malformed`` (no header, or a record with too many fields), ``unnamed`` (empty table name),
    ``incomplete`` (nulls in a numeric column) or a schema ``mismatch`` with its table. All files
    are validated in a single pass over their records, then each table is written once.
    """
    csv = csv.staged()
    with step("infer column types"):
        columns_by_file = defaultdict(list)
        for column in infer_column_kinds(csv).collect():
            columns_by_file[column.file_id].append(column)
    file_name = F.col("file_name")
    files_df = csv.files.filter(names.is_top_level_csv(file_name)).select(
        "file_id", file_name, F.lower(names.table_name(file_name, "stem"))
    )
    outcomes = []
    schemas = {}
    plans_by_table = defaultdict(list)
    for file_id, name, table in sorted(files_df.collect()):
        file_columns = columns_by_file[file_id]
        if not file_columns or any(column.overlong for column in file_columns):
            outcome = AppendOutcome(file_id, name, table, None, "malformed")
        else:
            plan = TablePlan(name, table, merge_slices(file_columns), None)
            types = [values.infer_type(column.kinds) for column in plan.columns]
            outcome = AppendOutcome(
                file_id,
                name,
                table,
                types,
                _get_append_status(plan, warehouse, schemas),
            )
        if outcome.status == APPENDED:
            plans_by_table[table].append(plan)
        else:
            log.warning("refused %s: %s", name, outcome.status)
        outcomes.append(outcome)

    def append_to_table(table: str) -> None:
        with step(f"append to {table}"):
            cleaned_dfs = (
                plan.clean_rows(csv.records)
                for plan in _merge_plans(plans_by_table[table])
            )
            df = ensure_table(
                warehouse, reduce(DataFrame.unionByName, cleaned_dfs), table
            )
            append_table(warehouse, df, table)

    with settings.defaults(warehouse.spark, settings.CODEGEN_CONF):
        side_by_side(warehouse.spark, append_to_table, plans_by_table)
    return outcomes


def append_flights(
    csv: CsvFiles, warehouse: Warehouse, table: str = FLIGHTS_TABLE
) -> DataFrame:
    """Append the top-level CSV files with the flights header to an existing table in one write.

    The table's schema is preserved; columns missing from the files are filled with null, or
    ``unknown`` for strings. A whole file is rejected if any record has too many fields or a
    non-integer stops or price value. Returns the ``file_name``, first ``reason`` and
    ``bad_records`` count of each rejected file.
    """
    files_df = filter_flight_files(csv.files).filter(
        names.is_top_level_csv(F.col("file_name"))
    )
    records_df = classify_flight_records(replace(csv, files=files_df))
    with step("check the files"):
        invalid_by_file = records_df.filter("status != 'ok'").groupBy(
            "file_id", "file_name"
        )
        first_reason = F.min_by("status", "record_id").alias("reason")
        rejected_df = materialize(
            invalid_by_file.agg(first_reason, F.count("*").alias("bad_records"))
        )
        log_rejected_rows(rejected_df.drop("file_id"), "refused files")

    def cast_to_field(field: StructField) -> Column:
        name = field.name.lower()
        value = F.col(name) if name in FLIGHT_COLUMNS else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    with step(f"append to {table}"):
        schema = warehouse.scan_table(table).schema
        if unmapped_columns := sorted(
            set(FLIGHT_COLUMNS) - {name.lower() for name in schema.names}
        ):
            log.warning(
                "%s has no columns for the files' %s",
                table,
                " and ".join(unmapped_columns),
            )
        valid_df = records_df.join(rejected_df, "file_id", "left_anti").select(
            *map(cast_to_field, schema)
        )
        append_table(warehouse, fill_unknown(valid_df), table)
    return rejected_df.drop("file_id")


def summarize_appends(warehouse: Warehouse, outcomes: list[AppendOutcome]) -> DataFrame:
    """Return the outcomes, with current table row and ``unknown`` counts for appended files."""

    def get_table_totals(table: str) -> DataFrame:
        df = warehouse.scan_table(table)
        unknown_counts = (
            F.count_if(F.col(names.quoted(c)) == values.UNKNOWN)
            for c in get_string_columns(df)
        )
        return df.select(F.lit(table), F.count("*"), sum(unknown_counts, F.lit(0)))

    spark = warehouse.spark
    tables = sorted(
        {outcome.table_name for outcome in outcomes if outcome.status == APPENDED}
    )
    totals_df = reduce(
        DataFrame.union,
        map(get_table_totals, tables),
        spark.createDataFrame([], _TOTALS_SCHEMA).limit(0),
    )
    outcomes_df = spark.createDataFrame(
        [tuple(vars(outcome).values()) for outcome in outcomes], _OUTCOME_SCHEMA
    )
    join_condition = (outcomes_df.table_name == totals_df.table_name) & (
        outcomes_df.status == APPENDED
    )
    return outcomes_df.join(totals_df, join_condition, "left").select(
        outcomes_df["*"], "table_rows", "unknown_cells"
    )


def _get_append_status(
    plan: TablePlan, warehouse: Warehouse, schemas: dict[str, dict]
) -> str:
    """Return a file's append status, caching existing and planned table schemas in ``schemas``."""
    types = {column.name: values.infer_type(column.kinds) for column in plan.columns}
    if not plan.table:
        return "unnamed"
    if any(
        types[c.name] == "double" and c.kinds & values.MISSING for c in plan.columns
    ):
        return "incomplete"
    if plan.table not in schemas and warehouse.exists(plan.table):
        schemas[plan.table] = dict(warehouse.scan_table(plan.table).dtypes)
    return APPENDED if schemas.setdefault(plan.table, types) == types else "mismatch"


def _merge_plans(plans: list[TablePlan]) -> list[TablePlan]:
    """Merge plans with the same column names and value kinds so their files share one scan."""
    plans_by_schema = defaultdict(list)
    for plan in plans:
        plans_by_schema[
            tuple((column.name, column.kinds) for column in plan.columns)
        ].append(plan)
    merged_plans = []
    for group in plans_by_schema.values():
        columns = [
            replace(
                column_plans[0],
                indexes={
                    file_id: index
                    for column in column_plans
                    for file_id, index in column.indexes.items()
                },
            )
            for column_plans in zip(*(plan.columns for plan in group))
        ]
        merged_plans.append(replace(group[0], columns=columns))
    return merged_plans
