"""Reading many CSV files of different schemas at once: their fields, gaps and column types.

All files go through the same few jobs, and a file's records are spread over as many tasks as they
need. Blank records are skipped, and the fields that a short record lacks are missing.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelake.functions import names, values
from routelake.functions.barrier import computed_once
from routelake.functions.csv_text import (
    make_unique_column_names,
    parse_header,
    split_raw_fields,
    unquote,
    strip_bom,
)
from routelake.schemas import FLIGHT_COLUMNS, FLIGHT_NUMERIC_COLUMNS, FLIGHTS_HEADER
from routelake.scratch import materialize
from routelake.sources.csv_files import CsvFiles


def derive_table_names(files: DataFrame) -> DataFrame:
    """The lake and table names for each top-level CSV file name, and whether they can be used.

    ``status`` is ``empty`` if nothing is left of the name, ``clash`` if another file's table name
    differs at most in case, which the catalog ignores, and otherwise ``ok``.
    """
    file_name = F.col("file_name")
    named = (
        files.filter(names.is_top_level_csv(file_name))
        .select("file_name")
        .distinct()
        .select(
            file_name,
            F.concat(names.file_stem(file_name), F.lit(names.LAKE_SUFFIX)).alias(
                "lake_name"
            ),
            names.table_name(file_name).alias("table_name"),
            names.table_name(file_name, "stem").alias("stem_table_name"),
        )
        .withColumn("folded", names.ascii_upper(F.col("table_name")))
    )
    sharing = named.groupBy("folded").agg(F.count("*").alias("files"))
    return named.join(sharing, "folded").selectExpr(
        "file_name",
        "lake_name",
        "table_name",
        "stem_table_name",
        f"concat(table_name, '{names.EXTERNAL_SUFFIX}') AS external_name",
        "if(table_name = '', 'empty', if(files > 1, 'clash', 'ok')) AS status",
    )


def with_fields(records: DataFrame) -> DataFrame:
    """The non-blank records with ``fields``, the array of their raw fields."""
    fields = computed_once(split_raw_fields(F.col("record")))
    return records.filter("record != ''").withColumn("fields", fields)


def field_text(index: Column | int) -> Column:
    """The text of the field at an index from 0, or null if the record has none there."""
    return unquote(F.get("fields", index))


def explode_header_columns(files: DataFrame) -> DataFrame:
    """One row per file and header column, with its ``position`` from 1 and ``column_name``."""
    listed = F.posexplode(make_unique_column_names(F.col("names")))
    return (
        _with_header_names(files)
        .select("file_id", "file_name", "arrival", listed)
        .selectExpr(
            "file_id",
            "file_name",
            "arrival",
            "pos + 1 AS position",
            "col AS column_name",
        )
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """A row of (file_id, position, value) per field of a record; a missing value is null."""
    return (
        records.filter("record != ''")
        .select("file_id", F.posexplode(split_raw_fields(F.col("record"))))
        .select(
            "file_id",
            F.expr("pos + 1 AS position"),
            unquote(F.col("col")).alias("text"),
        )
        .select(
            "file_id", "position", values.null_if_missing(F.col("text")).alias("value")
        )
    )


def scan_csv(csv: CsvFiles) -> tuple[DataFrame, DataFrame]:
    """Every record as (file_name, column_names, fields): untyped text, null where it is empty.

    A file with a record longer than its header gives no rows. The second table names all of those.
    """
    longest = (
        with_fields(csv.records)
        .groupBy("file_id")
        .agg(F.expr("max(size(fields)) longest"))
    )
    files = materialize(
        _with_header_names(csv.files)
        .join(longest, "file_id")
        .select(
            "file_id",
            "file_name",
            make_unique_column_names(F.col("names")).alias("column_names"),
            F.expr("longest > size(names) AS overlong"),
        )
    )
    rows = with_fields(csv.records).join(files.filter("NOT overlong"), "file_id")
    fields = _padded_fields(markers=("",)).alias("fields")
    refused = files.filter("overlong").select("file_name")
    return rows.select("file_name", "column_names", fields), refused


def normalize_records(csv: CsvFiles) -> DataFrame:
    """Every record as (file_id, column_names, fields), with null for each missing field.

    All other text is unchanged. There is one field per header column; surplus ones are left out.
    """
    files = _with_header_names(csv.files).select(
        "file_id", make_unique_column_names(F.col("names")).alias("column_names")
    )
    rows = with_fields(csv.records).join(files, "file_id")
    return rows.select(
        "file_id",
        "column_names",
        _padded_fields(values.MISSING_MARKERS).alias("fields"),
    )


def count_missing_values(csv: CsvFiles) -> DataFrame:
    """Per file and column of ``normalized_rows``: the rows, the nulls and the different values."""
    totals = {
        "row_count": "sum(count)",
        "null_rows": "sum(if(col IS NULL, count, 0L))",
        "distinct_values": "count(col)",
    }
    per_position = (
        normalize_records(csv)
        .select("file_id", F.posexplode("fields"))
        .groupBy("file_id", F.expr("pos + 1 AS position"), "col")
        .count()
        .groupBy("file_id", "position")
        .agg(*(F.expr(total).alias(name) for name, total in totals.items()))
    )
    counted = explode_header_columns(csv.files).join(
        per_position, ["file_id", "position"], "left"
    )
    return counted.select("file_name", "position", *totals).na.fill(0)


def infer_column_kinds(csv: CsvFiles) -> DataFrame:
    """``header_columns`` with the kinds of value in each column, from one pass over all records.

    ``kinds`` is 0 without records. ``absent`` counts the records too short for the column, and
    ``overlong`` tells whether the file has a record longer than its header.
    """
    kind = values.infer_value_kind(F.col("value"))
    per_position = (
        explode_fields(csv.records)
        .groupBy("file_id", "position")
        .agg(F.bit_or(kind).alias("kinds"), F.count("*").alias("fields"))
    )
    with_gaps = f"coalesce(kinds, 0) | if(absent > 0, {values.MISSING}, 0)"
    return _join_header_stats(csv.files, per_position).withColumn(
        "kinds", F.expr(with_gaps)
    )


def infer_column_types(csv: CsvFiles) -> DataFrame:
    """The type of each column of each file, and whether any of its fields is missing."""
    return infer_column_kinds(csv).select(
        "file_name",
        "position",
        values.infer_type_expr(F.col("kinds")).alias("column_type"),
        F.expr(f"(kinds & {values.MISSING}) != 0 AS has_missing"),
    )


def count_text_values(csv: CsvFiles) -> DataFrame:
    """How often each value occurs in each text column, once gaps and booleans are cleaned."""
    kinds = F.col("kinds")
    text_columns = materialize(
        infer_column_kinds(csv)
        .filter(values.infer_type_expr(kinds) == "string")
        .select(
            "file_id",
            "file_name",
            "position",
            "absent",
            (kinds == values.NULLABLE_BOOLEAN).alias("booleans"),
        )
    )
    value = F.col("value")
    cleaned = F.when(F.col("booleans"), values.normalize_boolean(value)).otherwise(
        value
    )
    present = explode_fields(csv.records).join(text_columns, ["file_id", "position"])
    absent = text_columns.filter("absent > 0")
    return (
        present.select(
            "file_name", "position", cleaned.alias("value"), F.lit(1).alias("records")
        )
        .union(absent.selectExpr("file_name", "position", "NULL", "absent"))
        .groupBy(
            "file_name",
            "position",
            F.coalesce(value, F.lit(values.UNKNOWN)).alias("value"),
        )
        .agg(F.sum("records").alias("row_count"))
    )


def with_flight_text(records: DataFrame, indexes: Iterable[Column | int]) -> DataFrame:
    """The non-blank records with a flight's columns as the text of the fields at these indexes."""
    return with_fields(records).withColumns(
        dict(zip(FLIGHT_COLUMNS, map(field_text, indexes)))
    )


def cast_flight_columns(rows: DataFrame) -> DataFrame:
    """Type the columns that ``with_flight_text`` gives. A number that is none becomes null."""

    def typed(name: str) -> Column:
        if name in FLIGHT_NUMERIC_COLUMNS:
            return values.parse_integer(F.col(name))
        return F.coalesce(values.null_if_missing(F.col(name)), F.lit(values.UNKNOWN))

    return rows.withColumns({name: typed(name) for name in FLIGHT_COLUMNS})


def filter_flight_files(files: DataFrame) -> DataFrame:
    """The files that have exactly the flights header, whatever their names."""
    return files.filter(strip_bom(F.col("header")) == ",".join(FLIGHTS_HEADER))


def classify_flight_records(csv: CsvFiles) -> DataFrame:
    """Check each record of the files with the flights header against the declared schema.

    ``status`` is ``overlong``, ``bad_stops``, ``bad_price`` or ``ok``. Missing values are allowed.
    """
    files = filter_flight_files(csv.files).select("file_id", "file_name")

    def is_bad(name: str) -> Column:
        text = F.col(name)
        return (
            values.parse_integer(text).isNull()
            & values.null_if_missing(text).isNotNull()
        )

    status = (
        F.when(F.size("fields") > len(FLIGHT_COLUMNS), "overlong")
        .when(is_bad("stops"), "bad_stops")
        .when(is_bad("price"), "bad_price")
        .otherwise("ok")
    )
    texts = with_flight_text(
        csv.records.join(files, "file_id"), range(len(FLIGHT_COLUMNS))
    )
    judged = cast_flight_columns(texts.withColumn("status", computed_once(status)))
    return judged.select(
        "file_id", "file_name", "record_id", "record", "status", *FLIGHT_COLUMNS
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Compare each header of a member name with its first, given (archive_id, member, header).

    ``drift`` is ``same``, ``reordered``, ``added``, ``dropped`` or ``changed``.
    """
    variants = (
        headers.filter("header IS NOT NULL")
        .groupBy("member", "header")
        .agg(
            F.count("*").alias("archives"),
            F.min("archive_id").alias("first_archive_id"),
        )
        .withColumn("names", parse_header(F.col("header")))
    )
    baseline = (
        "first(names) OVER (PARTITION BY member ORDER BY first_archive_id) AS baseline"
    )
    adds = "size(array_except(names, baseline)) > 0"
    drops = "size(array_except(baseline, names)) > 0"
    drift = f"""
        CASE WHEN names = baseline THEN 'same'
             WHEN {adds} AND {drops} THEN 'changed'
             WHEN {adds} THEN 'added'
             WHEN {drops} THEN 'dropped'
             ELSE 'reordered' END AS drift"""
    return variants.selectExpr("*", baseline).selectExpr(
        "member", "header", "archives", "first_archive_id", drift
    )


def _padded_fields(markers: tuple[str, ...]) -> Column:
    """A record's text under each of ``column_names``, null where it is absent or a marker."""
    texts = F.transform("column_names", lambda _, index: field_text(index))
    return F.transform(texts, lambda text: values.null_if_missing(text, markers))


def _with_header_names(files: DataFrame) -> DataFrame:
    return files.filter("header IS NOT NULL").withColumn(
        "names", parse_header(F.col("header"))
    )


def _join_header_stats(files: DataFrame, per_position: DataFrame) -> DataFrame:
    """Attach statistics per field position to the header's columns.

    Every record has a first field, so the largest count of ``fields`` is the file's ``row_count``.
    """
    in_file = "OVER (PARTITION BY file_id)"
    return (
        explode_header_columns(files)
        .join(per_position, ["file_id", "position"], "full")
        .selectExpr(
            "*",
            f"coalesce(max(fields) {in_file}, 0L) AS row_count",
            f"bool_or(column_name IS NULL) {in_file} AS overlong",
        )
        .filter("column_name IS NOT NULL")
        .selectExpr("*", "row_count - coalesce(fields, 0L) AS absent")
    )
