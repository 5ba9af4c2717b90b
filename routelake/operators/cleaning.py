"""Table cleaning: missing-value markers, type inference, null filling and not-null checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from routelake.functions import values
from routelake.functions.names import quoted


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def normalize_missing(
    rows: DataFrame, markers: tuple[str, ...] = values.MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    return rows.withColumns(
        {
            name: values.null_if_missing(F.col(quoted(name)), markers)
            for name in get_string_columns(rows)
        }
    )


def infer_types(rows: DataFrame) -> DataFrame:
    """Cast each string column to bigint, double or boolean if all of its values allow it.

    Scans all rows in one aggregation, since any single value can change the inferred type.
    Missing-value markers must already be replaced with null.
    """
    string_columns = get_string_columns(rows)
    if not string_columns:
        return rows
    kind_masks = rows.agg(
        *(
            F.bit_or(values.infer_value_kind(F.col(quoted(name))))
            for name in string_columns
        )
    ).first()
    return apply_types(
        rows, {name: mask or 0 for name, mask in zip(string_columns, kind_masks)}
    )


def apply_types(rows: DataFrame, kind_masks: Mapping[str, int]) -> DataFrame:
    """Cast string columns based on their value-kind bitmasks. Booleans with nulls stay strings."""
    nullable_booleans = [
        name for name, mask in kind_masks.items() if mask == values.NULLABLE_BOOLEAN
    ]
    types = {name: values.infer_type(mask) for name, mask in kind_masks.items()}
    types.update(dict.fromkeys(nullable_booleans, "boolean"))
    casts = {
        name: F.col(quoted(name)).cast(dtype)
        for name, dtype in types.items()
        if dtype != "string"
    }
    return cast_to_string(rows.withColumns(casts), nullable_booleans)


def cast_to_string(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to strings. Booleans become ``True`` and ``False``; nulls are preserved."""

    def to_string(name: str) -> Column:
        column = F.col(quoted(name))
        if isinstance(rows.schema[name].dataType, BooleanType):
            return values.normalize_boolean(column)
        return column.cast("string")

    return rows.withColumns({name: to_string(name) for name in columns})


def fill_unknown(rows: DataFrame, value: str = values.UNKNOWN) -> DataFrame:
    """Fill nulls in every string column, including code columns. Other columns are unchanged."""
    return rows.na.fill(value)


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate for a null in any column. Parquet can often evaluate it from statistics."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def check_required(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the not-null violations in each required column in a single pass.

    ``null_rows_cleaned`` is the number of ``null_rows`` remaining after ``fill_unknown``.
    """
    string_columns = {name.lower() for name in get_string_columns(rows)}
    null_counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(quoted(name))).alias("null_rows"),
            F.lit(name.lower() in string_columns).alias("filled"),
        )
        for name in columns
    )
    return (
        rows.agg(F.count("*").alias("row_count"), F.array(*null_counts).alias("counts"))
        .select("row_count", F.inline("counts"))
        .withColumn("null_rows_cleaned", F.expr("if(filled, 0L, null_rows)"))
        .selectExpr(
            "column_name",
            "row_count",
            "null_rows",
            "null_rows_cleaned",
            "null_rows_cleaned = 0 AS passes",
        )
    )
