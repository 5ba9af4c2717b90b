"""Helpers for file, table and column names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
LAKE_SUFFIX = ".parquet"
EXTERNAL_SUFFIX = "_external"


def quoted(identifier: str) -> str:
    """Backtick-quote a table or column name, which may contain dots or spaces or be all digits."""
    return "`" + identifier.replace("`", "``") + "`"


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_top_level_csv(file_name: Column) -> Column:
    """Check whether a file should be ingested: it ends in ``.csv`` and is not in a subfolder."""
    return file_name.endswith(CSV_SUFFIX) & ~file_name.contains("/")


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def table_name(file_name: Column, rule: str = "first_dot") -> Column:
    """Reduce a file name to ASCII letters and digits: ``Flights(2).csv`` gives ``Flights2``.

    Rule ``first_dot`` cuts the name at its first dot and rule ``stem`` at its last.
    """
    if rule == "first_dot":
        base = F.substring_index(file_name, ".", 1)
    elif rule == "stem":
        base = file_stem(file_name)
    else:
        raise ValueError(f"rule must be 'first_dot' or 'stem', not {rule!r}")
    return F.regexp_replace(base, "[^A-Za-z0-9]+", "")


def normalize_name(name: Column) -> Column:
    """Trim and uppercase a name, collapsing runs of whitespace to a single space."""
    return ascii_upper(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " ")))


def normalize_airport_code(code: Column) -> Column:
    """Trim and uppercase an airport code."""
    return ascii_upper(F.trim(code))
