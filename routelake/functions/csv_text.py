"""Column expressions that split CSV text into records and records into fields.

Spark's built-in CSV functions need the number of columns in advance and cannot distinguish records
with too few fields from those with too many. These expressions return the fields as an array, so
one job can read files with different schemas. A double-quoted field may contain commas, line breaks
and escaped (doubled) quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers match fields of any length without recursion.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_AND_COMMA = rf'((?:"{_QUOTED_CONTENT}")?[^,]*+),'
_QUOTED_FIELD = rf'\A"({_QUOTED_CONTENT})"'

# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
_OPENING_QUOTE = r'(?<![^,\r\n])"'
_LITERAL_QUOTE = r'(?<=[^,\r\n])"'

# Patterns for a non-blank record (excluding its line ending) and for text with balanced quotes.
RECORD_PATTERN = (
    rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"?|{_LITERAL_QUOTE})++'
)
_BALANCED_QUOTES = rf'(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_CONTENT}"|{_LITERAL_QUOTE})*+'


def split_records(text: Column) -> Column:
    """Split text made of complete records on unquoted line endings. May return blank records."""
    is_plain = ~text.contains('"') & ~text.contains("\r")
    regex_records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.when(is_plain, F.split(text, "\n")).otherwise(regex_records)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(rf"\A{_BALANCED_QUOTES}\z")


def split_raw_fields(record: Column) -> Column:
    """Split a record on unquoted commas, preserving each field's quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(
        F.split(record, ",", -1)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def strip_bom(header: Column) -> Column:
    """Remove a leading byte order mark (BOM) from a header line."""
    return F.regexp_replace(header, "\\A\ufeff", "")


def parse_header(header: Column) -> Column:
    """Parse a header line into column names, unquoted but otherwise unchanged."""
    return F.transform(split_raw_fields(strip_bom(header)), unquote)


def make_unique_column_names(names: Column) -> Column:
    """Suffix duplicate names with ``.1``, ``.2`` and replace blanks with ``Unnamed: <index>``."""

    def disambiguate(name: Column, index: Column) -> Column:
        prior_count = index - F.size(F.array_remove(F.slice(names, 1, index), name))
        return (
            F.when(name == "", F.concat(F.lit("Unnamed: "), index.cast("string")))
            .when(prior_count > 0, F.concat_ws(".", name, prior_count.cast("string")))
            .otherwise(name)
        )

    return F.transform(names, disambiguate)
