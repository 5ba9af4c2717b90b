"""What a piece of CSV text means: missing, an integer, a number, a boolean or just text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# The spellings of a missing value in CSV text; they are pandas' defaults. Case and spaces matter.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A cast alone is too forgiving: it trims, and reads `06D` as a number and `y` as a boolean.
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_SHORT_INTEGER_PATTERN = r"\A[+-]?+[0-9]{1,18}+\z"
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# One bit per kind of value, so that `bit_or` sums up a whole column in one integer.
MISSING = 1
INTEGER = 2
NUMBER = 4
BOOLEAN = 8
TEXT = 16
NULLABLE_BOOLEAN = BOOLEAN | MISSING

# The kinds of value that a column of each type can hold, besides gaps.
KINDS_BY_TYPE = {
    "bigint": INTEGER,
    "double": INTEGER | NUMBER,
    "boolean": BOOLEAN,
    "string": INTEGER | NUMBER | BOOLEAN | TEXT,
}


def null_if_missing(text: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Null in place of a missing marker; any other text as it is."""
    return F.when(~text.isin(*markers), text)


def parse_integer(text: Column) -> Column:
    """The bigint that the text spells, or null if it spells none within 64 bits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """The double that the text spells, or null."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


def infer_value_kind(text: Column) -> Column:
    """The kind of one value, whose missing markers are null already.

    This runs for every field of every file, so the usual cases come first: a word, which sorts
    after all digits and signs, and an integer too short to overflow.
    """
    is_boolean = F.octet_length(text).between(len("true"), len("false")) & text.rlike(
        _BOOLEAN_PATTERN
    )
    return (
        F.when(text.isNull(), MISSING)
        .when(text >= "A", F.when(is_boolean, BOOLEAN).otherwise(TEXT))
        .when(text.rlike(_SHORT_INTEGER_PATTERN), INTEGER)
        .when(~text.rlike(_NUMBER_PATTERN), TEXT)
        .when(parse_integer(text).isNotNull(), INTEGER)
        .otherwise(NUMBER)
    )


def infer_type(kinds: int) -> str:
    """The type for a column that holds these kinds of value, none if it has no rows.

    Gaps turn integers into doubles and booleans into text.
    """
    if kinds == INTEGER:
        return "bigint"
    if kinds == BOOLEAN:
        return "boolean"
    return "double" if kinds and not kinds & (BOOLEAN | TEXT) else "string"


def infer_type_expr(kinds: Column) -> Column:
    """``type_for`` as an expression."""
    return F.get(
        F.lit([infer_type(combination) for combination in range(2 * TEXT)]), kinds
    )


def normalize_boolean(value: Column) -> Column:
    """``True`` or ``False``, however the boolean was spelt; null stays null."""
    truth = value.cast("boolean")
    return F.when(truth, "True").when(~truth, "False")
