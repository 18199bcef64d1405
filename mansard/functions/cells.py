"""Parsers for raw string columns.

Each parser takes a column name and returns null for values it cannot parse, so a malformed value
does not fail its row or file. Values are validated with regexes because Spark's casts are too
lenient (``12f`` casts to 12 and ``2021-03`` to a date). Results do not depend on ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers found in the published files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Patterns for valid values. Unlike $, \z does not match before a trailing newline.
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))\s*\z"
)
INTEGER_PATTERN = r"^\s*[+-]?\d{1,18}\s*\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

# Fast path: these simple formats cover nearly all numbers and are several times cheaper to match.
_PLAIN_NUMBER = r"^[0-9]++\.?+[0-9]*+\z"
_PLAIN_WHOLE_NUMBER = r"^[0-9]{1,15}+\z"

WHOLE_NUMBER_LIMIT = 1e15

_MISSING_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def quoted(name: str) -> str:
    """Quote a column name, since CSV headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _string_col(name: str) -> Column:
    return F.expr(f"CAST({quoted(name)} AS STRING)")


def text(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    column = quoted(name)
    return F.expr(f"CASE WHEN {column} NOT IN ({_MISSING_LIST}) THEN {column} END")


def is_number(raw_value: Column) -> Column:
    """Check for a numeric string. Accepts infinity; rejects ``1,5``, ``1 000`` and ``NaN``."""
    return raw_value.rlike(_PLAIN_NUMBER) | raw_value.rlike(NUMBER_PATTERN)


def number(name: str) -> Column:
    """Parse a column as a double."""
    raw_value = _string_col(name)
    return F.when(is_number(raw_value), raw_value.try_cast("double"))


def whole_number(name: str) -> Column:
    """Parse a column as a long, rejecting fractional values: ``2.0`` is 2, ``2.5`` is null."""
    raw_value = _string_col(name)
    double_value = raw_value.try_cast("double")
    return F.when(
        raw_value.rlike(_PLAIN_WHOLE_NUMBER), raw_value.try_cast("long")
    ).when(
        raw_value.rlike(NUMBER_PATTERN) & is_safe_integer(double_value),
        double_value.try_cast("long"),
    )


def date(name: str, pattern: str | None = None) -> Column:
    """Parse a column as a date, in year-month-day format unless a Spark ``pattern`` is given."""
    raw_value = _string_col(name)
    if pattern:
        return F.try_to_date(raw_value, pattern)
    return F.when(raw_value.rlike(DATE_PATTERN), raw_value.try_cast("date"))


def district_suffix(name: str) -> Column:
    """Return the last two characters of a commune code, which in Paris are the district number."""
    return F.right(text(name), F.lit(2))


def district(name: str) -> Column:
    """Parse the district from a commune code, with no range check: ``75056`` gives 56."""
    suffix = district_suffix(name)
    return F.when(suffix.rlike(INTEGER_PATTERN), suffix.try_cast("long"))


def is_safe_integer(value: Column) -> Column:
    """Check whether a double is an integer small enough to be represented exactly."""
    return (F.abs(value) < WHOLE_NUMBER_LIMIT) & (value == F.rint(value))


def normalize_text(value: Column) -> Column:
    """Uppercase, trim and collapse whitespace; return null for blank strings."""
    return F.when(
        value.rlike(r"\S"), F.trim(F.regexp_replace(F.upper(value), r"\s+", " "))
    )
