"""Trimming and strict number parsing for text extracted from documents."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, regexp_extract, replace

# All Latin-1 whitespace characters.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def without(text: Column, unwanted: str) -> Column:
    """Remove every occurrence of a literal substring."""
    return replace(text, lit(unwanted))


def is_non_empty(column: str) -> Column:
    """Return a predicate matching strings that are neither null nor empty."""
    return col(column) != ""


def parse_double(text: Column) -> Column:
    """Parse a double, or return null if invalid. Unlike a plain cast, rejects ``9d`` and ``NaN``."""
    return regexp_extract(text, _DECIMAL_PATTERN, 0).try_cast("double")


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, or return null if invalid."""
    return regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("int")
