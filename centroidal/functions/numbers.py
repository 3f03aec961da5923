"""Column expressions for validating numbers and parsing them from strings.

Spark's built-in casts also accept `nan`, `inf`, `1.5d` and hexadecimal strings, so every parser here
first validates its input against a plain ASCII decimal pattern and returns null if it does not match.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    shiftrightunsigned,
    when,
    xxhash64,
)

UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DECIMAL = rf"[+-]?{UNSIGNED_DECIMAL}"
INTEGER = r"[+-]?[0-9]++"
PADDING = r"[ \t\r]*+"
INDENT = r"[ \t]*+"


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Check that the number is finite and greater than zero."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def non_negative_or_null(number: Column) -> Column:
    """Replace negative and non-finite values with null. Meters use -1 as a sentinel for a missing reading."""
    return when((number >= 0) & (number < math.inf), number)


def truncate_toward_zero(number: Column) -> Column:
    """Truncate a double toward zero. The result stays a double to avoid overflow on large values."""
    return number - number % 1


def uniform_by_key(key_col: str, seed: int) -> Column:
    """Hash each key to a uniform value in [0, 1). Unlike `rand`, this is independent of row order and partitioning."""
    return shiftrightunsigned(xxhash64(key_col, lit(seed)), 11) / 2.0**53


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(text, lit(" \t\r"))


def parse_decimal(text: Column, float_type: str = "double") -> Column:
    """Parse a single, optionally padded decimal number; infinite if it overflows `float_type`."""
    return when(text.rlike(rf"\A{PADDING}{DECIMAL}{PADDING}\z"), text.cast(float_type))


def parse_integer(text: Column, integer_type: str = "int") -> Column:
    """Parse a single, optionally padded integer; null if it is out of range for `integer_type`."""
    return when(
        text.rlike(rf"\A{PADDING}{INTEGER}{PADDING}\z"), text.try_cast(integer_type)
    )


def parse_leading_number(text: Column, pattern: str, number_type: str) -> Column:
    """Parse the numeric prefix that matches `pattern`, ignoring leading spaces and tabs."""
    prefix_pattern = rf"\A{INDENT}({pattern})"
    return when(
        text.rlike(prefix_pattern),
        regexp_extract(text, prefix_pattern, 1).try_cast(number_type),
    )
