"""Lenient number parsing.

A value is a number when it is a decimal number with an optional sign and
exponent, optionally surrounded by ASCII white space. Anything else (junk,
NaN, infinities, overflow, Java suffixes like ``1.5d`` or hex floats) gives
NULL. The pattern is checked before casting, so the session's ANSI setting
never turns junk into an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def is_number_text(col: Column) -> Column:
    return col.rlike(NUMBER_PATTERN)


def to_double(col: Column) -> Column:
    """Decimal text to double; NULL when it is not a finite decimal number."""
    # No match extracts '', which casts to NULL.
    value = F.regexp_extract(col, NUMBER_PATTERN, 1).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def to_int(col: Column) -> Column:
    """Decimal text to int, truncated toward zero; NULL outside the 32-bit range."""
    return to_double(col).try_cast("int")


def parse_decimal(col: Column, thousands: str = " ", decimal: str = ",") -> Column:
    """Locale-formatted area text to double: '2 661,10' gives 2661.1.

    Every ``thousands`` character is deleted and every ``decimal`` character
    becomes a point, literally; other separators (a non-breaking space, or
    '1,234.5' under the defaults) leave text that is not a number, so NULL.
    """
    text = F.replace(col, F.lit(thousands), F.lit(""))
    if decimal != ".":
        text = F.replace(text, F.lit(decimal), F.lit("."))
    return to_double(text)
