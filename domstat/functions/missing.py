"""Missing-value tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value", compared exactly and case-sensitively. This is
# the default NA list of pandas' CSV reader, which registry exports have
# historically been read with; the empty string is the empty CSV field.
MISSING_TOKENS = (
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


def is_missing_token(col: Column, tokens=MISSING_TOKENS) -> Column:
    """True when a non-NULL value is one of the missing tokens."""
    return col.isin(*tokens)


def missing_to_null(col: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL for missing tokens; every other value is kept byte for byte."""
    return F.when(~col.isin(*tokens), col)
