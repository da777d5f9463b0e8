"""From raw registry text to the typed building table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions.missing import MISSING_TOKENS, missing_to_null
from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.schema import (
    DOUBLE_COLUMNS,
    HOUSE_COLUMNS,
    HOUSES,
    INTEGER_COLUMNS,
    LOCALE_DECIMAL_COLUMNS,
)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip spaces and tabs around every column name."""
    return df.toDF(*[c.strip(" \t") for c in df.columns])


def normalize_missing(df: DataFrame, tokens=MISSING_TOKENS, columns=None) -> DataFrame:
    """Turn missing-value tokens into NULL in every string column (or ``columns``)."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        *[missing_to_null(F.col(c), tokens).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def clean_column(name: str, text: Column, tokens=MISSING_TOKENS) -> Column:
    """Typed value of one registry column from its text."""
    if name in DOUBLE_COLUMNS:
        return to_double(text)
    if name in INTEGER_COLUMNS:
        return to_int(text)
    if name in LOCALE_DECIMAL_COLUMNS:
        return parse_decimal(text)
    return missing_to_null(text, tokens)


def clean_columns(tokens=MISSING_TOKENS, prefix: str = "") -> dict:
    """Typed expressions for all twelve columns, keyed by column name."""
    return {c: clean_column(c, F.col(prefix + c), tokens) for c in HOUSE_COLUMNS}


def clean_houses(raw: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Typed twelve-column building table, one row per raw row.

    Missing tokens become NULL; numbers are read leniently (junk gives NULL);
    areas drop ASCII spaces and take a comma as the decimal mark; years and
    population are truncated toward zero. Text is otherwise kept unchanged.
    """
    exprs = clean_columns(tokens)
    return raw.select(*[exprs[c].alias(c) for c in HOUSE_COLUMNS])


def conform(df: DataFrame, schema: T.StructType = HOUSES) -> DataFrame:
    """The table's columns, in table order and with the table's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def decade_bucket(col: Column, width: int = 10) -> Column:
    """Largest multiple of ``width`` not above the value; NULL stays NULL."""
    return (F.floor(col / F.lit(width)) * F.lit(width)).cast("int")


def with_decade(df: DataFrame, col: str = "maintenance_year", width: int = 10, name: str = "decade") -> DataFrame:
    return df.withColumn(name, decade_bucket(F.col(col), width))


def with_value(df: DataFrame, col: str = "square") -> DataFrame:
    """Rows where ``col`` is present."""
    return df.filter(F.col(col).isNotNull())


def above(df: DataFrame, col: str = "square", threshold: float = 60) -> DataFrame:
    """Rows where ``col`` is strictly above ``threshold``; NULL is excluded."""
    return df.filter(F.col(col) > F.lit(threshold))
