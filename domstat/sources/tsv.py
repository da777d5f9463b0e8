"""Staged tab-separated load files (see ``domstat.functions.tsv``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions.numbers import parse_decimal, to_double, to_int
from domstat.functions.tsv import unescape_field
from domstat.schema import HOUSES, LOCALE_DECIMAL_COLUMNS


def field_count(line: F.Column) -> F.Column:
    """Tabs plus one; escaped tabs are not separators, an empty line has one field."""
    return F.size(F.split(line, "\t", -1))


def check_field_count(lines: DataFrame, n: int = 12, line: str = "line", key: str = "line_id") -> DataFrame:
    """(key, field_count, accepted) for every line."""
    fc = field_count(F.col(line))
    return lines.select(F.col(key), fc.cast("int").alias("field_count"), (fc == n).alias("accepted"))


def _typed(name: str, dtype: T.DataType, text: F.Column) -> F.Column:
    if name in LOCALE_DECIMAL_COLUMNS:
        return parse_decimal(text)
    if isinstance(dtype, T.DoubleType):
        return to_double(text)
    if isinstance(dtype, T.IntegerType):
        return to_int(text)
    return text


def decoded_columns(line: F.Column, schema: T.StructType = HOUSES) -> dict:
    """Typed value of every field of a line, by column name.

    Text columns take the decoded text (the empty string included); number
    columns read it leniently, so empty or junk fields give NULL.
    """
    fields = F.split(line, "\t", -1)
    return {
        f.name: _typed(f.name, f.dataType, unescape_field(F.try_element_at(fields, F.lit(i + 1))))
        for i, f in enumerate(schema.fields)
    }


def decode_lines(lines: DataFrame, schema: T.StructType = HOUSES, line: str = "line", keep=()) -> DataFrame:
    """Typed positional columns of lines with the right field count; others are dropped."""
    good = lines.filter(field_count(F.col(line)) == len(schema.fields))
    cols = decoded_columns(F.col(line), schema)
    return good.select(*[F.col(k) for k in keep], *[cols[f.name].alias(f.name) for f in schema.fields])


def read_escaped_tsv(spark: SparkSession, path: str, schema: T.StructType = HOUSES) -> DataFrame:
    """Read a staged text folder back into typed columns."""
    return decode_lines(spark.read.text(path).withColumnRenamed("value", "line"), schema)
