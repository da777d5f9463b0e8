"""Escaped tab-separated text and report files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions.tsv import NULL_MARK, escape_text, format_double
from domstat.schema import HOUSES


def encode_field(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = format_double(col)
    elif isinstance(dtype, T.StringType):
        text = escape_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def escaped_line(df: DataFrame, columns=None) -> F.Column:
    """One escaped, tab-joined line for a row; NULL is written as \\N."""
    names = columns or df.columns
    return F.concat_ws("\t", *[encode_field(F.col(c), df.schema[c].dataType) for c in names])


def to_escaped_lines(df: DataFrame, schema: T.StructType = HOUSES) -> DataFrame:
    """Lines of the table's columns in table order, one per row."""
    return df.select(escaped_line(df, schema.names).alias("line"))


def write_escaped_tsv(lines: DataFrame, path: str) -> None:
    """Write lines as UTF-8 text, LF-ended and with no header, replacing earlier output."""
    lines.select("line").write.mode("overwrite").text(path)


def write_result(df: DataFrame, path: str, order_by) -> None:
    """Save a small, ordered query result as one tab-separated file with a header.

    The result is a bounded report (a top-k), so it is gathered into one
    partition, which writes exactly one file in query order.
    """
    header = "\t".join(df.columns)
    rows = df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("line_no"),
        escaped_line(df).alias("line"),
    )
    head = df.sparkSession.range(1).select(F.lit(0).alias("line_no"), F.lit(header).alias("line"))
    (
        head.unionByName(rows.select(F.col("line_no").cast("int").alias("line_no"), "line"))
        .coalesce(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def read_result_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a one-file text result, numbered from 0."""
    whole = spark.read.text(path, wholetext=True)
    return (
        whole.select(F.posexplode(F.split(F.col("value"), "\n", -1)).alias("line_no", "line"))
        .filter(~((F.col("line") == "") & (F.col("line_no") > 0)))
        .select(F.col("line_no").cast("int"), "line")
    )
