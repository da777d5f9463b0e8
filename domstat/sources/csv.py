"""UTF-16 CSV registry exports.

Exports are comma-separated with a header line, double-quoted fields that
may hold commas and line breaks, doubled quotes, and sometimes white space
before an opening quote. Spark's CSV source reads them with ``multiLine``
(one task per file, so parallelism comes from the number of files) and an
explicit line separator per file, which keeps line breaks inside quoted
fields byte for byte. Without a known separator the reader detects it per
file, which turns a CRLF inside a quoted field of a CRLF file into LF. Where
no field holds a line break, large files can be read in parallel splits.

Columns are taken by their header names. Of each file only the beginning is
read to learn them, and of files with the same header one is parsed for it;
the records are read once.

A record with more fields than the table is rejected, never truncated; one
with fewer gets NULL for the missing fields.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions.csvtext import CSV_RECORD_OPTIONS, csv_field_count
from domstat.schema import HOUSE_COLUMNS

RECORD_COLUMN = "_record"

LINE_SEPARATORS = {"CRLF": "\r\n", "LF": "\n", "CR": "\r"}

#: Headers that are read at the same time.
HEADER_THREADS = 16
#: Bytes at the start of a file in which its header is looked for.
HEAD_BYTES = 4096
#: Spark's setting for how many tasks look up the files of a read at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession):
    """Within this context, each task that lists files takes many of them.

    Spark otherwise starts a task for every single file of a read, which costs
    far more than looking the file up.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


class ExportFile(NamedTuple):
    """One export file: ``line_end`` is 'CRLF', 'LF', 'CR' or None (detect), ``byte_order`` 'LE', 'BE' or None (by its mark)."""

    path: str
    line_end: str | None = None
    byte_order: str | None = None

    @property
    def line_sep(self) -> str | None:
        return LINE_SEPARATORS.get(self.line_end)

    def encoding(self, default: str = "UTF-16") -> str:
        return f"UTF-16{self.byte_order}" if self.byte_order else default


def read_csv_records(spark: SparkSession, paths, encoding: str = "UTF-16", line_sep=None,
                     columns=HOUSE_COLUMNS, splittable: bool = False) -> DataFrame:
    """All data records of the files, with their field counts.

    Columns: the text ``columns``, ``source_file`` (file name), ``record_seq``
    (increasing in file order within a file), ``field_count`` and
    ``record_text`` (the raw record, only kept when its field count is off).
    Missing paths raise an error.

    By default a file is parsed by one task (``multiLine``), which is what
    quoted line breaks require. When the producer guarantees that no field
    holds the line separator, ``splittable=True`` reads large files in
    parallel splits; it needs ``line_sep`` and an encoding with an explicit
    byte order ('UTF-16LE' or 'UTF-16BE'), and ``record_seq`` then orders
    records only within a split.
    """
    if isinstance(paths, str):
        paths = [paths]
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField(RECORD_COLUMN, T.StringType(), True)]
    )
    if splittable and (not line_sep or encoding.upper() not in ("UTF-16LE", "UTF-16BE")):
        raise ValueError("splittable reading needs line_sep and a UTF-16LE or UTF-16BE encoding")
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", not splittable)
        .option("encoding", encoding)
        .option("columnNameOfCorruptRecord", RECORD_COLUMN)
        .options(**CSV_RECORD_OPTIONS)
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(list(paths))
    record = F.col(RECORD_COLUMN)
    # Field counts are only checked when the parser tokenizes every column,
    # and Spark refuses a scan that reads only the raw-record column, so all
    # columns stay in the scan through this always-true condition (a 32-bit
    # hash is never below the smallest 32-bit integer).
    parsed = F.hash(*[F.col(c) for c in columns]) >= F.lit(-(2**31))
    return df.filter(parsed).select(
        *columns,
        F.col("_metadata.file_name").alias("source_file"),
        F.monotonically_increasing_id().alias("record_seq"),
        F.when(record.isNull(), F.lit(len(columns))).otherwise(csv_field_count(record)).alias("field_count"),
        record.alias("record_text"),
    )


def read_csv(spark: SparkSession, paths, encoding: str = "UTF-16", line_sep=None,
             columns=HOUSE_COLUMNS, splittable: bool = False) -> DataFrame:
    """Accepted records as text columns plus ``source_file`` and ``record_seq``."""
    records = read_csv_records(spark, paths, encoding, line_sep, columns, splittable)
    return records.filter(F.col("field_count") <= len(columns)).select(*columns, "source_file", "record_seq")


def manifest_files(manifest: DataFrame, folder: str, name: str = "file_name", line_end: str = "line_end",
                   byte_order: str | None = None) -> list[tuple]:
    """(path, line_end) of every file a delivery manifest lists, once per file name.

    With ``byte_order``, the name of a column holding 'LE' or 'BE', each entry
    has that as its third part. Only the manifest's file metadata reaches the
    Spark driver, never file contents; the list feeds ``read_export_files``.
    """
    columns = [name, line_end, *([byte_order] if byte_order else [])]
    rows = manifest.select(*columns).dropDuplicates([name]).orderBy(name).collect()
    base = folder.rstrip("/")
    return [(f"{base}/{r[0]}", *r[1:]) for r in rows]


def plain_headers(spark: SparkSession, files: list[ExportFile], encoding: str = "UTF-16") -> list[tuple[str, ...] | None]:
    """For each file the trimmed names in its first line, or None where only a CSV parser can tell them."""
    # Looking up a class or the configuration takes longer than opening a file, so it is done once.
    path_of, text_of = spark._jvm.org.apache.hadoop.fs.Path, spark._jvm.java.lang.String
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def header(file: ExportFile) -> tuple[str, ...] | None:
        path = path_of(file.path)
        try:
            stream = path.getFileSystem(conf).open(path)
        except Py4JJavaError:
            # A folder, a pattern or a missing file: left to the CSV reader.
            return None
        try:
            text = text_of(stream.readNBytes(HEAD_BYTES), file.encoding(encoding))
        finally:
            stream.close()
        line, end, _ = text.partition(file.line_sep or "\n")
        names = tuple(c.strip(" \t\r\n\ufeff") for c in line.split(","))
        # Quotes may hold commas and line breaks; names that are empty or repeated get others from the parser.
        plain = end and '"' not in line and all(names) and len({c.lower() for c in names}) == len(names)
        return names if plain else None

    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        return list(pool.map(header, files))


def file_columns(spark: SparkSession, files: list[ExportFile], encoding: str = "UTF-16", columns=HOUSE_COLUMNS) -> list[tuple[str, ...]]:
    """Column names of each file, in the order of its header, trimmed.

    Only the first bytes of each file are looked at. Of the files whose first
    lines hold the same names, one is parsed by a task that stops after the
    first record, so neither a file's size nor the number of files matters
    much. A missing file raises an error, and so does one without a header or whose
    header lacks one of ``columns``.
    """

    def header(file: ExportFile) -> tuple[str, ...]:
        reader = spark.read.option("header", True).option("multiLine", True).option("encoding", file.encoding(encoding))
        if file.line_sep:
            reader = reader.option("lineSep", file.line_sep)
        names = tuple(c.strip(" \t\r\n\ufeff") for c in reader.options(**CSV_RECORD_OPTIONS).csv(file.path).columns)
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"{file.path}: the header lacks {', '.join(missing)}")
        return names

    plain = plain_headers(spark, files, encoding)
    alike = [(file.line_sep, file.encoding(encoding), found or file) for file, found in zip(files, plain, strict=True)]
    one_of_each = dict(zip(reversed(alike), reversed(files), strict=True))
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        names = dict(zip(one_of_each, pool.map(header, one_of_each.values()), strict=True))
    return [names[key] for key in alike]


def read_export_files(spark: SparkSession, files, encoding: str = "UTF-16", columns=HOUSE_COLUMNS,
                      accepted: bool = True, splittable: bool = False) -> DataFrame:
    """Read export files whose line endings are known.

    ``files`` is a list of (path, line_end) or (path, line_end, byte_order)
    tuples, see ``ExportFile``. A file without a byte-order mark needs its
    byte order there or in ``encoding``. Files are read in one scan per line
    ending, encoding and column order. With ``accepted=False`` the result
    holds all records with field counts. ``splittable`` is for files in which
    no field holds a line break: large ones are then read by several tasks,
    which takes line ending and byte order of each.
    """
    if not files:
        raise ValueError("no export files to read")
    files = [ExportFile(*file) for file in files]
    groups = {}
    for file, order in zip(files, file_columns(spark, files, encoding, columns), strict=True):
        groups.setdefault((file.line_sep or "", file.encoding(encoding), order), []).append(file.path)
    reads = []
    for (sep, codec, order), group in sorted(groups.items()):
        read = read_csv if accepted else read_csv_records
        with shared_listing(spark):
            found = read(spark, group, codec, sep or None, order, splittable)
        reads.append(found.select(*columns, *[c for c in found.columns if c not in order]))
    out = reads[0]
    for r in reads[1:]:
        out = out.unionByName(r)
    return out


def infer_column_types(records: DataFrame, columns=HOUSE_COLUMNS) -> DataFrame:
    """Narrowest type holding every non-NULL value of each column, in one pass.

    'int' for optionally signed digit strings in the 32-bit range, else
    'bigint' in the 64-bit range, else 'double' for decimal or exponent
    numbers and NaN, else 'string'. A column without values is 'string'.
    """
    digits = r"^[+-]?\d+$"
    decimal = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"
    aggs = []
    for c in columns:
        v = F.col(c)
        present = v.isNotNull()
        is_int = v.rlike(digits) & v.try_cast("int").isNotNull()
        is_long = v.rlike(digits) & v.try_cast("bigint").isNotNull()
        is_double = v.rlike(decimal) | (v == F.lit("NaN"))
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~is_int).alias(f"{c}__not_int"),
            F.count_if(present & ~is_long).alias(f"{c}__not_long"),
            F.count_if(present & ~is_double).alias(f"{c}__not_double"),
        ]
    wide = records.agg(*aggs)

    def kind(c):
        return (
            F.when(F.col(f"{c}__n") == 0, F.lit("string"))
            .when(F.col(f"{c}__not_int") == 0, F.lit("int"))
            .when(F.col(f"{c}__not_long") == 0, F.lit("bigint"))
            .when(F.col(f"{c}__not_double") == 0, F.lit("double"))
            .otherwise(F.lit("string"))
        )

    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), kind(c).alias("data_type"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def header_columns(header_lines: DataFrame, text: str = "text", key: str = "file_id") -> DataFrame:
    """Column names of each file's header line, split on commas and trimmed.

    Returns (key, position from 1, column_name); spaces and tabs around a
    name are removed, case and inner characters kept.
    """
    return header_lines.select(
        F.col(key), F.posexplode(F.split(F.col(text), ",", -1)).alias("pos", "name")
    ).select(
        F.col(key),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.regexp_replace("name", r"^[ \t]+|[ \t]+$", "").alias("column_name"),
    )
