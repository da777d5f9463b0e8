"""Conversion of legacy ARC web archives to WARC.

An ARC file opens with a version block, whose number says which fields each
record's header line has; a record is as long as its header declares. Files
are parsed one for each task, plain or gzipped. From a record follow the WARC
one's identifier (a UUID from the record's file, position, address and date),
date, type and digests:

- ``warcinfo`` for a version block, ``response`` for HTTP captures,
  ``resource`` for everything else;
- ``revisit`` for a capture whose payload another has as well, if it is long
  enough: the latest capture keeps the payload, the others refer to it.

Each WARC record is a gzip member of its own, as WARC readers expect. Files are
written by Spark's text writer, so they reach any file system it does. A record
cut short by the end of its file keeps what is there and is marked as truncated.
A header line that does not fit its version raises an error that names the file
and the position. HTTP headers may end in bare line feeds, dates may lack seconds
or the whole time of day. Empty payloads are kept, and so are equal captures,
under identifiers of their own.
"""

import gzip
import io
import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.workspace import ensure_checkpoint_dir

#: Fields of a record's header line by version of the ARC format; the address may hold spaces, the others not.
FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Bytes of records that a task hands on at once.
HANDED_ON = 8 << 20
#: Payloads that several captures share are looked up in every task up to this number, else joined.
BROADCAST_ROWS = 100_000
#: The end of HTTP headers.
BLANK_LINE = re.compile(rb"\n\r?\n")
ARC_COLUMNS = "file string, position long, url string, ip string, date string, mime string, content binary, head int, truncated boolean"
WARC_COLUMNS = "headers map<string,string>, http_headers string, payload binary"


def _stream(content: bytes) -> io.BufferedIOBase:
    plain = io.BytesIO(content)
    return gzip.GzipFile(fileobj=plain) if content[:2] == b"\x1f\x8b" else plain


def _frames(rows, columns: str):
    """Frames of at most about ``HANDED_ON`` bytes from (row, size) pairs."""
    names = [c.split()[0] for c in columns.split(", ")]
    held, size = [], 0
    for row, n in rows:
        held.append(row)
        size += n
        if size > HANDED_ON:
            yield pd.DataFrame(held, columns=names)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=names)


def arc_records(path: str, content: bytes):
    """Pairs of a record and its size, version blocks included."""
    stream, fields = _stream(content), FIELDS[b"1"]
    while line := stream.readline():
        at = stream.tell() - len(line)
        if not line.strip():
            continue
        first = line.startswith(b"filedesc:")
        parts = line.rstrip(b"\r\n").rsplit(b" ", len(FIELDS[b"1"] if first and line.count(b" ") < 9 else fields) - 1)
        if len(parts) < 5 or not parts[-1].isdigit():
            raise ValueError(f"{path}: no ARC record header at byte {at}")
        length = int(parts[-1])
        body = stream.read(length)
        if first:
            fields = FIELDS.get(body[:1], FIELDS[b"1"])
        url, ip, date, mime = (p.decode("utf-8", "replace") for p in parts[:4])
        http = url.lower().startswith(("http://", "https://")) and body.startswith(b"HTTP/")
        end = BLANK_LINE.search(body) if http else None
        yield (path, at, url, ip, date, mime, body, end.end() if end else 0, len(body) < length), len(body)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all ARC files in a folder, with their file and position; ``head`` is the length of HTTP headers in ``content``."""

    def parsed(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _frames(arc_records(path, content), ARC_COLUMNS)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(parsed, ARC_COLUMNS)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def to_warc(records: DataFrame, revisit_from: int = 1000, order: Column | None = None) -> DataFrame:
    """One row ``value`` (binary) for each record: the whole WARC record.

    Of captures with equal payloads of at least ``revisit_from`` bytes the last
    one by ``order`` (the date, if none is given) keeps the payload.
    """
    ensure_checkpoint_dir(records.sparkSession)
    known = records.withColumn("http", F.col("head") > 0).withColumn(
        "payload", F.expr("substring(content, head + 1, length(content))")
    ).withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload"))
    hashed = F.md5(F.concat_ws(" ", "file", "position", "url", "date").cast("binary"))
    known = known.withColumn("id", F.concat(
        F.lit("<urn:uuid:"), F.regexp_replace(hashed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">")))
    last = F.max(F.struct((F.col("date") if order is None else order).alias("at"), "date", "id", "url")).alias("kept")
    latest = (
        known.filter(F.col("http") & (F.col("size") >= revisit_from))
        .groupBy(F.col("digest").alias("same")).agg(last, F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1).select("same", "kept").checkpoint()
    )
    if latest.count() <= BROADCAST_ROWS:
        latest = F.broadcast(latest)
    joined = known.join(latest, F.col("http") & (F.col("digest") == F.col("same")), "left")
    revisit = F.coalesce(F.col("kept.id") != F.col("id"), F.lit(False))
    kind = (
        F.when(F.col("url").startswith("filedesc:"), "warcinfo").when(~F.col("http"), "resource")
        .when(revisit, "revisit").otherwise("response")
    )
    body = F.when(revisit, F.expr("substring(content, 1, head)")).otherwise(F.col("content"))
    mime = F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("mime"))
    full = F.when(F.col("date").rlike(r"^\d{8,14}$"), F.rpad("date", 14, "0")).otherwise(F.col("date"))
    date = F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    header = F.concat(
        F.lit("WARC/1.0\r\n"), _header("WARC-Type", kind), _header("WARC-Record-ID", F.col("id")), _header("WARC-Date", date),
        _header("WARC-Target-URI", F.when(kind != "warcinfo", F.col("url"))), _header("WARC-IP-Address", F.col("ip")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(body))),
        _header("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(revisit, F.col("kept.id"))),
        _header("WARC-Refers-To-Target-URI", F.when(revisit, F.col("kept.url"))),
        _header("X-Payload-Length", F.when(revisit, F.col("size").cast("string"))),
        _header("Content-Type", mime), _header("Content-Length", F.length(body).cast("string")), F.lit("\r\n"))
    return joined.select(F.concat(header.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("value"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write whole WARC records (``value``, binary) into a new folder, each as a gzip member of its own.

    A member ends in the upper byte of its length, which is zero below 16 MB.
    The text writer adds that byte, as what it puts behind each line; longer
    records are followed by an empty member that ends in it.
    """

    def compressed(batches):
        held, size = [], 0
        for value in (value.as_py() for batch in batches for value in batch["value"]):
            data = gzip.compress(value, mtime=0)
            held.append((data if data[-1] == 0 else data + gzip.compress(b"", mtime=0))[:-1])
            size += len(data)
            if size > HANDED_ON:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    records.select("value").mapInArrow(compressed, "value binary").select(F.col("value").cast("string")).write.text(folder, lineSep="\0")


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, revisit_from: int = 1000, order: Column | None = None) -> None:
    """Write the records of all ARC files in one folder as gzipped WARC files into another, new one; see ``to_warc``."""
    write_warc(to_warc(read_arc(spark, arc_folder), revisit_from, order), warc_folder)


def warc_records(path: str, content: bytes):
    """Pairs of a record (headers, HTTP headers, payload) and its size."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not re.match(rb"WARC/\d", line):
            raise ValueError(f"{path}: no WARC record at byte {stream.tell() - len(line)}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip()] = value.strip()
        body, http = stream.read(int(headers["Content-Length"])), None
        if headers.get("Content-Type", "").startswith("application/http"):
            end = BLANK_LINE.search(body)
            at = end.end() if end else len(body)
            http, body = body[:at].decode("latin-1"), body[at:]
        yield (headers, http, None if headers["WARC-Type"] == "revisit" else body), len(body)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records (headers, http_headers, payload) of all WARC files in a folder; revisits have no payload."""

    def parsed(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield from _frames(warc_records(path, content), WARC_COLUMNS)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(parsed, WARC_COLUMNS)
