"""Export-line operators against a plain Python parse of every record."""

import csv
import io
import os
import re

import duckdb
import pytest

from domstat.functions.missing import MISSING_TOKENS
from domstat.plans import queries


def parse(text):
    # Python's csv reader with the same dialect: doubled quotes, leading spaces (and a tab before a quote) skipped.
    return next(csv.reader(io.StringIO(re.sub(r'(^|,)\t+"', r'\1"', text), newline=""), skipinitialspace=True))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_file_audit_and_quarantine(spark, folder):
    con = duckdb.connect()
    files = [r[0] for r in con.execute(f"SELECT file_id FROM '{folder}/export_files.parquet'").fetchall()]
    lines = con.execute(f"SELECT file_id, line_no, text FROM '{folder}/export_lines.parquet' WHERE line_no > 0").fetchall()
    audit = {f: [0, 0, 0, 0, 0] for f in files}
    rejected = set()
    for file_id, line_no, text in lines:
        a = audit.setdefault(file_id, [0, 0, 0, 0, 0])
        if text == "":
            a[1] += 1
            continue
        fields = parse(text)
        if len(fields) > 12:
            a[2] += 1
            rejected.add((file_id, line_no, len(fields), text))
            continue
        a[0] += 1
        if len(fields) < 12:
            a[3] += 1
        fields = fields + [""] * (12 - len(fields))
        if all(v in MISSING_TOKENS for v in fields[:3]):
            a[4] += 1
    got = {r.file_id: [r.records, r.blank_lines, r.overlong_lines, r.short_records, r.empty_records]
           for r in queries.export_file_audit(spark, folder).collect()}
    assert got == {f: audit[f] for f in files}
    got_rejected = {tuple(r) for r in queries.export_reject_quarantine(spark, folder).collect()}
    assert got_rejected == rejected


def test_accepted_records_match_python_parse(spark, folder):
    from domstat.operators import exports
    from domstat.operators.cleaning import clean_houses
    from domstat.schema import HOUSE_COLUMNS, RAW_HOUSES

    con = duckdb.connect()
    rows = con.execute(
        f"SELECT f.file_name, l.line_no, l.text FROM '{folder}/export_lines.parquet' l JOIN ("
        f"  SELECT file_name, min(file_id) AS file_id FROM '{folder}/export_files.parquet' GROUP BY file_name"
        f") f USING (file_id) WHERE l.line_no > 0 AND l.text <> ''"
    ).fetchall()
    raw = []
    for file_name, line_no, text in rows:
        fields = parse(text)
        if len(fields) > 12:
            continue
        fields = [None if v == "" else v for v in fields] + [None] * (12 - len(fields))
        raw.append((file_name, line_no, *fields))
    schema = "file_name string, line_no long, " + ", ".join(f"{f.name} string" for f in RAW_HOUSES.fields)
    df = spark.createDataFrame(raw, schema)
    typed = clean_houses(df.select(*HOUSE_COLUMNS))
    files = spark.read.parquet(f"{folder}/export_files.parquet")
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    got = exports.accepted_records(files, lines).select(*HOUSE_COLUMNS)
    assert got.count() == len(raw)
    assert got.exceptAll(typed).count() == 0 and typed.exceptAll(got).count() == 0
