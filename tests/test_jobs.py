"""Batch jobs over small UTF-16 export files written by the test."""

import os

import pytest

from domstat.operators.cleaning import clean_houses
from domstat.plans import jobs
from domstat.schema import RAW_HOUSES
from domstat.sinks.tsv import read_result_lines
from domstat.workspace import new_folder

HEADER = "house_id , latitude,longitude,maintenance_year,square,population,region ,locality_name,address,full_address,communal_service_id,description"

# Made-up registry records: quoted commas, doubled quotes, a tab before a quote, a line break inside a
# quoted field, a blank line, a delimiter-only line, a short line and a 13-field line.
RECORDS = [
    '1,44.706720000000004,43.005281,1974,"2 661,10",89,Край,Город,"ул. Мира, д. 1","Край, Город, ул. Мира, д. 1",1.0,"Дом «Мир», 1974 года постройки"',
    '2,44.1,43.2,1953.0,620.00,,Край,Город,"ул. Мира, д. 2","Край, Город",,\t"Сказал ""да"""',
    '3,45.0,44.0,н/д,—,NA,Край,Город,"пр. Ленина, д. 3",x,2.0,"две{EOL}строки"',
    '',
    ',,,,,,,,,,,',
    '4,1,2,1990',
    '5,1,2,1990,70,1,Край,Город,a,b,3.0,c,лишнее',
]


def write_export(folder, name, byte_order, eol):
    body = "".join(line.replace("{EOL}", eol) + eol for line in [HEADER] + RECORDS)
    bom, codec = (b"\xff\xfe", "utf-16-le") if byte_order == "LE" else (b"\xfe\xff", "utf-16-be")
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(bom + body.encode(codec))
    return path


@pytest.fixture()
def exports(spark):
    folder = new_folder(spark, "job_test").replace("file:", "")
    os.makedirs(folder)
    return [(write_export(folder, "a.csv", "LE", "\r\n"), "CRLF"), (write_export(folder, "b.csv", "BE", "\n"), "LF")]


def expected_raw(spark, eols):
    rows = []
    for eol in eols:
        rows += [
            ("1", "44.706720000000004", "43.005281", "1974", "2 661,10", "89", "Край", "Город", "ул. Мира, д. 1",
             "Край, Город, ул. Мира, д. 1", "1.0", "Дом «Мир», 1974 года постройки"),
            ("2", "44.1", "43.2", "1953.0", "620.00", None, "Край", "Город", "ул. Мира, д. 2", "Край, Город", None,
             'Сказал "да"'),
            ("3", "45.0", "44.0", "н/д", "—", "NA", "Край", "Город", "пр. Ленина, д. 3", "x", "2.0", f"две{eol}строки"),
            (None,) * 12,
            ("4", "1", "2", "1990") + (None,) * 8,
        ]
    return spark.createDataFrame(rows, RAW_HOUSES)


def test_report_job_reads_cleans_reports_and_stages(spark, exports):
    work = new_folder(spark, "report_job_test")
    out = jobs.houses_report_job(spark, exports, f"{work}/staging", f"{work}/reports")
    expected = clean_houses(expected_raw(spark, ["\r\n", "\n"]))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    quality = spark.read.parquet(f"{work}/reports/quality").first()
    assert (quality.row_count, quality.empty_rows, quality.invalid_years) == (10, 2, 4)
    top = spark.read.parquet(f"{work}/reports/top_regions").collect()
    assert [tuple(r) for r in top] == [("Край", 6), (None, 4)]
    median = spark.read.parquet(f"{work}/reports/median_year").first()[0]
    assert median == 1974  # years 1953, 1953, 1974, 1974, 1990, 1990


def test_end_to_end_writes_result_file(spark, exports):
    work = new_folder(spark, "e2e_test")
    top = jobs.houses_end_to_end_job(spark, exports, work, "houses_e2e_test")
    assert [r.house_id for r in top.collect()] == ["1", "1", "2", "2"]
    lines = [r.line for r in read_result_lines(spark, f"{work}/result").collect()]
    assert lines[0] == "house_id\tregion\tlocality_name\taddress\tsquare\tmaintenance_year\tpopulation"
    assert lines[1].startswith("1\tКрай\tГород\tул. Мира, д. 1\t2661.1\t1974\t89")
    audit = spark.read.parquet(f"{work}/audit").first()
    assert (audit.lines, audit.rejected_lines, audit.loaded_rows) == (10, 0, 10)
    assert audit.required_null_rows == 4


def test_missing_export_fails(spark):
    with pytest.raises(Exception):
        jobs.houses_report_job(spark, [("/nonexistent/export.csv", "LF")], "/tmp/none-a", "/tmp/none-b")


def test_pipeline_returns_every_output(spark, exports):
    work = new_folder(spark, "pipeline_test")
    out = jobs.houses_pipeline(spark, exports, work, "houses_pipeline_test")
    assert set(jobs.REPORTS) <= set(out)
    assert out["houses"].count() == out["table"].count() == 10
    assert out["rejected_lines"].count() == 0
    assert out["top_houses"].count() == 4


def test_manifest_files_lists_each_name_once(spark):
    from domstat.sources.csv import manifest_files

    manifest = spark.createDataFrame(
        [("b.csv", "LF"), ("a.csv", "CRLF"), ("a.csv", "CRLF")], "file_name string, line_end string"
    )
    assert manifest_files(manifest, "/landing/") == [("/landing/a.csv", "CRLF"), ("/landing/b.csv", "LF")]
