"""Export files that the tests write: headers, quotes in fields, and the streaming jobs."""

import os
import random
import struct

import pytest

from domstat.functions.csvtext import csv_field_count
from domstat.functions.tsv import format_double
from domstat.schema import HOUSE_COLUMNS
from domstat.sources.csv import LISTING_TASKS, ExportFile, file_columns, infer_column_types, read_export_files
from domstat.streaming import exports
from pyspark.sql import functions as F


def write(folder, name, records, columns=HOUSE_COLUMNS):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-16", newline="") as file:
        file.write("\n".join([",".join(columns), *records]) + "\n")
    return path


def house(number, region="R", year=1990):
    return f"{number},1,2,{year},5,1,{region},L,a,b,3.0,d"


def test_quotes_inside_a_field_do_not_hide_commas(spark, tmp_path):
    wide = '1,1,1,1990,5,1,R,L,a "x,b" y,c,3.0,d,e'
    counts = spark.createDataFrame([(wide,), ('1,"a,""b",\t"c,d"',)], "t string").select(csv_field_count(F.col("t"))).collect()
    assert [r[0] for r in counts] == [14, 3]
    path = write(str(tmp_path), "a.csv", [house(1), wide])
    assert [r.house_id for r in read_export_files(spark, [(path, "LF")]).collect()] == ["1"]


def test_columns_are_taken_by_header_name(spark, tmp_path):
    swapped = ["house_id", "longitude ", " latitude", *HOUSE_COLUMNS[3:]]
    row = read_export_files(spark, [(write(str(tmp_path), "a.csv", [house(1)], swapped), "LF")]).first()
    assert (row.latitude, row.longitude) == ("2", "1")
    bad = write(str(tmp_path), "b.csv", [house(1)], ["id", *HOUSE_COLUMNS[1:]])
    with pytest.raises(ValueError, match="b.csv.*house_id"):
        read_export_files(spark, [(bad, "LF")])


def test_files_with_the_same_header_are_parsed_for_it_once(spark, tmp_path):
    orders = [HOUSE_COLUMNS, HOUSE_COLUMNS[::-1], ['"house_id"', *HOUSE_COLUMNS[1:]]]
    padded = lambda k: [c + " " * (k % 7) for c in orders[k % 2]]
    jobs = spark.sparkContext.statusTracker()
    files = [ExportFile(write(str(tmp_path), f"{k}.csv", [house(k)], padded(k)), "LF") for k in range(40)]
    files.append(ExportFile(write(str(tmp_path), "quoted.csv", [house(1)], orders[2]), "LF"))
    before = set(jobs.getJobIdsForGroup())
    found = file_columns(spark, files)
    assert len(set(jobs.getJobIdsForGroup()) - before) <= 3
    assert found == [tuple(orders[k % 2]) for k in range(40)] + [tuple(HOUSE_COLUMNS)]


def test_column_types(spark):
    rows = [("1", "3000000000", "1.5", "x", None), ("-2", "4", "NaN", "1", None)]
    found = infer_column_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), list("abcde"))
    assert [r.data_type for r in found.orderBy("position").collect()] == ["int", "bigint", "double", "string", "string"]


def test_doubles_are_written_in_shortest_form(spark):
    r = random.Random(1)
    values = [struct.unpack("<d", struct.pack("<Q", r.getrandbits(64)))[0] for _ in range(3000)]
    values = [v for v in values if v == v and abs(v) > 1e-300] + [6.97429877617749e18, 2e16, 60.0, 0.0, 5e-05]
    texts = spark.createDataFrame([(v,) for v in values], "v double").select("v", format_double(F.col("v")).alias("t")).collect()
    assert [x for x in texts if x.t != repr(x.v)] == []


@pytest.fixture
def landing(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), "2024-01-0"
    manifest = spark.createDataFrame([(f"{k}.csv", "LF", f"{base}{k}") for k in (1, 2, 3)], "file_name string, line_end string, at string")
    manifest = manifest.withColumn("exported_at", F.to_timestamp("at"))
    write(landing, "1.csv", [house(1, "A"), house(2, "A")])
    write(landing, "3.csv", [house(1, "C", 2003)])
    return landing, str(tmp_path), manifest


def test_many_small_files_share_a_batch(spark, landing, monkeypatch):
    folder, work, manifest = landing
    for k in range(4, 24):
        write(folder, f"{k}.csv", [house(k)])
    exports.run_export_ingest(spark, folder, f"{work}/t", f"{work}/c", manifest)
    assert exports.read_ingested(spark, f"{work}/t").count() == 23
    assert len([name for name in os.listdir(f"{work}/t") if name.startswith("batch_id=")]) == 1
    # A file larger than a batch still gets one.
    monkeypatch.setattr(exports, "BATCH_BYTES", 1)
    exports.run_export_ingest(spark, folder, f"{work}/t2", f"{work}/c2", manifest)
    assert exports.read_ingested(spark, f"{work}/t2").count() == 23


def test_many_files_are_listed_by_few_tasks(spark, landing, monkeypatch):
    folder, work, manifest = landing
    for k in range(4, 64):
        write(folder, f"{k}.csv", [house(k)])
    runs, run, setting = [], exports._run, spark.conf.get(LISTING_TASKS)
    monkeypatch.setattr(exports, "_run", lambda *given: runs.append(run(*given)))
    exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", manifest.limit(0))
    jobs = spark.sparkContext.statusTracker()
    before = set(jobs.getJobIdsForGroup())
    files = [(os.path.join(folder, name), "LF") for name in os.listdir(folder)]
    assert read_export_files(spark, files).count() == 63
    found = [*jobs.getJobIdsForGroup(str(runs[0].runId)), *set(jobs.getJobIdsForGroup()) - before]
    stages = [jobs.getStageInfo(stage) for job in found for stage in jobs.getJobInfo(job).stageIds]
    assert found and max(stage.numTasks for stage in stages if stage) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == setting


def test_removals_of_many_small_files_are_merged_in_one_batch(spark, landing):
    folder, work, _ = landing
    for k in range(4, 24):
        write(folder, f"{k}.csv", [house(k)])
    names = [(f"{k}.csv", "LF", k) for k in range(1, 24)]
    manifest = spark.createDataFrame(names, "file_name string, line_end string, at int").withColumn("exported_at", F.timestamp_seconds("at"))
    removals = spark.createDataFrame([(f"{k}.csv", str(k)) for k in range(4, 14)], "file_name string, house_id string")
    exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", manifest, removals=removals)
    assert {r.house_id for r in exports.read_snapshot(spark, f"{work}/t").collect()} == {"1", "2", *map(str, range(14, 24))}
    assert len([name for name in os.listdir(f"{work}/t/changes") if "=" in name]) == 1


def test_snapshot_survives_stops(spark, landing):
    folder, work, manifest = landing
    run = lambda: exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", manifest, files_per_batch=1)
    read = lambda: {str(r.house_id): r.region for r in exports.read_snapshot(spark, f"{work}/t").collect()}
    run()
    assert read() == {"1": "C", "2": "A"}
    # As after a stop while the version was written, and one before its batch was committed.
    os.remove(f"{work}/t/versions/version=0/_SUCCESS")
    os.remove(f"{work}/c/commits/1")
    os.remove(f"{work}/c/commits/.1.crc")
    write(folder, "2.csv", [house(1, "B"), house(2, "B")])
    run()
    assert read() == {"1": "C", "2": "B"}


def test_files_wait_for_their_manifest_row(spark, landing):
    folder, work, manifest = landing
    run = lambda listed: exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", listed)
    read = lambda: {str(r.house_id): r.region for r in exports.read_snapshot(spark, f"{work}/t").collect()}
    run(manifest.filter("file_name = '3.csv'"))
    assert read() == {"1": "C"}
    run(manifest.filter("file_name = '3.csv'"))
    run(manifest)
    assert read() == {"1": "C", "2": "A"}
    versions = os.listdir(f"{work}/t/versions")
    run(manifest)
    assert read() == {"1": "C", "2": "A"} and os.listdir(f"{work}/t/versions") == versions


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_removed_buildings_stay_removed(spark, tmp_path, landing, order):
    _, _, manifest = landing
    folder, work = str(tmp_path / "removals"), str(tmp_path / "work")
    records = {1: [house(1, "A"), house(2, "A"), house(3, "A")], 2: [house(4, "B")], 3: [house(1, "C"), house(4, "C"), house(5, "C")]}
    # 1 comes back, 2 goes, 3 is named by a file that never lands, 5 goes in the file that records it, 9 was never recorded.
    gone = [("2.csv", "1"), ("2.csv", "2"), ("2.csv", "2"), ("4.csv", "3"), ("3.csv", "5"), ("1.csv", "4"), ("2.csv", "9")]
    removals = spark.createDataFrame(gone, "file_name string, house_id string")
    for k in order:
        write(folder, f"{k}.csv", records[k])
        exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", manifest, removals=removals)
    read = lambda: {str(r.house_id): r.region for r in exports.read_snapshot(spark, f"{work}/t").collect()}
    assert read() == {"1": "C", "3": "A", "4": "C"}
    # A removal that is listed after its file was taken in counts from the next run.
    more = removals.union(spark.createDataFrame([("2.csv", "3")], removals.schema))
    exports.run_snapshot_upsert(spark, folder, f"{work}/t", f"{work}/c", manifest, removals=more)
    assert read() == {"1": "C", "4": "C"}


def test_region_counts_skip_unfinished_batches(spark, landing):
    folder, work, manifest = landing
    ingest = lambda: exports.run_export_ingest(spark, folder, f"{work}/t", f"{work}/c", manifest, files_per_batch=1)

    def counts():
        exports.run_region_counts(spark, f"{work}/t", f"{work}/n")
        return {r.region: r["count"] for r in exports.read_region_counts(spark, f"{work}/n").collect()}

    ingest()
    # As after a stop just before the second batch was complete.
    os.remove(f"{work}/t/batch_id=1/_SUCCESS")
    os.remove(f"{work}/c/commits/1")
    os.remove(f"{work}/c/commits/.1.crc")
    assert sum(counts().values()) in (1, 2)
    ingest()
    assert counts() == counts() == {"A": 2, "C": 1}


def raw_export(folder, name, codec, mark, line_end, records):
    path = os.path.join(folder, name)
    with open(path, "wb") as file:
        file.write(mark + line_end.join([",".join(HOUSE_COLUMNS), *records, ""]).encode(codec))
    return path


def test_no_valid_file_is_refused(spark, tmp_path):
    folder = str(tmp_path)
    marked = raw_export(folder, "be.csv", "utf-16-be", b"\xfe\xff", "\n", ["﻿1" + house("")])
    bare = raw_export(folder, "bare.csv", "utf-16-le", b"", "\r\n", [house(2)])
    assert [r.house_id for r in read_export_files(spark, [(marked, "LF")]).collect()] == ["﻿1"]
    assert [r.house_id for r in read_export_files(spark, [(bare, "CRLF")], encoding="UTF-16LE").collect()] == ["2"]
    both = read_export_files(spark, [(marked, "LF", "BE"), (bare, "CRLF", "LE")]).collect()
    assert sorted(r.region for r in both) == ["R", "R"]
    empty = os.path.join(folder, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(ValueError, match="empty.csv"):
        read_export_files(spark, [(empty, "LF")])


def test_large_files_are_read_in_splits(spark, tmp_path):
    files = [(raw_export(str(tmp_path), f"{order}.csv", f"utf-16-{order.lower()}", mark, "\r\n", [house(f"{order}{i}") for i in range(20000)]), "CRLF", order)
             for order, mark in (("LE", b"\xff\xfe"), ("BE", b"\xfe\xff"))]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    try:
        found = read_export_files(spark, files, splittable=True)
        assert found.rdd.getNumPartitions() > 4
        assert sorted(r.house_id for r in found.collect()) == sorted(f"{o}{i}" for o in ("LE", "BE") for i in range(20000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    with pytest.raises(ValueError, match="splittable"):
        read_export_files(spark, [files[0][:2]], splittable=True)
