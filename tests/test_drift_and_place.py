"""Drift between exports and the table by place, on exports and buildings made up for the tests."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest

from domstat.operators.exports import export_drift
from domstat.schema import HOUSE_COLUMNS, HOUSES
from domstat.sinks.tables import create_table, reload_by_place
from pyspark.sql import functions as F

FILES = "file_id long, file_name string, exported_at timestamp, landed_at timestamp"
LINES = "line_id long, file_id long, line_no long, text string"


def test_drift_equals_the_largest_gap_between_distributions(spark):
    r = random.Random(3)
    values = {
        1: [r.gauss(50, 9) for _ in range(3000)], 2: [r.gauss(50, 9) for _ in range(700)] + [None] * 300, 3: [0.0] * 900 + [50.0] * 100,
        4: [], 5: [None, None], 6: [47.5],
    }
    stamps = {i: f"2024-01-0{i} 00:00:00" for i in values}
    # Export 2 lands again, earlier by id but later in time, with other content that must not count.
    files = [(i + 10, f"f{i}", t, t) for i, t in stamps.items()] + [(1, "f2", stamps[2], "2024-02-01 00:00:00")]
    lines = [(i + 10, n + 1, f"{n},{'' if v is None else v},,,,,,,,,,") for i, vs in values.items() for n, v in enumerate(vs)]
    lines += [(10 + i, 0, "header") for i in values] + [(1, 1, "1,99,,,,,,,,,,"), (16, 2, ""), (16, 3, "1,2,3,4,5,6,7,8,9,10,11,12,13")]
    files = spark.createDataFrame(files, "file_id long, file_name string, e string, l string").select(
        "file_id", "file_name", F.to_timestamp("e").alias("exported_at"), F.to_timestamp("l").alias("landed_at"))
    got = {(x.file_name, x.column_name): x for x in export_drift(
        files, spark.createDataFrame([(k, *x) for k, x in enumerate(lines)], LINES)).collect()}
    assert len(got) == 36
    past, records = [], 0
    for i, vs in values.items():
        x, known = got[f"f{i}", "latitude"], sorted(v for v in vs if v is not None)
        assert x.n_values == len(known)
        assert x.missing_share == (pytest.approx(1 - len(known) / len(vs)) if vs else None)
        assert x.earlier_missing_share == (pytest.approx(1 - len(past) / records) if records else None)
        if known and past:
            gap = max(abs(bisect_right(known, v) / len(known) - bisect_right(past, v) / len(past)) for v in known + past)
            assert x.distance == pytest.approx(gap, abs=0.02)
        else:
            assert x.distance is None
        past, records = sorted(past + known), records + len(vs)
    assert got["f3", "square"].distance is None and got["f3", "square"].missing_share == 1
    nothing = export_drift(spark.createDataFrame([], FILES), spark.createDataFrame([], LINES))
    assert nothing.count() == 0


def stored(spark, tmp_path, name, spots):
    rows = [tuple({"house_id": str(i), "latitude": a, "longitude": b}.get(c) for c in HOUSE_COLUMNS) for i, (a, b) in enumerate(spots)]
    create_table(spark, name, str(tmp_path / name))
    for _ in range(2):
        reload_by_place(spark.createDataFrame(rows, HOUSES), name)
    files = defaultdict(list)
    for x in spark.table(name).select("house_id", "latitude", "longitude", F.col("_metadata.file_name").alias("file")).collect():
        files[x.file].append((x.latitude, x.longitude))
    assert sorted(map(str, (p for f in files.values() for p in f))) == sorted(map(str, spots))
    return list(files.values())


def test_near_buildings_share_files(spark, tmp_path):
    r = random.Random(5)
    # A third of the buildings stand at one spot.
    spots = [(r.uniform(40, 70), r.uniform(20, 180)) for _ in range(2000)] + [(55.0, 37.0)] * 1000
    lost = [(None, 1.0), (91.0, 1.0), (1.0, -181.0), (None, None)] * 5
    files = stored(spark, tmp_path, "by_place", spots + lost)
    known = [f for f in files if f[0] not in lost]
    assert all(p not in lost for f in known for p in f) and sum(map(len, known)) == 3000
    assert len(known) == 16 and max(map(len, known)) <= 2 * 3000 / 16
    # Tiles hardly overlap: together they cover little more than the whole map.
    area = sum((max(a for a, _ in f) - min(a for a, _ in f)) * (max(b for _, b in f) - min(b for _, b in f)) for f in known)
    assert area < 1.5 * 30 * 160


def test_tables_without_positions_or_rows(spark, tmp_path):
    assert sum(map(len, stored(spark, tmp_path, "lost_only", [(None, 1.0)] * 3))) == 3
    assert stored(spark, tmp_path, "no_rows", []) == []
    assert sum(map(len, stored(spark, tmp_path, "one_row", [(1.0, 1.0)]))) == 1
