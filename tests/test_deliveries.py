"""Which deliveries are loaded, and the stock at month ends, on made-up exports."""

import datetime as dt
import random

import pytest

from domstat import workspace
from domstat.operators import exports
from domstat.plans import jobs
from domstat.workspace import new_folder
from pyspark.sql import functions as F

FILES = "file_id long, file_name string, exported_at timestamp, landed_at timestamp"
LINES = "file_id long, line_no long, text string"


def record(number, region="R", square="50"):
    return f"{number},1,2,1990,{square},1,{region},L,a,b,3.0,d"


def test_only_whole_deliveries_enter_the_table(spark):
    at = lambda day: dt.datetime(2024, 5, day)
    files = spark.createDataFrame([
        (1, "a", at(1), at(9)), (2, "a", at(1), at(3)), (3, "a", at(1), at(3)), (4, "b", at(2), at(2)), (5, "c", at(2), at(2)),
        (6, "d", at(2), at(2)), (7, "e", at(2), at(2))], FILES)
    wide = record(8) + ",more"
    texts = {1: [record(1), wide], 2: [record(2), "", wide], 3: [record(3), wide], 4: [record(4)], 5: [record(5)], 6: [record(6)] * 2, 7: []}
    lines = spark.createDataFrame([(f, i, t) for f, found in texts.items() for i, t in enumerate(["header", *found])], LINES)
    manifests = spark.createDataFrame([("a", 2), ("b", 2), ("d", 1), ("e", 0), ("x", 1)], "file_name string, records long")
    work = new_folder(spark, "ledger_test")
    run = lambda: jobs.complete_exports_load_job(spark, files, lines, manifests, "houses_ledger_test", f"{work}/table", f"{work}/ledger")
    for _ in range(2):
        got = {r.file_id: (r.expected_records, r.received_records, r.status, r.loaded) for r in run().collect()}
        assert got == {
            1: (2, 2, "complete", False), 2: (2, 2, "complete", True), 3: (2, 2, "complete", False), 4: (2, 1, "truncated", False),
            5: (None, 1, "unverified", False), 6: (1, 2, "excess", False), 7: (0, 0, "complete", True)}
        assert [r.house_id for r in spark.table("houses_ledger_test").collect()] == ["2"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_stock_at_month_ends_equals_a_replay(spark, zone):
    r, month = random.Random(3), lambda at: (at.year, at.month)
    times = sorted(dt.datetime(2024, 1, 31, 23, tzinfo=dt.UTC) + dt.timedelta(days=r.randrange(300)) for _ in range(12))
    rows = [(str(r.randrange(30)), at, f"f{i}", n, r.choice(["A", "B", None]), r.choice([None, 0.1, 20.25])) for i, at in enumerate(times) for n in range(15)]
    rows.append((None, times[0], "f0", 99, "A", 1.0))
    ends = [times[0], times[-1] + dt.timedelta(days=70)]
    want, state, at = {}, {}, month(ends[0])
    while at <= month(ends[1]):
        state.update({house: (region, area) for house, t, _, _, region, area in rows if house and month(t) == at})
        for region in {place for place, _ in state.values()}:
            areas = [a for place, a in state.values() if place == region]
            known = [a for a in areas if a is not None]
            want[dt.date(*at, 1), region] = (len(areas), round(sum(known), 6) if known else None)
        at = (at[0] + at[1] // 12, at[1] % 12 + 1)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        records = spark.createDataFrame(rows, "house_id string, exported_at timestamp, file_name string, line_no long, region string, square double")
        files = spark.createDataFrame([(t,) for t in ends], "exported_at timestamp")
        found = exports.monthly_stock(files, records.orderBy(F.rand(1))).collect()
        assert {(x.month, x.region): (x.buildings, x.total_area and round(x.total_area, 6)) for x in found} == want and len(found) == len(want)
        assert exports.monthly_stock(files.limit(0), records.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_staged_load_reports_rejected_lines(spark):
    good = "\t".join(["1", "2.5", "3.5", "1990", "61.5", "4", "R", "L", "a", "b", "1.0", r"\N"])
    lines = spark.createDataFrame([(1, good), (2, good.replace("R", r"\N")), (3, ""), (4, good + "\tmore")], "line_id long, line string")
    work = new_folder(spark, "staged_test")
    table = jobs.staged_load_job(spark, lines, "houses_staged_test", f"{work}/table", f"{work}/rejects", f"{work}/audit")
    assert table.count() == 2
    assert sorted(map(tuple, spark.read.parquet(f"{work}/rejects").collect())) == [(3, 1, ""), (4, 13, good + "\tmore")]
    assert spark.read.parquet(f"{work}/audit").first().asDict() == {"lines": 4, "rejected_lines": 2, "loaded_rows": 2, "required_null_rows": 1}


def test_a_cluster_needs_a_shared_folder():
    workspace.require_single_machine("local[4]")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.require_single_machine("spark://host:7077")
