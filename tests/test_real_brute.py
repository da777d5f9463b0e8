"""Graph and history queries on the test tables against plain Python."""

import os

import duckdb
import pytest

from domstat.operators import exports
from domstat.plans import queries
from domstat.plans.sql import statement
from domstat.schema import HOUSE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_same_building_groups_equal_union_find(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW house_rows AS SELECT * FROM read_parquet('{folder}/house_rows.parquet')")
    rows = con.execute(f"SELECT house_id, latitude, longitude, address FROM ({statement('clean_house_rows')}) "
                       "WHERE house_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for hid, lat, lon, addr in rows:
        find(hid)
        if lat is None or lon is None or addr is None:
            continue
        other = first_by_key.setdefault((lat, lon, addr), hid)
        a, b = find(hid), find(other)
        if a != b:
            parent[a] = b
    groups = {}
    for hid in parent:
        groups.setdefault(find(hid), []).append(hid)
    expected = {h: (min(g), len(g)) for g in groups.values() for h in g}
    got = {r.house_id: (r.group_id, r.group_size) for r in queries.same_building_groups(spark, folder).collect()}
    assert got == expected


def test_history_and_change_summary_equal_replay(spark, folder):
    files = spark.read.parquet(f"{folder}/export_files.parquet")
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    recs = exports.accepted_records(files, lines)
    values = [c for c in HOUSE_COLUMNS if c != "house_id"]
    ordered = sorted((r for r in recs.collect() if r.house_id is not None),
                     key=lambda r: (r.exported_at, r.file_name, r.line_no))
    last, versions, summary = {}, {}, {}
    for r in ordered:
        vals = tuple(r[c] for c in values)
        s = summary.setdefault(r.file_name, [0, 0, 0, 0])
        s[0] += 1
        if r.house_id not in last:
            s[1] += 1
        elif last[r.house_id] != vals:
            s[2] += 1
        else:
            s[3] += 1
            continue
        last[r.house_id] = vals
        versions.setdefault(r.house_id, []).append([r.exported_at, None, vals])
    expected = []
    for hid, vs in versions.items():
        for a, b in zip(vs, vs[1:]):
            a[1] = b[0]
        expected += [(hid, v[0], v[1], *v[2]) for v in vs]
    got = [tuple(r) for r in exports.version_history(recs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    got_summary = {r.file_name: [r.records, r.new_houses, r.changed_houses, r.unchanged_records]
                   for r in exports.export_change_summary(recs).collect()}
    assert got_summary == summary
