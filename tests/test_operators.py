import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from domstat.operators import components, duplicates, exports, quality, reports
from domstat.operators.cleaning import clean_houses, normalize_headers
from domstat.schema import HOUSE_COLUMNS, RAW_HOUSES
from domstat.sinks.tables import RequiredColumnError, create_table, reload_table
from domstat.sinks.tsv import read_result_lines, to_escaped_lines, write_result
from domstat.sources.tsv import check_field_count, decode_lines, read_escaped_tsv
from domstat.workspace import new_folder


def raw_rows(spark, rows):
    """Raw registry rows from dicts; unspecified columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in HOUSE_COLUMNS) for r in rows], RAW_HOUSES)


def test_quality_counts_and_empty_rows(spark):
    rows = [
        {"region": "A"},  # id and both coordinates missing: empty
        {"house_id": "NA", "latitude": "nan", "longitude": "", "region": "A"},  # tokens count as missing
        {"house_id": "1", "longitude": "2", "maintenance_year": "1799", "region": "A"},  # only latitude missing
        {"house_id": "2", "latitude": "1", "longitude": "2", "maintenance_year": "1800", "square": "60"},
        {"house_id": "3", "latitude": "1", "longitude": "2", "maintenance_year": "2025", "square": "60,01", "region": "B"},
        {"house_id": "4", "latitude": "1", "longitude": "2", "maintenance_year": "2026", "square": "—", "region": "B"},
    ]
    row = quality.quality_summary(raw_rows(spark, rows)).first().asDict()
    assert row == {"row_count": 6, "empty_rows": 2, "invalid_years": 4, "required_null_rows": 4,
                   "null_area_rows": 4, "area_above_60_rows": 1}
    profile = {r.column_name: r for r in quality.column_missing_profile(raw_rows(spark, rows)).collect()}
    assert profile["square"].unparsable_values == 1
    assert sum(profile["latitude"][1:]) == 6


def test_mean_and_lower_median(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "maintenance_year int")
    assert reports.mean_of(df).first()[0] == 4.0
    assert reports.median_of(df).first()[0] == 2
    empty = df.filter("false")
    assert reports.mean_of(empty).first()[0] is None
    assert reports.median_of(empty).first()[0] is None


def test_top_groups_ties_and_null_group(spark):
    rows = [{"region": r} for r in ["b", "a", "c", "c", None, None]] + [{"locality_name": "x", "region": "q"},
                                                                      {"locality_name": "x", "region": "r"}]
    h = clean_houses(raw_rows(spark, rows))
    top = [tuple(r) for r in reports.top_groups(h, "region", 3).collect()]
    assert top == [("c", 2), (None, 2), ("a", 1)]
    loc = [tuple(r) for r in reports.top_groups(h, "locality_name", 1).collect()]
    assert loc == [(None, 6)]


def test_extremes_tie_breaks_and_absent_region(spark):
    rows = [
        {"house_id": "2", "region": "A", "square": "100", "locality_name": "l2"},
        {"house_id": "10", "region": "A", "square": "100", "locality_name": "l10"},
        {"house_id": "3", "region": "A", "square": "-5", "locality_name": "neg"},
        {"house_id": "4", "region": "B"},
        {"house_id": None, "region": "C", "square": "7"},
    ]
    h = clean_houses(raw_rows(spark, rows))
    mx = [tuple(r) for r in reports.extreme_per_group(h, largest=True).collect()]
    mn = [tuple(r) for r in reports.extreme_per_group(h, largest=False).collect()]
    assert mx == [("A", "l10", 100.0, None), ("C", None, 7.0, None)]
    assert mn == [("A", "neg", -5.0, None), ("C", None, 7.0, None)]


def test_top_houses_threshold_is_strict(spark):
    rows = [{"house_id": str(i), "square": s} for i, s in enumerate(["60", "60.01", None, "61", "60,00"])]
    got = [r.house_id for r in reports.top_houses(spark, clean_houses(raw_rows(spark, rows))).collect()]
    assert got == ["3", "1"]


def test_duplicates(spark):
    base = {"house_id": "1", "region": "A", "square": "5"}
    rows = [base, dict(base), {"house_id": "1", "region": "A", "square": "6"}, {"house_id": "NA"}, {"house_id": None},
            {"house_id": "2"}]
    raw = raw_rows(spark, rows)
    assert [tuple(r) for r in duplicates.duplicate_house_ids(raw).collect()] == [("1", 3, 2)]
    copies = duplicates.exact_duplicate_rows(raw).collect()
    assert [(r.house_id, r.copies) for r in copies] == [("1", 2)]


def test_region_spelling_variants(spark):
    rows = [{"region": r} for r in ["Тверская", "Тверская", "ТВЕРСКАЯ", "Тверская ", "Омская", None, "NA"]]
    got = [tuple(r) for r in reports.region_spelling_variants(raw_rows(spark, rows)).collect()]
    assert got == [("тверская", 3, 4, "Тверская")]


def test_connected_components_against_union_find(spark):
    rnd = random.Random(3)
    links = [(f"n{rnd.randint(0, 60)}", f"k{rnd.randint(0, 40)}") for _ in range(90)] + [("solo", None), (None, "k1")]
    # Brute force: union-find over nodes sharing a key.
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        if n is None:
            continue
        find(n)
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for a, b in zip(ns, ns[1:]):
            parent[find(a)] = find(b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), set()).add(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(links, "node string, key string")
    got = {r.node: (r.component, r.component_size) for r in components.connected_components(df).collect()}
    assert got == expected


def test_late_deliveries_against_pairs(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(120):
        e = t0 + dt.timedelta(minutes=rnd.randint(0, 500))
        land = e + dt.timedelta(minutes=rnd.choice([1, 2, 5, 300]), microseconds=rnd.choice([0, 1, 7]))
        rows.append((i, f"f{i % 100}", e, land))
    rows.append((999, "tie", rows[0][2], rows[0][3]))  # exact copy of the first delivery's times
    files = spark.createDataFrame(rows, "file_id long, file_name string, exported_at timestamp, landed_at timestamp")
    expected = {}
    for f, g in itertools.permutations(rows, 2):
        if g[2] > f[2] and g[3] < f[3]:
            expected[f[0]] = expected.get(f[0], 0) + 1
    got = {r.file_id: r.overtaken_by for r in exports.late_deliveries(files).collect()}
    assert got == expected


def test_redelivered_and_versions(spark):
    t = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [(1, "a", t, t), (2, "a", t, t + dt.timedelta(days=1)), (3, "b", t, t), (4, "b", t, t), (5, "c", t, t)],
        "file_id long, file_name string, exported_at timestamp, landed_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 0, "h"), (1, 1, "x"), (2, 0, "h"), (2, 1, "x"), (3, 0, "h"), (3, 1, "y"), (4, 0, "h"), (5, 0, "h")],
        "file_id long, line_no long, text string",
    )
    got = {r.file_name: (r.deliveries, r.same_content) for r in exports.redelivered_files(files, lines).collect()}
    assert got == {"a": (2, True), "b": (2, False)}

    recs = spark.createDataFrame(
        [("1", t, "f1", 1, 10.0), ("1", t, "f1", 2, 10.0), ("1", t + dt.timedelta(days=1), "f2", 1, 20.0),
         ("1", t + dt.timedelta(days=2), "f3", 1, 10.0), ("2", t, "f1", 3, None), (None, t, "f1", 4, 1.0)],
        "house_id string, exported_at timestamp, file_name string, line_no long, square double",
    )
    for c in HOUSE_COLUMNS:
        if c not in recs.columns:
            recs = recs.withColumn(c, F.lit(None).cast("string"))
    hist = exports.version_history(recs).select("house_id", "valid_from", "valid_to", "square").collect()
    assert [(r.house_id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.square) for r in
            sorted(hist, key=lambda r: (r.house_id, r.valid_from))] == [
        ("1", 1, 2, 10.0), ("1", 2, 3, 20.0), ("1", 3, None, 10.0), ("2", 1, None, None)]


def test_staged_lines_field_counts_and_decode(spark):
    twelve = "\t".join(["1", "2.5", "3", "1974.0", "2 661,10", "\\N", "A\\tB", "", "x\\\\ny", "\\\\N", "junk", "d"])
    lines = spark.createDataFrame(
        [(1, twelve), (2, "a\tb"), (3, ""), (4, twelve + "\tx"), (5, "\t" * 11)], "line_id long, line string"
    )
    counts = {r.line_id: (r.field_count, r.accepted) for r in check_field_count(lines).collect()}
    assert counts == {1: (12, True), 2: (2, False), 3: (1, False), 4: (13, False), 5: (12, True)}
    rows = {r.line_id: r for r in decode_lines(lines, keep=("line_id",)).collect()}
    r = rows[1]
    assert (r.maintenance_year, r.square, r.population, r.region, r.locality_name, r.address, r.full_address,
            r.communal_service_id) == (1974, 2661.1, None, "A\tB", "", "x\\ny", "\\N", None)
    assert rows[5].house_id == "" and rows[5].latitude is None


def test_tsv_round_trip_of_odd_rows(spark, data_dir):
    odd = spark.read.parquet(os.path.join(data_dir, "odd", "house_rows.parquet"))
    houses = clean_houses(odd)
    path = new_folder(spark, "round_trip_test")
    to_escaped_lines(houses).write.mode("overwrite").text(path)
    back = read_escaped_tsv(spark, path)
    assert houses.exceptAll(back).count() == 0 and back.exceptAll(houses).count() == 0


def test_reload_twice_and_strict(spark):
    rows = clean_houses(raw_rows(spark, [{"house_id": "2", "latitude": "1", "longitude": "1", "region": "R"},
                                         {"house_id": "10", "latitude": "1", "longitude": "1", "region": "R"},
                                         {"house_id": "3", "region": "R"}]))
    name = "houses_reload_test"
    create_table(spark, name, new_folder(spark, "reload_test"))
    assert reload_table(rows, name) == 1
    assert reload_table(rows, name) == 1
    assert spark.table(name).count() == 3
    with pytest.raises(RequiredColumnError):
        reload_table(rows, name, strict=True)
    assert spark.table(name).count() == 3
    stored = [r.house_id for r in spark.read.parquet(spark.sql(f"DESCRIBE FORMATTED {name}")
                                                     .filter("col_name = 'Location'").first().data_type).collect()]
    assert stored == ["10", "2", "3"]


def test_write_result_one_file_in_order(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 3.0), ("c", None)], "house_id string, square double")
    path = new_folder(spark, "result_test")
    write_result(df, path, [F.col("square").desc_nulls_last()])
    files = [f for f in os.listdir(path.replace("file:", "")) if f.startswith("part-")]
    assert len(files) == 1
    lines = [tuple(r) for r in read_result_lines(spark, path).collect()]
    assert lines == [(0, "house_id\tsquare"), (1, "a\t3.0"), (2, "b\t2.0"), (3, "c\t\\N")]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF(" square ", "\tregion ")
    assert normalize_headers(df).columns == ["square", "region"]


def test_version_history_against_brute_force(spark):
    rnd = random.Random(9)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        house = rnd.choice(["h1", "h1", "h1", "h2", "h3", None])  # h1 is a hot id
        day = rnd.randint(0, 6)
        file_name = f"f{day}{rnd.choice('ab')}"
        square = rnd.choice([1.0, 2.0, None])
        region = rnd.choice(["A", "B", None])
        rows.append((house, t0 + dt.timedelta(days=day), file_name, i, square, region))
    df = spark.createDataFrame(rows, "house_id string, exported_at timestamp, file_name string, line_no long, "
                                     "square double, region string")
    for c in HOUSE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    expected = []
    by_house = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1], r[2], r[3])):
        by_house.setdefault(r[0], []).append(r)
    for house, recs in by_house.items():
        versions = []
        prev = object()
        for r in recs:
            if (r[4], r[5]) != prev:
                versions.append([house, r[1], None, r[4], r[5]])
                prev = (r[4], r[5])
        for a, b in zip(versions, versions[1:]):
            a[2] = b[1]
        expected += [tuple(v) for v in versions]
    got = [tuple(r) for r in exports.version_history(df).select("house_id", "valid_from", "valid_to", "square", "region").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    # Tiny blocks split every file into many chunks; the answer must not change.
    small = exports.version_history(df, block_lines=3).select("house_id", "valid_from", "valid_to", "square", "region")
    assert sorted((tuple(r) for r in small.collect()), key=str) == sorted(expected, key=str)


def test_csv_reader_rejects_long_records_in_both_modes(spark):
    from domstat.sources.csv import read_csv

    folder = new_folder(spark, "csv_modes").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    # Made-up export: header with padded names, quoted commas, one 3-field line, one short line.
    lines = [" house_id ,b"] + [f'{i},"v, {i}"' for i in range(300)] + ["x,y,z", "short"]
    path = os.path.join(folder, "export.csv")
    with open(path, "wb") as fh:
        fh.write(b"\xff\xfe" + "".join(line + "\r\n" for line in lines).encode("utf-16-le"))
    for kwargs in ({"encoding": "UTF-16"}, {"encoding": "UTF-16LE", "splittable": True}):
        df = read_csv(spark, path, line_sep="\r\n", columns=("house_id", "b"), **kwargs)
        assert df.count() == 301
        assert df.select("house_id").distinct().count() == 301
        assert df.filter("house_id = 'short'").first().b is None


def test_export_change_summary_against_brute_force(spark):
    rnd = random.Random(13)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        day = rnd.randint(0, 5)
        rows.append((rnd.choice(["h1", "h1", "h2", "h3", "h4", None]), t0 + dt.timedelta(days=day), f"f{day}", i,
                     rnd.choice([1.0, 2.0])))
    df = spark.createDataFrame(rows, "house_id string, exported_at timestamp, file_name string, line_no long, square double")
    for c in HOUSE_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    expected = {}
    prev = {}
    for r in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1], r[2], r[3])):
        e = expected.setdefault(r[2], [0, 0, 0, 0])
        e[0] += 1
        if r[0] not in prev:
            e[1] += 1
        elif prev[r[0]] != r[4]:
            e[2] += 1
        else:
            e[3] += 1
        prev[r[0]] = r[4]
    got = {r.file_name: [r.records, r.new_houses, r.changed_houses, r.unchanged_records]
           for r in exports.export_change_summary(df).collect()}
    assert got == expected
