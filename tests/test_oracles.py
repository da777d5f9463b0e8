"""Each query against its DuckDB statement over the same Parquet tables."""

import os

import duckdb
import pytest

from domstat.plans import queries
from domstat.plans.sql import statements

from helpers import rows_of, same_multiset

ORDERED = {"top_regions", "top_localities", "top_houses_sql", "top_houses_report_job", "count_by_decade", "max_area_per_region",
           "min_area_per_region", "sorted_preview", "top_management_companies"}
# Sums and distances whose last digits depend on the order of the arithmetic.
DIGITS = {"map_density_cells": 5, "misplaced_buildings": 5}
TABLES = ("house_rows", "export_files", "export_lines", "export_manifests", "staged_lines")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_duckdb(spark, duck, folder, name):
    fn = getattr(queries, name)
    df = fn(spark, folder)
    got = [tuple(r) for r in df.collect()]
    expected = duck.execute(statements()[name]).fetchall()
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in duck.description]
    if name in ORDERED:
        assert rows_of(got) == rows_of(expected)
    else:
        ok, extra, missing = same_multiset(got, expected, DIGITS.get(name, 9))
        assert ok, (extra, missing)
