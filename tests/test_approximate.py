"""Approximate queries checked against exact answers within their stated error."""

import math

import duckdb
import pytest

from domstat.plans import queries
from domstat.plans.sql import statement


@pytest.fixture(scope="module")
def exact(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW house_rows AS SELECT * FROM read_parquet('{sf001}/house_rows.parquet')")
    con.execute(f"CREATE TABLE houses AS {statement('clean_house_rows')}")
    return con


def test_median_approx_rank_within_bound(spark, sf001, exact):
    years = sorted(r[0] for r in exact.execute("SELECT maintenance_year FROM houses WHERE maintenance_year IS NOT NULL").fetchall())
    n = len(years)
    got = queries.median_year_approx(spark, sf001).first()[0]
    target = math.ceil(n / 2)
    slack = math.ceil(0.005 * n)
    ranks = [i + 1 for i, y in enumerate(years) if y == got]
    assert any(abs(r - target) <= slack for r in ranks)


def test_area_quantiles_rank_within_bound(spark, sf001, exact):
    areas = {}
    for region, sq in exact.execute("SELECT region, square FROM houses WHERE square IS NOT NULL").fetchall():
        areas.setdefault(region, []).append(sq)
    rows = queries.area_quantiles_by_region(spark, sf001).collect()
    assert len(rows) == len(areas)
    for r in rows:
        vals = sorted(areas[r.region])
        n = len(vals)
        assert r.n_areas == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks), (r.region, q, got)


def test_distinct_localities_within_five_percent(spark, sf001, exact):
    truth = dict(exact.execute("SELECT region, count(DISTINCT locality_name) FROM houses GROUP BY region").fetchall())
    rows = queries.distinct_localities_by_region_approx(spark, sf001).collect()
    assert len(rows) == len(truth)
    for r in rows:
        t = truth[r.region]
        assert (r.localities == 0) if t == 0 else abs(r.localities - t) <= 0.05 * t
