"""Physical plans: pruning, pushdown, partial aggregation, early limits, no Python."""

import contextlib
import io
import re

import pytest

from domstat.plans import queries

from helpers import same_multiset


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [
    "clean_house_rows", "quality_summary", "column_missing_profile", "top_regions", "max_area_per_region",
    "top_houses_sql", "year_stats_by_region", "duplicate_house_ids", "encode_escaped_tsv", "scan_escaped_tsv",
    "export_file_audit", "late_export_files", "house_version_history", "region_spelling_variants",
])
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(queries, name)(spark, sf001))
    assert not any(node in plan for node in PY_NODES)


def test_top_k_without_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(queries.top_houses_sql(spark, sf001))
    assert "TakeOrderedAndProject" in plan_of(queries.top_regions(spark, sf001))


def test_per_region_extreme_limits_before_shuffle(spark, sf001):
    plan = plan_of(queries.max_area_per_region(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_pruning_reaches_the_scan(spark, sf001):
    plan = plan_of(queries.top_regions(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and "description" not in read[0] and "region" in read[0]


def test_filter_pushed_to_scan(spark, sf001):
    plan = plan_of(queries.normalize_headers(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)]" in plan


def test_quality_summary_scans_once(spark, sf001):
    plan = plan_of(queries.quality_summary(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_aggregations_are_two_phase(spark, sf001):
    plan = plan_of(queries.year_stats_by_region(spark, sf001))
    assert plan.count("ObjectHashAggregate") + plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("name", ["top_houses_per_region", "year_stats_by_region", "duplicate_house_ids",
                                  "top_localities_per_region", "same_building_groups", "house_version_history"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in getattr(queries, name)(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, extra, missing = same_multiset(*results)
    assert ok, (extra, missing)


@pytest.mark.parametrize("name", ["clean_house_rows", "cast_integers", "cast_doubles", "parse_locale_decimal",
                                  "scan_escaped_tsv", "quality_summary", "encode_escaped_tsv"])
def test_results_do_not_depend_on_ansi_mode(spark, sf001, name):
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append([tuple(r) for r in getattr(queries, name)(spark, sf001).collect()])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, extra, missing = same_multiset(*results)
    assert ok, (extra, missing)
