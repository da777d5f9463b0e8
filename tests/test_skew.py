"""Queries on a table where one region and one building id hold a third of all rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from domstat.plans import queries
from domstat.workspace import new_folder

SKEWED = ["top_regions", "max_area_per_region", "min_area_per_region", "top_houses_per_region",
          "top_localities_per_region", "year_stats_by_region", "decade_counts_by_region", "duplicate_house_ids",
          "quality_by_region", "shared_coordinates", "exact_duplicate_rows", "region_profile"]
ORDERED = {"top_regions", "max_area_per_region", "min_area_per_region"}


@pytest.fixture(scope="module")
def skewed_folder(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/house_rows.parquet")
    # Half as many extra rows again, all in one region and half of them under one id.
    hot = raw.sample(fraction=0.5, seed=3).select(
        F.when(F.rand(5) < 0.5, F.lit("hot-id")).otherwise(F.col("house_id")).alias("house_id"),
        *[F.col(c) for c in raw.columns if c not in ("house_id", "region")],
        F.lit("Горячий край").alias("region"),
    ).select(*raw.columns)
    folder = new_folder(spark, "skewed")
    raw.unionByName(hot).write.parquet(f"{folder}/house_rows.parquet")
    return folder


def test_hot_region_is_a_third(spark, skewed_folder):
    counts = {r.region: r["count"] for r in queries.top_regions(spark, skewed_folder).collect()}
    total = queries.count_rows(spark, skewed_folder).first()[0]
    assert counts["Горячий край"] >= total / 4
