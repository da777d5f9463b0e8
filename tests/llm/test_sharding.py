"""Shards of equal size, on texts made up for the tests."""

import pytest
from pyspark.sql import functions as F

from domstat.llm import sharding


def shards_of(rows):
    found = {}
    for row in rows:
        found.setdefault(row.shard, []).append(row)
    return found


@pytest.mark.parametrize("part_bytes", [32 << 20, 2000])
def test_shards_hold_equal_bytes(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(sharding, "PART_BYTES", part_bytes)
    texts = [None, "", "é" * 40] + ["one text that a third of all rows copy"] * 1000 + [f"text {i} " * (1 + i % 9) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"slot": F.lit("x"), "part": F.lit("theirs")})
    rows = sharding.shard(docs.repartition(5), shards=4).collect()
    found, total = shards_of(rows), sum(len((t or "").encode()) + 1 for t in texts)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and {r.part for r in rows} == {"theirs"}
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text == texts[r.doc_id] for r in rows)
    for part in found.values():
        assert abs(sum(r.size for r in part) - total / 4) <= 0.01 * total / 4 + 80
        assert sorted(r.slot for r in part) == list(range(len(part)))
    again = sharding.shard(docs.repartition(2), shards=4).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_copies_share_a_shard_where_they_fit(spark):
    docs = spark.createDataFrame([(i, f"text {i // 10}") for i in range(2000)], "doc_id long, text string")
    rows = sharding.shard(docs, shards=8).groupBy("text").agg(F.count_distinct("shard").alias("n")).collect()
    assert sum(r.n - 1 for r in rows) <= 7


def test_own_key_gives_a_sorted_order(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(-500, 500)] + [(7, "twice"), (7, "twice"), (None, "y")], "doc_id long, text string")
    found = shards_of(sharding.shard(docs, shards=3, key=F.col("doc_id")).collect())
    ids = [r.doc_id for s in sorted(found) for r in sorted(found[s], key=lambda r: r.slot)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_few_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "doc_id long, text string")
    assert sharding.shard(docs).count() == 3
    assert sharding.shard(docs.limit(0)).count() == 0
