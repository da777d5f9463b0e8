"""The stages of the corpus pipeline on small documents made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long, col string, size string, removed_lines string"
STAGES = dict(pipeline.STAGES)


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, len(text or ""), "theirs", "large", "none") for i, text, source in rows], SCHEMA)


ODD = [(900, None, "s1"), (901, "", None), (902, " \n ", "s2"), (903, "word " * 30000, "s3"), (903, "word " * 30000, "s3")]


@pytest.mark.parametrize("name", ["line dedup", "near-duplicate removal", "source mixing"])
def test_stages_keep_columns_and_take_empty_tables(spark, name):
    docs = table(spark, [(i, f"own text {i} of some length\nshared line", f"s{i % 12}") for i in range(24)] + ODD)
    found = STAGES[name](spark, docs, "")
    assert found.schema.names == docs.schema.names
    rows = found.collect()
    assert rows and {(r.col, r["size"], r.removed_lines) for r in rows} == {("theirs", "large", "none")}
    assert STAGES[name](spark, docs.limit(0), "").count() == 0


def test_shared_lines_go_but_once(spark):
    docs = table(spark, [(i, f"own text {i}\nshared line", f"s{i}") for i in range(12)] + ODD)
    rows = {r.doc_id: r for r in STAGES["line dedup"](spark, docs, "").collect()}
    assert sum("shared line" in (r.text or "") for r in rows.values()) == 1 and len(rows) == 16
    assert rows[5].text == "own text 5" and rows[5].n_chars == 10 and rows[900].text is None


def test_one_of_each_group_stays(spark):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=400)) for i in range(5)]
    rows = [(i, texts[i % 5], f"s{i}") for i in range(20)] + ODD
    kept = [r.doc_id for r in STAGES["near-duplicate removal"](spark, table(spark, rows), "").collect()]
    assert len(kept) == 7 and len({i % 5 for i in kept if i < 20}) == 5


def test_sources_come_out_alike(spark):
    rows = [(i, "a b c d", "big") for i in range(400)] + [(1000 + i, "a b c d", "small") for i in range(200)] + [(2000, "a b", None), (2001, None, None)]
    taken = STAGES["source mixing"](spark, table(spark, rows), "").groupBy("source").count().collect()
    n = {r.source: r["count"] for r in taken}
    assert abs(n["big"] - n["small"]) <= 2 and n[None] == 6


def test_poor_texts_go_and_the_rest_is_packed(spark, sf001, tmp_path):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    kept = STAGES["quality classifier"](spark, docs, sf001).join(labels, "doc_id").groupBy("quality").count()
    share = {r.quality: r["count"] for r in kept.collect()}
    whole = {r.quality: r["count"] for r in labels.join(docs, "doc_id").groupBy("quality").count().collect()}
    assert share[1] > 0.95 * whole[1] and share.get(0, 0) < 0.4 * whole[0]
    packed = STAGES["sequence packing"](spark, table(spark, ODD), sf001)
    assert packed.filter("piece = 0").count() == len(ODD)


def test_run_on_an_empty_corpus(spark, sf001, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
