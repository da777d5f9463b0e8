"""Corpus operators against plain Python on small rows made up for the tests, odd ones included."""

import json
import gzip
import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from domstat.llm import archives, digest, linededup, mixing, packing, simhash, topk, urlfilter
from domstat.llm.linededup import remove_shared_lines
from domstat.llm.quality import fit_quality
from domstat.llm.toxicity import fit_toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string"


def test_shared_lines_stay_once(spark):
    rows = [(i, f"own {i}\nshared\n\nrare {i % 2}", f"s{i}") for i in range(6)] + [(7, None, "s"), (8, "", None), (8, "shared", None), (8, "shared", None)]
    got = {(r.doc_id, r.text, r.removed_lines) for r in remove_shared_lines(spark.createDataFrame(rows, DOCS), min_sites=4).collect()}
    assert got == {(0, "own 0\nshared\n\nrare 0", 0), (7, None, 0), (8, "", 0), (8, "", 1)} | {(i, f"own {i}\n\nrare {i % 2}", 1) for i in range(1, 6)}
    assert remove_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_shared_lines_equal_a_plain_count(spark, monkeypatch):
    r = np.random.default_rng(7)
    lines = [f"line {i}" for i in range(60)] + [" "]
    # A third of the documents hold one line; line i is on about i sites.
    rows = [(d, "\n".join([*(["common"] if d % 3 == 0 else []), *(x for i, x in enumerate(lines) if r.random() < (i + 1) / 900)]), f"s{d % 40}") for d in range(900)]
    sites, first = {}, {}
    for d, text, site in rows:
        for at, line in enumerate(text.split("\n")):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, (d, at))
    want = {d: "\n".join(x for at, x in enumerate(text.split("\n")) if not x.strip() or len(sites[x]) < 15 or first[x] == (d, at)) for d, text, _ in rows}
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    for most in (linededup.BROADCAST_ROWS, 0):
        monkeypatch.setattr(linededup, "BROADCAST_ROWS", most)
        assert {x.doc_id: x.text for x in remove_shared_lines(docs, min_sites=15).collect()} == want


@pytest.mark.parametrize("piece", [4096, 40])
def test_gray_index_finds_every_link(piece, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", piece)
    r = np.random.default_rng(1)
    flips = np.uint64(1) << r.integers(0, 64, (2, 400)).astype(np.uint64)
    base = r.integers(0, 2**63, 4, dtype=np.uint64)
    x = np.unique(np.concatenate([base[i % 4] ^ f[:1] ^ g for i, (f, g) in enumerate(zip(flips[0][:, None], flips[1][:, None], strict=True))]))
    a, b = np.nonzero(np.triu(np.bitwise_count(x[:, None] ^ x) <= 3, 1))
    index = simhash.GrayIndex(x, np.zeros(1, np.int64))
    q, e = index.search(x, np.zeros(len(x), np.int64), 3)
    assert {(i, j) for i, j in zip(q, e, strict=True) if i < j} == set(zip(a, b, strict=True))

    # One list in Gray order, cut into pieces that are then compared with each other.
    rows = pd.DataFrame({"band": 0, "value": 0, "fingerprint": x.view(np.int64)})
    found = pd.concat(simhash.search_lists([rows[:100], rows[100:]], 3))
    members = found["members"].dropna().tolist()
    pairs = pd.DataFrame([(m, n) for i, m in enumerate(members) for n in members[i + 1:]], columns=["members", "members2"])
    linked = pd.concat([found[found["members"].isna()], *simhash.search_pieces([pairs], 3)])
    ends = [np.searchsorted(rows["fingerprint"].to_numpy().view(np.uint64), linked[c].to_numpy(np.int64).view(np.uint64)) for c in ("fingerprint", "hub")]
    assert (simhash.merged(np.arange(len(x)), *ends) == simhash.merged(np.arange(len(x)), a, b)).all()


def test_near_duplicates(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(3, text, "a"), (1, text.upper(), "a"), (2, text + " more", "a"), (9, "quite another text", "a"), (5, None, "a"), (6, " ", "a"), (None, text, "a")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert (got[1], got[3], got[9], got[5], got[6]) == (1, 1, 9, 5, 5)
    assert sorted(r.doc_id or 0 for r in simhash.keep_one(docs).collect()) in ([0, 1, 5, 9], [0, 1, 2, 5, 9])
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else None) for i in range(900)] + [(1000, "a b", "tiny"), (1001, None, "tiny")]
    docs, weights = spark.createDataFrame(rows, DOCS), spark.createDataFrame([("big", 1.0), (None, 1.0), ("tiny", 5.0)], "source string, weight double")
    got = mixing.mixed(docs, weights).withColumn("taken", F.col("size") * F.col("times")).toPandas()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), size=("size", "sum"), taken=("taken", "sum"))
    assert by.loc["tiny", "target"] == 6 and abs(by.target.sum() - by["size"].sum()) < 1e-6
    assert ((by.taken - by.target).abs() <= 7).all() and got.times.max() <= 3 and len(got) == len(rows)
    assert mixing.mixed(docs.limit(0), weights).count() == 0


def test_best_fit_places_every_piece(spark):
    lengths = [1 + i * 37 % 50 for i in range(500)] + [50] * 40 + [7] * 200
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    got = packing.pack(pieces, 50).orderBy("sequence_id", "offset").toPandas()
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all() and len(got) == len(lengths)
    assert got.groupby("sequence_id").length.sum().max() <= 50 and got.sequence_id.nunique() <= 1.02 * sum(lengths) / 50 + 1
    assert packing.pack(pieces.limit(0), 50).count() == 0


def test_pieces_hold_the_tokenizer_s_ids(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "HANDED_ON", 100)
    texts = ["Hello, world.  Two\nlines\t!", None, "", "naïve Ünïcode 1.5 " * 50, "a.b, c.. ,"]
    ids = [2**60 + 1, None, 2, 3, 4]
    rows = packing.token_pieces(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").coalesce(1), path, 40).collect()
    for doc_id, text in zip(ids, texts, strict=True):
        pieces = sorted((r.piece, r.start, r.length, bytes(r.tokens)) for r in rows if r.doc_id == doc_id)
        want = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p[3] for p in pieces), "<u4").tolist() == want
        assert [p[1] for p in pieces] == list(range(0, len(want), 40)) and all(p[2] <= 40 for p in pieces)


def test_words_of_small_letters_skip_the_cleaning(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model = Tokenizer.from_file(path)
    letters = packing.for_letters(model, definition)
    assert letters.normalizer is None
    words = ["unbelievably", "größe", "même", "ñandú", "ёлкой", "straße", "z"]
    assert all(packing.SMALL_LETTERS.fullmatch(w) for w in words)
    assert [e.ids for e in letters.encode_batch(words)] == [e.ids for e in model.encode_batch(words)]
    # A tokenizer that takes accents off words is used whole.
    assert packing.for_letters(model, definition | {"normalizer": {"type": "StripAccents"}}) is model
    # Nothing is remembered from one text to the next; the texts are made up for the test.
    monkeypatch.setattr(packing, "REMEMBERED", 0)
    texts = ["größe$$$ it's, don't!' a÷b? end<|endoftext|>. x<|endoftext|>", "größe. même=\u0338 É... E\u0301té*** ﬁn, ñ%%% 5.", "größe größe$$$"] * 2
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path).collect()
    got = {r.doc_id: np.frombuffer(bytes(r.tokens), "<u4").tolist() for r in rows}
    assert got == {i: [*model.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(300, 8))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(np.vstack([x, x[:20]]))] + [(900, None), (901, [float("nan")] * 8)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 256)
    got = {}
    asked = vectors.filter("vec_id % 50 = 0")
    for row in topk.top_k(asked.unionByName(asked), vectors).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    ints = np.floor(256 * np.vstack([x, x[:20]])).astype(int)
    for i in range(0, 320, 50):
        score = ints @ ints[i]
        assert got[i] == [(j, score[j]) for j in np.lexsort((np.arange(320), -score)) if j != i][:5]


def test_digest_likeness(spark):
    text = "the quick brown fox jumps over the lazy dog " * 20
    assert digest.digest(None) == digest.digest("") and digest.digest(text) == digest.digest(str(text))
    rows = spark.createDataFrame([(text, text, 0), (text, text[:800] + "x" * 40, 1), (text, "0123456789" * 90, 2), (None, "", 3)], "a string, b string, n int")
    near = [r[0] for r in rows.withColumns({"a": digest.fingerprint("a"), "b": digest.fingerprint("b")}).orderBy("n").select(digest.likeness("a", "b")).collect()]
    assert near[0] == near[3] == 1 and 1 > near[1] > near[2] >= 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("com", "/d/", "block")], "host string, path string, verdict string")
    urls = ["http://b.A.org/xy?q", "http://b.org/xy", "https://com/d/1#f", "ftp://com/e", "http://xa.org/x", "nothing", None]
    got = urlfilter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["a.org/x", "org/", "com/d/", None, "org/", None, None]
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow", "allow", "allow", "allow"]


def test_arc_versions_become_warc(spark, tmp_path):
    def record(url, date, body, more=""):
        content = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return f"{url} 1.2.3.4 {date} text/html {more}{len(content)}\n".encode() + content + b"\n"

    same = b"\xff\r\n\r\nWARC/1.0\r\n" * 100
    os.mkdir(tmp_path / "arc")
    for version, more in ((1, ""), (2, "200 - - 0 f.arc ")):
        about = f"{version} 0 made\nfields\n".encode()
        data = f"filedesc://f.arc 0.0.0.0 20000101000000 text/plain {len(about)}\n".encode() + about + b"\n"
        data += record("http://a/", f"2001010100000{version}", same, more) + record(f"http://b/{version}", "20010101000009", b"", more)
        (tmp_path / "arc" / f"{version}.arc.gz").write_bytes(gzip.compress(data))
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    kinds = sorted((r.headers["WARC-Type"], r.headers["WARC-Date"]) for r in got if r.headers["WARC-Type"] != "warcinfo")
    assert len(got) == 6 and kinds[-1] == ("revisit", "2001-01-01T00:00:01Z") and len(kinds) == 4
    kept = next(r for r in got if r.payload and r.headers["WARC-Type"] == "response")
    revisit = next(r for r in got if r.headers["WARC-Type"] == "revisit")
    assert bytes(kept.payload) == same and revisit.headers["WARC-Refers-To"] == kept.headers["WARC-Record-ID"]
    assert revisit.headers["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(same).hexdigest()


def test_classifiers_learn_and_cope_without_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    learned = F.col("doc_id") % 4 != 0
    for fit, label in ((fit_quality, "quality"), (fit_toxicity, "toxic")):
        scored = docs.withColumn("score", fit(docs, labels, learned).score("text")).join(labels, "doc_id").filter(~learned)
        mean = {r[label]: r["s"] for r in scored.groupBy(label).agg(F.avg("score").alias("s")).collect()}
        assert mean[1] > mean[0] + 0.2
        assert docs.limit(3).select(fit(docs, labels.limit(0)).score("text")).count() == 3


def test_columns_of_equal_names_are_replaced(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared", f"s{i}") for i in range(12)], DOCS)
    clashing = docs.withColumns({c: F.lit("theirs") for c in (
        "positions", "lines", "removed_lines", "of", "target", "size", "last", "source_size", "row", "label", "fingerprint", "share")})
    second = remove_shared_lines(clashing).orderBy("doc_id").collect()[1]
    assert (second.text, second.removed_lines, second.lines) == ("own 1", 1, "theirs")
    mix = mixing.mixed(clashing, docs.select("source", F.lit(1).alias("weight"))).collect()
    assert {(r.size, r.source_size, r.target, r.times, r.last) for r in mix} == {(3, 3, 3.0, 1, "theirs")}
    assert simhash.keep_one(clashing).columns == clashing.columns
    pieces = clashing.select("doc_id", F.lit(0).alias("piece"), F.lit(9).cast("long").alias("length"), "share", F.lit("theirs").alias("rank"), F.lit("x").alias("offset"))
    assert {(r.share, r["rank"]) for r in packing.pack(pieces, 20).filter("offset in (0, 9)").collect()} == {("theirs", "theirs")}
    pages = clashing.select("row", F.lit("http://a.org/x").alias("url"), F.lit("theirs").alias("rule"), F.lit("theirs").alias("suffix"))
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert {tuple(r) for r in urlfilter.judge(pages, rules).collect()} == {("theirs", "http://a.org/x", "theirs", "a.org", "/x", "org/", "block")}


def test_many_sources_are_joined_in_shares(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "a b c", f"s{i % 5}" if i % 5 else None) for i in range(100)], DOCS)
    weights = docs.select("source").distinct().withColumn("weight", F.coalesce(F.length("source"), F.lit(1)))
    small = sorted(map(tuple, mixing.mixed(docs, weights).collect()), key=str)
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, mixing.mixed(docs, weights).collect()), key=str) == small
